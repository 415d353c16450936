"""Business constants and default parameters of the warehouse."""

from __future__ import annotations

import datetime as dt

# Calendar built by the date dimension and the daily mart window.
CALENDAR_START = dt.date(2026, 4, 1)
CALENDAR_END = dt.date(2026, 12, 31)
DAILY_MART_START = dt.date(2026, 4, 1)
DAILY_MART_END = dt.date(2026, 5, 20)
TRAILING_DAYS = 7

# Incremental order fact: rows ingested before this instant form the stored fact.
INCREMENTAL_CUT = dt.datetime(2026, 5, 1, 0, 0, tzinfo=dt.timezone.utc)
# Mark used when the stored fact is empty.
EMPTY_MARK = dt.datetime(1900, 1, 1, 0, 0, tzinfo=dt.timezone.utc)

# Run time stamped on appended rows when none is given.
DEFAULT_RUN_TIME = dt.datetime(2026, 6, 1, 2, 0, tzinfo=dt.timezone.utc)
RFM_AS_OF = dt.date(2026, 6, 1)

# Order statuses the facts test for, compared exactly.
STATUS_COMPLETED = "completed"
STATUS_REFUNDED = "refunded"
STATUS_CANCELLED = "cancelled"

# Customer segments: lifetime revenue of at least 1000 is high value, at least
# 300 is growth, anything less is new or low activity.
SEGMENT_BANDS = [(1000, "high_value"), (300, "growth")]
SEGMENT_DEFAULT = "new_or_low_activity"

# Funnel steps in order, with the column each one is counted in.
FUNNEL_STEPS = [
    ("page_view", "page_views"),
    ("product_view", "product_views"),
    ("add_to_cart", "add_to_carts"),
    ("checkout_started", "checkouts"),
    ("purchase", "purchases"),
]

# Region given to customers whose country is not in the lookup.
UNKNOWN_REGION = "Unknown"
# Category given to orders of products missing from the catalogue.
UNKNOWN_CATEGORY = "unknown"

# Accepted values checked by the quality gates.
ACCEPTED_COUNTRIES = ["BR", "AR", "US"]
ACCEPTED_STATUSES = ["completed", "refunded", "cancelled"]
ACCEPTED_EVENT_NAMES = ["page_view", "product_view", "add_to_cart", "checkout_started", "purchase"]
ACCEPTED_SEGMENTS = ["high_value", "growth", "new_or_low_activity"]

# Ledger statuses.
RUN_RAW_LOADED = "raw_loaded"
RUN_COMPLETED = "completed"
DEFAULT_DAG_ID = "shop_daily_elt"

# Inactivity gap that closes a re-derived web session.
SESSION_GAP_MINUTES = 30

# Run recorded by the jobs when no run is named: the day after the loaded span.
DEFAULT_RUN_ID = "manual__2026-06-01T02:00:00+00:00"
DEFAULT_INTERVAL_START = dt.datetime(2026, 5, 31, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_INTERVAL_END = dt.datetime(2026, 6, 1, 0, 0, tzinfo=dt.timezone.utc)
