"""Silver: dimensions and facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import config
from emporium.functions.dates import iso_weekday
from emporium.functions.flags import equals_flag, flag
from emporium.functions.money import net_revenue
from emporium.operators.lookup import lookup_with_default
from emporium.operators.ordered import sequence_number, with_adaptive_bucket
from emporium.operators.spine import date_spine
from emporium.operators.upsert import at_or_after, high_water_mark, keyed_upsert

FCT_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "ordered_at", "quantity",
    "unit_price", "discount_amount", "gross_revenue", "is_completed", "is_refunded",
    "status", "updated_at",
]


def dim_customers(bronze_customers: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Customers with their reporting region, 'Unknown' when the country is not listed.

    The lookup is tiny and joined by broadcast once its size is checked.  A
    code listed twice repeats the customer, as the relational join does.
    """
    joined = lookup_with_default(bronze_customers, country_regions, "country_code",
                                 "country_code", "region", config.UNKNOWN_REGION)
    return joined.select("customer_id", "full_name", "email", "country_code", "region",
                         "city", "created_at", "updated_at")


def dim_products(bronze_products: DataFrame) -> DataFrame:
    """Cleaned product rows without their load time; every version stays."""
    return bronze_products.select("product_id", "product_name", "category", "unit_price", "updated_at")


def dim_dates(spark: SparkSession, start: dt.date = config.CALENDAR_START,
              end: dt.date = config.CALENDAR_END) -> DataFrame:
    """Calendar with ISO weekday, day, ISO week, month, quarter, year and a weekend flag."""
    days = date_spine(spark, start, end)
    d = F.col("date_day")
    return days.select(
        d,
        iso_weekday(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        flag(iso_weekday(d).isin(6, 7)).alias("is_weekend"),
    )


def order_facts(bronze_orders: DataFrame) -> DataFrame:
    """Turn bronze order rows into fact rows: net revenue and status flags."""
    return bronze_orders.select(
        "order_id", "customer_id", "product_id", "order_date", "ordered_at", "quantity",
        "unit_price", "discount_amount",
        net_revenue("quantity", "unit_price", "discount_amount").alias("gross_revenue"),
        equals_flag("status", config.STATUS_COMPLETED).alias("is_completed"),
        equals_flag("status", config.STATUS_REFUNDED).alias("is_refunded"),
        "status", "updated_at",
    )


def fct_orders(bronze_orders: DataFrame) -> DataFrame:
    """Order fact, full build: every latest order version, whatever its status."""
    return order_facts(bronze_orders)


def incremental_delta(raw_orders: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """Latest order versions changed at or after the stored fact's newest ``updated_at``.

    The mark is table-wide and inclusive; it is read once and fixed as a
    literal.  The raw versions are filtered before the latest-version step:
    ``updated_at`` leads the version order, so an order's latest version is at
    or after the mark exactly when some version is, and the latest among
    those is the same row.  The filter therefore reaches the Parquet scan.
    """
    from emporium.plans.bronze import bronze_orders
    mark = high_water_mark(stored_fact, "updated_at", config.EMPTY_MARK)
    return bronze_orders(at_or_after(raw_orders, "updated_at", mark))


def fct_orders_incremental(raw_orders: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """Upsert the high-water-mark delta into the stored fact on ``order_id``.

    Versions changed below the mark are missed until a full build.
    """
    delta = order_facts(incremental_delta(raw_orders, stored_fact))
    return keyed_upsert(stored_fact.select(*FCT_ORDER_COLUMNS), delta.select(*FCT_ORDER_COLUMNS),
                        ["order_id"])


def fct_web_events(bronze_events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Events numbered by position in their session (time, then event id).

    Sessions are numbered in hour slices stitched by slice counts (crowded
    slices cut into seconds), so a session spanning months (a shared kiosk) or
    bursting within one hour is spread over many tasks.
    """
    sliced = with_adaptive_bucket(bronze_events, ["session_id"], "occurred_at", seconds=bucket_seconds)
    numbered = sequence_number(
        sliced, ["session_id"], [F.col("occurred_at"), F.col("event_id")], "__slice",
        "event_sequence_in_session")
    return numbered.select("event_id", "customer_id", "session_id", "event_name", "event_date",
                           "occurred_at", "utm_source", "loaded_at", "event_sequence_in_session")
