"""Web analytics over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import config
from emporium.functions.dates import micros_between, seconds_between
from emporium.functions.money import ratio
from emporium.operators.ordered import as_of_latest, inactivity_sessions, next_value, with_adaptive_bucket
from emporium.schemas import MONEY_SUM
from emporium.session import cut_lineage

STEP_NAMES = [step for step, _ in config.FUNNEL_STEPS]


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: least source, first and last instant, and presence of cart and purchase.

    Pass events with lower-case names and sources.
    """
    return events.groupBy("session_id").agg(
        F.min("utm_source").alias("utm_source"),
        F.min("occurred_at").alias("started_at"),
        F.max("occurred_at").alias("ended_at"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("carts"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"))


def session_duration_by_source(bronze_events: DataFrame) -> DataFrame:
    """Per session source: sessions, mean and longest duration in seconds."""
    s = session_summary(bronze_events).withColumn("__us", micros_between("ended_at", "started_at"))
    return s.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.avg("__us") / F.lit(1_000_000.0)).alias("avg_duration_seconds"),
        F.floor(F.max("__us") / F.lit(1_000_000)).cast("long").alias("max_duration_seconds"))


def cart_abandonment_daily(bronze_events: DataFrame) -> DataFrame:
    """Per session day: sessions with a cart, those without a purchase, and the rate."""
    s = session_summary(bronze_events).where(F.col("carts") > 0)
    per = s.groupBy(F.to_date("started_at").alias("session_date")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.col("purchases") == 0).alias("abandoned"))
    return per.withColumn("abandonment_rate", ratio("abandoned", "cart_sessions"))


def first_touch_source(bronze_events: DataFrame) -> DataFrame:
    """Per customer seen on the site: source and time of the first event, and event count."""
    first = F.min(F.struct("occurred_at", "event_id", "utm_source"))
    per = bronze_events.groupBy("customer_id").agg(first.alias("__f"), F.count(F.lit(1)).alias("events"))
    return per.select("customer_id", F.col("__f.utm_source").alias("first_source"),
                      F.col("__f.occurred_at").alias("first_seen_at"), "events")


def hourly_event_volume(bronze_events: DataFrame) -> DataFrame:
    """Events and distinct sessions per UTC hour and event name."""
    return bronze_events.groupBy(F.date_trunc("hour", "occurred_at").alias("event_hour"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"))


def daily_active_customers(raw_events: DataFrame) -> DataFrame:
    """Exact distinct customers and sessions, and events, per UTC day."""
    return raw_events.groupBy(F.to_date("occurred_at").alias("event_date")).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def event_load_latency_daily(raw_events: DataFrame) -> DataFrame:
    """Per event day: events, those loaded over an hour late or before they happened, worst lag."""
    lag_us = micros_between("loaded_at", "occurred_at")
    return raw_events.groupBy(F.to_date("occurred_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > F.lit(3600 * 1_000_000)).alias("late_events"),
        F.count_if(lag_us < 0).alias("negative_lag"),
        F.max(seconds_between("loaded_at", "occurred_at")).alias("max_lag_seconds"))


def session_step_transitions(bronze_events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often one event is directly followed by another within a session.

    The next event of each event is found in (session, time slice) groups
    stitched by the first event of the next slice: one shuffle of the
    events, and no session is ever gathered into a single task.
    """
    e = with_adaptive_bucket(bronze_events.select("session_id", "occurred_at", "event_id", "event_name"),
                             ["session_id"], "occurred_at", seconds=bucket_seconds)
    pairs = next_value(e, ["session_id"], ["occurred_at", "event_id"], "__slice", "event_name", "to_event")
    return (pairs.where(F.col("to_event").isNotNull())
            .groupBy(F.col("event_name").alias("from_event"), "to_event")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("session_id").alias("sessions")))


def ordered_funnel_by_source(bronze_events: DataFrame) -> DataFrame:
    """Sessions per source reaching each funnel step after all earlier steps, in order.

    Step k is reached at the first event of step k's name after the event where
    step k-1 was reached, in the order of time and event id.  The events are
    written once (a reliable checkpoint); each step is then one aggregation over that
    step's events joined to the previous step's per-session positions, so no
    session's events are ever ordered inside a single task.
    """
    placed = cut_lineage(bronze_events.select(
        "session_id", "event_name", "utm_source", F.struct("occurred_at", "event_id").alias("pos")))
    sessions = placed.groupBy("session_id").agg(F.min("utm_source").alias("utm_source"))
    events = placed.where(F.col("event_name").isin(STEP_NAMES)).select("session_id", "event_name", "pos")
    prev = cut_lineage(events.where(F.col("event_name") == STEP_NAMES[0])
                       .groupBy("session_id").agg(F.min("pos").alias("__prev")))
    result = sessions.join(prev.withColumnRenamed("__prev", "p1"), "session_id", "left")
    for k, step in enumerate(STEP_NAMES[1:], start=2):
        cand = events.where(F.col("event_name") == step).join(prev, "session_id")
        prev = cut_lineage(cand.where(F.col("pos") > F.col("__prev")).groupBy("session_id")
                           .agg(F.min("pos").alias("__prev")))
        result = result.join(prev.withColumnRenamed("__prev", f"p{k}"), "session_id", "left")
    cols = ["reached_page_view", "reached_product_view", "reached_add_to_cart", "reached_checkout",
            "reached_purchase"]
    return result.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count(F.col(f"p{k}")).alias(c) for k, c in enumerate(cols, start=1)])


def sessions_by_inactivity_gap(raw_events: DataFrame, gap_minutes: int = config.SESSION_GAP_MINUTES,
                               bucket_seconds: int = 3600) -> DataFrame:
    """Re-derive sessions per customer: a gap over ``gap_minutes`` starts a new one.

    Sessions are numbered in hour slices per customer stitched by per-slice
    summaries (events are shuffled once), so the shared kiosk account is
    spread over many tasks; the spans come from one aggregation per session.
    """
    e = with_adaptive_bucket(raw_events.select("customer_id", "occurred_at", "event_id"),
                             ["customer_id"], "occurred_at", seconds=bucket_seconds)
    indexed = inactivity_sessions(e, ["customer_id"], "occurred_at", "event_id",
                                  gap_minutes * 60 * 1_000_000, "__slice", "session_index")
    return indexed.groupBy("customer_id", "session_index").agg(
        F.min("occurred_at").alias("session_start"), F.max("occurred_at").alias("session_end"),
        F.count(F.lit(1)).alias("events"))


def web_to_order_conversion_daily(raw_events: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per day: visiting customers, buying customers and those who did both."""
    visits = (raw_events.select(F.to_date("occurred_at").alias("activity_date"), "customer_id")
              .distinct().withColumn("__v", F.lit(True)))
    buys = (fct_orders.where(F.col("is_completed"))
            .select(F.col("order_date").alias("activity_date"), "customer_id")
            .distinct().withColumn("__b", F.lit(True)))
    both = visits.join(buys, ["activity_date", "customer_id"], "full_outer")
    per = both.groupBy("activity_date").agg(
        F.count_if(F.col("__v").isNotNull()).alias("visitors"),
        F.count_if(F.col("__b").isNotNull()).alias("buyers"),
        F.count_if(F.col("__v").isNotNull() & F.col("__b").isNotNull()).alias("converted"))
    return per.withColumn("conversion_rate", ratio("converted", "visitors"))


def last_touch_order_attribution(fct_orders: DataFrame, bronze_events: DataFrame,
                                 bucket_seconds: int = 86400) -> DataFrame:
    """Completed orders and revenue per source of the customer's latest event at or before the order."""
    orders = fct_orders.where(F.col("is_completed")).select("customer_id", "ordered_at", "gross_revenue")
    touched = as_of_latest(orders, bronze_events, "customer_id", "ordered_at", "occurred_at",
                           "event_id", "utm_source", "utm_source", bucket_seconds)
    return touched.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.sum("gross_revenue").cast(MONEY_SUM).alias("gross_revenue"))


def customer_360(dim_customers: DataFrame, fct_orders: DataFrame, bronze_events: DataFrame) -> DataFrame:
    """One profile row per dimension row: order figures and web behaviour."""
    orders = fct_orders.groupBy("customer_id").agg(
        F.count_if(F.col("is_completed")).alias("completed_orders"),
        F.count_if(F.col("is_refunded")).alias("refunded_orders"),
        F.sum(F.when(F.col("is_completed"), F.col("gross_revenue"))).alias("__rev"),
        F.max(F.when(F.col("is_completed"), F.col("order_date"))).alias("latest_order_date"))
    web = bronze_events.groupBy("customer_id").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.min(F.struct("occurred_at", "event_id", "utm_source")).alias("__first"))
    dims = dim_customers.select("customer_id", "full_name", "region").distinct()
    j = dims.join(orders, "customer_id", "left").join(web, "customer_id", "left")
    return j.select(
        "customer_id", "full_name", "region",
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
        F.coalesce(F.col("refunded_orders"), F.lit(0)).cast("long").alias("refunded_orders"),
        F.coalesce(F.col("__rev"), F.lit(0)).cast(MONEY_SUM).alias("lifetime_revenue"),
        "latest_order_date",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.col("__first.utm_source").alias("first_source"))


def source_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, newest load and newest change time of each raw table."""
    spec = {"raw_customers": ("ingested_at", "updated_at"), "raw_products": ("ingested_at", "updated_at"),
            "raw_orders": ("ingested_at", "updated_at"), "raw_events": ("loaded_at", "occurred_at")}
    parts = []
    for name, (load, change) in spec.items():
        parts.append(tables[name].agg(
            F.count(F.lit(1)).alias("row_count"), F.max(load).alias("newest_load"),
            F.max(change).alias("newest_change")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def region_funnel_by_day(session_metrics: DataFrame, regions: DataFrame) -> DataFrame:
    """Funnel step totals per session day and customer region.

    A session's day is the UTC date of its first event and its customer the
    least customer id among its events; the region is that customer's
    ('Unknown' when the customer has no row).  Sessions are summarised before
    they meet the one-row-per-customer regions.
    """
    steps = [col for _, col in config.FUNNEL_STEPS]
    with_region = (session_metrics.join(regions, "customer_id", "left")
                   .withColumn("region", F.coalesce(F.col("region"), F.lit(config.UNKNOWN_REGION))))
    return with_region.groupBy(F.to_date("session_started_at").alias("session_date"), "region").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(c).cast("long").alias(c) for c in steps])
