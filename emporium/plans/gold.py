"""Gold: customer value, daily revenue and marketing funnel marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import config
from emporium.functions.flags import bands
from emporium.functions.money import ratio, to_money
from emporium.operators.rank import dense_rank_desc
from emporium.operators.spine import fill_gaps, trailing_mean
from emporium.schemas import MONEY


def session_metrics(fct_web_events: DataFrame) -> DataFrame:
    """One row per session: least customer and source, start, and a count per funnel step.

    A single aggregation with partial (map-side) combining, so a session with a
    large share of the events is folded before it is shuffled.
    """
    e = F.col("event_name")
    return fct_web_events.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("utm_source").alias("utm_source"),
        F.min("occurred_at").alias("session_started_at"),
        *[F.count_if(e == F.lit(step)).alias(col) for step, col in config.FUNNEL_STEPS],
    )


def customer_order_totals(fct_orders: DataFrame) -> DataFrame:
    """Completed orders per customer: count, revenue, first and latest order date."""
    return (fct_orders.where(F.col("is_completed"))
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("completed_orders"),
                F.sum("gross_revenue").alias("lifetime_revenue"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("latest_order_date")))


def customer_revenue(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per customer and region: completed orders, revenue, dates and segment.

    Orders are aggregated per customer before the join (one row per customer,
    so a repeated dimension row cannot double-count).  ``earned`` is the
    revenue, null without completed orders.
    """
    totals = customer_order_totals(fct_orders)
    dims = dim_customers.select("customer_id", "full_name", "country_code", "region")
    joined = (dims.join(totals, "customer_id", "left")
              .groupBy("customer_id", "full_name", "country_code", "region")
              .agg(F.max("completed_orders").alias("completed_orders"),
                   F.max("lifetime_revenue").alias("earned"),
                   F.max("first_order_date").alias("first_order_date"),
                   F.max("latest_order_date").alias("latest_order_date")))
    revenue = F.coalesce(F.col("earned"), F.lit(0))
    return joined.select(
        "customer_id", "full_name", "country_code", "region",
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
        to_money(revenue).alias("lifetime_revenue"), "first_order_date", "latest_order_date", "earned",
        bands(revenue, config.SEGMENT_BANDS, config.SEGMENT_DEFAULT).alias("customer_segment"),
    )


def customer_revenue_mart(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """``customer_revenue`` with the dense revenue rank.

    Customers without completed orders rank below one whose orders total 0.00.
    """
    ranked = dense_rank_desc(customer_revenue(dim_customers, fct_orders), "earned", "revenue_rank")
    return ranked.select("customer_id", "full_name", "country_code", "region", "completed_orders", "lifetime_revenue",
                         "first_order_date", "latest_order_date", "revenue_rank", "customer_segment")


def daily_order_totals(fct_orders: DataFrame) -> DataFrame:
    """Per order date: completed and refunded counts and completed revenue."""
    return fct_orders.groupBy("order_date").agg(
        F.count_if(F.col("is_completed")).alias("completed_orders"),
        F.count_if(F.col("is_refunded")).alias("refunded_orders"),
        F.sum(F.when(F.col("is_completed"), F.col("gross_revenue"))).alias("gross_revenue"))


def daily_revenue_mart(fct_orders: DataFrame, dim_dates: DataFrame,
                       start: dt.date = config.DAILY_MART_START,
                       end: dt.date = config.DAILY_MART_END) -> DataFrame:
    """Per calendar day in [start, end]: counts, completed revenue and a trailing 7-day mean.

    The fact is filtered to the window before aggregating; the calendar is cut
    before the mean, so the first frames are short and empty days count as 0.
    The mean runs over one row per day of a bounded window.
    """
    window_facts = fct_orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    daily = daily_order_totals(window_facts)
    calendar = dim_dates.select("date_day").where(F.col("date_day").between(F.lit(start), F.lit(end)))
    filled = fill_gaps(calendar, daily, "date_day", "order_date",
                       {"completed_orders": 0, "refunded_orders": 0, "gross_revenue": 0})
    filled = filled.withColumn("gross_revenue", F.col("gross_revenue").cast(MONEY))
    meaned = trailing_mean(filled, "date_day", "gross_revenue", config.TRAILING_DAYS, "revenue_7d_avg")
    return meaned.select(
        "date_day",
        F.col("completed_orders").cast("long").alias("completed_orders"),
        F.col("refunded_orders").cast("long").alias("refunded_orders"),
        "gross_revenue",
        to_money("revenue_7d_avg").alias("revenue_7d_avg"),
    )


def funnel_totals(session_metrics: DataFrame) -> DataFrame:
    """Per session source: sessions and step totals."""
    return session_metrics.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(col).cast("long").alias(col) for _, col in config.FUNNEL_STEPS])


def with_funnel_rates(totals: DataFrame) -> DataFrame:
    """Add add-to-carts per product view and purchases per checkout (4 places, null for /0)."""
    return totals.select(
        "utm_source", "sessions", *[col for _, col in config.FUNNEL_STEPS],
        ratio("add_to_carts", "product_views").alias("cart_rate"),
        ratio("purchases", "checkouts").alias("checkout_conversion_rate"))


def marketing_funnel_mart(session_metrics: DataFrame) -> DataFrame:
    """Per acquisition source: sessions, step totals and two step ratios."""
    return with_funnel_rates(funnel_totals(session_metrics))
