"""Reports over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.schemas import MONEY_SUM


def segment_revenue(customer_revenue_mart: DataFrame) -> DataFrame:
    """Customers and revenue per segment, highest revenue first."""
    return (customer_revenue_mart.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("lifetime_revenue").cast(MONEY_SUM).alias("segment_revenue"))
            .orderBy(F.col("segment_revenue").desc()))


def recent_revenue(daily_revenue_mart: DataFrame, days: int = 14) -> DataFrame:
    """The latest ``days`` days of the daily mart, newest first."""
    return (daily_revenue_mart.select("date_day", "completed_orders", "gross_revenue", "revenue_7d_avg")
            .orderBy(F.col("date_day").desc()).limit(days))


def source_funnel(marketing_funnel_mart: DataFrame) -> DataFrame:
    """Funnel figures per source, most purchases first."""
    return (marketing_funnel_mart.select("utm_source", "sessions", "product_views", "add_to_carts",
                                         "purchases", "cart_rate", "checkout_conversion_rate")
            .orderBy(F.col("purchases").desc()))
