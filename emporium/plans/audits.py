"""Audits of what was loaded, charged, refunded and reported."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium import config, schemas
from emporium.functions.dates import utc_date
from emporium.functions.flags import equals_flag
from emporium.functions.money import net_revenue, order_value
from emporium.operators.latest import latest_version
from emporium.operators.lookup import bounded_broadcast
from emporium.operators.upsert import high_water_mark, instant_literal
from emporium.schemas import MONEY_SUM
from emporium.session import cut_lineage

LOAD_TIMES = ("ingested_at", "loaded_at")
BEFORE_ALL = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
LAG_PERCENTILES = {50: "median_days", 90: "p90_days", 99: "p99_days"}


def feed_replay_report(raw: Mapping[str, DataFrame], feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed: rows already stored, rows that contradict stored ones, repeats and late versions.

    Of the stored table only the entities that the feed names are compared, so
    the work after its scan grows with the feed.  Load times are not compared.
    """
    return reduce(DataFrame.unionByName,
                  [_replays(feed, feeds[feed], raw[table], schemas.RAW_KEYS[table])
                   for feed, table in schemas.FEED_TARGETS.items()])


def _replays(name: str, feed: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    entity, versioned = keys[0], len(keys) > 1
    values = [c for c in feed.columns if c not in keys and c not in LOAD_TIMES]
    named = feed.where(F.col(entity).isNotNull()).select(entity).distinct()
    touched = stored.join(bounded_broadcast(named), entity, "left_semi")
    known = touched.select(*keys, F.struct(*values).alias("__stored")).distinct()
    rows = feed.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("__n")).join(known, keys, "left")
    same = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) == F.col(f"__stored.{c}"), F.lit(False)) for c in values])
    late = outdated = F.lit(None).cast("boolean")
    if versioned:
        newest = touched.groupBy(entity).agg(F.max("updated_at").alias("__newest"))
        rows = rows.join(newest, entity, "left")
        late = F.col("updated_at") < instant_literal(high_water_mark(stored, "updated_at", BEFORE_ALL))
        outdated = F.col("updated_at") < F.col("__newest")
    is_stored = F.col("__stored").isNotNull()

    def counted(condition):
        return F.sum(F.when(condition, F.col("__n")).otherwise(0))

    per_key = rows.groupBy(*keys).agg(
        F.sum("__n").alias("n"), counted(is_stored & same).alias("replayed"), counted(is_stored & ~same).alias("changed"),
        counted(late).alias("late"), counted(outdated).alias("outdated"))
    whole_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    versions = total if versioned else (lambda column: F.lit(None).cast("long"))
    return per_key.agg(
        total("n").alias("feed_rows"), total("replayed").alias("replayed_rows"), total("changed").alias("changed_rows"),
        F.count_if(whole_key & (F.col("n") > 1)).alias("repeated_keys"),
        versions("late").alias("late_rows"), versions("outdated").alias("outdated_rows"),
    ).select(F.lit(name).alias("feed"), "*")


def refund_lag_by_category(raw_orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Exact quantiles, per product category, of the days from completion to refund.

    The lags are first counted by minute; the counts tell in which minute of a
    category each quantile lies, and only the lags of those minutes are ranked.
    So no category is sorted whole.
    """
    done = (raw_orders.where(F.col("status") == config.STATUS_COMPLETED)
            .groupBy("order_id").agg(F.min("updated_at").alias("completed_at")))
    refunds = (raw_orders.where(F.col("status") == config.STATUS_REFUNDED)
               .select("order_id", "updated_at", "product_id").join(done, "order_id")
               .where(F.col("updated_at") > F.col("completed_at"))
               .groupBy("order_id", "completed_at").agg(F.min(F.struct("updated_at", "product_id")).alias("first")))
    lag = F.unix_micros("first.updated_at") - F.unix_micros("completed_at")
    lags = cut_lineage(
        refunds.select(F.col("first.product_id").alias("product_id"), lag.alias("lag"))
        .join(catalogue.select("product_id", "category"), "product_id", "left")
        .select(F.coalesce("category", F.lit(config.UNKNOWN_CATEGORY)).alias("category"), "lag",
                F.floor(F.col("lag") / MICROS_PER_MINUTE).alias("minute")))
    counts = lags.groupBy("category", "minute").agg(F.count(F.lit(1)).alias("n"))
    category = Window.partitionBy("category")
    upto = category.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = (counts.withColumn("refunds", F.sum("n").over(category)).withColumn("upto", F.sum("n").over(upto))
              .withColumn("percent", F.explode(F.array(*map(F.lit, LAG_PERCENTILES))))
              .withColumn("place", F.ceil(F.col("percent") * F.col("refunds") / 100) - F.col("upto") + F.col("n"))
              .where(F.col("place").between(1, F.col("n"))))
    ranked = (lags.join(wanted.select("category", "minute").distinct(), ["category", "minute"])
              .withColumn("place", F.row_number().over(Window.partitionBy("category", "minute").orderBy("lag")).cast("long")))
    found = wanted.drop("n", "upto").join(ranked, ["category", "minute", "place"])
    return found.groupBy("category", "refunds").agg(
        *[F.max(F.when(F.col("percent") == p, F.col("lag") / MICROS_PER_DAY)).alias(c) for p, c in LAG_PERCENTILES.items()])


def order_price_audit(fct_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Per product, completed orders charged above or below the catalogue price valid when they were placed.

    Each product version is valid until the next one; the catalogue is broadcast
    only if a count shows that it is small.
    """
    versions = Window.partitionBy("product_id").orderBy("updated_at", "ingested_at")
    prices = raw_products.select(F.col("product_id").alias("__product"), F.col("unit_price").alias("__price"),
                                 F.col("updated_at").alias("__from"), F.lead("updated_at").over(versions).alias("__to"))
    valid = ((F.col("product_id") == F.col("__product")) & (F.col("ordered_at") >= F.col("__from"))
             & (F.col("__to").isNull() | (F.col("ordered_at") < F.col("__to"))))
    priced = fct_orders.where("is_completed").join(bounded_broadcast(prices), valid, "left")
    difference = order_value("quantity", F.col("unit_price") - F.col("__price"))
    return priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("completed_orders"), F.count_if(F.col("__price").isNull()).alias("unpriced_orders"),
        F.count_if(F.col("unit_price") > F.col("__price")).alias("overcharged_orders"),
        F.count_if(F.col("unit_price") < F.col("__price")).alias("undercharged_orders"),
        F.coalesce(F.sum(difference), F.lit(0)).cast(MONEY_SUM).alias("charge_difference"))


def revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """Completed orders and revenue of each order day before and after every load day that changed them.

    Each load day either leaves an order as it was known or replaces it; only
    replacements are summed, so no day's fact is built again.
    """
    loaded = latest_version(raw_orders.withColumn("load_date", utc_date("ingested_at")),
                            ["order_id", "load_date"], ["updated_at", "ingested_at"])
    revenue = F.when(equals_flag("status", config.STATUS_COMPLETED), net_revenue("quantity", "unit_price", "discount_amount"))
    known = F.max(F.struct("updated_at", "ingested_at", utc_date("ordered_at").alias("order_date"), revenue.alias("revenue")))
    days = Window.partitionBy("order_id").orderBy("load_date")
    steps = loaded.select("load_date", known.over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
                          known.over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("new"))
    changes = (steps.where(~F.col("old").eqNullSafe(F.col("new")))
               .select("load_date", F.explode(F.array(
                   F.struct(F.col("old.order_date").alias("order_date"), F.lit(-1).alias("n"), (-F.col("old.revenue")).alias("revenue")),
                   F.struct(F.col("new.order_date").alias("order_date"), F.lit(1).alias("n"), F.col("new.revenue").alias("revenue"))))
                   .alias("c")).select("load_date", "c.*").where(F.col("revenue").isNotNull())
               .groupBy("order_date", "load_date").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
               .where("n != 0 or revenue != 0"))
    upto = Window.partitionBy("order_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after, revenue_after = F.sum("n").over(upto), F.sum("revenue").over(upto)
    return changes.select("order_date", "load_date", (after - F.col("n")).alias("orders_before"), after.alias("orders_after"),
                          (revenue_after - F.col("revenue")).cast(MONEY_SUM).alias("revenue_before"),
                          revenue_after.cast(MONEY_SUM).alias("revenue_after"))
