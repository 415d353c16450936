"""Lookups against small code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if a count proves it has at most ``max_rows`` rows.

    Beyond the bound the join is left to the planner (sort-merge join, or a
    broadcast that adaptive execution chooses from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                        value: str, default: str, out: str | None = None) -> DataFrame:
    """Left-join ``lookup`` on ``df[key] == lookup[lookup_key]`` and default missing values.

    Repeated lookup keys repeat the matching rows, as a relational left join does.
    """
    out = out or value
    right = lookup.select(F.col(lookup_key).alias("__lk"), F.col(value).alias("__lv"))
    joined = df.join(bounded_broadcast(right), F.col(key) == F.col("__lk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__lv"), F.lit(default))).drop("__lk", "__lv")


def least_per_key(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """One row per non-null key with the least value by code point."""
    return (lookup.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(value).alias(value)))
