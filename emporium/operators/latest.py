"""Latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str],
                   rank_column: str | None = None) -> DataFrame:
    """Keep one row per key: the greatest by ``newest_first`` (compared in order).

    The remaining columns break any tie, least first, so the pick is
    deterministic.  Spark plans ``row_number() ... = 1`` with a group limit on
    both sides of the shuffle: each map task sends at most one row per key, so
    a key holding a large share of the rows does not overload its reducer.
    With ``rank_column`` the (always 1) row number is kept as a bigint column.
    """
    tie_breakers = [F.col(c).asc_nulls_first() for c in df.columns
                    if c not in keys and c not in newest_first]
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in newest_first], *tie_breakers)
    name = rank_column or "__row_number"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    if rank_column:
        return ranked.withColumn(rank_column, F.col(rank_column).cast("long"))
    return ranked.drop(name)


def least_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one whose other columns, in table order, are least.

    Used to settle repeated keys within an incoming batch independently of
    arrival order.
    """
    others = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return (df.withColumn("__row_number", F.row_number().over(w))
            .where(F.col("__row_number") == 1).drop("__row_number"))
