"""Data-quality check operators: each returns the violations it finds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (empty strings are values)."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value occurring more than once, with its count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """One row per non-null value outside ``accepted`` (compared exactly), with its count ``n``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent_column`` value."""
    keys = parent.select(F.col(parent_column).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__pk"), "left_anti"))


def negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero; zero and null pass."""
    return df.where(F.col(column) < 0)


def rule_violations(df: DataFrame, violated: Column) -> DataFrame:
    """Rows for which the ``violated`` predicate is true."""
    return df.where(violated)
