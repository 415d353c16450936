"""Never-null flags and banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """True when the predicate holds, false otherwise, never null."""
    return F.when(predicate, F.lit(True)).otherwise(F.lit(False))


def equals_flag(c: Column | str, value: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return flag(col == F.lit(value))


def bands(value: Column, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first (threshold, label) with value ≥ threshold, else default."""
    expr = None
    for threshold, label in thresholds:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
