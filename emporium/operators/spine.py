"""Date spine, gap filling and trailing frames over a bounded calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, one row each.

    ``sequence`` counts down when start is after end, so the bounds are checked.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = (end - start).days + 1
    # One row per day, spread over partitions by range so no task builds the
    # whole calendar; the calendar size is fixed by the two bounds.
    n = max(1, min(days // 4096 + 1, 64))
    return (spark.range(0, days, 1, n)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)))


def fill_gaps(calendar: DataFrame, facts: DataFrame, calendar_key: str, fact_key: str,
              zero_columns: dict[str, object]) -> DataFrame:
    """Left-join facts to the calendar and turn missing measures into zeros."""
    joined = calendar.join(facts, calendar[calendar_key] == facts[fact_key], "left")
    cols = [calendar[calendar_key].alias(calendar_key)]
    for name, zero in zero_columns.items():
        cols.append(F.coalesce(facts[name], F.lit(zero).cast(facts.schema[name].dataType)).alias(name))
    return joined.select(*cols)


def trailing_mean(df: DataFrame, order_col: str, value_col: str, rows: int, out: str,
                  partition_cols: Sequence[str] = ()) -> DataFrame:
    """Mean of ``value_col`` over this row and the ``rows - 1`` rows before it.

    Without partition columns the frame is computed in one task, which is only
    meant for one-row-per-day series over a bounded calendar.
    """
    w = Window.orderBy(order_col) if not partition_cols else \
        Window.partitionBy(*partition_cols).orderBy(order_col)
    return df.withColumn(out, F.avg(value_col).over(w.rowsBetween(-(rows - 1), 0)))
