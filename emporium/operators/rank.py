"""Global ranks without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import cut_lineage


def _value_ranks(df: DataFrame, value_col: str, descending: bool, dense: bool,
                 buckets: int | None) -> tuple[DataFrame, int]:
    """(value, rank) for every distinct non-null value, and the rank that follows the last.

    Distinct values with their row counts are range-partitioned.  Each range is
    ranked in its own task and shifted by what precedes it: the count of
    distinct values (dense rank) or of rows (competition rank) in earlier
    ranges, from a table of one row per range.
    """
    order = F.col("__v").desc() if descending else F.col("__v").asc()
    counted = (df.select(F.col(value_col).alias("__v")).where(F.col("__v").isNotNull())
               .groupBy("__v").agg(F.count(F.lit(1)).alias("__rows")))
    ranged = counted.repartitionByRange(buckets, order) if buckets else counted.repartitionByRange(order)
    ranged = cut_lineage(ranged.withColumn("__b", F.spark_partition_id())
                         .withColumn("__weight", F.lit(1).cast("long") if dense else F.col("__rows")))
    offsets, total = [], 0
    for part, weight in sorted(ranged.groupBy("__b").agg(F.sum("__weight")).collect()):  # one row per range
        offsets.append((part, total))
        total += weight
    offsets = ranged.sparkSession.createDataFrame(offsets, "__b int, __offset long")
    preceding = (Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__weight").over(Window.partitionBy("__b").orderBy(order).rowsBetween(*preceding)), F.lit(0))
    ranked = (ranged.withColumn("__before", before).join(F.broadcast(offsets), "__b")
              .select("__v", (F.col("__before") + F.col("__offset") + 1).cast("long").alias("__rank")))
    return ranked, total + 1


def global_rank(df: DataFrame, value_col: str, out: str, descending: bool = True,
                dense: bool = True, buckets: int | None = None) -> DataFrame:
    """Add ``out``: rank of ``value_col`` over all rows, nulls after every value.

    ``dense`` gives ``dense_rank`` (equal values share a rank, no gaps);
    otherwise ``rank`` (1 + number of rows strictly ahead).  Rows are joined
    back to their value's rank; adaptive execution splits a value that very
    many rows share.
    """
    df = cut_lineage(df)
    ranked, after_last = _value_ranks(df, value_col, descending, dense, buckets)
    joined = df.join(ranked, F.col(value_col) == F.col("__v"), "left")
    return (joined.withColumn(out, F.coalesce(F.col("__rank"), F.lit(after_last).cast("long")))
            .drop("__v", "__rank"))


def dense_rank_desc(df: DataFrame, value_col: str, out: str, buckets: int | None = None) -> DataFrame:
    """``dense_rank() over (order by value desc nulls last)`` without one global task."""
    return global_rank(df, value_col, out, descending=True, dense=True, buckets=buckets)
