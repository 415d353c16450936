"""Order-dependent work inside groups that may be very large.

A window partitioned only by a group key puts the whole group into one task.
These operators slice each group by a bucket that is monotone in the sort
order (for instance the hour of an event time), do the ordered work per
(group, bucket) slice, and stitch the slices together with per-slice totals:
one row per slice, so small, and aligned with the big side's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default slice width for event-time buckets.
BUCKET_SECONDS = 3600
# Rows a slice may hold before it is cut into one-second sub-slices.
SLICE_ROW_LIMIT = 2_000_000
# Sub-slice width for crowded slices.
FINE_SECONDS = 1


def time_bucket(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Monotone bucket number of an instant: whole ``seconds`` since the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def with_adaptive_bucket(df: DataFrame, group_cols: Sequence[str], ts: str, name: str = "__slice",
                         seconds: int = BUCKET_SECONDS, max_rows: int | None = None,
                         fine_seconds: int = FINE_SECONDS) -> DataFrame:
    """Add ``name``: a slice number that never decreases along ``ts`` within a group.

    Slices are ``seconds`` wide; a (group, slice) holding more than
    ``max_rows`` rows is cut into ``fine_seconds`` sub-slices, so even a group
    with a third of all rows inside one slice is spread over many tasks.
    Crowded slices are found with one aggregation (combined map-side); there
    are at most rows / ``max_rows`` of them, so their list is small and is
    broadcast after its size is checked.
    """
    from emporium.operators.lookup import BROADCAST_ROW_LIMIT

    max_rows = SLICE_ROW_LIMIT if max_rows is None else max_rows
    ratio = seconds // fine_seconds
    coarse = time_bucket(ts, seconds)
    marked = df.withColumn("__coarse", coarse)
    crowded = (marked.groupBy(*group_cols, "__coarse").agg(F.count(F.lit(1)).alias("__n"))
               .where(F.col("__n") > max_rows).select(*group_cols, "__coarse", F.lit(True).alias("__crowded")))
    found = crowded.limit(BROADCAST_ROW_LIMIT + 1).count()
    base = F.col("__coarse") * F.lit(ratio)
    if found == 0:
        # The usual case: no slice is crowded, so no join is needed.
        return marked.withColumn(name, base.cast("long")).drop("__coarse")
    side = F.broadcast(crowded) if found <= BROADCAST_ROW_LIMIT else crowded
    joined = marked.join(side, [*group_cols, "__coarse"], "left")
    offset = time_bucket(ts, fine_seconds) - base
    slice_no = base + F.when(F.col("__crowded"), offset).otherwise(F.lit(0))
    return joined.withColumn(name, slice_no.cast("long")).drop("__coarse", "__crowded")


def _prefix(stats: DataFrame, group_cols: Sequence[str], bucket: str, measure: str, out: str) -> DataFrame:
    w = (Window.partitionBy(*group_cols).orderBy(bucket)
         .rowsBetween(Window.unboundedPreceding, -1))
    return stats.withColumn(out, F.coalesce(F.sum(measure).over(w), F.lit(0)).cast("long"))


def _as_col(bucket: Column | str) -> Column:
    return F.col(bucket) if isinstance(bucket, str) else bucket


def sequence_number(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    bucket: Column | str, out: str) -> DataFrame:
    """Add ``out``: the row's position from 1 within its group under ``order_cols``.

    ``bucket`` (an expression or a column name) must never decrease along the
    order.  Equal to ``row_number() over (partition by group order by ...)``.
    """
    b = df.withColumn("__bucket", _as_col(bucket))
    keys = [*group_cols, "__bucket"]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    local = b.withColumn("__local", F.row_number().over(w))
    stats = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    offsets = _prefix(stats, group_cols, "__bucket", "__n", "__offset").drop("__n")
    return (local.join(offsets, keys)
            .withColumn(out, (F.col("__local") + F.col("__offset")).cast("long"))
            .drop("__bucket", "__local", "__offset"))


def previous_value(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                   bucket: Column | str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in the group's order (null for the first).

    Within a slice this is ``lag``; the first row of a slice takes the last
    value of the nearest earlier non-empty slice of its group.
    """
    b = df.withColumn("__bucket", _as_col(bucket))
    keys = [*group_cols, "__bucket"]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    local = b.withColumn("__lag", F.lag(value).over(w)).withColumn("__pos", F.row_number().over(w))
    order_struct = F.struct(*order_cols)
    stats = b.groupBy(*keys).agg(F.max_by(F.col(value), order_struct).alias("__last"))
    wb = Window.partitionBy(*group_cols).orderBy("__bucket")
    carried = stats.withColumn("__carry", F.lag("__last").over(wb)).drop("__last")
    return (local.join(carried, keys)
            .withColumn(out, F.when(F.col("__pos") == 1, F.col("__carry")).otherwise(F.col("__lag")))
            .drop("__bucket", "__lag", "__pos", "__carry"))


def as_of_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 right_tiebreak: str, value: str, out: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """As-of join: add to each ``left`` row the ``value`` of the latest ``right`` row
    with the same ``key`` and ``right_time`` ≤ ``left_time`` (ties: greatest
    ``right_tiebreak``); null when there is none.

    Both sides are laid on one timeline sliced by (key, time bucket).  Within a
    slice a running "last right row" is carried forward; a left row with no
    right row earlier in its slice takes the last right row of the nearest
    earlier slice, found from one summary row per slice.  Crowded slices are
    cut finer, so no key's rows are ever gathered into a single task.
    """
    lcols = left.columns
    r = right.select(F.col(key).alias("__k"), F.col(right_time).alias("__t"),
                     F.lit(0).alias("__side"), F.col(right_tiebreak).alias("__tb"),
                     F.struct(F.col(right_time).alias("t"), F.col(right_tiebreak).alias("tb"),
                              F.col(value).alias("v")).alias("__rv"))
    l = left.select(F.col(key).alias("__k"), F.col(left_time).alias("__t"),
                    F.lit(1).alias("__side"), F.lit(None).cast("string").alias("__tb"),
                    F.lit(None).cast(r.schema["__rv"].dataType).alias("__rv"),
                    F.struct(*[F.col(c) for c in lcols]).alias("__row"))
    timeline = with_adaptive_bucket(
        r.withColumn("__row", F.lit(None).cast(l.schema["__row"].dataType)).unionByName(l),
        ["__k"], "__t", name="__bucket", seconds=bucket_seconds)
    keys = ["__k", "__bucket"]
    w = (Window.partitionBy(*keys).orderBy("__t", "__side", "__tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = timeline.withColumn("__local", F.last("__rv", ignorenulls=True).over(w))
    stats = timeline.groupBy(*keys).agg(F.max("__rv").alias("__last"))
    wb = (Window.partitionBy("__k").orderBy("__bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    prev = stats.withColumn("__prev", F.last("__last", ignorenulls=True).over(wb)).drop("__last")
    lefts = carried.where(F.col("__side") == 1).join(prev, keys)
    hit = F.coalesce(F.col("__local"), F.col("__prev"))
    return lefts.select(*[F.col("__row")[c].alias(c) for c in lcols], hit["v"].alias(out))


def next_value(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
               bucket: Column | str, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row in the group's order (null for the last).

    Within a slice this is ``lead``; the last row of a slice takes the first
    value of the nearest later non-empty slice of its group.
    """
    b = df.withColumn("__bucket", _as_col(bucket))
    keys = [*group_cols, "__bucket"]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    local = (b.withColumn("__lead", F.lead(value).over(w))
             .withColumn("__pos", F.row_number().over(w))
             .withColumn("__size", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    stats = b.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(*order_cols)).alias("__first"))
    wb = Window.partitionBy(*group_cols).orderBy("__bucket")
    carried = stats.withColumn("__carry", F.lead("__first").over(wb)).drop("__first")
    return (local.join(carried, keys)
            .withColumn(out, F.when(F.col("__pos") == F.col("__size"), F.col("__carry"))
                        .otherwise(F.col("__lead")))
            .drop("__bucket", "__lead", "__pos", "__size", "__carry"))


def inactivity_sessions(df: DataFrame, group_cols: Sequence[str], time_col: str, tiebreak: str,
                        gap_micros: int, bucket: Column | str, out: str) -> DataFrame:
    """Add ``out``: the row's session number from 1 within its group, a new session
    starting at the group's first row and whenever a row comes more than
    ``gap_micros`` after the previous one (in ``time_col``, then ``tiebreak`` order).

    The rows are shuffled once, by (group, slice).  Within a slice the
    previous instant is ``lag``; a slice's first row compares with the last
    instant of the nearest earlier slice, and session numbers are shifted by
    the starts in earlier slices -- both from one summary row per slice.
    """
    b = df.withColumn("__bucket", _as_col(bucket))
    keys = [*group_cols, "__bucket"]
    w = Window.partitionBy(*keys).orderBy(time_col, tiebreak)
    wb = Window.partitionBy(*group_cols).orderBy("__bucket")
    last_of_slice = b.groupBy(*keys).agg(F.max(time_col).alias("__slice_last"))
    carried = last_of_slice.select(*keys, F.lag("__slice_last").over(wb).alias("__carry"))
    local = (b.withColumn("__lag", F.lag(time_col).over(w))
             .withColumn("__first", F.row_number().over(w) == 1))
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(prev)
    flagged = (local.join(carried, keys)
               .withColumn("__start", (prev.isNull() | (gap > F.lit(gap_micros))).cast("long")))
    running = flagged.withColumn(
        "__local", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = flagged.groupBy(*keys).agg(F.sum("__start").alias("__n"))
    offsets = _prefix(starts, group_cols, "__bucket", "__n", "__offset").drop("__n")
    return (running.join(offsets, keys)
            .withColumn(out, (F.col("__local") + F.col("__offset")).cast("long"))
            .drop("__bucket", "__lag", "__first", "__carry", "__start", "__local", "__offset"))
