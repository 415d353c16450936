"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.text_rules import word_count
from emporium.operators.lookup import bounded_broadcast
from emporium.session import cut_lineage

# Weight of a source at the start, middle and end of training, dealt to the
# sources in turn by code point.  Over the whole run they weigh 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
SHARE = 1.5  # words of the mix per word of the corpus
MOST_REPEATS = 2
SLICE_DOCUMENTS = 5000


def integral(schedule: tuple[float, ...]) -> list[float]:
    """Area under a piecewise linear schedule over [0, 1] up to each of its knots."""
    step, area = 1 / (len(schedule) - 1), [0.0]
    for a, b in zip(schedule, schedule[1:]):
        area.append(area[-1] + step * (a + b) / 2)
    return area


def training_time(schedule: tuple[float, ...], share: Column) -> Column:
    """When a source has given ``share`` of its words: the inverse of its cumulative demand."""
    area, step, time = integral(schedule), 1 / (len(schedule) - 1), F.lit(None).cast("double")
    for i in reversed(range(len(schedule) - 1)):
        a, slope = schedule[i], (schedule[i + 1] - schedule[i]) / step
        demand = F.greatest(share * area[-1] - area[i], F.lit(0.0))
        root = F.sqrt(F.greatest(a * a + 2 * slope * demand, F.lit(0.0)))
        inside = i * step + F.when(demand > 0, 2 * demand / (a + root)).otherwise(0.0)
        time = inside if i == len(schedule) - 2 else F.when(share * area[-1] < area[i + 1], inside).otherwise(time)
    return F.least(time, F.lit(1.0))


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``place``, ``pattern`` and ``target`` to one row per source (source, source_size, ...).

    The mix holds ``share`` times all words, split by the schedules' integrals.
    No source gives more than ``most_repeats`` times its size; what it can't
    give is shared again by weight.  The windows run over one row per source.
    """
    weights = F.array(*[F.lit(integral(s)[-1]) for s in schedules])
    ranked = (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("pattern", (F.col("place") - 1) % len(schedules))
              .withColumn("weight", F.get(weights, F.col("pattern")))
              .withColumn("most", (most_repeats * F.col("source_size")).cast("double")))
    # Sources reach their limit in the order of limit / weight; the first that doesn't sets the level for the rest.
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy(F.lit(1))
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                              F.struct(F.col("most") / F.col("weight"), "place", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
            .drop("weight", "most", "level"))


def mixing_plan(docs: DataFrame, schedules=SCHEDULES, share: float = SHARE,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Say of every document how many words the mix takes, and when in training.

    Returns (doc_id, source, draw, size, source_size, target, taken, uses).
    ``uses`` lists (position, words) in training order, positions from 0 to 1;
    ``draw`` tells documents of one id apart by their content.

    A source's documents are lined up in an order drawn from their content and
    read from the front, again from the front when they are used up, until the
    source's target is reached; the last use is cut there.  The place in that
    line is turned into a training position by inverting the source's
    cumulative demand.  The line's running totals come from slices of about
    5,000 documents and one total per slice, so no source is sorted whole.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A null or empty text has size 0 and is not
    used; documents of null source form one source, the last; repeated rows are
    separate documents; an empty table gives no rows.
    """
    slim = cut_lineage(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), _draw(docs).alias("draw")))
    placed = _in_slices(slim, *_slices(slim, schedules, share, most_repeats))
    return (_with_uses(placed, schedules, most_repeats)
            .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]))
            .select("doc_id", "source", "draw", "size", "source_size", "target", "taken", "uses"))


def _slices(slim: DataFrame, schedules, share: float, most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets and numbers of slices, and the words before each slice of a source."""
    sizes = (slim.groupBy("source")
             .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")))
    sources = bounded_broadcast(source_targets(sizes, schedules, share, most_repeats)
                                .withColumn("slices", F.ceil(F.col("documents") / SLICE_DOCUMENTS)).drop("documents")
                                .withColumnRenamed("source", "known"))
    earlier = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (_with_source(slim, sources).groupBy("place", "slice").agg(F.sum("size").alias("n"))
              .select("place", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slices_before")))
    return sources, bounded_broadcast(totals)


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("known")))
            .withColumn("slice", F.pmod("draw", F.col("slices"))))


def _in_slices(rows: DataFrame, sources: DataFrame, totals: DataFrame) -> DataFrame:
    return _with_source(rows, sources).join(totals, ["place", "slice"])


def _with_uses(placed: DataFrame, schedules, most_repeats: int) -> DataFrame:
    """Add ``uses`` to documents (doc_id, draw, size) that know their slice."""
    inside = (Window.partitionBy("place", "slice").orderBy("draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    lined = placed.withColumn("before", F.col("slices_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    def use(k: int) -> Column:
        start = F.col("before") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        at = F.lit(None).cast("double")
        for i, schedule in enumerate(schedules):
            at = F.when(F.col("pattern") == i, training_time(schedule, start / F.col("target"))).otherwise(at)
        return F.struct(F.when(words > 0, at).alias("position"), words.alias("words"))

    return lined.withColumn("uses", F.filter(F.array(*[use(k) for k in range(most_repeats)]), lambda u: u["words"] > 0))


def in_training_order(plan: DataFrame) -> DataFrame:
    """Range-sort a plan by each document's first use; unused documents come first."""
    order = [F.get("uses", F.lit(0))["position"], F.col("draw")]
    return plan.repartitionByRange(*order).sortWithinPartitions(*order)


def mixed(docs: DataFrame, schedules=SCHEDULES, share: float = SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: one row of ``docs`` per use, range-sorted by training position.

    Columns are those of ``docs``.  A use that a source's target cuts short
    keeps the text's first words.  Settings are those of ``mixing_plan``.  Slices
    that begin beyond their source's target are left out before any text is shuffled.
    """
    slim = cut_lineage(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), _draw(docs).alias("draw")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "source", _draw(docs).alias("draw"))
    wanted = (_in_slices(rows, *_slices(slim, schedules, share, most_repeats))
              .where(F.col("slices_before") < F.round("target"))
              .withColumn("size", word_count(F.col("row.text"))))
    placed = (_with_uses(wanted, schedules, most_repeats)
              .select("row", "draw", "size", F.explode("uses").alias("use")))
    parts = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    cut = F.array_join(F.slice(parts, F.lit(1), F.col("use.words").cast("int")), "")
    text = F.when(F.col("use.words") < F.col("size"), cut).otherwise(F.col("row.text"))
    order = [F.col("use.position"), F.col("draw")]
    return (placed.withColumn("row", F.col("row").withField("text", text))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("row.*"))


def _draw(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["source"], docs["text"])
