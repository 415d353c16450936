"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
several times with other projections and shifts.  Near vectors tend to be near
in some of the orders.  Each order is cut into windows of equal size; a query
is compared with its own window and those beside it, which are more in a larger
table, and the best of all orders are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import cut_lineage

CURVES = 12
DIMENSIONS = 8
BITS = 4
WINDOW = 4096
SHARE = 0.1  # of every order that a query looks at, at least; a fixed number of windows finds less as a table grows
SAMPLE = 2000  # vectors, at most about that many, that set the range of the projections


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of grid cells (rows of coordinates below ``2**bits``).

    From the highest bit down, each coordinate's bit turns or mirrors the lower
    bits of the first coordinate (Skilling's transform); the Gray code of the
    result is the place.
    """
    x = cells.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        lower = (1 << b) - 1
        for axis in x:
            swap = np.where(axis >> b & 1, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(axis >> b & 1, lower, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


class Curves:
    """Projections, ranges and shifts of the curves; ``sample`` is a matrix of vectors."""

    def __init__(self, sample: np.ndarray, curves: int = CURVES, seed: int = 7):
        draw, width = np.random.default_rng(seed), sample.shape[1]
        self.axes = [draw.normal(size=(width, DIMENSIONS)) for _ in range(curves)]
        self.axes = [np.linalg.qr(a)[0] if width >= DIMENSIONS else a for a in self.axes]
        self.shifts = draw.uniform(0, 0.5, (curves, DIMENSIONS))
        ends = [np.quantile(sample @ a, [0.001, 0.999], axis=0) for a in self.axes]
        self.low = [e[0] for e in ends]
        self.span = [np.maximum(e[1] - e[0], 1e-12) for e in ends]

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector, one column per curve."""
        columns = []
        for axes, low, span, shift in zip(self.axes, self.low, self.span, self.shifts):
            inside = np.clip(((vectors @ axes - low) / span + shift) / 1.5, 0, 1 - 1e-9)
            columns.append(hilbert_index((inside * (1 << BITS)).astype(np.int64), BITS))
        return np.stack(columns, axis=1)


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """(point, embedding, members, asked): one row per different vector.

    ``members`` holds its ``k + 1`` least ids, which is all that a result can
    show of it; ``asked`` says whether a query has this vector.
    """
    value = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # -0.0 equals 0.0
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd
                            & F.exists("embedding", lambda x: x != 0))
              .select("vec_id", F.col("embedding"), value.alias("value")))
    point = F.xxhash64("value")
    least = (usable.select("vec_id", point.alias("point")).distinct()
             .withColumn("place", F.row_number().over(Window.partitionBy("point").orderBy("vec_id")))
             .where(F.col("place") <= k + 1)
             .groupBy("point").agg(F.sort_array(F.collect_list("vec_id")).alias("members")))
    first = usable.select("vec_id", "value", point.alias("at"))
    return (first.join(least, (F.col("at") == F.col("point")) & (F.col("vec_id") == F.get("members", F.lit(0))))
            .select("point", F.col("value").alias("embedding"), "members").dropDuplicates(["point"]))


def _blocks(keyed: DataFrame) -> DataFrame:
    """Add ``block``: every curve's order cut into windows of ``WINDOW`` points.

    The order is total over all curves, so positions follow from one range
    partitioning and one count per partition and curve.
    """
    ordered = cut_lineage(keyed.repartitionByRange("curve", "place", "point").sortWithinPartitions("curve", "place", "point")
                          .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("curve", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
              .select("curve", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    position = F.col("before") + F.col("row") - F.col("first")
    return (ordered.join(F.broadcast(starts), ["curve", "part"])  # one row per partition and curve
            .select("curve", "point", F.floor(position / WINDOW).alias("block")))


def windows_beside(total: int) -> int:
    """How many windows on either side of its own a query looks at."""
    return max(1, int(np.ceil((SHARE * total / WINDOW - 1) / 2)))


def _nearest(k: int):
    def search(window: pd.DataFrame) -> pd.DataFrame:
        """The ``k + 1`` nearest points of one window to each query that looks into it."""
        asks = window["asks"].to_numpy()
        points, queries = window[~asks], window[asks]
        if points.empty or queries.empty:
            return pd.DataFrame(columns=["query", "score", "members"], dtype=object)
        base = np.stack(points["embedding"].to_numpy())
        members = points["members"].to_numpy()
        least = np.array([m[0] for m in members])
        lengths, found = (base * base).sum(1), []
        for query, vector in zip(queries["point"], queries["embedding"]):
            rough = lengths - 2 * (base @ vector)
            at = min(k, len(rough) - 1)
            limit = np.partition(rough, at)[at]
            near = np.flatnonzero(rough <= limit + 1e-9 * (1 + abs(limit) + vector @ vector))
            score = np.sqrt(((base[near] - vector) ** 2).sum(1))
            for i in np.lexsort((least[near], score))[:k + 1]:
                found.append((query, score[i], members[near[i]]))
        return pd.DataFrame(found, columns=["query", "score", "members"])
    return search


def nearest_neighbours(vectors: DataFrame, queries, k: int = 10, curves: int = CURVES) -> DataFrame:
    """The ``k`` nearest other vectors found for every query: (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``.
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``.  All vectors are indexed; a bounded sample only sets the
    range of the projections.  Equal vectors are searched once and listed after.

    Rows whose id or vector is null, or whose vector is zero or has a null or
    non-finite component, take no part; repeated rows count once; fewer than
    ``k`` other vectors give shorter lists; an empty table gives no rows.  All
    vectors must have one length.
    """
    points = cut_lineage(_distinct(vectors, k))
    total = points.count()
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(max(1, total // SAMPLE))) == 0).select("embedding").collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = sample or points.select("embedding").limit(1).collect()
    model = Curves(np.array([r[0] for r in sample], float), curves)

    def place(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"point": frame["point"], "places": list(model.places(np.stack(frame["embedding"])))})

    asked = (vectors.where(queries).select(F.col("vec_id").alias("query_id"), F.transform(
        "embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("value"))
        .select("query_id", F.xxhash64("value").alias("point")).distinct().join(points.select("point"), "point"))
    keyed = (points.select("point", "embedding").mapInPandas(place, "point long, places array<long>")
             .select("point", F.posexplode("places").alias("curve", "place")))
    blocks = cut_lineage(_blocks(keyed).join(points, "point"))
    beside = windows_beside(total)
    looks = (blocks.join(asked.select("point").distinct(), "point")
             .withColumn("block", F.explode(F.array(*[F.col("block") + d for d in range(-beside, beside + 1)]))).withColumn("asks", F.lit(True)))
    found = (blocks.withColumn("asks", F.lit(False)).unionByName(looks).groupBy("curve", "block")
             .applyInPandas(_nearest(k), "query long, score double, members array<long>"))
    # The same neighbour may come from several curves; its members then count once.
    listed = (found.select("query", "score", F.explode("members").alias("vec_id")).distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id")))
              .where(F.col("place") <= k + 1)
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(listed, F.col("point") == F.col("query"))
            .select("query_id", F.posexplode(others).alias("rank", "n"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", "n.score"))
