"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex id of its connected component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction) of the same type.  Alternating star contraction: one half of a
    round links every vertex's larger neighbours to its least neighbour, the
    other half links the smaller ones, until every component is a star around
    its least vertex.  The number of rounds grows with the logarithm of the
    longest path.  Each round is checkpointed in the cluster's checkpoint
    folder, and the driver reads one row of totals per round.
    """
    links = cut_lineage(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                        .where("u != v").distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = cut_lineage(_link_smaller(_link_larger(links)))
    stars = links.select(F.col("u").alias("id"), F.col("v").alias("label"))
    return (vertices.select("id").distinct().join(stars, "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the least of the vertex and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the least of those neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
