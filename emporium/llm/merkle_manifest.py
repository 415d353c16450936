"""A hash tree over a dataset, with a proof for every row.

Rows are the leaves of one binary tree per group (a language, say), and the tops
of these trees are the leaves of a last tree, whose top stands for the whole
dataset.  Leaves are cut into blocks of neighbours.  Going up, every block
becomes one node of the next level of blocks.  Going down, the nodes of a block
meet the one outer node above them in a cogroup, which reduces the block again,
joins the proofs and folds them.  So no task holds more than a block.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.lookup import bounded_broadcast
from emporium.session import cut_lineage

BLOCK_LEVELS = 9
OUTER = "tree string, place long, subroot string, root string, path array<string>"
LONE, BEFORE, AFTER = "=<>"  # first character of a step: no sibling, a left one, a right one


def digest_of(*values: Column) -> Column:
    """SHA-256 over the values' text, each with its length in bytes before it; a null is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], tree_nodes: int) -> list[list[str]]:
    """A block's nodes level by level, up to its top or that of the whole tree."""
    levels = [digests]
    for _ in range(min(BLOCK_LEVELS, (tree_nodes - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash(below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[str]:
    """Steps from a block's node ``at`` to its top."""
    steps = []
    for level in levels[:-1]:
        other = at ^ 1
        steps.append(LONE if other == len(level) else (BEFORE if other < at else AFTER) + level[other])
        at //= 2
    return steps


def fold(digest: str, path: list[str]) -> str:
    """The top that a leaf reaches along its path."""
    for step in path:
        digest = _hash([step[1:], digest] if step[0] == BEFORE else [digest, step[1:]])
    return digest


def _numbered(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, from 0, and the tree's number of ``nodes``.

    Trees are cut into ranges, so a large one is spread over many tasks.
    """
    slot = F.monotonically_increasing_id()
    dealt = cut_lineage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("slot", slot))
    dealt = dealt.withColumn("part", F.shiftright("slot", 33))
    tree = Window.partitionBy("tree")
    runs = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("slot").alias("first")).select(
        "tree", "part", F.sum("n").over(tree).alias("nodes"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (dealt.join(bounded_broadcast(runs), ["tree", "part"])
            .withColumn("place", F.col("slot") + F.col("shift")).drop("slot", "part", "shift"))


def _tops(nodes: DataFrame) -> DataFrame:
    """One node for every block of ``nodes``."""
    def reduced(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        count = int(block["nodes"].iloc[0])
        top = _levels(block.sort_values("place")["digest"].tolist(), count)[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "nodes": [-(-count >> BLOCK_LEVELS)], "digest": top})

    return cut_lineage(nodes.select("tree", "place", "nodes", "digest").groupBy("tree", _block()).applyInPandas(
        reduced, "tree string, place long, nodes long, digest string"))


def _block() -> Column:
    return F.shiftright("place", BLOCK_LEVELS).alias("block")


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """The levels of blocks from ``nodes`` up, the last with one node for each tree."""
    levels = [nodes]
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1 or len(levels) == 1:
        levels.append(_tops(levels[-1]))
        most = -(-most >> BLOCK_LEVELS)
    return levels


def _proved(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """Nodes with the way to the root: that within their block, then that of the node above it."""
    def joined(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["digest"].tolist(), int(block["nodes"].iloc[0])) if len(block) else []
        rest = list(above["path"].iloc[0])
        paths = [_path(levels, at) + rest for at in range(len(block))]
        claimed = [fold(digest, path) if digest else None for digest, path in zip(block["claimed"], paths)]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "name": block["name"], "digest": block["digest"],
                             "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0], "path": paths, "folded_root": claimed})

    sides = [nodes.select("tree", "place", "nodes", "digest", "name", "claimed").groupBy("tree", _block()),
             outer.groupBy("tree", F.col("place").alias("block"))]
    return sides[0].cogroup(sides[1]).applyInPandas(
        joined, OUTER + ", name string, digest string, folded_root string")


def _descended(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Prove all levels below ``outer``, which has one row for each tree, down to the first."""
    for nodes in reversed(levels[:-1]):
        blank = F.lit(None).cast("string")
        outer = _proved(nodes if "name" in nodes.columns else nodes.withColumns({"name": blank, "claimed": blank}), outer)
    return outer


def prove(leaves: DataFrame) -> DataFrame:
    """(tree, name, digest, subroot, root, path, folded_root) for every leaf.

    ``leaves`` has ``tree`` (its group, perhaps null), ``name`` (a whole number
    by which the leaves of a tree are ordered, perhaps null), ``digest`` and
    ``claimed``, the digest to verify, perhaps null.  ``subroot`` is the top of
    the leaf's tree and ``root`` that of the dataset.  ``path`` has a step for
    each level: ``<`` or ``>`` and the sibling to the left or right, or ``=`` if
    there is none.  ``folded_root`` is what the claimed digest leads to; it
    equals ``root`` if and only if the claim holds.

    Nulls come first in every order.  Repeated rows are leaves of their own.  A
    lone leaf is the top of its tree.  An empty table gives no rows.
    """
    # A prefix tells a null tree from an empty one and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))
    leaves = leaves.select(tree.alias("tree"), F.col("name").cast("long").alias("name"), "digest", "claimed")
    levels = _climbed(_numbered(leaves, [F.col("name"), F.col("digest")]).withColumn("name", F.col("name").cast("string")))
    blank = F.lit(None).cast("string")
    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", blank.alias("claimed"))
    upper = _climbed(_numbered(tops, [F.col("name")]))
    root = upper[-1].select("tree", "place", blank.alias("subroot"), F.col("digest").alias("root"),
                            F.array().cast("array<string>").alias("path"))
    proved = _descended(upper, root)
    outer = proved.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                          F.col("digest").alias("subroot"), "root", "path")
    found = _descended(levels, outer)
    return found.select(F.when(F.col("tree") != "-", F.substr("tree", F.lit(2))).alias("tree"), F.col("name").cast("long").alias("name"),
                        "digest", "subroot", "root", "path", "folded_root")
