"""Near copies of documents by order min-hashing.

Of all runs of five words in a text, labelled by how often they occurred before,
each of several hash functions picks the two least.  The two runs in text order
make a key.  Texts that share keys are likely to be near in edit distance, since
both their content and its order agree.  An alignment then decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.text_rules import WORD
from emporium.llm.words import common_length, hashed_words, mix, shingles, text_chunks
from emporium.operators.graph import connected_components
from emporium.operators.lookup import bounded_broadcast
from emporium.session import cut_lineage

RUN_WORDS = 5
SIMILARITY = 0.8
KEYS = 16
LEAST_KEYS = 4  # of 16; texts that are 80% the same share about 10
BLOCK_TEXTS = 64  # texts of one key that are compared with each other at first, about
ORDER_SLOTS = 1 << 20  # counters that tell rare runs from common ones
AHEAD_RUNS = 8  # runs before a common one that are looked at to see whether a pair was made already


def order_keys(runs: np.ndarray, first: np.ndarray, keys: int = KEYS) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``keys`` integers per text, and its number of different runs; every text must have a run."""
    starts, counts = first[:-1], np.diff(first)
    text = np.repeat(np.arange(len(starts)), counts)
    # Label repeated runs of a text 0, 1, 2, ... in text order.
    own = runs + mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ordered, at = own[order], np.arange(len(own))
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    label = np.empty(len(own), np.uint64)
    label[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    labelled = mix(runs + label * np.uint64(0x9E3779B97F4A7C15))
    result = np.empty((len(starts), keys), np.uint64)
    for k in range(keys):
        drawn = (labelled ^ mix(np.uint64([k + 1]))) * np.uint64(0xD6E8FEB86659FD93)
        drawn ^= drawn >> np.uint64(32)
        places = []
        for _ in range(2):
            least = np.flatnonzero(drawn == np.repeat(np.minimum.reduceat(drawn, starts), counts))
            place = np.empty(len(starts), np.int64)
            place[text[least]] = least
            places.append(place)
            drawn[place] = np.uint64(2**64 - 1)
        one, two = runs[np.minimum(*places)], runs[np.maximum(*places)]
        result[:, k] = mix(one * np.uint64(3) + mix(two) + np.uint64(k))
    return result, np.add.reduceat((label == 0).astype(np.int64), starts)


def _keys_of_texts(batches):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            runs, first = shingles(hashed_words(data, offsets), RUN_WORDS)
            some = np.flatnonzero(np.diff(first))
            if len(some):
                keys, sizes = order_keys(runs, np.append(first[some], first[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + some)), pa.array(sizes),
                     pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), KEYS).cast(pa.list_(pa.int64()))],
                    names=["text_id", "size", "keys"])


def first_occurrences(runs: np.ndarray) -> np.ndarray:
    """The different runs in text order, so that a text of many repeats isn't near another by them alone."""
    return runs[np.sort(np.unique(runs, return_index=True)[1])]


def _runs_of_texts(batches):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            runs, first = shingles(hashed_words(data, offsets), RUN_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(first) - 1),
                 pa.array([first_occurrences(runs[a:b]).astype("<u4").tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                names=["text_id", "runs"])


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared runs in common order, as a share of the different runs of both texts; exact from ``least`` on."""
    band = int(max(len(a), len(b)) - least * (len(a) + len(b)) / (1 + least)) + 1
    if band < 1:
        return 0.0
    # Runs in common whatever their order, which is quick to count, are at least as many as those in common order.
    both = np.sort(np.concatenate([a, b]))
    if np.count_nonzero(both[1:] == both[:-1]) < least / (1 + least) * len(both) - 1e-6:
        return 0.0
    common = common_length(a, b, band)
    return common / (len(a) + len(b) - common)


def _aligned(batches):
    for batch in batches:
        a, b, runs_a, runs_b = batch.columns
        near = [similarity(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4")) >= SIMILARITY
                for x, y in zip(runs_a, runs_b)]
        yield pa.RecordBatch.from_arrays([a, b], names=["src", "dst"]).filter(pa.array(near, pa.bool_()))


def _aligned_pairs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The pairs (src, dst) that are near copies, given the runs of every text."""
    return cut_lineage(pairs.join(runs.select(F.col("text_id").alias("src"), F.col("runs").alias("runs_a")), "src")
                       .join(runs.select(F.col("text_id").alias("dst"), F.col("runs").alias("runs_b")), "dst")
                       .select("src", "dst", "runs_a", "runs_b").mapInArrow(_aligned, "src long, dst long"))


def _slot_counts(batches):
    for batch in batches:
        runs = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
        slots, texts = np.unique(runs % ORDER_SLOTS, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(texts)], names=["slot", "texts"])


def _rarest_runs(common: np.ndarray):
    """A function that lists the rarest fifth of every text's runs, given how many texts hold the runs of each slot."""
    def listed(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, heads, sizes = batch.slice(at, 256), [], []
                for data in part.column(2):
                    runs = np.frombuffer(data.as_py(), "<u4")
                    sizes.append(len(runs))
                    heads.append(runs[np.lexsort((runs, common[runs % ORDER_SLOTS]))][:int(len(runs) * (1 - SIMILARITY) + 1e-6) + 1])
                counts = np.array([len(h) for h in heads])
                text = np.repeat(np.arange(len(heads)), counts)
                place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array(np.array(sizes, np.int32)[text]),
                     pa.array(place.astype(np.int32)), pa.array(np.concatenate(heads).view("<i4"))],
                    names=["text_id", "label", "size", "place", "run"])
    return listed


def _pairs_between_classes(texts: DataFrame) -> DataFrame:
    """All pairs (src, dst) of different classes that can be near copies, from (text_id, label, runs).

    If two texts share 80% of their runs, and each lists its runs from the rarest
    to the most common, then the first fifths of both lists have a run in common.
    Words that many texts share stand late in the lists, so they pair nothing.
    Any order that is the same for all texts loses no pair, so runs are counted
    in a fixed number of slots.  Of the texts with a common run, those of the
    largest class are paired with the others only.  A pair is made at its first
    common run, and again only where none of the few runs ahead is common.
    """
    counts = (texts.select("runs").mapInArrow(_slot_counts, "slot int, texts long")
              .groupBy("slot").agg(F.sum("texts").alias("texts")).where("texts > 1").toArrow())
    common = np.zeros(ORDER_SLOTS, np.int64)
    common[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    heads = cut_lineage(texts.select("text_id", "label", "runs")
                        .mapInArrow(_rarest_runs(common), "text_id long, label long, size int, place int, run int"))
    mixed = (heads.groupBy("run", "label").agg(F.count("*").alias("texts"))
             .groupBy("run").agg(F.max_by("label", "texts").alias("largest"), F.count("*").alias("classes")).where("classes > 1"))
    before = Window.partitionBy("text_id").orderBy("place").rowsBetween(-AHEAD_RUNS, -1)
    shared = cut_lineage(heads.join(mixed.drop("classes"), "run").withColumn("ahead", F.collect_list("run").over(before)))
    one = shared.where("label != largest")
    other = shared.select(F.col("run").alias("other_run"), *[F.col(c).alias(f"other_{c}") for c in ("text_id", "label", "size", "place", "ahead")])
    # Before the first common run nothing is shared, so the rest of both lists must hold enough.
    left = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = left >= SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size")) - 1e-6
    first = ~F.arrays_overlap("ahead", "other_ahead")
    return (one.join(other, (F.col("run") == F.col("other_run")) & (F.col("label") != F.col("other_label")) & enough & first)
            .select(F.least("text_id", "other_text_id").alias("src"), F.greatest("text_id", "other_text_id").alias("dst")).distinct())


def _classes(links: DataFrame) -> DataFrame:
    """(text_id, label) of all linked texts."""
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    return cut_lineage(connected_components(linked, links).withColumnRenamed("id", "text_id"))


def _between_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (src, dst) of texts in different classes, with their labels; a text in no class is its own."""
    src, dst = (classes.select(F.col("text_id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst"))
    return (pairs.join(src, "src", "left").join(dst, "dst", "left")
            .select("src", "dst", F.coalesce("src_label", "src").alias("src_label"), F.coalesce("dst_label", "dst").alias("dst_label"))
            .where("src_label != dst_label"))


def _joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (text_id, label) joined by further links (src, dst); only one link between two classes is followed."""
    between = cut_lineage(_between_classes(links, classes).select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct())
    joined = _classes(between).select(F.col("text_id").alias("old"), F.col("label").alias("new"))
    known = classes.union(joined.select("old", "old")).distinct()  # a class is labelled by one of its texts
    return cut_lineage(known.join(joined, F.col("label") == F.col("old"), "left").select("text_id", F.coalesce("new", "label").alias("label")))


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs (src, dst) of texts worth aligning, from (text_id, size, keys): those with a hub, and others.

    The third table holds the texts of each common key (key, text_id): not all of
    them are paired, so near copies among them can still be in different classes.

    Texts that share four keys or more are paired.  The texts of a common key
    are first dealt by further keys of theirs, more of them the more texts there
    are, so that those alike in more than one key still meet; what is then left
    together is cut into blocks.  Each text of a common key is also paired with
    the key's hub: the text whose keys are the most common, as those of the
    original are among its copies.  So pairs grow with the texts, not with the
    square of a group.
    """
    keyed = texts.select("text_id", "size", "keys", F.posexplode("keys").alias("at", "key"))
    counts = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    further = F.greatest(F.ceil(F.log2(F.col("texts") / BLOCK_TEXTS)), F.lit(0)).cast("int")
    following = F.slice(F.concat("keys", "keys"), F.col("at") + 2, F.least(further, F.lit(KEYS - 1)))
    members = cut_lineage(keyed.join(counts, "key").withColumn("part", F.xxhash64(following)).drop("at"))
    fame = members.groupBy("text_id").agg(F.sum("texts").alias("fame"))
    large = members.where(F.col("texts") > BLOCK_TEXTS)
    hubs = (large.join(fame, "text_id").groupBy("key")
            .agg(F.max_by("text_id", F.col("fame") * 1024 + F.pmod("text_id", F.lit(1024))).alias("hub")))
    parts = (large.groupBy("key", "part").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_TEXTS)
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS)).drop("n"))
    dealt = (members.join(parts, ["key", "part"], "left")
             .withColumn("block", F.pmod(F.xxhash64("text_id"), F.coalesce("blocks", F.lit(1)))).drop("blocks", "texts"))
    other = dealt.select("key", "part", "block", F.col("text_id").alias("dst"), F.col("size").alias("dst_size"), F.col("keys").alias("dst_keys"))
    common = F.array_intersect("keys", "dst_keys")
    paired = dealt.join(other, (dealt["key"] == other["key"]) & (dealt["part"] == other["part"]) & (dealt["block"] == other["block"])
                        & (F.col("text_id") < F.col("dst")) & (F.least("size", "dst_size") >= SIMILARITY * F.greatest("size", "dst_size"))
                        & (F.size(common) >= LEAST_KEYS))
    tied = (large.join(hubs, "key").where("text_id != hub")
            .select(F.least("text_id", "hub").alias("src"), F.greatest("text_id", "hub").alias("dst")))
    return tied.distinct(), paired.select(F.col("text_id").alias("src"), "dst").distinct(), large.select("key", "text_id")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """(row, text_id, class_id, kept): the class of near copies of every row of ``docs``.

    Two texts are near copies if at least 80% of their different runs of five
    words are shared, in the same order; classes join whatever such links connect.  ``class_id``
    is the least ``doc_id`` of the class, and ``kept`` marks that document.

    Exact copies are one text from the start.  ``docs`` needs ``doc_id`` and ``text``.  A text
    without a word (null, empty, white space) is a copy of nothing and kept; a
    text under five words is one run; repeated rows are marked alike; an empty
    table gives no rows.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _text_id(docs).alias("text_id"))
    texts = docs.select(_text_id(docs).alias("text_id"), "text").where("text_id is not null")
    keys = cut_lineage(texts.mapInArrow(_keys_of_texts, "text_id long, size long, keys array<long>").dropDuplicates(["text_id"]))
    tied, paired, crowded = _candidates(keys)
    tied, paired = cut_lineage(tied), cut_lineage(paired)
    pairs = tied.union(paired)
    wanted = pairs.select(F.col("src").alias("text_id")).union(pairs.select("dst")).distinct()
    runs = cut_lineage(texts.join(bounded_broadcast(wanted), "text_id")
                       .mapInArrow(_runs_of_texts, "text_id long, runs binary").distinct())
    links = _aligned_pairs(tied, runs)
    # Two near copies of one hub are joined already, so they aren't aligned with each other.
    joined = cut_lineage(links.union(links.select("dst", "src")).groupBy(F.col("src").alias("text_id")).agg(F.min("dst").alias("label")))
    links = links.union(_aligned_pairs(_between_classes(paired, joined), runs))
    groups = _classes(links)
    # Where a common key still holds several classes, all their texts are looked through for near copies.
    labelled = crowded.join(groups, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))
    several = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    apart = cut_lineage(labelled.join(several, "key").select("text_id", "label").distinct())
    if not apart.isEmpty():
        groups = _joined_classes(groups, _aligned_pairs(_pairs_between_classes(apart.join(runs, "text_id")), runs))
    owners = docs.select("doc_id", _text_id(docs).alias("text_id")).groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    labelled = cut_lineage(owners.where("text_id is not null").join(groups, "text_id", "left")
                           .withColumn("label", F.coalesce("label", "text_id")))
    heads = labelled.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("head"))
    classes = labelled.join(heads, "label").select(F.col("text_id").alias("known_text"),
                                                   F.col("head.doc_id").alias("head_doc"), F.col("head.text_id").alias("head_text"))
    alone = F.col("text_id").isNull()
    return (rows.join(bounded_broadcast(classes), F.col("text_id") == F.col("known_text"), "left")
            .select("row", "text_id", F.when(alone, F.col("row.doc_id")).otherwise(F.col("head_doc")).alias("class_id"),
                    (alone | (F.col("row.doc_id").eqNullSafe(F.col("head_doc"))
                              & (F.col("text_id") == F.col("head_text")))).alias("kept")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class, with the columns of ``docs``; repeated rows collapse into one."""
    copy = F.row_number().over(Window.partitionBy("row.doc_id", "text_id").orderBy("text_id"))
    return (near_copy_classes(docs).where("kept").withColumn("copy", copy)
            .where("copy = 1 or text_id is null").select("row.*"))


def _text_id(docs: DataFrame):
    return F.when(docs["text"].rlike(WORD), F.xxhash64(docs["text"]))
