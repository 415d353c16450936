"""Ranked search of documents by the words of many queries at once, exact.

Documents are dealt into shards, each with an inverted index over the queries'
words.  The documents of a word are clustered by similarity into blocks, and a
block is summed up by the largest weight that any of its documents gives each
word.  A query's sum over such a summary bounds the score of every document in
the block, so only blocks whose bound reaches the best scores so far are read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.batches import by_text_bytes
from emporium.llm.staging import written
from emporium.llm.words import FOLDED, hashed_words, text_chunks

QUERIES_AT_ONCE = 2_000  # held by every task; more queries are answered in turns
TASK_DOCUMENTS = 40_000
BLOCK_DOCUMENTS = 64
DIRECTIONS = 16  # of the random projection that similarity is measured in
SCALE = 1000


class Queries(NamedTuple):
    """Queries as sparse rows over ``words``, the sorted hashes of all their words."""

    ids: list
    words: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _terms_of(texts: pa.Array) -> list[np.ndarray]:
    found = []
    for _, data, offsets in text_chunks(texts):
        words = hashed_words(data, offsets, FOLDED)
        found += [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
    return found


def read_queries(rows: list) -> Queries:
    """Number the words of (id, text) rows."""
    hashes = _terms_of(pa.array([text for _, text in rows], pa.string()))
    words = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]))
    counted = [np.unique(np.searchsorted(words, h), return_counts=True) for h in hashes]
    return Queries([i for i, _ in rows], words, [t for t, _ in counted], [n for _, n in counted])


def word_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(doc_id, n_words, terms, counts): how often each document has each of ``words``, a sorted array of hashes.

    Documents without any word are left out.
    """
    def count(batches):
        for batch in by_text_bytes(batches, 1):
            for row, data, offsets in text_chunks(batch.column(1)):
                found = hashed_words(data, offsets, FOLDED)
                lengths = np.diff(found.first)
                term = np.minimum(np.searchsorted(words, found.hashes), max(len(words) - 1, 0))
                known = np.flatnonzero(words[term] == found.hashes) if len(words) else np.empty(0, int)
                text = np.repeat(np.arange(len(lengths)), lengths)[known]
                pairs, counts = np.unique(text * max(len(words), 1) + term[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * max(len(words), 1))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                         for values in (pairs % max(len(words), 1), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(lengths)), pa.array(lengths, pa.int64()), *lists],
                    names=["doc_id", "n_words", "terms", "counts"]).filter(pa.array(lengths > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, terms array<int>, counts array<int>")


def word_weights(counts: DataFrame, n_words: int) -> tuple[np.ndarray, int, int]:
    """Weight of each word by its rarity, and the number of documents and of all their words."""
    documents, total = counts.agg(F.count("*"), F.sum("n_words")).first()
    holding = np.zeros(n_words, np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = [math.floor(SCALE * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    return np.array(weights, np.int64), documents, total or 0


def _entries(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of some rows, one row after the other, and where each row begins among them."""
    sizes = first[rows + 1] - first[rows]
    begins = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(first[rows] - begins, sizes), begins


class Shard:
    """Weights of words in some documents, by document and by word."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        weights = weights.astype(np.int64)  # numpy scatters slowly by the type that a sent array carries
        self.doc_ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
        offsets = batch.column(2).offsets.to_numpy().astype(np.int64)
        self.first, span = offsets - offsets[0], slice(offsets[0], offsets[-1])
        self.terms = batch.column(2).values.to_numpy()[span]
        counts = batch.column(3).values.to_numpy()[span].astype(np.int64)
        row = np.repeat(np.arange(len(batch)), np.diff(self.first))
        # Long documents weigh their words less; all figures are whole numbers.
        length = 75 + 25 * batch.column(1).to_numpy() * documents // total
        self.values = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[row]))
        order = np.argsort(self.terms, kind="stable")
        self.lists, self.list_first = row[order], np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.values)
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (len(weights), DIRECTIONS))
        self.places = np.zeros((len(batch), DIRECTIONS), np.float32)
        some = np.flatnonzero(np.diff(self.first))
        if len(some):
            self.places[some] = np.add.reduceat(signs[self.terms] * self.values.astype(np.float32)[:, None], self.first[some])
        self.places /= np.maximum(np.linalg.norm(self.places, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """The documents of a word in order of their blocks, where blocks begin, and a summary row for each.

        A list that fits in one block has no summary and is read whole.
        """
        rows = self.lists[self.list_first[term]:self.list_first[term + 1]]
        if len(rows) <= BLOCK_DOCUMENTS:
            return rows, np.array([0, len(rows)]), None
        centres = self.places[rows[::BLOCK_DOCUMENTS]]
        label = np.argmax(self.places[rows] @ centres.T, axis=1)
        order = np.argsort(label, kind="stable")
        rows, (label, number) = rows[order], np.unique(label[order], return_inverse=True)
        at, begins = _entries(self.first, rows)
        block = np.repeat(number, np.diff(np.append(begins, len(at))))
        summary = np.zeros((len(label), len(self.most)), np.int64)
        np.maximum.at(summary.reshape(-1), block * len(self.most) + self.terms[at], self.values[at])
        return rows, np.searchsorted(number, np.arange(len(label) + 1)), summary

    def scores(self, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Each row's weights times how often the query has the word, summed; every row must have a word."""
        at, begins = _entries(self.first, rows)
        return np.add.reduceat(wanted[self.terms[at]] * self.values[at], begins)


class Best:
    """The ``k`` best documents of a query so far: highest score first, ties to smaller ids."""

    def __init__(self, k: int):
        self.k, self.floor = k, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.floor
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.floor = max(1, int(self.scores[-1]))


def search_shard(shard: Shard, queries: Queries, best: list[Best]) -> None:
    """Bring ``best`` up to date with a shard's documents.

    Words are taken in order of their largest weight.  A query is done with a
    shard once the words still to come can't lift a document to its floor.
    """
    asking: dict[int, list[tuple[int, int]]] = {}
    left = []
    for q, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
        left.append(int(shard.most[terms] @ repeats))
        for term, n in zip(terms.tolist(), repeats.tolist()):
            asking.setdefault(term, []).append((q, n))
    seen: dict[int, np.ndarray] = {}
    wanted = np.zeros(len(shard.most), np.int64)
    for term in sorted(asking, key=lambda t: -shard.most[t]):
        most = int(shard.most[term])
        open_queries = [q for q, _ in asking[term] if most and left[q] >= best[q].floor]
        if open_queries:
            rows, begins, summary = shard.blocks(term)
        for q in open_queries:
            terms, repeats, chosen = queries.terms[q], queries.repeats[q], rows
            if summary is not None:
                reached = summary[:, terms] @ repeats >= best[q].floor
                chosen = rows[np.repeat(reached, np.diff(begins))]
            known = seen.setdefault(q, np.zeros(len(shard.doc_ids), bool))
            chosen = chosen[~known[chosen]]
            if len(chosen):
                known[chosen] = True
                wanted[terms] = repeats
                best[q].add(shard.doc_ids[chosen], shard.scores(chosen, wanted))
                wanted[terms] = 0
        for q, n in asking[term]:
            left[q] -= n * most


def _answered(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    counts = written(word_counts(docs, queries.words), "word-counts")
    weights, documents, total = word_weights(counts, len(queries.words))

    def find(batches):
        best = [Best(k) for _ in queries.ids]
        for batch in batches:
            search_shard(Shard(batch, weights, documents, total), queries, best)
        for query_id, found in zip(queries.ids, best):
            ids = pa.array(found.ids, mask=found.ids == np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays([pa.array([query_id] * len(ids), pa.int64()), ids, pa.array(found.scores)],
                                             names=["query_id", "doc_id", "score"])

    tasks = -(-documents // TASK_DOCUMENTS) or 1
    return counts.repartition(tasks).mapInArrow(find, "query_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` documents that match each query best.

    Words are runs of ASCII letters, digits and all other characters; the case
    of ASCII letters doesn't count.  A document scores for every word of the
    query that it has, more for rare words, for repeats and in short documents.
    Documents that share no word with a query are not returned for it, and ties
    go to the smaller ``doc_id``, null first.

    A null text has no words.  Repeated documents are ranked each; repeated
    queries are answered once.  Without documents or queries there are no rows.
    """
    asked = queries.select(F.col("query_id").cast("long").alias("query_id"), "text").distinct()
    turns = -(-asked.count() // QUERIES_AT_ONCE) or 1
    found = None
    for turn in range(turns):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(turns)) == turn).collect()
        part = _answered(docs, read_queries(sorted(map(tuple, rows), key=str)), k)
        found = part if found is None else found.union(part)
    order = [F.col("score").desc(), F.col("doc_id")]
    # First within parts of a query's candidates, then over what is left.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for keys in ([F.col("query_id"), part], [F.col("query_id")]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "doc_id", "score")
