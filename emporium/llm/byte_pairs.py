"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A text is split into pieces that merges never cross.  The bytes of a piece form
a doubly linked list of symbols.  A priority queue holds the neighbours that the
vocabulary can merge, the earliest merge first; an entry whose symbols have
changed since is skipped.  Decoding concatenates the strings of the vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from emporium.llm.batches import by_text_bytes

MEMO_PIECES = 300_000  # pieces remembered by a Python worker, about 60 MB; a full memo starts afresh
LONGEST_REMEMBERED = 40

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split that byte-level vocabularies of this family prescribe.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def _visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merges and strings of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        ids, of_char = content["model"]["vocab"], _visible_bytes()
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.size = 1 + max(*ids.values(), *added.values())
        self.strings = [b""] * self.size
        for token, number in ids.items():
            self.strings[number] = bytes(of_char[c] for c in token)
        for token, number in added.items():
            self.strings[number] = token.encode()
        self.byte_ids = [ids[char] for char, _ in sorted(of_char.items(), key=lambda item: item[1])]
        self.shifted = [self.size * i for i in self.byte_ids]
        # Pair of neighbours, as one integer -> rank of its merge, from 1 on.
        self.merges = {ids[a] * self.size + ids[b]: rank for rank, (a, b) in enumerate(content["model"]["merges"], 1)}
        self.results = [-1, *(ids[a + b] for a, b in content["model"]["merges"])]
        self.whole = added
        self.borders = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece.  A queue entry is the rank of a merge and the place of its left symbol."""
        symbols = [*map(self.byte_ids.__getitem__, piece)]
        rank_of, size, results, count = self.merges.get, self.size, self.results, len(symbols)
        pairs = map(rank_of, map(add, map(self.shifted.__getitem__, piece), symbols[1:]))
        queue = [(rank, i) for i, rank in enumerate(pairs) if rank]
        if not queue:
            return symbols
        heapify(queue)
        left, right = [*range(-1, count - 1)], [*range(1, count + 1)]
        while queue:
            rank, i = heappop(queue)
            j = right[i]
            if j == count or symbols[i] < 0 or rank_of(symbols[i] * size + symbols[j]) != rank:
                continue  # a neighbour has been merged since
            symbols[i] = merged = results[rank]
            symbols[j] = -1
            right[i] = after = right[j]
            if after < count:
                left[after] = i
                if rank := rank_of(merged * size + symbols[after]):
                    heappush(queue, (rank, i))
            if i and (rank := rank_of(symbols[left[i]] * size + merged)):
                heappush(queue, (rank, left[i]))
        return [s for s in symbols if s >= 0]

    def decoded(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class Memo(dict):
    """Ids of pieces, as unsigned 32-bit integers, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.vocabulary.merged(piece.encode())).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        """The ids of a whole text; the vocabulary's special tokens are found in it first."""
        known = self.vocabulary
        if not known.borders or not known.borders.search(text):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        return b"".join(array("I", [known.whole[part]]).tobytes() if part in known.whole else
                        b"".join(map(self.__getitem__, PIECES.findall(part))) for part in known.borders.split(text))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per file and Python worker."""
    return Vocabulary(path)


@lru_cache(maxsize=1)
def memo_of(path: str) -> Memo:
    """The worker's memo, kept between tasks."""
    return Memo(vocabulary(path))


def encode(docs: DataFrame, path: str, keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``ids``, the token ids of the whole ``text``.

    A null or empty text has no ids.  Rows are encoded one by one, so repeated
    rows, empty tables and other columns need no care; ``keep`` must not name a
    column ``ids``.  ``path`` is a vocabulary file that every executor can open.
    Letters younger than Unicode 16 count as letters if the installed ``regex``
    module knows them.
    """
    kept = docs.select(*keep).schema

    def read(batches):
        memo = memo_of(path)
        for batch in by_text_bytes(batches, len(kept)):
            found = [memo.encoded(text) if text else b"" for text in batch.column(len(kept)).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*kept.names, "ids"])

    return docs.select(*keep, docs["text"]).mapInArrow(
        read, T.StructType([*kept.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that the column ``ids`` stands for; null ids give a null text."""
    names = encoded.columns
    at = names.index("ids")

    def read(batches):
        strings = vocabulary(path)
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                lists = part.column(at)
                ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
                texts = [strings.decoded(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(False))],
                                                 names=[*names, "decoded"])

    return encoded.mapInArrow(read, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
