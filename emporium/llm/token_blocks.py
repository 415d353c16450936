"""Token ids in patched frame-of-reference blocks.

A table of segments, each holding whole documents in ascending ``doc_id``
order.  A segment's ids are cut into blocks.  Of each block the minimum is
subtracted, the rest is packed at the bit width that holds a given share of the
values, and larger values are stored apart with their positions.  The starts of
the blocks are listed beside the payload, so one block can be read alone.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.tokenize import encoded_rows, record_batches

BLOCK = 1024
SEGMENT_TOKENS = 65_536
PACKED_SHARE = 0.9
HEADER = struct.Struct("<IHBH")  # least value, number of values, bit width, number of exceptions

SEGMENTS = ("shard int, shard_start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
            "block_starts array<int>, payload binary")
_ARROW = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("block_starts", pa.list_(pa.int32())), ("payload", pa.binary())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack_block(ids: np.ndarray, share: float = PACKED_SHARE) -> bytes:
    """Pack up to 65,535 unsigned 32-bit values."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype("<u4")
    at = min(len(rest) - 1, int(share * len(rest)))
    width = int(np.partition(rest, at)[at]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((HEADER.pack(least, len(ids), width, len(over)), np.packbits(bits, bitorder="little").tobytes(),
                     over.astype("<u2").tobytes(), rest[over].tobytes()))


def unpack_block(payload: bytes, start: int = 0) -> np.ndarray:
    """The values of the block that begins at byte ``start``."""
    least, count, width, n_over = HEADER.unpack_from(payload, start)
    start += HEADER.size
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(payload, np.uint8, size, start)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    values = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    where = np.frombuffer(payload, "<u2", n_over, start + size)
    values[where] = np.frombuffer(payload, "<u4", n_over, start + size + 2 * n_over)
    return values + np.uint32(least)


def _segment(shard: int, start: int, doc_ids: list, parts: list[np.ndarray]) -> tuple:
    ids = np.concatenate(parts)
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks[:-1])]).astype(np.int32)
    return shard, start, len(ids), doc_ids, [len(p) for p in parts], starts, b"".join(blocks)


def write_token_blocks(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every whole text and write the segments to the new folder ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    are range-partitioned by ``doc_id`` (null first; rows that share an id are
    ordered by a hash of the text), each partition is a shard, and ``end_id``
    closes every document.  A null or empty text is the end id alone; an empty
    table writes no segment; a text of any length stays within one segment.
    """
    def encode(batches):
        def rows():
            shard, start, held, parts, size = TaskContext.get().partitionId(), 0, [], [], 0
            for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
                held.append(doc_id)
                parts.append(ids)
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield _segment(shard, start, held, parts)
                    start, held, parts, size = start + size, [], [], 0
            if held:
                yield _segment(shard, start, held, parts)
        return record_batches(rows(), _ARROW, lambda row: len(row[-1]))

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, SEGMENTS).write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before it in the order of the
    files; shard offsets come from one total per shard.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    offsets = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
               .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shards_before")))
    placed = segments.join(offsets, "shard").select(
        (F.col("shards_before") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "block_starts", "payload")

    def decode(batches):
        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    start, doc_ids, lengths, blocks, payload = (c[i].as_py() for c in batch.columns)
                    ids, at = np.concatenate([unpack_block(payload, b) for b in blocks]), 0
                    for doc_id, n in zip(doc_ids, lengths):
                        yield doc_id, start + at, n, ids[at:at + n].tobytes()
                        at += n
        return record_batches(rows(), _DOCUMENTS, lambda row: 50 + len(row[3]))

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
