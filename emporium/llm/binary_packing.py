"""Training sequences without padding: documents cut into pieces of binary length."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emporium.llm.tokenize import encoded_rows, record_batches, word_memo

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, largest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def binary_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, longest: int = 1024,
                  keep_memo: bool = True) -> DataFrame:
    """Cut every document's token ids into sequences whose lengths are powers of two.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each piece
    is a sequence of its own, so none crosses documents and none needs padding.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers.
    ``sequence_id`` is unique and rises with the length first: every length is
    one contiguous bucket of ids, from which batches of equal shape are read.
    ``longest`` must be a power of two.  Without ``keep_memo`` the memory of
    known words is freed after each task, for what runs later on the executors.

    A null or empty text is the end id alone; a null ``doc_id`` stays null;
    repeated rows are packed as often as they occur; an empty table gives no
    rows.  No shuffle is needed: each input partition is cut on its own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches):
        def rows():
            partition, number = TaskContext.get().partitionId(), 0
            for doc_id, ids in encoded_rows(batches, tokenizer, end_id):
                start = 0
                for length in binary_lengths(len(ids), longest):
                    # length class in the top bits, then the partition, then a counter
                    sequence = (length.bit_length() << 58) + (partition << 34) + number
                    yield doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence, 0
                    start, number = start + length, number + 1
            if not keep_memo:
                word_memo(tokenizer).clear()
        return record_batches(rows(), _ARROW, lambda row: 100 + len(row[3]))

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write one folder per sequence length, from which batches of one shape are read."""
    pieces.write.partitionBy("length").parquet(path)
