"""Token ids of whole texts from a public tokenizer file, through a memo of words."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa

# Words remembered per Python worker (about 130 MB); a full memo starts afresh.
MEMO_WORDS = 700_000

# Pieces that byte-level and word-level vocabularies never join: a word with
# one space before it, or white space.
PIECES = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
# Texts with white space beyond ASCII, or special tokens, are encoded whole.
UNUSUAL = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
TOKEN_ID = attrgetter("id")
CLOSING = frozenset(".,;:!?")
LATIN_END = "\u0130"  # letters before it are single characters in either case and in every normal form

# Byte-level vocabularies write each byte as a visible character: itself, or
# for the others the next one from 256 on.
_visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _visible)}


class WordMemo(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # The word-level vocabulary drops white space and case.
        self.drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        """One run of Latin letters, perhaps after a space: merges alone decide, so the other steps are left out."""
        if self.drops_space:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        elif word[0] == " ":
            word = BYTE_SYMBOLS[32] + word[1:]
        return array("I", map(TOKEN_ID, self.model.tokenize(word))).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        letters = piece[1:] if piece[0] == " " else piece
        latin = letters.isascii() or max(letters) < LATIN_END
        if latin and letters.isalpha():
            ids = self.word(piece)
        elif latin and piece[-1] in CLOSING and letters[:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = self.whole(piece)
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, equal to encoding it whole."""
        if "<|" in text or UNUSUAL.search(text):
            return self.whole(text)
        pieces = text.split() if self.drops_space else PIECES.findall(text)
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=4)
def word_memo(path: str) -> WordMemo:
    """One memo per tokenizer file and Python worker, kept between tasks."""
    return WordMemo(path)


def encoded_rows(batches, path: str, end_id: int):
    """Yield (doc_id, ids) for Arrow batches of (doc_id, text); a null text is empty."""
    memo, end = word_memo(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield doc_id, np.frombuffer(memo.encode(text.as_py() or "") + end, "<u4")


def record_batches(rows, schema: pa.Schema, size, limit: int = 4_000_000):
    """Gather row tuples into Arrow batches of about ``limit`` bytes; ``size`` weighs a row."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += size(row)
        if weight >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
