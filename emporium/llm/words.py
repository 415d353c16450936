"""Hashes of words and word runs, computed over whole Arrow text columns at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000  # texts hashed at a time, which takes about 50 times as much memory; a longer text is hashed alone

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


# White space separates words.
_is_word = np.ones(256, bool)
_is_word[[9, 10, 11, 12, 13, 32]] = False
PLAIN = (_is_word, mix(np.arange(1, 257, dtype=np.uint64)))

# All ASCII but letters and digits separates words, and case doesn't count.
_is_letter = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
FOLDED = (_is_letter, PLAIN[1][[ord(chr(b).lower()) if b < 128 else b for b in range(256)]])


class Words(NamedTuple):
    """The words of some texts in a row; ``first`` has one entry more than there are texts."""

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray  # byte offsets in ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # of the texts in ``data``


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


def text_chunks(column: pa.Array):
    """Yield (first row, bytes, offsets) for runs of texts; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def hashed_words(data: np.ndarray, offsets: np.ndarray, alphabet=PLAIN) -> Words:
    """Hash every word: a polynomial over its bytes, from one running sum over all bytes."""
    inside, values = alphabet
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    borders = offsets[(offsets > 0) & (offsets < len(data))]  # a word never crosses texts
    before, after = word[:-2].copy(), word[2:].copy()
    before[borders], after[borders - 1] = False, False
    begins, ends = np.flatnonzero(word[1:-1] & ~before), np.flatnonzero(word[1:-1] & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * _power(_INVERSE, len(data) + 1)[begins])
    return Words(hashes, np.searchsorted(begins, offsets), begins, ends, data, offsets)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and where each text's runs begin.

    A text of fewer than ``k`` words, but at least one, is a single run.
    """
    counts = np.diff(words.first)
    ends = np.repeat(words.first[1:], counts)
    at = np.arange(len(words.hashes))
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    for j in range(k):
        total = total * np.uint64(_BASE) + np.where(at + j < ends, padded[j:j + len(at)], np.uint64(0))
    kept = (at + k <= ends) | (at == np.repeat(words.first[:-1], counts))
    runs = np.maximum(counts - k + 1, np.minimum(counts, 1))
    return mix(total[kept]), np.concatenate([[0], np.cumsum(runs)])


def common_length(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose matches lie at most ``band`` places apart.

    One integer of ``2 * band + 1`` bits holds a row of the alignment table;
    a zero bit means that the table rises there.
    """
    shared = min(len(a), len(b))
    differ = np.flatnonzero(a[:shared] != b[:shared])
    head = int(differ[0]) if len(differ) else shared
    a, b = a[head:], b[head:]
    shared = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:shared] != b[::-1][:shared])
    tail = int(differ[0]) if len(differ) else shared
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not len(a) or not len(b):
        return head + tail
    places: dict[int, list[int]] = {}
    for i, value in enumerate(a.tolist()):
        places.setdefault(value, []).append(i)
    width = 2 * band + 1
    full, top, row, found = (1 << width) - 1, 1 << (width - 1), (1 << width) - 1, 0
    for j, value in enumerate(b.tolist()):
        # The window covers places j - band to j + band of a.
        if j:
            found += not row & 1
            row = row >> 1 | top
        hits = 0
        for i in places.get(value, ()):
            if -band <= i - j <= band:
                hits |= 1 << (i - j + band)
        if hits:
            hits &= row
            row = ((row + hits) | (row - hits)) & full
    return head + tail + found + width - row.bit_count()
