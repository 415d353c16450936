"""Column expressions over the words and lines of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points in words; 0 for a null text."""
    return F.coalesce(F.length(text) - F.regexp_count(text, F.lit(SPACE)), F.lit(0)).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that mark up text rather than write it; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOL)), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line; 0 for a null text."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def repeated_words(text: Column, window: int = 3) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text.

    Windows become 64-bit integers, a hash above and the position below, so one
    sort of plain integers brings equal windows together; for a text of n words
    64 - log2(n) bits tell windows apart.  0 for a null text.
    """
    def of_words(words: Column) -> Column:
        count = F.size(words) - window + 1
        bits = F.ceil(F.log2(F.size(words) + F.lit(1))).cast("int")

        def key(i: Column) -> Column:
            code = F.xxhash64(*[F.get(words, i + k) for k in range(window)])
            return F.call_function("shiftleft", code, bits).bitwiseOR(i.cast("long"))

        def code_at(keys: Column, i: Column) -> Column:
            return F.call_function("shiftright", F.get(keys, i), bits)

        def of_keys(keys: Column) -> Column:
            same = F.zip_with(F.slice(keys, F.lit(1), F.size(keys) - 1), F.slice(keys, F.lit(2), F.size(keys) - 1),
                              lambda a, b: F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits))
            return let(same, lambda s: covered(F.filter(
                keys, lambda _, i: F.coalesce(F.get(s, i), F.lit(False)) | F.coalesce(F.get(s, i - 1), F.lit(False)))))

        def covered(found: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            starts = F.sort_array(F.transform(found, lambda k: k.bitwiseAND(mask)))
            return let(starts, lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(window).cast("long"), F.get(p, i + 1) - x)),
                F.lit(0).cast("long"), lambda total, n: total + n))

        keys = F.sort_array(F.transform(F.sequence(F.lit(0), count - 1), key))
        return F.when(count >= 2, let(keys, of_keys)).otherwise(F.lit(0).cast("long"))

    words = F.filter(F.split(text, SPACE + "+", -1), lambda w: w != "")
    return F.coalesce(let(words, of_words), F.lit(0).cast("long"))
