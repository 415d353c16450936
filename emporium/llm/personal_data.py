"""Personal data in texts: patterns for well-formed cases, a character tagger for the rest."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.batches import by_text_bytes
from emporium.llm.sequence_tagger import BEGIN, INSIDE, Tagger, encode

KINDS = ("email", "ip", "card", "phone", "other")  # the tagger adds "other"
WINDOW = 64
STEP = 32
LEAST_GAIN = 6.0  # log-odds from which the tagger's spans count
SAMPLE_WINDOWS = 2000  # training windows gathered on the driver, at most
BATCH_WINDOWS = 2048

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

# Possessive runs and the look-behind keep long runs of digits linear.
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")  # every kind holds a digit or an at sign
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Well-formed personal data, leftmost first and without overlap within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        begin, host = at, HOST.match(text, at + 1)
        while host and begin > last and text[begin - 1] in NAME:
            begin -= 1
        if begin < at:
            last = host.end()
            found.append((begin, last, "email"))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign.

    A span needs one of these, so no other window can add any.
    """
    starts, at = [], MARK.search(text)
    while at:
        block = at.start() // STEP
        starts += [s for s in (STEP * (block - 1), STEP * block) if s >= 0 and (not starts or s > starts[-1])]
        at = MARK.search(text, STEP * (block + 1))
    return starts


def _reworded(text: str, spans: list, turn: int) -> tuple[str, list]:
    """The same personal data in a spelling that the patterns don't know."""
    out, marks, last = [], [], 0
    for begin, end, kind in spans:
        if begin < last:
            continue
        found = text[begin:end]
        if kind == "email":
            found = found.replace("@", (" @ ", "(@)")[turn % 2])
        elif kind == "phone":
            found = found.lstrip("+") if turn % 2 else re.sub(r"^\+[0-9]+ *", "", found)
        elif kind == "card":
            digits = re.sub("[ -]", "", found)
            found = "  ".join(digits[i:i + 4] for i in range(0, len(digits), 4))
        out += [text[last:begin], found]
        start = sum(map(len, out)) - len(found)
        marks.append((start, start + len(found), kind))
        last = end
    return "".join([*out, text[last:]]), marks


def labelled_windows(texts: list[str]) -> tuple[list[str], list[list[tuple[int, int]]]]:
    """Training windows cut around marks, labelled by the patterns, each also in other spellings."""
    windows, labels = [], []
    for number, text in enumerate(texts):
        spans = pattern_spans(text)
        for version, marks in [(text, spans), _reworded(text, spans, number)][:2 if spans else 1]:
            windows.append(version[:WINDOW])
            labels.append([(b, min(e, WINDOW)) for b, e, _ in marks if b < WINDOW])
    return windows, labels


def train_tagger(windows: list[str], labels: list[list[tuple[int, int]]]) -> Tagger:
    """Fit a tagger to windows of text and the (begin, end) spans in each."""
    tags = np.zeros((len(windows), WINDOW), np.int64)
    for row, spans in enumerate(labels):
        for begin, end in spans:
            if not tags[row, begin:end].any():
                tags[row, begin:end] = INSIDE
                tags[row, begin] = BEGIN
    return Tagger().fit(encode(windows, WINDOW), tags)


def sample_windows(docs: DataFrame, limit: int = SAMPLE_WINDOWS) -> list[str]:
    """Up to ``limit`` windows with a digit or an at sign, drawn by a hash from all texts."""
    def cut(batches):
        for batch in batches:
            found = [text[max(0, s):s + WINDOW + STEP] for text in batch.column(0).to_pylist() for s in window_starts(text)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["piece"])
    pieces = docs.select("text").where(F.col("text").rlike("[0-9@]")).mapInArrow(cut, "piece string")
    return [r["piece"] for r in pieces.orderBy(F.xxhash64("piece"), "piece").limit(limit).collect()]


def all_spans(texts: list[str | None], tagger: Tagger | None) -> list[list[tuple[int, int, str]]]:
    """Spans of every whole text, as (begin, end, kind) in text order.

    The tagger reads overlapping windows.  Of spans that overlap, over all
    windows of a text, the one with the largest gain stays; the patterns' spans
    always stay.
    """
    found, jobs = [], []
    for row, text in enumerate(texts):
        text = text or ""
        marked = bool(MARK.search(text))
        found.append(pattern_spans(text) if marked else [])
        if marked and tagger:
            jobs += [(row, s) for s in window_starts(text)]
    added: dict[int, list] = {}
    for i in range(0, len(jobs), BATCH_WINDOWS):
        part = jobs[i:i + BATCH_WINDOWS]
        for job, begin, end, gain in tagger.decode(encode([texts[r][s:s + WINDOW] for r, s in part], WINDOW)):
            row, start = part[job]
            begin, end = start + begin, min(start + end, len(texts[row]))
            if gain >= LEAST_GAIN and MARK.search(texts[row], begin, end):
                added.setdefault(row, []).append((gain, begin, end))
    for row, spans in added.items():
        taken = np.zeros(len(texts[row]) + 1, bool)
        for begin, end, _ in found[row]:
            taken[begin:end] = True
        for _, begin, end in sorted(spans, key=lambda s: (-s[0], s[1])):
            if not taken[begin:end].any():
                taken[begin:end] = True
                found[row].append((begin, end, "other"))
        found[row].sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return found


def learned_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger trained on a bounded sample of ``docs``; None if no text has a digit or an at sign."""
    windows, labels = labelled_windows(sample_windows(docs))
    return train_tagger(windows, labels) if windows else None


def find_personal_data(docs: DataFrame, tagger: Tagger | None, keep: list[str | Column]) -> DataFrame:
    """Add ``spans``, a list of (kind, start, end) in code points, to the columns ``keep``.

    A null or empty text has no spans; repeated rows are read as often as they
    occur; an empty table gives no rows.
    """
    shape = docs.select(*keep).schema

    def read(batches):
        for batch in by_text_bytes(batches, len(shape)):
            spans = all_spans(batch.column(batch.num_columns - 1).to_pylist(), tagger)
            listed = [[{"kind": k, "start": b, "end": e} for b, e, k in s] for s in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(listed, kind)], names=[*shape.names, "spans"])

    return docs.select(*keep, docs["text"]).mapInArrow(read, T.StructType([*shape.fields, T.StructField("spans", SPANS)]))


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Put ``<kind>`` in place of every span; all other columns and repeated rows stay as they are.

    A null or empty text stays so, and an empty table gives no rows.
    """
    at = docs.columns.index("text")

    def replace(batches):
        for batch in by_text_bytes(batches, at):
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(all_spans(texts, tagger)):
                last, out = 0, []
                for begin, end, kind in spans:
                    if end > last:
                        out += [texts[row][last:max(begin, last)], f"<{kind}>" if begin >= last else ""]
                        last = end
                if spans:
                    texts[row] = "".join([*out, texts[row][last:]])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
