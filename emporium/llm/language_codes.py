"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier on character
n-grams learns each bit; a text gets the language whose codeword loses least
against all bits, each weighted by how well it was learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 400  # expected number of training texts of a language
CHUNK_CHARACTERS = 500_000
CLOSE_CALL = 0.2  # least lead of the best language's probability over the next


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed 1- to 3-grams of letters and spaces, and whether a text has a letter.

    Counts are taken to the square root and scaled to length 1.  All characters of
    every text count, in portions, so memory doesn't grow with a text.
    """
    counts = np.zeros((len(texts), FEATURES), np.float32)
    letters = np.zeros(len(texts), bool)
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), CHUNK_CHARACTERS):
            # Two characters before the portion complete the n-grams that cross into it.
            part = text[max(0, start - 2):start + CHUNK_CHARACTERS].lower()
            codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
            letter = codes > 127
            letter |= (codes >= 97) & (codes <= 122)
            letters[row] = letters[row] or letter.any() and any(map(str.isalpha, part))
            codes = np.where(letter, codes, 32)
            grams = codes
            for n in range(3):
                if n:
                    grams = grams[:-1] * np.uint32(0x01000193) ^ codes[n:]
                mixed = (grams ^ np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(20)
                counts[row] += np.bincount(mixed, minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9), letters


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; any two rows differ in half of the bits or so.

    Rows of a Hadamard matrix without its constant column.
    """
    matrix = np.ones((1, 1))
    while len(matrix) < max(4, languages):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    codes = matrix[:languages, 1:]
    mixed = np.abs(codes.sum(0)) < languages  # bits that set languages apart
    return codes[:, mixed]


@dataclass
class LanguageModel:
    """Weights of the bit classifiers, the codewords and the bits' weights in decoding."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Decode: the less a codeword loses over all bits, the likelier its language."""
        margins = features @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        likely = np.exp(losses.min(1, keepdims=True) - losses)
        return likely / likely.sum(1, keepdims=True)


def fit(features: np.ndarray, labels: list[str], steps: int = 300, rate: float = 20.0) -> LanguageModel:
    """Fit one logistic classifier per bit by gradient descent; a fifth of the rows rates the bits."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    names = {name: i for i, name in enumerate(languages)}
    rows = np.array([names[x] for x in labels], int)
    target = codes[rows]
    # Every language weighs the same.
    weigh = 1 / np.bincount(rows, minlength=len(languages))[rows][:, None] / max(1, len(languages)) if len(rows) else 0
    weights, bias = np.zeros((features.shape[1], codes.shape[1])), np.zeros(codes.shape[1])
    trained = np.arange(len(rows)) % 5 != 0 if len(rows) >= 50 else np.ones(len(rows), bool)
    x, y, w = features[trained], target[trained], weigh[trained] if len(rows) else 0
    for _ in range(steps if codes.shape[1] else 0):
        slope = -y * w / (1 + np.exp(np.clip(y * (x @ weights + bias), -50, 50)))
        weights -= rate * (x.T @ slope + 1e-5 * weights)
        bias -= rate * slope.sum(0)
    held = ~trained if (~trained).any() else trained
    right = ((features[held] @ weights + bias) * target[held] > 0).mean(0) if len(rows) else np.ones(codes.shape[1])
    return LanguageModel(languages, codes, weights, bias, np.clip(2 * right - 1, 0.05, 1))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from a sample of ``docs`` (doc_id, text, lang), about ``per_language`` rows of each language.

    The sample is drawn by a hash of the row, so reruns agree.  Features are
    computed on the executors; the driver gets one vector per sampled row.
    Rows whose text or language is null are left out.
    """
    usable = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / count)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) / 1_000_000

    def vectors(frames):
        for frame in frames:
            features, letters = text_features(list(frame["text"]))
            yield pd.DataFrame({"lang": frame["lang"], "vector": [v.astype("<f4").tobytes() for v in features]})[letters]

    rows = usable.where(drawn < share).select("lang", "text").mapInPandas(vectors, "lang string, vector binary").collect()
    rows.sort(key=lambda r: (bytes(r["vector"]), r["lang"]))
    features = np.array([np.frombuffer(r["vector"], "<f4") for r in rows]).reshape(len(rows), FEATURES)
    return fit(features, [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, keep: list[str | Column]) -> DataFrame:
    """Add lang_pred, score and ambiguous to the columns ``keep`` of ``docs``.

    Reads nothing but ``text``.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if the model knows no language.
    ``ambiguous`` marks texts whose best two languages are close.
    """
    def predict(frames):
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000]
                features, letters = text_features(list(part["text"]))
                known = letters & bool(model.languages)
                best, lead, score = ["und"] * len(part), np.ones(len(part)), np.zeros(len(part))
                if known.any():
                    likely = np.zeros((len(part), len(model.languages) + 1))
                    likely[known, :-1] = model.probabilities(features[known])
                    order = np.sort(likely, axis=1)
                    best = [model.languages[i] if k else "und" for i, k in zip(likely[:, :-1].argmax(1), known)]
                    score, lead = order[:, -1], np.where(known, order[:, -1] - order[:, -2], 1)
                yield part.drop(columns="text").assign(lang_pred=best, score=score, ambiguous=lead < CLOSE_CALL)

    kept = docs.select(*keep, docs["text"].alias("text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop("text").schema]
    return kept.mapInPandas(predict, ", ".join([*fields, "lang_pred string", "score double", "ambiguous boolean"]))
