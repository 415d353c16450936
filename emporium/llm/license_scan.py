"""License notices in texts: winnowed fingerprints find candidates, an alignment confirms them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.words import FOLDED, Words, common_length, hashed_words, shingles, text_chunks

PERMISSION_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the Software.")
PERMISSION_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.")
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met")
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")

# Public wordings of notices, by license.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", BSD_OPENING),
    ("BSD-2-Clause", f"{BSD_OPENING}: {BSD_CLAUSES}"),
    ("BSD-3-Clause", f"{BSD_OPENING}: {BSD_CLAUSES} {BSD_THIRD_CLAUSE}"),
    ("ISC", "Released under the ISC License."),
    ("ISC", PERMISSION_ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", PERMISSION_MIT[:PERMISSION_MIT.index(", including")]),
    ("MIT", PERMISSION_MIT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
for _terms, _title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                       ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _reach in [("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        TEMPLATES += [(f"CC-{_terms}-{_version}", f"Licensed under CC {_terms} {_version}."),
                      (f"CC-{_terms}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_reach} License.")]
for _name, _kind, _version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                               ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    TEMPLATES += [(_name, f"This work is licensed under the GNU {_kind}General Public License, version {_version}."),
                  (_name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          f"{_kind}General Public License as published by the Free Software Foundation, either version {_version} "
                          "of the License")]

# Words that tell licenses apart, with what they stand for.  A notice must have
# those of its template and no others.
TELLING = {
    "apache": "apache", "bsd": "bsd", "gnu": "gnu", "isc": "isc", "mit": "mit", "mozilla": "mozilla",
    "affero": "affero", "lesser": "lesser",
    "nc": "nc", "noncommercial": "nc", "commercial": "nc",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd",
    "sa": "sa", "sharealike": "sa", "share": "sa",
}
# A digit after one of these words, or after the digit before it, belongs to a version.
VERSIONED = ["version", "v", "by", "attribution", "nc", "noncommercial", "commercial", "nd", "noderivatives", "noderivs",
             "derivatives", "sa", "sharealike", "alike"]
RUN_WORDS = 3
RUN_WINDOW = 2
COVERAGE = 0.8


def seeds(runs: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Places of the runs that are least in some ``window`` runs in a row of one text.

    A text of fewer runs has one seed.
    """
    chosen = np.zeros(len(runs), bool)
    if len(runs) >= window:
        least = np.lib.stride_tricks.sliding_window_view(runs, window).min(1)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        whole = text[:len(least)] == text[window - 1:]
        for offset in range(window):
            chosen[offset:offset + len(least)] |= whole & (runs[offset:offset + len(least)] == least)
    for row in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < window)):
        chosen[first[row] + runs[first[row]:first[row + 1]].argmin()] = True
    return np.flatnonzero(chosen)


class Index:
    """Inverted index from fingerprints to their templates and places."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names, self.words, postings = [], [], {}
        for number, (name, text) in enumerate(templates):
            words, runs, first = _runs(pa.array([text]))[0][1:]
            self.names.append(name)
            self.words.append(words.hashes)
            for place in seeds(runs, first, RUN_WINDOW):
                postings.setdefault(int(runs[place]), []).append((number, int(place)))
        self.postings = postings
        self.prints = np.array(sorted(postings), np.uint64)
        self.low = np.zeros(1 << 16, bool)  # by the lowest bits: rules out nearly all runs at once
        self.low[(self.prints & np.uint64(0xFFFF)).astype(int)] = True
        self.telling = dict(zip(_hashes(TELLING), TELLING.values()))
        self.kinds = set(_hashes(["affero", "lesser", "library"]))
        self.versioned = set(_hashes(VERSIONED))
        self.digits = dict(zip(_hashes("0123456789"), "0123456789"))
        self.marks = [self.marks_of(words) for words in self.words]

    def marks_of(self, words: np.ndarray) -> set[str]:
        """What the words say that tells licenses apart; a zero in a version doesn't count."""
        marks, version = set(), False
        for word in words.tolist():
            digit = self.digits.get(word)
            if digit is None:
                version = word in self.versioned
            elif version and digit != "0":
                marks.add(digit)
            if word in self.telling:
                marks.add(self.telling[word])
        return marks


def _hashes(words) -> list[int]:
    return _runs(pa.array([" ".join(words)]))[0][1].hashes.tolist()


def _runs(column: pa.Array) -> list[tuple[int, Words, np.ndarray, np.ndarray]]:
    hashed = ((row, hashed_words(data, offsets, FOLDED)) for row, data, offsets in text_chunks(column))
    return [(row, words, *shingles(words, RUN_WORDS)) for row, words in hashed]


def _notices(text: np.ndarray, hits: list[tuple[int, int]], index: Index) -> list[tuple[int, int, int, int]]:
    """(template, begin, end, common words) of the notices in one text's word hashes.

    ``hits`` pairs places of fingerprints with fingerprints.  Hits of a template
    that imply about the same beginning are aligned once.  Of notices that
    overlap, the one with the most common words stays.
    """
    starts: dict[int, set[int]] = {}
    for place, value in hits:
        for number, offset in index.postings[value]:
            starts.setdefault(number, set()).add(place - offset)
    found = []
    for number, begins in starts.items():
        words, last = index.words[number], None
        slack = max(2, len(words) // 5)
        for begin in sorted(begins):
            if last is not None and begin - last <= slack:
                continue
            last, low = begin, max(0, begin - slack)
            part = text[low:begin + len(words) + slack]
            common = common_length(words, part, 2 * slack + 1)
            if common >= COVERAGE * len(words):
                inside = np.flatnonzero(np.isin(part, words))
                # Trim to the shortest stretch that still has all common words.
                first, end = int(inside[0]), int(inside[-1]) + 1
                while common_length(words, part[first + 1:end], 2 * slack + 1) == common:
                    first += 1
                while common_length(words, part[first:end - 1], 2 * slack + 1) == common:
                    end -= 1
                # The word before "General Public License" can name another license.
                before = first > 0 and int(part[first - 1]) in index.kinds
                if index.marks_of(part[first - before:end]) == index.marks[number]:
                    found.append((number, low + first, low + end, common))
    kept: list[tuple[int, int, int, int]] = []
    for notice in sorted(found, key=lambda n: (-n[3], len(index.words[n[0]]), n)):
        if all(notice[2] <= k[1] or notice[1] >= k[2] for k in kept):
            kept.append(notice)
    return sorted(kept, key=lambda n: n[1])


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every license notice in every whole text: (doc_id, license, start, end, coverage).

    A notice holds at least 80% of a template's words in order, and exactly those
    of its words that tell licenses apart, such as versions and variants; case and
    punctuation don't count.  The opening that BSD licenses share, alone, is
    reported as the one with three clauses.  ``start`` and ``end`` are code points, ``coverage``
    is the matched share of the template.  The templates, a fixed list, go to
    every task.

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts have no
    notice; a null ``doc_id`` stays null; repeated rows are reported as often as
    they occur; an empty table gives no rows.
    """
    index = Index(TEMPLATES if templates is None else templates)

    def scan(batches):
        for batch in batches:
            rows = []
            for row, words, runs, first in _runs(batch.column(1)):
                likely = np.flatnonzero(index.low[(runs & np.uint64(0xFFFF)).astype(np.int64)])
                likely = likely[np.isin(runs[likely], index.prints)]
                text_of = np.searchsorted(first, likely, "right") - 1
                for text in np.unique(text_of):
                    hits = likely[text_of == text]
                    begin, end = words.first[text], words.first[text + 1]
                    start = words.offsets[text]
                    for number, a, b, common in _notices(words.hashes[begin:end], [(int(h - first[text]), int(runs[h])) for h in hits], index):
                        # UTF-8 bytes that continue a character don't count.
                        left = words.data[start:words.begins[begin + a]]
                        inside = words.data[words.begins[begin + a]:words.ends[begin + b - 1]]
                        at = int(((left & 0xC0) != 0x80).sum())
                        rows.append((batch.column(0)[row + int(text)].as_py(), index.names[number], at,
                                     at + int(((inside & 0xC0) != 0x80).sum()), common / len(index.words[number])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "license", "start", "end", "coverage"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, start long, end long, coverage double")
