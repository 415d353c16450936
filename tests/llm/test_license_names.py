"""Related licenses and versions keep their own names, and coverage equals a plain alignment."""

import random
import re

import pytest

from emporium.llm import license_scan as scan


def named(spark, texts):
    found = scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {i: [(r.license, r.coverage, texts[i][r.start:r.end]) for r in found if r.doc_id == i] for i in range(len(texts))}


def test_related_licenses(spark):
    given = [
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under CC BY 3.0", "CC-BY-3.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("licensed under cc by-nc-sa 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("It is licensed under the GNU Affero General Public License version 3", "AGPL-3.0"),
        ("This work is licensed under the GNU Library General Public License, version 2.", "LGPL-2.0"),
        (f"{scan.BSD_OPENING}: 1. {scan.BSD_CLAUSES.replace('disclaimer. ', 'disclaimer. 2. ')} THIS SOFTWARE", "BSD-2-Clause"),
        (f"{scan.BSD_OPENING}: * {scan.BSD_CLAUSES} * {scan.BSD_THIRD_CLAUSE}", "BSD-3-Clause"),
        (f"(MIT) {scan.PERMISSION_MIT} THE SOFTWARE IS PROVIDED", "MIT"), (scan.PERMISSION_ISC, "ISC"),
        ("Released under the Apache license.", None), ("Released under the old license.", None),
        ("This work is licensed under the GNU General Public License, version 7.", None), ("", None), (None, None),
    ]
    found = named(spark, [text for text, _ in given])
    assert [[n[0] for n in found[i]] for i in range(len(given))] == [[name] if name else [] for _, name in given]


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("seed", range(3))
def test_coverage_equals_a_plain_alignment(spark, seed):
    draw, texts = random.Random(seed), []
    for text in (scan.PERMISSION_MIT, scan.PERMISSION_ISC):
        words = text.split()
        for at in draw.sample(range(5, len(words) - 5), len(words) // 12):
            words[at] = draw.choice(["other", "", "two words"])
        texts.append(f"before it {' '.join(words)} after it")
    split = lambda t: re.findall(r"[a-z0-9]+", t.lower())
    for (i, notices), (name, template) in zip(named(spark, texts).items(), [("MIT", scan.PERMISSION_MIT), ("ISC", scan.PERMISSION_ISC)]):
        assert [(n[0], round(n[1], 9)) for n in notices] == [(name, round(plain_common(split(template), split(texts[i])) / len(split(template)), 9))]
