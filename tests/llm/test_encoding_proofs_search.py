"""Byte pairs against the tokenizers library, hash trees and ranked search against brute force."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import byte_pairs, lexical_search, merkle_manifest

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no tokenizer files")


# Made-up texts: white space of all kinds, marks, other scripts, a special token, a long run without spaces.
TEXTS = [None, "", " ", "It's  the end\n\n of l'été, isn't it?", "tab\tand\x1c\x85 odd　spaces ", "१२ⅷ 漢字かな 🙂🙂", "a<|endoftext|> b",
         "ab" * 40_000, "naïve coöperation " * 3_000, "same", "same"]


@needs_vocabulary
def test_ids_and_texts_equal_the_library(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    encoded = byte_pairs.encode(docs, VOCABULARY, ["doc_id"])
    for row in byte_pairs.decode(encoded, VOCABULARY).collect():
        expected = known.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == known.decode(expected, skip_special_tokens=False) == (TEXTS[row.doc_id] or "")
    assert byte_pairs.encode(docs.limit(0), VOCABULARY, ["doc_id"]).count() == 0


@needs_vocabulary
def test_ids_of_random_characters_equal_the_library():
    from tokenizers import Tokenizer

    known, memo, draw = Tokenizer.from_file(VOCABULARY), byte_pairs.Memo(byte_pairs.Vocabulary(VOCABULARY)), np.random.default_rng(5)
    for size in draw.integers(0, 60, 2000):
        text = "".join(draw.choice(list("aeinorst 'dl\n\t.,é漢1२<|>"), size))
        assert np.frombuffer(memo.encoded(text), "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1:(at ^ 1) + 1]
        at //= 2
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 1100, "de": 513, "": 512, None: 3, "é": 1, "z": 7}])
def test_hash_tree_equals_plain_levels(spark, sizes):
    rows = [(tree, None if i == 0 else 10 * i - 500, sha(str(tree), str(i))) for tree, n in sizes.items() for i in range(n)]
    forged = {digest for _, i, digest in rows if i and i % 70 == 0}
    table = spark.createDataFrame([(*r, sha("forged") if r[2] in forged else r[2]) for r in rows],
                                  "tree string, name long, digest string, claimed string")
    found = {r.digest: r for r in merkle_manifest.prove(table).collect()}
    trees = sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))
    levels = {t: tree_of([d for tree, _, d in rows if tree == t]) for t in trees}
    top = tree_of([levels[t][-1][0] for t in trees])
    assert len(found) == len(rows)
    for number, tree in enumerate(trees):
        for at, (_, name, digest) in enumerate(r for r in rows if r[0] == tree):
            row = found[digest]
            assert (row.tree, row.name, row.subroot, row.root) == (tree, name, levels[tree][-1][0], top[-1][0])
            assert [s[1:] for s in row.path if s != "="] == siblings(levels[tree], at) + siblings(top, number)
            assert merkle_manifest.fold(digest, row.path) == row.root
            assert (row.folded_root == row.root) == (digest not in forged)


def test_hash_tree_of_odd_rows(spark):
    table = spark.createDataFrame([("a", 1, sha("x"), None)] * 3, "tree string, name long, digest string, claimed string")
    found = merkle_manifest.prove(table).collect()
    pair = sha(sha("x"), sha("x"))
    assert [(r.root, r.folded_root) for r in found] == [(sha(pair, sha(sha("x"))), None)] * 3
    assert merkle_manifest.prove(table.limit(0)).count() == 0


def test_a_leaf_tells_null_from_text(spark):
    table = spark.createDataFrame([(1, None), (1, "-"), (1, "é")], "a int, b string")
    found = [r[0] for r in table.select(merkle_manifest.digest_of(F.col("a"), F.col("b"))).collect()]
    assert found == [sha("1:1", "-"), sha("1:1", "1:-"), sha("1:1", "2:é")]


WORD = re.compile(r"(?:[0-9A-Za-z]|[^\x00-\x7F])+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def best_matches(docs, queries, k):
    """Every document's score for every query, worked out one by one."""
    counted = [(i, Counter(words_of(t))) for i, t in docs if words_of(t)]
    lengths = [sum(c.values()) for _, c in counted]
    holding = Counter(w for _, c in counted for w in c)
    found = defaultdict(list)
    for query_id, text in queries:
        for (doc_id, counts), n in zip(counted, lengths):
            score = 0
            for word in words_of(text):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[word] + 1)))
                score += weight * (10**9 * counts[word] // (1000 * counts[word] + 12 * (75 + 25 * n * len(counted) // sum(lengths))))
            if score > 0:
                found[query_id].append((-score, doc_id))
        found[query_id] = [(rank, d, -s) for rank, (s, d) in enumerate(sorted(found[query_id])[:k], 1)]
    return {(q, *row) for q, rows in found.items() for row in rows}


def test_search_equals_scoring_every_document(spark):
    draw = np.random.default_rng(9)
    vocabulary = [f"{a}{b}" for a in "bcdfgé" for b in "aeiouÄ1"]
    chance = 1 / np.arange(2, len(vocabulary) + 2)

    def text(n):
        return " ".join(draw.choice(vocabulary, n, p=chance / chance.sum()))

    docs = [(i, text(draw.integers(1, 60))) for i in range(900)]
    docs += [(900 + i, docs[7][1]) for i in range(30)] + [(950, None), (951, ""), (952, "?! ."), (953, text(60_000)), (954, "BA, ba; Ba")]
    queries = [(i, text(draw.integers(1, 30))) for i in range(25)] + [(30, None), (31, "unknown words"), (32, docs[7][1]), (33, "ba BA")]
    tables = [spark.createDataFrame(docs, "doc_id long, text string").withColumn("query_id", F.lit(1)),
              spark.createDataFrame([*queries, queries[0]], "query_id long, text string")]
    found = lexical_search.search(*tables, 12).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == best_matches(docs, queries, 12)
    assert lexical_search.search(tables[0].limit(0), tables[1], 12).count() == 0
    assert lexical_search.search(tables[0], tables[1].limit(0), 12).count() == 0
