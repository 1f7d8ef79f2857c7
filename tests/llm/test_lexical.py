"""Ranked search against a plain Python version over small rows.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from clickledger.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, queries, k):
    found = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, own in wanted.items():
        scored = []
        for i, c in found:
            m = 50 + 50 * c.total() * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [4096, 3])
def test_search_equals_the_plain_version(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK", block)
    rng = random.Random(11)
    words = ["the", "of", "Ärger", "x1", "été", "漢字"] + [f"w{i}" for i in range(40)]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights=[90, 60] + [9] * 44, k=n))
    rows = [(i, text(rng.choice([0, 1, 5, 5, 5, 30, 200]))) for i in range(300)]
    rows += [(i, "the same words of each copy w1") for i in range(300, 420)] + [(None, "w1 w2"), (500, None), (500, "w1"), (500, "w1"), (501, "é" * 5000)]
    queries = [(i, text(12)) for i in range(8)] + [(8, None), (9, "nowhere"), (10, "The W1"), (10, "The W1"), (11, "!?"), (None, "w3")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical.search(docs(rows).repartition(3), asked, k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(rows, queries, 10)


def test_many_queries_are_searched_in_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical, "PART", 40)
    rows, queries = [(i, f"w{i % 7} w{i % 3}") for i in range(50)], [(i, f"w{i} and more text") for i in range(6)]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, lexical.search(docs(rows), asked, k=5).collect()), key=str) == plain_search(rows, queries, 5)


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert lexical.search(docs([(1, "a")]), nothing).count() == 0
    assert lexical.search(docs([]), spark.createDataFrame([(1, "a")], nothing.schema)).count() == 0
