"""The language model against a plain Python version over small rows.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickledger.llm import kneser_ney as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(LOWER)) + [None]


class Plain:
    """Counts in dictionaries and sums over them."""

    def __init__(self, texts):
        seen = [split(t) for t in texts]
        self.words = Counter(w for t in seen for w in t)
        self.pairs = Counter(p for t in seen for p in zip([None, *t], t))
        self.before = Counter(b for _, b in self.pairs)
        self.after, self.alone = self.by(self.pairs), self.by(self.before)

    @staticmethod
    def by(counts):
        n = Counter(counts.values())
        if not (n[1] and n[2] and n[3]):
            return 0, 0.5, 1.0, 1.5
        y = n[1] / (n[1] + 2 * n[2])
        return 0, *[min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1 * k), k) for k in (1, 2, 3)]

    def single(self, b):
        total = sum(self.before.values())
        spare = sum(self.alone[min(n, 3)] for n in self.before.values()) / total
        return (self.before[b] - self.alone[min(self.before[b], 3)]) / total + spare / (len(self.words) + 1)

    def chance(self, a, b):
        following = {y: n for (x, y), n in self.pairs.items() if x == a}
        if not following:
            return self.single(b)
        n, total = following.get(b, 0), sum(following.values())
        return (n - self.after[min(n, 3)]) / total + sum(self.after[min(x, 3)] for x in following.values()) / total * self.single(b)

    def score(self, text):
        t, size = split(text), sum(self.words.values())
        return (len(t), sum(w in self.words for w in t), sum(math.log10((self.words[w] + 1) / (size + len(self.words) + 1)) for w in t),
                sum(math.log10(self.chance(a, b)) for a, b in zip([None, *t], t)))


def test_scores_equal_the_plain_version(docs, monkeypatch):
    monkeypatch.setattr(lm, "FILE", 25)  # several files of words and of pairs
    rng = random.Random(5)
    words = ["The", "the", "été", "漢字", "x\x1cy", "\x85", "ÀB"] + [f"w{i}" for i in range(60)]
    text = lambda: rng.choice([" ", "\t", " \n "]).join(rng.choices(words, weights=[40] * 7 + [60 / (i + 1) for i in range(60)], k=rng.randrange(12)))
    rows = [(i, text()) for i in range(150)] + [(None, " the end "), (1, None), (1, None), (2, ""), (3, "a" * 3000)]
    plain, model = Plain([t for _, t in rows]), lm.fit(docs(rows).repartition(3))
    assert (model.size, model.different) == (sum(plain.words.values()), len(plain.words))
    for context in ("the", "w3", None, "never seen"):
        assert sum(plain.chance(context, b) for b in [*plain.words, "unknown"]) == pytest.approx(1)
    asked = rows + [(900, "never seen words the w3 never"), (901, "W3 THE")]
    got = docs(asked).select("text", lm.score(F.col("text"), model).alias("s")).collect()
    for r in got:
        want = plain.score(r["text"])
        assert tuple(r["s"])[:2] == want[:2]
        assert tuple(r["s"])[2:] == pytest.approx(want[2:], rel=1e-9)


def test_text_like_the_training_texts_scores_higher(docs):
    rng = random.Random(2)
    chain = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text():
        out = [rng.choice("abcdefghij")]
        while len(out) < 40:
            out.append(rng.choice(chain[out[-1]]))
        return " ".join(out)
    model = lm.fit(docs([(i, text()) for i in range(200)]))
    held = text()
    mixed = " ".join(rng.sample(held.split(), 40))
    scores = {r["doc_id"]: r["score"] for r in docs([(1, held), (2, mixed)]).select("doc_id", lm.score(F.col("text"), model)["score"].alias("score")).collect()}
    assert scores[1] > scores[2] + 10


def test_empty_tables(docs):
    model = lm.fit(docs([]))
    assert docs([(1, "a b")]).select(lm.score(F.col("text"), model).alias("s")).first()["s"][:2] == (3, 0)
    assert docs([]).select(lm.score(F.col("text"), model)).count() == 0
