"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed to a fixed number of slots.  Each slot is scaled
by the logarithm of how much more often toxic texts have it than others, and a logistic
regression weighs the scaled slots.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
LENGTHS = (4, 5)
SPACES = re.compile(rb"[^a-z\x80-\xff]+")


def slots(text: str | None, size: int = 1 << 20) -> np.ndarray:
    """The distinct slots of a text's n-grams, ascending.  Letters count in lower case, all else as one space."""
    data = b" " + SPACES.sub(b" ", (text or "").lower().encode("utf-8", "surrogatepass")) + b" "
    seen = np.zeros(SLOTS, bool)
    for start in range(0, len(data), size):
        part = np.frombuffer(data[start:start + size + max(LENGTHS) - 1], np.uint8).astype(np.uint32)
        for n in LENGTHS:
            if len(part) >= n:
                h = np.full(len(part) - n + 1, n, np.uint32)
                for i in range(n):
                    h = (h ^ part[i:len(part) - n + 1 + i]) * np.uint32(0x01000193)
                seen[(h ^ h >> 15) & (SLOTS - 1)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class Classifier:
    """Weight of every slot, already scaled by its ratio, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these slots is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum() / np.sqrt(max(1, len(found))), -50, 50))))


def train(found: list[np.ndarray], toxic: np.ndarray, strength: float = 1e-4, steps: int = 80) -> Classifier:
    """Fit ratios and weights.  Texts of one kind only give every text the same score."""
    if not len(toxic) or toxic.all() or not toxic.any():
        return Classifier(np.zeros(SLOTS), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))))
    counts = np.ones((2, SLOTS))
    for f, t in zip(found, toxic):
        counts[int(t), f] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[(counts[0] + counts[1] < 8) | (np.abs(ratio) < 0.5)] = 0  # too rare or too even to tell
    length = np.array([max(1, len(f)) for f in found])
    found = [f[ratio[f] != 0] for f in found]
    row, slot = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    value = (ratio[slot] / np.sqrt(length[row])).astype(np.float32)
    w, b, speed_w, speed_b = np.ones(SLOTS), 0.0, np.zeros(SLOTS), 0.0
    scale = 4 / (np.bincount(row, value ** 2, len(found)).mean() + 1)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * w[slot], len(found)) + b, -50, 50))) - toxic
        speed_w = 0.9 * speed_w - scale * (np.bincount(slot, value * miss[row], SLOTS) / len(found) + strength * (w - 1))
        speed_b = 0.9 * speed_b - scale * miss.mean()
        w, b = w + speed_w, b + speed_b
    return Classifier(w * ratio, float(b))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 2000) -> Classifier:
    """Train on at most ``most`` toxic and twice as many other labelled documents, drawn by a hash of their id.

    ``usable`` says which rows of ``labels`` (doc_id, toxic) may be learnt from.  Rows without id or
    label are left out.  The sample is bounded, so it is broadcast, and its slots go to the driver.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)")
    known = (known if usable is None else known.where(usable)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in ((0, 2 * most), (1, most))]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1]).withColumnRenamed("toxic", "_toxic")), "doc_id")

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([slots(t).tobytes() for t in texts], dtype=object)
    rows = sample.select("_toxic", packed("text").alias("slots")).collect()
    return train([np.frombuffer(r["slots"], np.int32) for r in rows], np.array([r["_toxic"] for r in rows], dtype=float))


def score(text: Column, classifier: Classifier) -> Column:
    """Toxicity of every text, 0 to 1.  Null and empty texts get the score of a text without letters."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(slots(t)) for t in texts], dtype=float)
    return scored(text)
