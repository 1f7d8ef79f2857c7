"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes good, bad or abstains.  Expectation
maximisation over the counts of vote patterns estimates how often each rule is right, without
labels, and a document is kept when the posterior probability that it is good reaches a
threshold.  No single rule can reject a document that the others speak for.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.memory import give_back
from clickledger.session import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = regex.compile(r"[\p{L}\p{M}\p{N}]+")  # with their vowel signs and accents, and digits
# Up to three marks of ordinary prose beside a word, as speech has many of them.
MARK = r"[.,;:!?'\"()\-–—…“”„‘’‚«»‹›¿¡।॥،؛؟。、，！？：；「」『』]"
PROSE_MARKS = regex.compile(rf"(?<=[\p{{L}}\p{{M}}\p{{N}}]){MARK}{{1,3}}+(?!{MARK})|(?<!{MARK}){MARK}{{1,3}}+(?=[\p{{L}}\p{{N}}])")
# Thai to Myanmar, Khmer, kana and Han: scripts without spaces between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5

MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "n_lines": "long", "n_letters": "long", "n_other": "long", "n_capitals": "long",
            "spaced_chars": "long"}

# Each rule's ratio of two measures, the most that is good and the least that is bad.  Marks of prose, about
# 0.03 of ordinary text, are not among ``n_other``.
LIMITS = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.2),
    "repeats": ("n_repeat_words", "n_words", 0.05, 0.2),
    "lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "not_letters": ("n_other", "word_chars", 0.05, 0.09),
    "capitals": ("n_capitals", "n_letters", 0.2, 0.5),
    "long_words": ("spaced_chars", "n_words", 12.0, 20.0),
    "short_words": ("n_words", "word_chars", 0.35, 0.5),
}
RULES = list(LIMITS)


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice; exact."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    size = int(ids.max()) + 1
    key, bound = ids[:n], size
    for i in range(1, window):
        if bound * size >= 2 ** 63:  # renumber, so that the combined number stays exact
            _, key = np.unique(key, return_inverse=True)
            bound = n
        key, bound = key * size + ids[i:i + n], bound * size
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    hit = np.zeros(n + window, dtype=np.int32)
    twice = np.zeros(n, dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    np.add.at(hit, at, 1)
    np.add.at(hit, at + window, -1)
    return int(np.count_nonzero(np.cumsum(hit)))


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text; zeros for a null or empty one."""
    text = text or ""
    words = WORD.findall(text)
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    chars, letters = len(text) - sum(map(text.count, SPACES)), sum(map(len, LETTERS.findall(text)))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(ids),
            len(lines), letters, chars - letters - sum(map(len, PROSE_MARKS.findall(text))), sum(map(len, CAPITALS.findall(text))),
            chars - sum(map(len, UNSPACED.findall(text))))


def measures(text: Column) -> Column:
    """``measure`` of every text, as a struct."""
    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in MEASURES.items()))
    def measured(texts: pd.Series) -> pd.DataFrame:
        give_back()
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))
    return measured(text)


def votes(m: str) -> dict[str, Column]:
    """The vote of each rule on the measures in struct column ``m``: 1 good, -1 bad, 0 abstains."""
    out = {}
    for rule, (part, whole, good, bad) in LIMITS.items():
        ratio = F.col(f"{m}.{part}") / F.nullif(F.col(f"{m}.{whole}"), F.lit(0))
        out[rule] = F.when(ratio <= good, 1).when(ratio >= bad, -1).otherwise(0)
    return out


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and how often each rule's votes are right on good and on bad ones."""

    good: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def posterior(self, by_rule: dict[str, Column]) -> Column:
        """Probability that a document is good, given its votes."""
        logit = F.lit(float(np.log(self.good / (1 - self.good))))
        for vote, a, b in zip(by_rule.values(), self.on_good, self.on_bad, strict=True):
            logit = logit + F.when(vote > 0, float(np.log(a / (1 - b)))).when(vote < 0, float(np.log((1 - a) / b))).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> LabelModel:
    """Expectation maximisation over vote patterns (rows of 1, -1, 0) and their counts.

    A rule that sees nothing wrong says little, as a document can fail in other ways; so votes have one
    accuracy on good documents and another on bad ones.  The start, rules that rarely blame a good
    document, settles which class is the good one.  Without any pattern that start is returned.
    """
    good, on_good, on_bad = 0.8, np.full(len(RULES), 0.97), np.full(len(RULES), 0.4)
    up, down = patterns > 0, patterns < 0
    for _ in range(steps if len(counts) else 0):
        p = 1 / (1 + np.exp(-(np.log(good / (1 - good)) + up @ np.log(on_good / (1 - on_bad)) + down @ np.log((1 - on_good) / on_bad))))
        before, yes, no = on_good, counts * p, counts * (1 - p)
        # A few imagined votes like those of the start keep the estimates off 0 and 1.
        on_good = np.clip((yes @ up + 9.7) / (yes @ (up | down) + 10), 0.8, 0.995)
        on_bad = np.clip((no @ down + 4) / (no @ (up | down) + 10), 0.25, 0.98)
        good = float(np.clip(yes.sum() / counts.sum(), 0.05, 0.95))
        if np.abs(on_good - before).max() < 1e-9:
            break
    return LabelModel(good, tuple(map(float, on_good)), tuple(map(float, on_bad)))


def fit(measured: DataFrame, m: str = "measures") -> LabelModel:
    """The label model of a table with measures; only counts of vote patterns reach the driver."""
    by_rule = votes(m)
    rows = measured.select(*[v.alias(k) for k, v in by_rule.items()]).groupBy(*by_rule).count().collect()
    return estimate(np.array([r[:-1] for r in rows], dtype=float).reshape(-1, len(RULES)),
                    np.array([r[-1] for r in rows], dtype=float))


def base_failed(m: str) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows: never kept."""
    n, repeat = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (n < 10) | (100 * repeat > 20 * n)


def kept(m: str, model: LabelModel, threshold: float = 0.5) -> Column:
    """True for documents that pass the base rule and reach ``threshold`` by the votes."""
    return ~base_failed(m) & (model.posterior(votes(m)) >= threshold)


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` worth keeping, unchanged.  Null and empty texts are not."""
    measured = stored(docs.select(F.struct(*docs.columns).alias("row"), measures(F.col("text")).alias("measures")), "measured")
    return measured.where(kept("measures", fit(measured, "measures"), threshold)).select("row.*")
