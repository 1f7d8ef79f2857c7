"""Short licence notices found in texts despite a few edits.

A notice that may differ in ``k`` letters is split into ``k + 1`` pieces: one of them must occur
unchanged.  All pieces are looked up at once; where one occurs, the ``regex`` library's
bounded-error matching checks the notice around it and gives the edits and the span.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {i: i + 32 for i in range(65, 91)}


@dataclass(frozen=True)
class Notice:
    """Words of a notice, the label it stands for and the edits it may have."""

    phrase: str
    label: str
    edits: int = 0


NOTICES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("licensed under the apache license", "apache", 3),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("released into the public domain", "public-domain", 3),
)

FOUND = ("n_words long, spans array<struct<label: string, phrase: string, first_word: long, n_words: long, "
         "edits: int, found: string>>")


def free(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """True if no place in ``taken``, sorted and apart from each other, overlaps ``start`` to ``end``."""
    i = bisect_left(taken, (end,))
    return i == 0 or taken[i - 1][1] <= start


def gaps(taken: list[tuple[int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` that no place in ``taken``, sorted and apart from each other, covers."""
    i = bisect_left(taken, (start,))
    i -= i > 0 and taken[i - 1][1] > start
    while i < len(taken) and taken[i][0] < end:
        if taken[i][0] > start:
            yield start, taken[i][0]
        start, i = taken[i][1], i + 1
    if start < end:
        yield start, end


class Scanner:
    """Finds notices in a text of single-spaced lower-case words."""

    def __init__(self, notices: Iterable[Notice]):
        self.notices = list(notices)
        self.seeds = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, notice in enumerate(self.notices):
            size = len(notice.phrase)
            cuts = [size * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice.phrase[a:b], []).append((n, a))
        for piece, of in pieces.items():
            self.seeds.add_word(piece, (len(piece), of))
        self.seeds.make_automaton()
        self.patterns = [regex.compile(rf"(?b)(?:{regex.escape(x.phrase)}){{e<={x.edits}}}")
                         for x in self.notices]

    def spans(self, line: str) -> list[tuple[int, int, int, int]]:
        """Notice number, start, end and edits of every place, by start.  Exact places are never hidden by others."""
        exact, near = set(), {}
        for last, (size, of) in self.seeds.iter(line):
            for n, offset in of:
                notice, start = self.notices[n], last + 1 - size - offset
                end = start + len(notice.phrase)
                whole = start >= 0 and (start == 0 or line[start - 1] == " ") and line[end:end + 1] in ("", " ")
                if whole and line.startswith(notice.phrase, start):
                    exact.add((n, start, end, 0))
                elif notice.edits:
                    near.setdefault((n, max(0, start - notice.edits)), end + notice.edits)
        taken = [[] for _ in self.notices]  # places of each notice, in order; they never overlap
        out = sorted(exact)
        for n, start, end, _ in out:
            taken[n].append((start, end))
        found = set()
        for (n, start), end in near.items():
            for a, b in gaps(taken[n], start, end):
                if b - a >= len(self.notices[n].phrase) - self.notices[n].edits and (hit := self.patterns[n].search(line, a, b)):
                    found.add((n, *hit.span(), max(1, sum(hit.fuzzy_counts))))  # unchanged inside longer words: one edit
        for span in sorted(found, key=lambda x: (x[3], x)):  # of overlapping places the closest stays
            n, start, end, _ = span
            if free(taken[n], start, end):
                insort(taken[n], (start, end))
                out.append(span)
        return sorted(out, key=lambda x: (x[1], x[0]))


def scan(docs: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """``doc_id, n_words, spans`` for every row of ``docs``.

    Words are runs of letters and digits, A-Z lower-cased.  A span has the notice's label and phrase,
    the word it starts at (from 0), its words, its edits and the text found.  Null and empty texts have none.
    """
    notices = tuple(notices)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        scanner, rows = Scanner(notices), []
        for text in texts:
            words = WORD.findall((text or "").translate(CAPITALS))
            line, spans, at, before = " ".join(words), [], 0, 0
            for n, start, end, edits in scanner.spans(line):
                before, at = before + line.count(" ", at, start), start
                spans.append((scanner.notices[n].label, scanner.notices[n].phrase, before,
                              line.count(" ", start, end) + 1, edits, line[start:end]))
            rows.append((len(words), spans))
        return pd.DataFrame(rows, columns=["n_words", "spans"])

    return docs.select("doc_id", find("text").alias("_found")).select("doc_id", "_found.*")
