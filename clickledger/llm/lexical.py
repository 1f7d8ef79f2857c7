"""Ranked full-text search over documents grouped by their length normaliser.

Documents whose normaliser is equal form a stratum.  Within one, a term weighs the same in every
document that has it equally often, so postings are kept by term and frequency, and each weight is
worked out once for all of them.  The highest frequency of each term bounds what any document of
the stratum can score.  Strata are visited from the highest bound down, and a query leaves out
those that cannot reach the documents it already has.

Large strata are split into blocks of documents, so no task or row grows with a stratum.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import stored

BLOCK = 4096  # documents in one row of an index
PART = 8 << 20  # bytes of query text that every task holds at once
# Letters A-Z in lower case, digits, a-z and all bytes above ASCII as they are, a space for the rest.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
INDEX = "m long, ids array<long>, terms array<string>, tfs array<int>, counts array<int>, docs array<int>"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


def counted(docs: DataFrame, vocabulary: set[bytes]) -> DataFrame:
    """``doc_id, n, terms, tfs``: the number of all terms, and how often each term of the vocabulary occurs."""
    def count(batches):
        for batch in batches:
            lengths, sizes, found, tfs = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms(text)
                own = Counter(filter(vocabulary.__contains__, words))
                lengths.append(len(words))
                sizes.append(len(own))
                found += own
                tfs += own.values()
            at = pa.array(np.cumsum([0, *sizes]), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array(lengths, pa.int64()),
                "terms": pa.ListArray.from_arrays(at, pa.array(found, pa.binary()).cast(pa.string())),
                "tfs": pa.ListArray.from_arrays(at, pa.array(tfs, pa.int32()))})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<string>, tfs array<int>")


def _lists(values: np.ndarray, kind: pa.DataType, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values, kind))


def _strata(batches, most: int):
    """Rows sorted by normaliser into blocks of at most ``most`` documents with their postings."""
    for batch in batches:
        if not batch.num_rows:
            continue
        m = batch.column("m").to_numpy()
        # A block ends where the normaliser changes or it is full.
        run = np.flatnonzero(np.r_[True, m[1:] != m[:-1]])
        place = np.arange(len(m)) - np.repeat(run, np.diff(np.r_[run, len(m)]))
        first = np.flatnonzero(place % most == 0)
        block = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(m)]))
        doc = np.repeat(np.arange(len(m)), pc.list_value_length(batch.column("terms")).to_numpy())
        names = batch.column("terms").flatten().dictionary_encode()
        code, tf = names.indices.to_numpy(), batch.column("tfs").flatten().to_numpy()
        order = np.lexsort((doc, tf, code, block[doc]))
        key = np.stack([block[doc], code, tf])[:, order]
        new = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
        postings, ends = np.cumsum(np.bincount(key[0, new], minlength=len(first))), np.r_[first[1:], len(m)]
        yield pa.RecordBatch.from_pydict({
            "m": pa.array(m[first]), "ids": pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), batch.column("doc_id")),
            "terms": pa.ListArray.from_arrays(pa.array(np.r_[0, postings], pa.int32()), names.dictionary.take(pa.array(key[1, new]))),
            "tfs": _lists(key[2, new], pa.int32(), postings),
            "counts": _lists(np.diff(np.r_[new, len(order)]), pa.int32(), postings),
            "docs": _lists((doc - first[block[doc]])[order], pa.int32(), np.cumsum(np.bincount(key[0], minlength=len(first))))})


def index(found: DataFrame, documents: int, total: int) -> DataFrame:
    """Documents with counted terms as blocks of equal normaliser, postings by term and frequency.

    ``documents`` and ``total`` are the number of documents with a term and of all their terms.
    """
    m = F.lit(50) + F.expr(f"(50 * n * {documents}L) div {max(total, 1)}L")
    spread = found.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("m", m).repartitionByRange("m", F.xxhash64("doc_id"))
    most = BLOCK
    return spread.sortWithinPartitions("m").mapInArrow(lambda batches: _strata(batches, most), INDEX)


class Queries:
    """Terms and weights of a bounded set of queries, and the best documents that a task has found for each."""

    def __init__(self, wanted: list[list[bytes]], weights: dict[bytes, int], k: int):
        self.names = pa.array([t.decode() for t in weights], pa.string())
        number = {t: i for i, t in enumerate(weights)}
        self.weights, self.k = np.array([*weights.values()], np.int64), k
        self.terms = [np.array(sorted(number[t] for t in own if t in number), np.int64) for own in wanted]
        self.some = np.array([i for i, own in enumerate(self.terms) if len(own)], np.int64)
        self.flat = np.concatenate([self.terms[i] for i in self.some]) if len(self.some) else np.zeros(0, np.int64)
        self.starts = np.cumsum([0, *[len(self.terms[i]) for i in self.some]])[:-1]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]

    def visit(self, batch: pa.RecordBatch) -> None:
        """Search the strata of a batch, each query in the order of their bounds."""
        strata = [Stratum(self, row) for row in zip(*[batch.column(c) for c in ("m", "ids", "terms", "tfs", "counts", "docs")])]
        bounds = np.array([np.add.reduceat(s.most[self.flat], self.starts) for s in strata])
        for column, query in enumerate(self.some):
            for at in np.argsort(-bounds[:, column], kind="stable"):
                scores, ids = self.best[query]
                bound = bounds[at, column]
                # An equal score can still win by its smaller number.
                if bound <= 0 or len(scores) == self.k and bound < scores[-1]:
                    break
                more, others = strata[at].score(self.terms[query])
                scores, ids = np.r_[scores, more], np.r_[ids, others]
                order = np.lexsort((ids, -scores))[:self.k]
                self.best[query] = scores[order], ids[order]


class Stratum:
    """One block of an index, its postings weighed for a set of queries."""

    def __init__(self, queries: Queries, row: tuple):
        m, self.ids = row[0].as_py(), row[1].values.to_numpy()
        code = pc.fill_null(pc.index_in(row[2].values, value_set=queries.names), -1).to_numpy().astype(np.int64)
        tf, count, self.docs = (x.values.to_numpy().astype(np.int64) for x in row[3:])
        tfs, which = np.unique(tf, return_inverse=True)
        weight = np.where(code >= 0, queries.weights[code], 0) * (10 ** 9 * tfs // (1000 * tfs + 20 * m))[which]
        self.weight = np.repeat(weight, count)
        ends = np.cumsum(count)
        size = len(queries.weights)
        self.most, self.first, self.last = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
        # Postings of a term lie together, rising in frequency and so in weight.
        opens, closes = np.r_[True, code[1:] != code[:-1]] & (code >= 0), np.r_[code[1:] != code[:-1], True] & (code >= 0)
        self.most[code[closes]], self.last[code[closes]] = weight[closes], ends[closes]
        self.first[code[opens]] = (ends - count)[opens]

    def score(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores above 0 and numbers of the documents that hold any of the terms."""
        spans = [slice(a, b) for a, b in zip(self.first[wanted], self.last[wanted]) if b > a]
        # Sums stay far below 2 ** 53, so doubles hold them exactly.
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]))
        hit = np.flatnonzero(scores)
        return scores[hit].astype(np.int64), self.ids[hit]


def _search(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    spark = docs.sparkSession
    wanted = [set(terms(text)) for _, text in queries]
    found = stored(counted(docs, set().union(*wanted)), "term-counts")
    size = found.agg(F.count(F.when(F.col("n") > 0, 1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most the queries' own terms
    weights = {r["term"].encode(): math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * r["count"] + 1))) for r in holding}
    shared = spark.sparkContext.broadcast((wanted, weights))

    def visit(batches):
        own = Queries(*shared.value, k)
        for batch in batches:
            if batch.num_rows and len(own.some):
                own.visit(batch)
        sizes = [len(scores) for scores, _ in own.best]
        yield pa.RecordBatch.from_pydict({"query": pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64()),
                                          "doc_id": pa.array(np.concatenate([ids for _, ids in own.best]), pa.int64()),
                                          "score": pa.array(np.concatenate([scores for scores, _ in own.best]), pa.int64())})
    hits = index(found, size["documents"], size["total"]).mapInArrow(visit, "query long, doc_id long, score long")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query long, item_id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query.

    Rows of ``queries`` with the same item_id are one query with the terms of all.  A null text has no
    terms, and a query without terms finds nothing.  Documents without doc_id count in the statistics but
    are not returned; rows that share one are ranked each by itself.  Every task holds the queries' terms, so
    queries with more than ``PART`` bytes of text are searched in several passes.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    asked = asked.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").cast("binary").alias("text"))
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART
    out = None
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        found = _search(docs, [(r["item_id"], bytes(r["text"])) for r in rows], k)
        out = found if out is None else out.unionByName(found)
    return out
