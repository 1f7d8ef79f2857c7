"""SimHash near-duplicates found by anchor points of a covering code.

A fingerprint has 64 bits.  Its first 46 are read as two words of the binary Golay code's space:
every 23-bit word lies within 3 bits of exactly one codeword, its anchor.  If two fingerprints
differ in at most ``t`` bits, one of them lies within 3 + t bits of the other's anchors.  So each
fingerprint is sent once to its own pair of anchors, visits every pair within covering radius plus
threshold, and is compared there.  No pair within the threshold can be missed.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.memory import give_back
from clickledger.operators.graph import components
from clickledger.session import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
BITS, RADIUS = 23, 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint: a bit is 1 if set in over half the shingles' hashes; 0 without words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    parts = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in parts), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """``fingerprint`` of every text, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        give_back()
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return printed(text)


@cache
def code_tables(threshold: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Syndromes of 23-bit words, and for each excess over the covering radius the error patterns by syndrome."""
    unit = []
    for i in range(BITS):
        r = 1 << i
        for j in range(i, 10, -1):
            r ^= (r >> j & 1) * (GENERATOR << j - 11)
        unit.append(r)
    syndrome = np.zeros(1 << BITS, np.int16)
    for i, s in enumerate(unit):
        syndrome[1 << i:2 << i] = syndrome[:1 << i] ^ s
    by_excess = []
    for excess in range(threshold + 1):
        weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
        patterns = np.array([sum(1 << i for i in c) for w in weights for c in combinations(range(BITS), w)])
        patterns = patterns[np.argsort(syndrome[patterns], kind="stable")]
        count = np.bincount(syndrome[patterns], minlength=2048)
        by_excess.append((patterns, count, np.cumsum(count) - count))
    return syndrome, by_excess


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and the anchors each visits; with threshold 0, only its own."""
    syndrome, by_excess = code_tables(threshold)
    halves = [(prints >> shift) & ((1 << BITS) - 1) for shift in (0, BITS)]
    of = [syndrome[h] for h in halves]
    at, to = [], []
    for e1 in range(threshold + 1):
        for e2 in range(threshold + 1 - e1):
            (p1, c1, s1), (p2, c2, s2) = by_excess[e1], by_excess[e2]
            n = c1[of[0]] * c2[of[1]]
            who = np.repeat(np.arange(len(prints)), n)
            k = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)
            many = c2[of[1][who]]
            first = halves[0][who] ^ p1[s1[of[0][who]] + k // many]
            second = halves[1][who] ^ p2[s2[of[1][who]] + k % many]
            at.append(who)
            to.append(first | second << BITS)
    return np.concatenate(at), np.concatenate(to)


def _sent(prints: DataFrame, threshold: int, name: str) -> DataFrame:
    def send(frames):
        for f in frames:
            for i in range(0, len(f), 5000):
                values = f["print"].to_numpy()[i:i + 5000]
                at, to = anchors(values, threshold)
                yield pd.DataFrame({"anchor": to, name: values[at]})
    return prints.mapInPandas(send, f"anchor long, {name} long")


def links(prints: DataFrame, threshold: int = 2) -> DataFrame:
    """``a, b``: pairs of distinct fingerprints (column ``print``) that differ in at most ``threshold`` bits.

    Each fingerprint visits dozens of anchors, which Spark's estimate of the visits' size leaves out; so the
    join names its method, or Spark would collect them all to broadcast them.
    """
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold
    return (_sent(prints, 0, "a").join(_sent(prints, threshold, "b").hint("merge"), "anchor")
            .where((F.col("a") < F.col("b")) & near).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """``doc_id, text_key, print, component, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``threshold`` bits are linked; ``component_id`` is
    the smallest doc_id reachable over links, ``component`` the smallest fingerprint.  Equal
    fingerprints become one node before any comparison, so thousands of copies cost one row.  Null and
    empty texts have fingerprint 0.  Rows without a doc_id link like any other but name no component:
    where all of them lack one, component_id is null.  ``text_key`` is a hash of the text.
    """
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprint-nodes")
    joined = components(links(nodes.select("print"), threshold), "a", "b")
    groups = nodes.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    of = stored(groups.join(least, "component").select("print", "component", "component_id"), "fingerprint-groups")
    return prints.join(of, "print").select("doc_id", "text_key", "print", "component", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest doc_id.

    Where a doc_id repeats, the text's hash decides; rows without a doc_id come last.
    """
    found = stored(near_duplicates(docs, shingle, threshold), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    first = found.groupBy("component").agg(F.min(order).alias("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    rows = found.join(first, "component").groupBy("doc_id", "text_key", same.alias("stays")).count()
    rows = stored(rows.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "stays", "count"), "copies")
    # The documents travel in one column, so that theirs can have any name.
    packed = docs.select(F.struct(*docs.columns).alias("row"))
    match = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_key"))
    kept = packed.join(rows.where("not stays or count > 1"), match, "left_anti")
    repeated = rows.where("stays and count > 1")
    if not repeated.isEmpty():
        copies = packed.join(repeated, match, "left_semi").select("row", F.col("row.doc_id").alias("id"), F.col("row.text").alias("text"))
        kept = kept.unionByName(copies.dropDuplicates(["id", "text"]).select("row"))
    return kept.select("row.*")
