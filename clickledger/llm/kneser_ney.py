"""A language model that scores whole texts: interpolated modified Kneser-Ney over pairs of words.

Words and pairs are counted in Spark and stored as sorted arrays of hashes, cut into files by equal
ranges of hashes.  Workers map the files into memory and look up all different words and pairs of a
piece of text in sorted order, so they read each page once and hold none of the model themselves.

Every text ends with one more token, and what follows a text's start counts as following that token.
The files lie below the session's ``spark.checkpoint.dir``, which must be mounted on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.memory import give_back
from clickledger.llm.repeats import BASE, BYTES, mixed
from clickledger.session import stored, work_dir

PIECE = 4 << 20  # bytes of text that a worker looks at together; a longer text is a piece of its own
FILE = 1 << 20  # most entries of one file, about
PLACES = 1 << 21  # entries of a file that a word's number can tell apart
# A-Z in lower case; white space that parts words becomes a space.
PLAIN = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
END = b" \xff "  # no UTF-8 text holds this byte
SPREAD = 0x9E3779B97F4A7C15  # multiplying by it scatters pair numbers evenly, and can be undone
GATHER = pow(SPREAD, -1, 1 << 64)


def tokens(texts: list[bytes]) -> np.ndarray:
    """Hashes of all words of the texts, each text with its end."""
    data = np.frombuffer(b"".join([t.translate(PLAIN) + END for t in texts]), np.uint8)
    word = data != 32
    edge = np.flatnonzero(np.diff(np.r_[False, word, False]))
    first, last = edge[::2], edge[1::2]
    # A word's hash is its part of a running polynomial, moved back to the first place.
    power = np.full(len(data), BASE, np.uint64)
    so_far = BYTES[data]
    so_far *= np.multiply.accumulate(power, out=power)
    np.cumsum(so_far, out=so_far)
    power[:] = pow(BASE, -1, 1 << 64)
    np.multiply.accumulate(power, out=power)
    before = np.where(first > 0, so_far[first - 1], np.uint64(0))
    return mixed((so_far[last - 1] - before) * power[first]).view(np.int64)


LAST = tokens([b""])[0]


def pieces(texts: list[bytes | None]):
    """The texts in lists of about ``PIECE`` bytes; a null text is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= PIECE:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=None)
def opened(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    return {name: table.column(name).chunk(0).to_numpy() for name in table.column_names}


@dataclass
class Files:
    """Rows with different keys, sorted within each file; ``paths`` in the order of the keys' ranges."""

    paths: list[str | None]

    @staticmethod
    def of(key: Column, files: int) -> Column:
        """The file of a key, out of ``files`` with equal ranges."""
        return F.shiftright((F.shiftright(key, 32) + F.lit(1 << 31)) * F.lit(files), 32)

    @staticmethod
    def write(rows: DataFrame, file: Column, files: int, folder: str) -> Files:
        """Save ``rows`` by file, values of the same ``key`` added up."""
        def save(table: pa.Table) -> pa.Table:
            give_back()
            at, names = table.column("file")[0].as_py(), [c for c in table.column_names if c not in ("key", "file")]
            key = table.column("key").to_numpy()
            order = np.argsort(key)
            key = key[order]
            new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            table = pa.table({"key": key[new]} | {c: np.add.reduceat(table.column(c).to_numpy()[order], new, dtype=np.int64) for c in names})
            path = f"{folder}/{at}-{uuid4().hex}.arrow"  # a repeated task writes a file of its own
            with pa.ipc.new_file(path, table.schema) as out:
                out.write_table(table)
            return pa.table({"file": pa.array([at], pa.int64()), "path": [path]})
        written = stored(rows.withColumn("file", file.cast("int")).groupBy("file").applyInArrow(save, "file long, path string"), "model-files")
        paths = {r["file"]: r["path"] for r in written.collect()}
        return Files([paths.get(i) for i in range(files)])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """For sorted keys: file and place in it as one number, or -1."""
        found = np.full(len(keys), -1)
        file = ((keys >> 32) + (1 << 31)) * len(self.paths) >> 32
        cuts = np.searchsorted(file, np.arange(len(self.paths) + 1))
        for i, (path, a, b) in enumerate(zip(self.paths, cuts, cuts[1:])):
            if path and a < b:
                there = opened(path)["key"]
                at = np.minimum(np.searchsorted(there, keys[a:b]), len(there) - 1)
                found[a:b] = np.where(there[at] == keys[a:b], i * PLACES + at, -1)
        return found

    def take(self, places: np.ndarray, column: str, missing: float) -> np.ndarray:
        """Values of a column at places that ``find`` gave."""
        out = np.full(len(places), missing, np.float64)
        file = np.where(places < 0, -1, places // PLACES)
        for i in np.unique(file[file >= 0]):
            out[file == i] = opened(self.paths[i])[column][places[file == i] % PLACES]
        return out


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What is taken off counts of one, two and more, by how many things were counted so often."""
    if not (ones and twos and threes):
        return 0.5, 1.0, 1.5
    y = ones / (ones + 2 * twos)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.1 * k), k) for k, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours)))


def off(count, by: tuple[float, float, float]):
    """The discount of each count."""
    return np.select([count < 1, count < 2, count < 3], [0.0, by[0], by[1]], by[2])


@dataclass
class Model:
    """Counts of words, what follows and precedes each, and counts of pairs."""

    words: Files  # n
    links: Files  # by the words' places: followed, ones, twos, more; preceded
    pairs: Files  # n
    size: int  # training tokens
    different: int
    after: tuple[float, float, float]  # discounts of pairs
    before: tuple[float, float, float]  # discounts of the numbers of different predecessors
    starts: int  # different pairs
    rest: float  # share of a word's own probability that all words and one unknown share evenly

    def measure(self, texts: list[bytes]) -> pd.DataFrame:
        """Tokens, known tokens, the add-one score of single words, and the model's log10 probability of each text."""
        words, at = np.unique(tokens(texts), return_inverse=True)
        place = self.words.find(words)
        count = self.words.take(place, "n", 0)
        link = {c: self.links.take(place, c, 0) for c in ("followed", "ones", "twos", "more", "preceded")}
        alone = (link["preceded"] - off(link["preceded"], self.before)) / max(self.starts, 1) + self.rest / (self.different + 1)
        total = np.maximum(link["followed"], 1)
        spare = np.where(link["followed"] > 0, (link["ones"] * self.after[0] + link["twos"] * self.after[1] + link["more"] * self.after[2]) / total, 1)
        before = np.r_[np.searchsorted(words, LAST), at[:-1]]
        pairs, which = np.unique(pair(place[before], place[at]), return_inverse=True)
        n = self.pairs.take(self.pairs.find(pairs), "n", 0)[which] * (place[before] >= 0) * (place[at] >= 0)
        chance = (n - off(n, self.after)) / total[before] + spare[before] * alone[at]
        ends = np.flatnonzero(words[at] == LAST)
        add = lambda values: np.add.reduceat(values, np.r_[0, ends[:-1] + 1])
        known = count[at] > 0
        return pd.DataFrame({"n_tokens": np.diff(np.r_[-1, ends]), "n_known": add(known.astype(np.int64)),
                             "base_score": add(np.log10((count[at] + 1) / (self.size + self.different + 1))), "score": add(np.log10(chance))})


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One evenly scattered number for two words' places."""
    return ((first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64) & np.uint64(0xFFFFFFFF)) * np.uint64(SPREAD)).view(np.int64)


def fit(docs: DataFrame) -> Model:
    """Count a model over the whole texts of ``docs``; a null text is empty.  At most two billion different words."""
    spark = docs.sparkSession
    where = urlparse(work_dir(spark, "language-model"))
    if where.scheme not in ("", "file"):
        raise ValueError("the model is mapped into memory: spark.checkpoint.dir must be a folder that every machine has mounted")
    folders = {name: f"{where.path}/{name}" for name in ("words", "pairs", "links")}
    texts = docs.select(F.col("text").cast("binary").alias("text"))

    def folder(name: str) -> str:
        Path(folders[name]).mkdir(parents=True, exist_ok=True)
        return folders[name]

    def distinct(keys: np.ndarray) -> pa.RecordBatch:
        key, n = np.unique(keys, return_counts=True)
        return pa.RecordBatch.from_pydict({"key": pa.array(key), "n": pa.array(n, pa.int32())})

    def words(batches):
        give_back()
        for batch in batches:
            yield from (distinct(tokens(part)) for part in pieces(batch.column("text").to_pylist()))
    counted = stored(texts.mapInArrow(words, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")), "words")
    different, size = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    files = 1 + different // FILE
    vocabulary = Files.write(counted, Files.of(F.col("key"), files), files, folder("words"))

    def pairs(batches):
        give_back()
        for batch in batches:
            for part in pieces(batch.column("text").to_pylist()):
                word, at = np.unique(tokens(part), return_inverse=True)
                place = vocabulary.find(word)
                yield distinct(pair(place[np.r_[np.searchsorted(word, LAST), at[:-1]]], place[at]))
    many = 1 + size // FILE
    linked = Files.write(texts.mapInArrow(pairs, "key long, n int"), Files.of(F.col("key"), many), many, folder("pairs"))

    sides = ["followed", "ones", "twos", "more", "preceded"]

    def links(batches):
        give_back()
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            both, n = opened(path)["key"].view(np.uint64) * np.uint64(GATHER), opened(path)["n"]
            for word, values in ((both >> np.uint64(32), (n, n == 1, n == 2, n > 2, n * 0)), (both & np.uint64(0xFFFFFFFF), (n * 0,) * 4 + (n > 0,))):
                key, at = np.unique(word, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"key": pa.array(key.astype(np.int64))} | {
                    c: pa.array(np.bincount(at, v).astype(np.int64)) for c, v in zip(sides, values)})
            often = np.bincount(np.minimum(n, 5), minlength=5)[1:5]
            yield pa.RecordBatch.from_pydict({"key": pa.array([-1])} | {c: pa.array([x]) for c, x in zip(sides, [*often, 0])})
    paths = spark.createDataFrame([(p,) for p in linked.paths if p], "path string").repartition(many, "path")
    both = stored(paths.mapInArrow(links, "key long, " + ", ".join(f"{c} long" for c in sides))
                  .groupBy("key").agg(*[F.sum(c).alias(c) for c in sides]), "links")
    often = both.where("key < 0").select(*sides[:4]).first() or (0, 0, 0, 0)
    both = both.where("key >= 0")
    times = both.agg(*[F.count(F.when(F.col("preceded") == k, 1)) for k in (1, 2, 3, 4)], F.count("*"), F.coalesce(F.sum("preceded"), F.lit(0))).first()
    before, starts = discounts(*times[:4]), times[5]
    kept = before[0] * times[0] + before[1] * times[1] + before[2] * (times[4] - times[0] - times[1])
    return Model(vocabulary, Files.write(both, F.expr(f"key div {PLACES}"), files, folder("links")), linked, size, different,
                 discounts(*often), before, starts, kept / starts if starts else 1.0)


def score(text: Column, model: Model) -> Column:
    """``n_tokens, n_known, base_score, score`` of each text, as one struct; a null text is empty."""
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        give_back()
        return pd.concat([model.measure(part) for part in pieces(texts.tolist())] or [model.measure([b""])[:0]], ignore_index=True)
    return measure(text.cast("binary"))
