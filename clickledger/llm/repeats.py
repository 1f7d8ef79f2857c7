"""Passages that repeat across documents, found by prefix-free parsing.

A trigger is a position whose rolling hash is the smallest in its window, so every string of
``length`` bytes holds one.  A document is parsed into the phrases around its triggers; equal text
gives equal phrases wherever it stands, and every string of ``length`` bytes lies in the phrase of
its own trigger.  Phrases whose trigger occurs in a single document cannot repeat and are left out.
The others form a dictionary, in which the suffixes of all phrases are sorted; those with the same
first ``length`` bytes are neighbours, and the smallest doc_id among them is the string's first
document.  Back in the parse, bytes of strings that have an earlier first document are repeats.

Texts travel in compressed blocks of documents.  A block sends each trigger and each phrase once,
however many of its documents share it, so that a passage found everywhere loads no single task.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from clickledger.llm.memory import give_back
from clickledger.session import stored

GRAM = 20  # bytes of the rolling hash
BLOCK = 2 << 20  # bytes of text in a block; a longer document has one of its own
SEGMENT = 1 << 20  # window starts that are parsed at once
BUCKET = 8 << 20  # bytes of text for each task that looks up triggers or sorts phrases
SUFFIXES = 1 << 19  # suffixes whose bytes are written out at once to be sorted
LAST = np.iinfo(np.int64).max  # stands for a missing doc_id
BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def rolling(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Hash of the ``size`` bytes from each position; longer strings are put together from halves."""
    power, part, width, out, done = BASE, BYTES[data], 1, None, 0
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                n = len(data) - done - width + 1
                out = out[:n] * np.uint64(power) + part[done:done + n]
            done += width
        if done == size:
            return mixed(out)
        part = part[:-width] * np.uint64(power) + part[width:]
        power, width = power * power % 2 ** 64, 2 * width


@dataclass
class Parse:
    """Phrases of a block: trigger hash, first and last start of a string that the phrase holds."""

    trigger: np.ndarray
    first: np.ndarray
    last: np.ndarray


def parse(data: np.ndarray, doc: np.ndarray, length: int) -> Parse:
    """Parse texts that lie one after another in ``data``; ``doc`` numbers the text of each byte."""
    window, parts = length - GRAM + 1, []
    for a in range(0, max(0, len(data) - length + 1), SEGMENT):
        piece = data[a:a + SEGMENT + length - 1]
        h = rolling(piece)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        least = (h & ~np.uint64(2 * SEGMENT - 1)) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if window > width:
            least = np.minimum(least[:width - window], least[window - width:])
        start = np.flatnonzero(doc[a:a + len(least)] == doc[a + length - 1:a + length - 1 + len(least)])
        at = (least[start] & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(start) != 1)][:len(start)])
        parts.append((h[at[new]], start[new] + a, start[np.r_[new[1:], len(start)][:len(new)] - 1] + a))
    return Parse(*[np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.uint64 if i == 0 else np.int64) for i in range(3)])


def phrases(data: np.ndarray, p: Parse, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases, each as its number of strings and its bytes in one fixed-width item; and which each is."""
    width = 2 * length - GRAM
    rows = np.zeros((len(p.first), width + 1), np.uint8)
    rows[:, 0] = p.last - p.first + 1
    for a in range(0, len(rows), 50_000):
        at = p.first[a:a + 50_000, None] + np.arange(width)
        inside = at < (p.last[a:a + 50_000] + length)[:, None]
        rows[a:a + 50_000, 1:] = data[np.minimum(at, len(data) - 1)] * inside
    return np.unique(rows.view(f"V{width + 1}").ravel(), return_inverse=True)


def groups(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``items``, and where each group of equal ones starts in it."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    return order, np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(items)])


def first_documents(items: np.ndarray, least: np.ndarray, length: int) -> list[np.ndarray]:
    """For each phrase, the smallest document of every string of ``length`` bytes in it.

    ``least`` is the smallest document that has the phrase.  Sorts the suffixes of the distinct phrases
    by their first ``length`` bytes, a part of all suffixes at a time; equal ones are in the same part.
    """
    words, which = np.unique(items, return_inverse=True)
    of_word = np.full(len(words), LAST)
    np.minimum.at(of_word, which, least)
    rows = words.view(np.uint8).reshape(len(words), -1)
    count = rows[:, 0].astype(np.int64)
    owner, ends = np.repeat(np.arange(len(words), dtype=np.int32), count), np.cumsum(count)
    offset = (np.arange(len(owner)) - np.repeat(ends - count, count)).astype(np.int16)
    strings = np.lib.stride_tricks.sliding_window_view(rows, length, axis=1)
    parts = 1 + len(owner) // SUFFIXES
    part = (rows[owner, offset + 1] * 7 + rows[owner, offset + length // 2] * 31 + rows[owner, offset + length].astype(np.int64) * 113) % parts
    found = np.empty(len(owner), np.int64)
    for chosen in split(part, parts):
        order, starts = groups(np.ascontiguousarray(strings[owner[chosen], offset[chosen] + 1]).view(f"V{length}").ravel())
        chosen = chosen[order]
        if len(chosen):
            found[chosen] = np.repeat(np.minimum.reduceat(of_word[owner[chosen]], starts), np.diff(np.r_[starts, len(order)]))
    by_word = np.split(found, ends[:-1])
    return [by_word[w] for w in which]


def split(bucket: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The places of each bucket's members, in one sort for all buckets."""
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))


def squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, equal digits of all values side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def restore(data: bytes, kind: str) -> np.ndarray:
    """The array that ``squeeze`` compressed."""
    size = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Block:
    """Rows of documents, their texts' bytes one after another, and where each text starts."""

    rows: pa.RecordBatch

    def __post_init__(self):
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in self.rows.column("text").to_pylist()]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)
        self.ids = np.array([LAST if i is None else i for i in self.rows.column("doc_id").to_pylist()], np.int64)

    @classmethod
    def load(cls, packed: bytes) -> Block:
        """Unpack a block."""
        return cls(pa.ipc.open_stream(packed).read_next_batch())

    def shared(self, lists, length: int, buckets: int) -> tuple[Parse, np.ndarray, np.ndarray, np.ndarray]:
        """The phrases with shared triggers: their parse, distinct items, which each is, and the items' buckets."""
        p = parse(self.data, self.doc, length)
        known = np.concatenate([np.zeros(0, np.uint64), *[restore(x, "u8") for x in (() if lists is None else lists)]])
        use = np.isin(p.trigger, known)
        p = Parse(p.trigger[use], p.first[use], p.last[use])
        items, which = phrases(self.data, p, length)
        bucket = np.zeros(len(items), np.int64)
        bucket[which] = (p.trigger % np.uint64(buckets)).astype(np.int64)
        return p, items, which, bucket


def pack(batches):
    """Blocks of about ``BLOCK`` bytes of text, as compressed Arrow data."""
    for batch in batches:
        give_back()
        ends = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_pydict({"block": [uuid.uuid4().hex], "size": [int(ends[b - 1] - (ends[a - 1] if a else 0))],
                                                  "rows": [sink.getvalue().to_pybytes()]})


def repeated_spans(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the bytes left, and ``spans``, the start and end of every removed run.

    A byte is removed if a string of ``length`` bytes (32 to 256) that covers it also starts in a document
    with a smaller doc_id; strings are judged on the input and never cross documents.  A null text is
    empty.  A row without doc_id comes after all others; rows that share a doc_id do not affect each
    other.  Input columns named kept or spans are replaced.  With ``as_text``, ``kept`` is text, without the
    halves of characters that a removed run splits.
    """
    rows = docs.drop("kept", "spans")
    blocks = stored(rows.mapInArrow(pack, "block string, size long, rows binary"), "text-blocks")
    buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET

    def triggers(frames):
        for f in frames:
            for name, packed in zip(f["block"], f["rows"]):
                b = Block.load(packed)
                p = parse(b.data, b.doc, length)
                order, starts = groups(p.trigger)
                ids = b.ids[b.doc[p.first[order]]]
                if len(ids):
                    several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
                    hashes = p.trigger[order][starts]
                    one = np.minimum.reduceat(ids, starts)
                    by = {i: at for i, at in enumerate(split((hashes % np.uint64(buckets)).astype(np.int64), buckets)) if len(at)}
                    yield pd.DataFrame({"bucket": [*by], "block": name, "hashes": [squeeze(hashes[at]) for at in by.values()],
                                        "several": [squeeze(several[at]) for at in by.values()], "one": [squeeze(one[at]) for at in by.values()]})

    def look_up(f: pd.DataFrame) -> pd.DataFrame:
        give_back()
        lists = [restore(x, "u8") for x in f["hashes"]]
        order, starts = groups(np.concatenate(lists))
        several = np.concatenate([restore(x, "?") for x in f["several"]])[order]
        one = np.concatenate([restore(x, "i8") for x in f["one"]])[order]
        shared = np.logical_or.reduceat(several, starts) | (np.minimum.reduceat(one, starts) != np.maximum.reduceat(one, starts))
        known = np.empty(len(order), bool)
        known[order] = np.repeat(shared, np.diff(np.r_[starts, len(order)]))
        each = np.split(known, np.cumsum([len(x) for x in lists])[:-1])
        return pd.DataFrame({"block": f["block"], "shared": [squeeze(x[k]) for x, k in zip(lists, each)]})

    shared = (blocks.select("block", "rows").mapInPandas(triggers, "bucket long, block string, hashes binary, several binary, one binary")
              .groupBy("bucket").applyInPandas(look_up, "block string, shared binary")
              .groupBy("block").agg(F.collect_list("shared").alias("shared")))
    known = blocks.select("block", "rows").join(shared, "block", "left")

    def dictionary(frames):
        for f in frames:
            for name, packed, lists in zip(f["block"], f["rows"], f["shared"]):
                b = Block.load(packed)
                p, items, which, bucket = b.shared(lists, length, buckets)
                least = np.full(len(items), LAST)
                np.minimum.at(least, which, b.ids[b.doc[p.first]])
                by = {i: at for i, at in enumerate(split(bucket, buckets)) if len(at)}
                yield pd.DataFrame({"bucket": [*by], "block": name, "least": [squeeze(least[at]) for at in by.values()],
                                    "items": [pa.compress(items[at].tobytes(), codec="zstd", asbytes=True) for at in by.values()]})

    def sort_suffixes(f: pd.DataFrame) -> pd.DataFrame:
        give_back()
        width = 2 * length - GRAM + 1
        least = [restore(x, "i8") for x in f["least"]]
        items = [np.frombuffer(pa.decompress(x, len(n) * width, codec="zstd", asbytes=True), f"V{width}") for x, n in zip(f["items"], least)]
        found, at, out = first_documents(np.concatenate(items), np.concatenate(least), length), 0, []
        for n in map(len, least):
            out.append(squeeze(np.concatenate(found[at:at + n])))
            at += n
        return pd.DataFrame({"block": f["block"], "first": [{"bucket": b, "ids": x} for b, x in zip(f["bucket"], out)]})

    first = (known.mapInPandas(dictionary, "bucket long, block string, least binary, items binary")
             .groupBy("bucket").applyInPandas(sort_suffixes, "block string, first struct<bucket: long, ids: binary>")
             .groupBy("block").agg(F.collect_list("first").alias("first")))

    def cut(batches):
        give_back()
        for packed, lists, answers in (x for batch in batches for x in zip(*[batch.column(c).to_pylist() for c in ("rows", "shared", "first")])):
            b = Block.load(packed)
            p, items, which, bucket = b.shared(lists, length, buckets)
            count = items.view(np.uint8).reshape(len(items), -1)[:, 0].astype(np.int64) if len(items) else np.zeros(0, np.int64)
            ids, place = np.zeros(count.sum(), np.int64), np.cumsum(count) - count
            expand = lambda starts, n: np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
            members = split(bucket, buckets)
            for answer in answers or ():
                of = members[answer["bucket"]]
                ids[expand(place[of], count[of])] = restore(answer["ids"], "i8")
            n = count[which]
            start = expand(p.first, n)
            start = start[ids[expand(place[which], n)] < b.ids[b.doc[start]]]
            change = np.zeros(len(b.data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept, spans, at = [], [], 0
            whole = lambda own, edges: "".join(own[a:b].tobytes().decode(errors="ignore") for a, b in np.r_[0, edges, len(own)].reshape(-1, 2))
            for size in b.sizes:
                own = gone[at:at + size]
                edges = np.flatnonzero(np.diff(np.r_[False, own, False]))
                spans.append(edges.reshape(-1, 2).tolist())
                text = b.data[at:at + size]
                kept.append(whole(text, edges) if as_text else text[~own].tobytes())
                at += size
            yield pa.RecordBatch.from_arrays([*b.rows.columns, pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                                             [*b.rows.schema.names, "kept", "spans"])

    schema = rows.select("*").schema.add("kept", StringType() if as_text else BinaryType()).add("spans", ArrayType(ArrayType(LongType())))
    return known.join(first, "block", "left").select("rows", "shared", "first").mapInArrow(cut, schema)
