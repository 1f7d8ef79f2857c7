"""Byte-level BPE encoding and decoding by a file of ranked tokens.

Texts are split into words by the tokenizer's pattern.  Distinct words are encoded by Spark
higher-order functions: a word is an array of its bytes, and a fold merges the adjacent pair of
lowest rank until no pair has one.  Ranks are a literal map.  Bytes are carried as the characters
U+0000 to U+00FF, one each.  The most frequent words of the corpus are encoded that way, once, and
looked up; the rare rest goes through the same merges beside the text that has it.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
import zlib
from collections import Counter
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clickledger.llm.memory import give_back
from clickledger.session import stored

SLOTS = 4096  # the rank map is kept in slots by checksum, so that a lookup compares a dozen keys
LONGEST = 128  # bytes of a word that the fold merges; it takes the square of a word's length


CUT = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")
BEYOND = re.compile("[\U00010000-\U0010ffff]")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file on this machine."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def splitter(top: int = 0x110000) -> re.Pattern:
    """The split pattern for texts of characters below ``top``.

    Its Unicode classes are written out as ranges; below 0x10000 the standard library looks them up in a table.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, top)]))
    runs = lambda kind: "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(kind + "+", every))
    letter, number, space = runs(r"\p{L}"), runs(r"\p{N}"), runs(r"\s")
    return re.compile(f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def words_of(text: str | None, size: int = 1 << 20):
    """The words of a text, in lists; a long text is cut before single spaces, where words end anyway."""
    text, at = text or "", 0
    while at < len(text):
        cut = CUT.search(text, at + size) if len(text) - at > size else None
        part = text[at:cut.start()] if cut else text[at:]
        yield splitter(0x110000 if BEYOND.search(part) else 0x10000).findall(part)
        at += len(part)


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal: in each slot, a map from token to rank."""
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for token, rank in ranks.items():
        key = token.decode("latin-1")
        slots[zlib.crc32(key.encode()) % SLOTS][key] = rank
    return F.from_json(F.lit(json.dumps(slots)), "array<map<string, int>>")


def let(value: Column, body) -> Column:
    """``body`` of a column that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def encode_word(word: Column, table: Column) -> Column:
    """Token ids of a word of up to ``LONGEST`` bytes, or null for a longer one."""
    return let(table, lambda ranks: _fold(word, ranks))


def _fold(word: Column, ranks: Column) -> Column:
    rank = lambda s: F.try_element_at(F.get(ranks, (F.crc32(s.cast("binary")) % SLOTS).cast("int")), s)
    text = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")

    def merge(state: Column, _: Column) -> Column:
        tokens, pairs = state["tokens"], state["pairs"]

        def at(i: Column) -> Column:
            merged = F.concat(F.get(tokens, i - 1), F.get(tokens, i))
            left = F.when(i > 1, F.array(rank(F.concat(F.get(tokens, i - 2), merged)))).otherwise(F.slice(pairs, 1, 0))
            right = F.when(i < F.size(pairs), F.array(rank(F.concat(merged, F.get(tokens, i + 1))))).otherwise(F.slice(pairs, 1, 0))
            return F.struct(
                F.concat(F.slice(tokens, F.lit(1), i - 1), F.array(merged), F.slice(tokens, i + 2, F.size(tokens))).alias("tokens"),
                F.concat(F.slice(pairs, F.lit(1), F.greatest(i - 2, F.lit(0))), left, right,
                         F.slice(pairs, i + 2, F.size(pairs))).alias("pairs"))
        least = F.coalesce(F.array_position(pairs, F.array_min(pairs)), F.lit(0)).cast("int")
        return let(least, lambda i: F.when(i == 0, state).otherwise(at(i)))

    def fold(s: Column) -> Column:
        tokens = F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.substring(s, i, F.lit(1)))
        pairs = F.transform(F.sequence(F.lit(1), F.length(s) - 1), lambda i: rank(F.substring(s, i, F.lit(2))))
        start = F.struct(tokens.alias("tokens"), pairs.alias("pairs"))
        done = F.aggregate(F.sequence(F.lit(2), F.length(s)), start, merge, lambda state: state["tokens"])
        return F.transform(done, rank)
    whole = lambda s: let(rank(s), lambda r: F.when(r.isNotNull(), F.array(r)).when(F.length(s) <= LONGEST, fold(s)))
    return let(text, whole)


def merge(word: str, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one word outside Spark."""
    data = word.encode("utf-8", "surrogatepass")
    if data in ranks:
        return [ranks[data]]
    if len(data) > LONGEST:
        return merge_queue(data, ranks)
    never = float("inf")
    tokens = [data[i:i + 1] for i in range(len(data))]
    pairs = [ranks.get(data[i:i + 2], never) for i in range(len(data) - 1)]
    while pairs and (least := min(pairs)) < never:
        i = pairs.index(least)
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(tokens[i - 1] + tokens[i], never)
        if i < len(pairs):
            pairs[i] = ranks.get(tokens[i] + tokens[i + 1], never)
    return [ranks[t] for t in tokens]


def merge_queue(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a long word, with a queue of ranked pairs that takes little more time than its length."""
    end = list(range(1, len(data) + 1))  # of the token that starts here; 0 once it is merged away
    before = list(range(-1, len(data)))
    queue = [(r, i, i + 2) for i in range(len(data) - 1) if (r := ranks.get(data[i:i + 2])) is not None]
    heapq.heapify(queue)

    def offer(i: int) -> None:
        if i >= 0 and end[i] < len(data) and (r := ranks.get(data[i:end[end[i]]])) is not None:
            heapq.heappush(queue, (r, i, end[end[i]]))
    while queue:
        _, i, stop = heapq.heappop(queue)
        if not end[i] or end[i] >= len(data) or end[end[i]] != stop:
            continue
        end[end[i]] = 0
        end[i], before[stop] = stop, i
        offer(before[i])
        offer(i)
    out, i = [], 0
    while i < len(data):
        out.append(ranks[data[i:end[i]]])
        i = end[i]
    return out


def common_words(docs: DataFrame, most: int) -> DataFrame:
    """The ``most`` most frequent words of all texts that the fold can take."""
    def count(frames):
        give_back()
        seen: Counter[str] = Counter()
        for f in frames:
            for text in f["text"]:
                for words in words_of(text):
                    seen.update(words)
                if len(seen) > 200_000:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"]).astype({"word": str, "n": int})
    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return (counts.where((F.octet_length("word") <= LONGEST) & (F.col("n") > 1))
            .orderBy(F.desc("n"), "word").limit(most).select("word"))


class Coded(dict):
    """Ids of the shared words, as bytes; other words are encoded when they are asked for."""

    def __init__(self, known: dict[str, bytes], ranks: dict[bytes, int]):
        super().__init__(known)
        self.rare = lru_cache(100_000)(lambda word: np.array(merge(word, ranks), np.int32).tobytes())

    def __missing__(self, word: str) -> bytes:
        return self.rare(word)


def encode(docs: DataFrame, rank_file: str, most_words: int = 100_000) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text in order; null and empty texts have none.

    At most ``most_words`` encoded words are sent to the tasks, whatever the corpus holds.
    """
    ranks = read_ranks(rank_file)
    literal = rank_map(ranks)
    words = stored(common_words(docs, most_words).repartition(32), "common-words")
    rows = words.select("word", encode_word(F.col("word"), literal).alias("ids")).toLocalIterator()
    shared = docs.sparkSession.sparkContext.broadcast(({w: np.array(ids, np.int32).tobytes() for w, ids in rows}, ranks))

    names = [c for c in docs.columns if c != "token_ids"]

    def assemble(batches):
        give_back()
        ids_of = Coded(*shared.value).__getitem__
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            found = [b"".join(b"".join(map(ids_of, words)) for words in words_of(t)) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], ids], [*names, "token_ids"])
    return docs.select(names).mapInArrow(assemble, docs.select(names).schema.add("token_ids", ArrayType(IntegerType())))


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes of a sequence of token ids: their pieces, joined."""
    pieces = {rank: token.decode("latin-1") for token, rank in read_ranks(rank_file).items()}
    table = F.from_json(F.lit(json.dumps([pieces.get(i, "") for i in range(max(pieces) + 1)])), "array<string>")
    return let(table, lambda t: F.encode(F.array_join(F.transform(ids, lambda i: F.get(t, i)), ""), "ISO-8859-1"))
