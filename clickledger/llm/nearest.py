"""Approximate nearest neighbours by a forest of random-projection trees.

Equal vectors are one vector with several ids, so that many copies neither fill the leaves nor use
up a search.  The trees' splits are fitted on a bounded sample; every vector of the table is then
filed under one leaf of each tree.  A query walks all trees through one shared priority queue,
nearest splitting plane first, until the leaves it has reached hold enough different vectors.
Those leaves' vectors are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import stored

BLOCK = 4096  # vectors, and queries, that a task compares at once


@dataclass
class Tree:
    """Inner node ``i`` sends a vector to ``below[i, 1]`` if ``vector @ planes[i] > cuts[i]``; leaves are ``~leaf``."""

    planes: np.ndarray
    cuts: np.ndarray
    below: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.planes[at]) > self.cuts[at]
            node[inner] = self.below[at, right.astype(np.int64)]
        return ~node


def grow(sample: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    """A tree over unit vectors: each node is cut between two random members at the median."""
    planes, cuts, below, leaves = [np.zeros(sample.shape[1])], [np.inf], [[~0, ~0]], 0
    todo = [(0, np.arange(len(sample)))]
    while todo:
        node, rows = todo.pop()
        plane = np.subtract(*sample[rng.choice(rows, 2, replace=False)]) if len(rows) > leaf_size else np.zeros(sample.shape[1])
        reach = sample[rows] @ plane
        cut = np.median(reach) if len(rows) else 0.0
        right = reach > cut
        if not right.any():  # small enough, or nothing tells its members apart
            planes[node], cuts[node], below[node] = np.zeros(sample.shape[1]), np.inf, [~leaves, ~leaves]
            leaves += 1
            continue
        length = np.linalg.norm(plane)
        planes[node], cuts[node], below[node] = plane / length, cut / length, [len(planes), len(planes) + 1]
        for side in (rows[~right], rows[right]):
            todo.append((len(planes), side))
            planes.append(plane)
            cuts.append(0.0)
            below.append([~0, ~0])
    return Tree(np.array(planes), np.array(cuts), np.array(below))


def reached(vector: np.ndarray, forest: list[Tree], members: list[list[np.ndarray]], enough: float) -> list[tuple[int, int]]:
    """Leaves of all trees in the order of one queue, until they hold ``enough`` different ``members``, the sample's rows by leaf."""
    queue = [(-np.inf, t, 0) for t in range(len(forest))]
    found, held = [], 0
    seen = np.zeros(sum(map(len, members[0])), bool)
    while queue and held < enough:
        margin, t, node = heapq.heappop(queue)
        while node >= 0:
            tree = forest[t]
            if tree.cuts[node] == np.inf:
                node = int(tree.below[node, 0])
                break
            gap = float(vector @ tree.planes[node] - tree.cuts[node])
            near = int(gap > 0)
            heapq.heappush(queue, (max(margin, abs(gap)), t, int(tree.below[node, 1 - near])))
            node = int(tree.below[node, near])
        found.append((t, ~node))
        rows = members[t][~node]
        held += len(rows) - int(np.count_nonzero(seen[rows]))
        seen[rows] = True
    return found


def shelve(counts: dict[tuple[int, int], int]) -> dict[tuple[int, int], tuple[int, int]]:
    """The shelf of each (tree, leaf) and the blocks it is dealt out to: small neighbouring leaves share one, a large leaf has its own."""
    out, shelf, room, before = {}, -1, 0, None
    for (tree, leaf), n in sorted(counts.items()):
        if tree != before or n > room:
            shelf, room, before = shelf + 1, BLOCK, tree
        out[tree, leaf] = shelf, -(-n // BLOCK)
        room -= n
    return out


def valid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of the rows whose vector is neither null nor zero and has only finite components."""
    v = F.col(vector_column).cast("array<double>")
    good = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_column).alias("id"), v.alias("vector")).where(good & F.col("id").isNotNull())


def distinct(usable: DataFrame, most: int) -> DataFrame:
    """``vector, ids``: every different vector once, with the ``most`` smallest of its ids."""
    first = Window.partitionBy("vector").orderBy("id")
    few = usable.distinct().withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= most)
    return few.groupBy("vector").agg(F.collect_list("id").alias("ids"))


def deal(asked: DataFrame, filed: DataFrame, blocks: dict[int, int]) -> tuple[DataFrame, DataFrame]:
    """Both sides by ``shelf, block, part``: each query of a shelf meets each of its vectors once, about ``BLOCK`` of either at a time."""
    parts = {r["shelf"]: -(-r["count"] // BLOCK) for r in asked.groupBy("shelf").count().collect()}
    cells = F.broadcast(asked.sparkSession.createDataFrame([(s, blocks[s], n) for s, n in parts.items()], "shelf long, blocks long, parts long"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n, *of: F.pmod(F.xxhash64(*of), n)
    return (asked.join(cells, "shelf").select(*asked.columns, own("parts", "query_id", "vector").alias("part"), each("blocks").alias("block")),
            filed.join(cells, "shelf").select(*filed.columns, own("blocks", "vector").alias("block"), each("parts").alias("part")))


def _scaled(column: pd.Series) -> np.ndarray:
    v = np.array(column.tolist(), dtype=np.float64)
    return v / np.abs(v).max(axis=1, keepdims=True)


def _unit(column: pd.Series) -> np.ndarray:
    v = _scaled(column)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            trees: int = 6, leaf_size: int = 64, sample_rows: int = 50_000, share: float = 0.8, seed: int = 7) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors found nearest to each query by cosine.

    Ties go to the smaller id, and a query never finds rows with its own id.  Splits are fitted on at
    most ``sample_rows`` different vectors.  A query is compared with the leaves it reaches, which hold ``share`` of
    all different vectors, as judged by the sample.  The default reaches nine tenths of the true neighbours
    even where vectors form no clusters; clustered ones need far less.  Rows without id or with an unusable vector take no
    part; an id with several vectors counts by its nearest.  All vectors must have the same length.
    """
    spark = vectors.sparkSession
    # Of equal vectors, k ids besides the query's own are all that an answer can hold.
    single = stored(distinct(valid(vectors, id_column, vector_column), k + 1), "vectors")
    sample = single.orderBy(F.xxhash64(F.lit(seed), "vector")).limit(sample_rows).select("vector").toPandas()["vector"]
    rng = np.random.default_rng(seed)
    points = _unit(sample) if len(sample) else np.zeros((0, 1))
    grown = [grow(points, leaf_size, rng) for _ in range(trees)]
    forest = spark.sparkContext.broadcast(grown)
    leaves = [tree.leaves(points) for tree in grown]
    members = spark.sparkContext.broadcast([np.split(np.argsort(x, kind="stable"), np.cumsum(np.bincount(x))[:-1]) for x in leaves])

    def file(frames):
        for f in frames:
            unit = _unit(f["vector"]) if len(f) else np.zeros((0, 1))
            for t, tree in enumerate(forest.value):
                yield f.assign(tree=t, leaf=tree.leaves(unit))
    filed = stored(single.mapInPandas(file, "vector array<double>, ids array<long>, tree int, leaf long"), "forest")
    # One row per leaf: at most trees * sample_rows, whatever the table holds.
    shelf_of = shelve({(r["tree"], r["leaf"]): r["count"] for r in filed.groupBy("tree", "leaf").count().collect()})
    shelves = spark.sparkContext.broadcast(shelf_of)
    enough = max(share * len(points), k + 1)

    def route(frames):
        for f in frames:
            rows = []
            for query, vector, unit in zip(f["id"], f["vector"], _unit(f["vector"]) if len(f) else ()):
                by_shelf: dict[int, list[int]] = {}
                for t, leaf in reached(unit, forest.value, members.value, enough) if shelves.value else ():
                    by_shelf.setdefault(shelves.value[t, leaf][0], []).append(leaf)
                rows += [(query, vector, leaves, shelf) for shelf, leaves in by_shelf.items()]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "leaves", "shelf"])

    # Queries are few bytes but much work, so their number of partitions is fixed: by size, Spark would give them all to one task.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = stored(valid(queries, id_column, vector_column).distinct().repartition(spread, "id").mapInPandas(
        route, "query_id long, vector array<double>, leaves array<long>, shelf long"), "queries")
    places = F.broadcast(spark.createDataFrame([(*at, shelf) for at, (shelf, _) in shelf_of.items()], "tree int, leaf long, shelf long"))
    asked, dealt = deal(asked, filed.join(places, ["tree", "leaf"]).select("vector", "ids", "leaf", "shelf"), dict(shelf_of.values()))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            a, b = _scaled(left["vector"]), _scaled(right["vector"])
            length = np.sqrt((b * b).sum(axis=1))
            ids, of = np.concatenate(right["ids"].tolist()), np.repeat(np.arange(len(b)), right["ids"].map(len))
            names, leaf = np.unique(right["leaf"], return_inverse=True)
            for query, v, leaves in zip(left["query_id"], a, left["leaves"]):
                size = np.sqrt((v * v).sum())
                other = np.flatnonzero(np.isin(names, leaves)[leaf][of] & (ids != query))
                rough = (b @ v / (length * size))[of[other]]
                for most in (4 * k, len(other)):  # all of them if the first few are the same ids again
                    at = other
                    if most < len(other):
                        at = other[rough >= np.partition(rough, -most)[-most] - 1e-9]
                    # Summed row by row, so that vectors of one direction get equal scores.
                    score = (b[of[at]] * v).sum(axis=1) / (length[of[at]] * size)
                    order = np.lexsort((ids[at], -score))
                    _, first = np.unique(ids[at][order], return_index=True)
                    if len(first) >= k:
                        break
                out += [(query, ids[at[i]], score[i]) for i in order[np.sort(first)[:k]]]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    keys = ["shelf", "block", "part"]
    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.id", (-F.col("hit.far")).alias("score"))
