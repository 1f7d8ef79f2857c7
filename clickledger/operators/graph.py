"""Connected components of a graph given as a table of edges.

The edges are rewritten in alternating star steps until every node points at the
smallest node of its component.  Each step is one aggregation and one join, and the
longest path roughly halves per pair of steps, so rounds grow with the logarithm of
the longest chain.  There is no limit on the rounds: the rewriting always ends.
Every round is written to the shared checkpoint folder, which cuts the lineage and
survives the loss of an executor.  So is the smallest neighbour of every node, before the
edges meet it: the join then reads two plain tables, and Spark either broadcasts the
smaller one or splits the edges of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least")
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "least")
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge; a component is named by its smallest node.

    ``left`` and ``right`` hold node ids of one orderable type.  Edges with a null end are
    left out, repeated edges count once, and a node linked only to itself keeps its own id.
    """
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    pairs = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    alone = pairs.where("u = v").select("u", "v")
    links, seen = pairs.where("u > v"), None
    while True:
        links = stored(_small_star(_large_star(links)).where("u > v").distinct(), "edges")
        # Equal sets of links have equal counts and equal sums of two row hashes.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                          F.sum(F.hash("v", "u").cast("long"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("u"), "v").unionByName(alone.join(links, "u", "left_anti")).distinct()
    return links.unionByName(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(edges: DataFrame, left: str = "user_id", right: str = "product_id") -> DataFrame:
    """Component (smallest ``right`` id) and its size for every ``right`` node of a two-sided graph.

    Nodes of the right side are linked when they share a node of the left side.  Each shared
    node links its right nodes to the smallest of them, so it adds one edge per right node and
    never one per pair.
    """
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    hubs = e.groupBy(left).agg(F.min(right).alias("_hub"))
    labels = components(e.join(hubs, left).select(right, "_hub").distinct(), right, "_hub")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias(right), "component", "size")
