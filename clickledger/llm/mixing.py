"""Mix the documents of several sources to target weights, with built-in functions only.

The words of each source are added up, targets are derived from the sources' weights, and each
document is emitted ``floor(rate)`` times plus one more time with a probability equal to the
fraction of its source's rate.  That draw comes from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: the words each source should give to the mix.

    Sources in code-point order, null last, take the weights in turn.  Together they get
    ``share`` times all words; none gets more than ``most`` times its own, and what it cannot
    take is shared out among the others by weight.  One row per source passes through a single
    window, so the sources' number must fit a task; their documents never do.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    s = sizes.select("source", "source_size", weight.alias("_w"), (most * F.col("source_size")).alias("_cap"))
    # With sources sorted by cap / weight, those at their cap come first.  The level at which the
    # rest share what is left is the largest one that any such split gives.
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(everyone) - so_far("_cap")) / (F.sum("_w").over(everyone) - so_far("_w"))
    return (s.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everyone))
            .select("source", "source_size", F.least("_cap", F.col("_w") * F.col("_level")).alias("target")))


def with_copies(docs: DataFrame, seed: int = 17, **mix) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies``, its repeats in the mix.

    A null text has size 0.  Rows that repeat a doc_id share its draw; a row without one draws
    from its text.  An input column of one of these four names is replaced.
    """
    targets = stored(source_targets(docs, **mix), "mix-targets").select(
        F.col("source").alias("_source"), *[F.col(c).alias(f"_{c}") for c in ("source_size", "target")])
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    key = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    draw = F.shiftrightunsigned(key, 11) * F.lit(2.0 ** -53)
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumns({
        "size": word_count(F.col("text")), "source_size": F.col("_source_size"), "target": F.col("_target"),
        "copies": (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"),
    }).drop("_source", "_source_size", "_target")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``docs`` with every row repeated, kept once or left out as its copies say."""
    # The rows travel in one column, so that theirs can have any name.
    picked = with_copies(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row")), **options).where("copies > 0")
    return picked.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
