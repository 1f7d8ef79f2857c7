"""From raw documents to token ids, stage by stage.

``run`` applies all stages to the documents of a folder.  Each stage reads what the one before it
wrote, so a lost executor or a restart costs one stage at most.  Stages that read texts in Python let
the session hand over ``BATCH`` rows at a time, as whole texts are long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import bpe, jobs, mixing, quality, repeats, simhash
from clickledger.session import stored


BATCH = 1000


def short_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers: by default ten thousand texts reach them at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    short_batches(spark)
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    short_batches(spark)
    return simhash.keep_first(docs, shingle=3, threshold=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of fifty bytes or more that an earlier document has; ``n_chars`` follows the text."""
    short_batches(spark)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]  # in one column, so that they can have any name
    cut = repeats.repeated_spans(docs.select("doc_id", "text", F.struct("doc_id", *others).alias("others")), jobs.PASSAGE_BYTES, as_text=True)
    text = F.when(F.size("spans") > 0, F.col("kept")).otherwise(F.col("text"))
    kept = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    cut = cut.select("doc_id", text.alias("text"), "others")
    return cut.select(*[kept.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    short_batches(spark)
    coded = bpe.encode(docs, jobs.rank_file())
    return coded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
