"""The operators applied to the tables of a folder: documents, pages, embeddings and labels.

Each job takes the session and the folder and returns one row per input row (or per hit) with
figures and digests of what its operator made, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (
    bpe, html_layout, kneser_ney, lexical, license_scan, mixing, nearest, quality, repeats, simhash, toxicity, warc, whitening)
from clickledger.session import stored, work_dir

RANKS = "byte_bpe_multi_50k.tiktoken"
PASSAGE_BYTES = 50
TOXIC_FROM = 0.3
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, read back and indexed by URL and time.

    Pages carry no time of capture; their number stands for it, in seconds, folded into the years a date can hold.
    """
    archives = work_dir(spark, "archives")
    pages = table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"),
                                                 F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(4_000_000_000))).alias("captured_at"))
    warc.write_archives(pages, archives)
    return warc.capture_index(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                                      "url_key", "captured_at")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to token ids and decoded again: counts and digests of both."""
    coded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), rank_file())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(bpe.decode(F.col("token_ids"), rank_file()), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    cut = repeats.repeated_spans(table(spark, folder, "documents").select("doc_id", "text"), PASSAGE_BYTES)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return cut.select("doc_id", size.cast("long").alias("n_bytes"), (size - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: exact places of three base phrases, and labels of all that come close."""
    found = license_scan.scan(table(spark, folder, "documents"))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    closeness = lambda s: 1 - s["edits"] / F.length(s["phrase"])
    base = F.filter("spans", lambda s: (s["edits"] == 0) & s["phrase"].isin(*BASE_PHRASES))
    starts = F.transform("base", lambda s: s["first_word"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(F.col("base")).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", closeness)), F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    found = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_layout.extract(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, threshold=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier that never saw the labels of a held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = toxicity.fit(docs, table(spark, folder, "labels"), usable=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules together keep it."""
    docs = table(spark, folder, "documents")
    measured = stored(docs.select("doc_id", quality.measures(F.col("text")).alias("m")), "measures")
    model = quality.fit(measured, "m")
    return measured.select("doc_id", *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                           quality.base_failed("m").alias("base_failed"), quality.kept("m", model).alias("kept"),
                           model.posterior(quality.votes("m")).alias("p_good"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources."""
    mixed = mixing.with_copies(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that score highest for each benchmark item."""
    found = lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight components of largest variance, at unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"), most=8).withColumnRenamed("id", "vec_id")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds every document that learned from all but a held-out seventh."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = kneser_ney.fit(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), kneser_ney.score(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.size).cast("long").alias("train_tokens"), "s.base_score", "s.score")
