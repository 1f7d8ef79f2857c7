"""Batch readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Make sure CPU-heavy work downstream (JSON decoding) gets every core.

    A large input already scans as many partitions and is returned unchanged;
    a few big files or row groups are spread round-robin over at least
    ``min_partitions`` (the default parallelism) before decoding.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def messages(spark: SparkSession, folder: str, topic: str | None = None, for_decoding: bool = True) -> DataFrame:
    """The message envelopes, optionally of one topic (the filter reaches the scan).

    ``for_decoding`` spreads a scan of few partitions over all cores, as JSON
    decoding is the costly step; jobs that only read offsets pass False.
    """
    df = read_table(spark, folder, "activity_messages")
    df = df.where(F.col("topic") == topic) if topic is not None else df
    return spread(df) if for_decoding else df


def ledger_scan(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """The offset ledger's four columns, optionally of one topic.

    The ledger is small next to the log, but it is still read as a table so that
    the resume query is planned (and pushed down) like any other scan.
    """
    df = read_table(spark, folder, "offset_ledger").select(*schemas.LEDGER_COLUMNS)
    return df.where(F.col("topic") == topic) if topic is not None else df


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-lines export rows (file_path, line), spread for decoding."""
    return spread(read_table(spark, folder, "activity_lines"))
