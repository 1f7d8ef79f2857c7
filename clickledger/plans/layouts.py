"""Writing the activity table and raw envelopes out: clustered table, archive,
JSON-lines export and topic publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger import schemas
from clickledger.functions.encode import activity_json_from_store
from clickledger.functions.times import utc_date
from clickledger.session import work_dir
from clickledger.sinks import files, topic
from clickledger.sources import tables
from clickledger.sql import activity_json

MAIN = schemas.MAIN_TOPIC


def clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored activity table with each product's rows together, newest first."""
    out = work_dir(spark, "clustered")
    files.write_clustered_activities(tables.read_table(spark, folder, "activity_store"), out)
    return spark.read.schema(schemas.ACTIVITY_STORE).parquet(out)


ARCHIVE = T.StructType(
    [f for f in schemas.ENVELOPE.fields if f.name != "timestampType"]
    + [T.StructField("archive_date", T.DateType())])


def raw_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive every envelope unchanged, one folder per UTC broker date.

    Dates present in a run replace their earlier folders (dynamic partition
    overwrite), so rerunning over the same input does not double the archive
    in ``target``; without one, the run has a folder of its own.
    """
    env = tables.read_table(spark, folder, "activity_messages").select(
        *schemas.ENVELOPE_COLUMNS, utc_date(F.col("timestamp")).alias("archive_date"))
    out = target or work_dir(spark, "archive")
    files.write_archive(env, out)
    return spark.read.schema(ARCHIVE).parquet(out)


def _store_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "activity_store").select(
        "product_id", "time_stamp", activity_json_from_store().alias("line"))


def jsonl_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the stored activity table as JSON lines; return each row's line.

    The run's lines are materialised once with their keys, and the text files
    are appended from that copy to ``target``, or to a folder of the run's own.
    """
    root = work_dir(spark, "jsonl")
    staged = f"{root}/_run"
    _store_lines(spark, folder).write.parquet(staged)
    written = spark.read.parquet(staged)
    files.append_text(written.select("line"), target or f"{root}/lines")
    return written


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one unkeyed JSON message per stored activity; return the messages sent."""
    messages = _store_lines(spark, folder).select(
        "product_id", "time_stamp", F.lit(MAIN).alias("topic"),
        F.lit(None).cast("binary").alias("key"), F.col("line").alias("value"))
    out = work_dir(spark, "topic")
    topic.file_publish(messages, out)
    return spark.read.parquet(out)


# SQL statements (DuckDB) of what the jobs above return, used to check them.

CLUSTERED_LAYOUT_SQL = "SELECT * FROM activity_store"

RAW_ARCHIVE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS archive_date
FROM activity_messages"""

JSONL_EXPORT_SQL = f"SELECT product_id, time_stamp, {activity_json()} AS line FROM activity_store"

TOPIC_PUBLISH_SQL = f"""
SELECT product_id, time_stamp, 'retail.activity' AS topic, CAST(NULL AS BLOB) AS key, {activity_json()} AS value
FROM activity_store"""
