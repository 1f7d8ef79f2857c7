"""Streaming sources of message envelopes and JSON-lines files.

A deployment reads the topic from Kafka.  Offline, the same envelope columns
are read as a Parquet file stream from a folder, with the start position applied
as a filter on ``offset``; both give the same DataFrame shape downstream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import fs, schemas

KAFKA_CONSUMER_OPTIONS = {"failOnDataLoss": "true"}


def kafka_start_offsets(topic: str, positions: dict[int, int]) -> str:
    """The ``startingOffsets`` JSON for explicit partition positions (-2 earliest, -1 latest)."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(positions.items())}})


def kafka_envelopes(spark: SparkSession, bootstrap_servers: str, topic: str,
                    positions: dict[int, int] | None = None, start: str = "latest",
                    max_offsets_per_trigger: int | None = None,
                    min_partitions: int | None = None) -> DataFrame:
    """Subscribe to every partition of ``topic``, from ``start`` or from ``positions``.

    ``positions`` must name every partition there is now (-2 for earliest); partitions
    added later are read from their start.

    ``min_partitions`` splits large topic partitions into more Spark tasks, so a
    topic with few partitions still decodes on every core.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in KAFKA_CONSUMER_OPTIONS.items():
        reader = reader.option(k, v)
    reader = reader.option("subscribe", topic).option(
        "startingOffsets", kafka_start_offsets(topic, positions) if positions else start)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*schemas.ENVELOPE_COLUMNS)


def file_envelopes(spark: SparkSession, path: str, topic: str | None = None,
                   max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Envelope rows landing as Parquet files in folder ``path``, read as a stream.

    ``file_glob`` restricts the stream to matching file names in that folder.
    """
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path).select(*schemas.ENVELOPE_COLUMNS)
    return df.where(F.col("topic") == topic) if topic is not None else df


def at_or_above(positions: dict[int, int], default: int | None = None) -> Column:
    """Filter keeping envelopes at or above their partition's start offset.

    ``positions`` has one entry per partition (-2 for earliest).  Partitions not
    listed use ``default`` (None drops them).
    """
    cond = None
    for part, off in sorted(positions.items()):
        c = (F.col("partition") == int(part)) & (F.col("offset") >= int(off))
        cond = c if cond is None else cond | c
    if default is not None:
        listed = F.col("partition").isin(*[int(p) for p in positions]) if positions else F.lit(False)
        c = ~listed & (F.col("offset") >= int(default))
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def table_stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where to point a file stream for table ``name`` of ``folder``: (path, file glob).

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, restricted to
    that file name.
    """

    path = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return path, None
    return folder, f"{name}.parquet"


def line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-lines export files under ``path`` as a stream of (file_path, line).

    Read as text with a fixed one-column schema; the file stream source records
    every file it has processed in its checkpoint, so each file is read once
    across restarts.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.input_file_name().alias("file_path"), F.col("value").alias("line"))
