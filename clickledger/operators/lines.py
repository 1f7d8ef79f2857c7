"""Operators on JSON-lines export rows (file_path, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions import decode as dec
from clickledger.operators import messages as msg
from clickledger.operators import upsert
from clickledger.session import stored


def decode_lines(lines: DataFrame) -> DataFrame:
    """Export-file lines decoded by the activity rule, with file_path and line kept."""
    return dec.decode(lines, F.col("line"), keep=["file_path", "line"])


def line_rejects(lines: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """One row per distinct rejected (file_path, line) with its reason.

    ``decoded`` may pass lines already decoded by ``decode_lines``.
    """
    decoded = decode_lines(lines) if decoded is None else decoded
    # The reason is a function of the line, so a distinct over the three columns
    # leaves one row per (file_path, line).
    return (decoded.where(F.col("reason").isNotNull())
            .select("file_path", "line", "reason").distinct())


def resolve_lines(lines: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Accepted lines as one activity row per key.

    Identical lines collapse.  Where lines of one key differ, the line from the
    latest export file (by path) wins, then the greatest line text, so reruns
    keep the same row.  ``decoded`` may pass lines already decoded; they are read twice.

    Paths and texts are far wider than the activities in them, and only decide between
    different activities of one key.  So only the lines of such keys are sorted with them.
    """
    decoded = decode_lines(lines) if decoded is None else decoded
    rows = dec.to_store_columns(msg.drop_invalid(decoded), keep=["file_path", "line"])
    key = schemas.ACTIVITY_KEY
    activity = F.struct(*[c for c in schemas.STORE_COLUMNS if c not in key])
    seen = stored(rows.groupBy(*key).agg(F.min(activity).alias("least"), F.max(activity).alias("greatest")), "seen-activities")
    agreed = F.col("least").eqNullSafe(F.col("greatest"))
    contested = stored(seen.where(~agreed).select(*key), "contested-keys")
    chosen = upsert.resolve_latest(rows.join(contested, key, "left_semi"), key, ["file_path", "line"],
                                   columns=schemas.STORE_COLUMNS)
    return seen.where(agreed).select(*key, "least.*").select(*schemas.STORE_COLUMNS).unionByName(chosen)


def read_export_files(spark, path: str) -> DataFrame:
    """JSON-lines export files under ``path`` as (file_path, line), with a fixed schema."""
    return (spark.read.schema("value string").option("recursiveFileLookup", "true").text(path)
            .select(F.input_file_name().alias("file_path"), F.col("value").alias("line")))
