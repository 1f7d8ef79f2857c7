"""Ledger jobs: scans, resume positions, consumed ranges, gaps, coverage and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.operators import offsets as off
from clickledger.session import work_dir
from clickledger.sinks import files
from clickledger.sources import tables

MAIN = schemas.MAIN_TOPIC


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's four columns."""
    return tables.ledger_scan(spark, folder)


def latest_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Highest recorded until_offset per topic and partition."""
    return off.latest_offsets(tables.ledger_scan(spark, folder))


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Start offset of each partition for a restart (-2 = earliest)."""
    return off.resume_positions(tables.ledger_scan(spark, folder, MAIN), tables.messages(spark, folder, MAIN, for_decoding=False), MAIN)


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed range per partition and 4-second batch of broker time."""
    return off.offset_ranges(tables.messages(spark, folder, MAIN, for_decoding=False))


def ledger_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets the ledger skipped (gaps) or recorded twice (overlaps)."""
    return off.ledger_gap_audit(tables.ledger_scan(spark, folder))


def ledger_coverage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of offsets the ledger covers."""
    return off.ledger_coverage_intervals(tables.ledger_scan(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: log bounds, resume position and messages still to read."""
    return off.consumer_lag(tables.messages(spark, folder, MAIN, for_decoding=False), tables.ledger_scan(spark, folder, MAIN), MAIN)


def upsert_ranges(table: files.VersionedTable, ranges: DataFrame) -> None:
    """Add ranges to a ledger table; a range already stored is not added again.

    The new version is the distinct union of the current version and ``ranges``,
    written beside it and then made current, so a repeated write is a no-op on
    content and readers never see a partial table.
    """
    current = table.read(schemas.LEDGER)
    merged = off.dedup_ledger(current.unionByName(ranges.select(*schemas.LEDGER_COLUMNS)))
    table.publish(merged, writer=lambda df, path: df.write.mode("overwrite").parquet(path))


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ledger's ranges, one row per distinct range."""
    table = files.VersionedTable(spark, work_dir(spark, "ledger"))
    upsert_ranges(table, tables.ledger_scan(spark, folder))
    return table.read(schemas.LEDGER)


def ledger_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ledger written clustered by topic, newest ranges first."""
    out = work_dir(spark, "ledger-layout")
    files.write_ordered_ledger(tables.ledger_scan(spark, folder), out)
    return spark.read.schema(schemas.LEDGER).parquet(out)


# SQL statements (DuckDB) of what the jobs above return, used to check them.

LEDGER_SCAN_SQL = "SELECT topic, \"partition\", from_offset, until_offset FROM offset_ledger"

LATEST_OFFSETS_SQL = """
SELECT topic, "partition", max(until_offset) AS until_offset FROM offset_ledger GROUP BY ALL"""

RESUME_POSITIONS_SQL = """
WITH seen AS (SELECT DISTINCT topic, CAST("partition" AS BIGINT) AS "partition" FROM activity_messages
              WHERE topic = 'retail.activity'
              UNION SELECT DISTINCT topic, "partition" FROM offset_ledger WHERE topic = 'retail.activity'),
rec AS (SELECT topic, "partition", max(until_offset) AS m FROM offset_ledger WHERE topic = 'retail.activity' GROUP BY ALL)
SELECT s.topic, s."partition", coalesce(r.m, -2) AS next_offset FROM seen s LEFT JOIN rec r USING (topic, "partition")"""

OFFSET_RANGES_SQL = """
SELECT topic, CAST("partition" AS BIGINT) AS "partition",
       make_timestamp((ms - ms % 4000) * 1000) AS batch_start,
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS messages
FROM (SELECT *, epoch_us("timestamp") // 1000 AS ms FROM activity_messages WHERE topic = 'retail.activity')
GROUP BY ALL"""

_ORDERED_RANGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", from_offset, until_offset FROM offset_ledger
           WHERE from_offset < until_offset),
o AS (SELECT *, max(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY from_offset, until_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r)
"""

LEDGER_GAP_AUDIT_SQL = _ORDERED_RANGES_SQL + """
SELECT topic, "partition", 'gap' AS kind, reach AS from_offset, from_offset AS until_offset,
       from_offset - reach AS size FROM o WHERE from_offset > reach
UNION ALL
SELECT topic, "partition", 'overlap', from_offset, least(reach, until_offset),
       least(reach, until_offset) - from_offset FROM o WHERE from_offset < reach"""

LEDGER_COVERAGE_INTERVALS_SQL = _ORDERED_RANGES_SQL + """,
runs AS (SELECT *, sum(CASE WHEN reach IS NULL OR from_offset > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY topic, "partition" ORDER BY from_offset, until_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)
SELECT topic, "partition", min(from_offset) AS from_offset, max(until_offset) AS until_offset, count(*) AS ranges
FROM runs GROUP BY topic, "partition", run"""

CONSUMER_LAG_SQL = """
WITH log AS (SELECT topic, "partition", "offset" FROM activity_messages WHERE topic = 'retail.activity'),
b AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM log GROUP BY ALL),
rec AS (SELECT topic, CAST("partition" AS INTEGER) AS "partition", max(until_offset) AS m FROM offset_ledger
        WHERE topic = 'retail.activity' GROUP BY ALL),
pos AS (SELECT b.*, coalesce(rec.m, b.log_start) AS next_offset FROM b LEFT JOIN rec USING (topic, "partition"))
SELECT p.topic, p."partition", p.log_start, p.log_end, p.next_offset,
       (SELECT count(DISTINCT l."offset") FROM log l
        WHERE l."partition" = p."partition" AND l."offset" >= p.next_offset) AS lag
FROM pos p"""

LEDGER_UPSERT_SQL = "SELECT DISTINCT topic, \"partition\", from_offset, until_offset FROM offset_ledger"
