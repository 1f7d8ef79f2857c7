"""Jobs that keep a running deployment right: repair of skipped messages, erasure of shoppers, the layered view."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.operators import layers, upsert
from clickledger.operators import messages as msg
from clickledger.plans.layouts import raw_archive
from clickledger.plans.streams import envelope_stream
from clickledger.session import stored, work_dir
from clickledger.sinks import files
from clickledger.sources import tables
from clickledger.sql import STORE_COLUMNS, with_activity
from clickledger.streaming import erasure, ingest, repair

MAIN = schemas.MAIN_TOPIC
CUTOFF = datetime(2026, 3, 12, tzinfo=timezone.utc)
ERASED = [10007]


def skipped_message_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Activities recovered from messages that the ledger shows as skipped, unless a newer one holds their key."""
    root = work_dir(spark, "repair")
    repair.adopt_ledger(root, tables.ledger_scan(spark, folder))
    return repair.repair_skipped(spark, root, tables.messages(spark, folder, MAIN))


def lambda_referrer_view(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Activity by product and referrer: a stored batch view up to ``cutoff``, and newer messages from the stream."""
    root = work_dir(spark, "layers")
    archive = raw_archive(spark, folder, f"{root}/archive").where((F.col("topic") == MAIN) & (F.col("timestamp") < cutoff))
    rows = upsert.resolve_latest(msg.accepted_store_rows(tables.spread(archive), keep=["partition", "offset"]), schemas.ACTIVITY_KEY,
                                 ["offset", "partition"], columns=layers.ROWS)
    batch_rows = stored(rows, "batch-rows")
    view = stored(layers.referrer_view(batch_rows), "batch-view")
    job = ingest.IngestJob(spark, f"{root}/speed", f"{root}/speed/_checkpoint", MAIN)
    ingest.run_until_caught_up(job.start(envelope_stream(spark, folder).where(F.col("timestamp") >= cutoff), available_now=True))
    return layers.serve(view, batch_rows, ingest.read_activities(spark, f"{root}/speed", columns=ingest.STORE_WITH_POSITION))


def shopper_erasure(spark: SparkSession, folder: str, users: list[int] = ERASED) -> DataFrame:
    """The activity table without the given shoppers, after they were erased from it, the archive and the rejects."""
    store = tables.read_table(spark, folder, "activity_store")
    return erasure.erase(tables.messages(spark, folder), store, users, work_dir(spark, "erasure"))


# SQL statements (DuckDB) of what the jobs above return, used to check them.

SKIPPED_MESSAGE_REPAIR_SQL = with_activity(f"""
, positions AS (SELECT "partition", max(until_offset) AS pos FROM offset_ledger WHERE topic = 'retail.activity' GROUP BY ALL),
marked AS (
    SELECT a.*, EXISTS (SELECT 1 FROM offset_ledger l WHERE l.topic = 'retail.activity' AND l."partition" = a."partition"
                        AND a."offset" >= l.from_offset AND a."offset" < l.until_offset) AS taken
    FROM accepted_main a JOIN positions p ON p."partition" = a."partition" AND a."offset" < p.pos)
SELECT {STORE_COLUMNS}, "partition", "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, time_stamp ORDER BY "offset" DESC, "partition" DESC) AS rn FROM marked)
WHERE rn = 1 AND NOT taken""")

LAMBDA_REFERRER_VIEW_SQL = with_activity("""
SELECT product_id, referrer, count(*) AS activities, count(*) FILTER (action_code = 2) AS action2,
       count(*) FILTER (broker_time >= '2026-03-12 00:00:00+00'::TIMESTAMPTZ) AS speed_activities
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, time_stamp ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM accepted_main) WHERE rn = 1 GROUP BY ALL""")

SHOPPER_ERASURE_SQL = with_activity(f"""
, named AS (SELECT topic, "partition", "offset" FROM activity_messages WHERE key = 'u:10007'::BLOB),
resolved AS (
    SELECT {STORE_COLUMNS} FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, time_stamp ORDER BY "offset" DESC, "partition" DESC) AS rn
        FROM accepted_main a
        WHERE user_id <> 10007 AND NOT EXISTS (SELECT 1 FROM named n WHERE n.topic = 'retail.activity'
                                               AND n."partition" = a."partition" AND n."offset" = a."offset")) WHERE rn = 1)
SELECT * FROM resolved
UNION ALL
SELECT {STORE_COLUMNS} FROM activity_store s WHERE user_id <> 10007
AND NOT EXISTS (SELECT 1 FROM resolved r WHERE r.product_id = s.product_id AND r.time_stamp = s.time_stamp)""")
