"""Decoding, quarantine and keyed resolution of the activity topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.functions.encode import activity_json_from_store
from clickledger.operators import messages as msg
from clickledger.operators import quality
from clickledger.operators import upsert
from clickledger.operators.lines import decode_lines, line_rejects, resolve_lines
from clickledger.session import stored, work_dir
from clickledger.sinks import files
from clickledger.sources import tables
from clickledger.sql import (DECODED_LINES, DECODED_MESSAGES, STORE_COLUMNS, STORE_MAPPING, activity_json,
                             with_activity)

MAIN = schemas.MAIN_TOPIC


def activities(spark: SparkSession, folder: str, topic: str = MAIN) -> DataFrame:
    """The activity table the topic's accepted messages resolve to.

    One row per (product_id, time_stamp); the highest offset, then partition, wins.
    """
    rows = msg.accepted_store_rows(tables.messages(spark, folder, topic), keep=["partition", "offset"])
    return upsert.resolve_activities(rows)


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope, decoded, with the first reason it fails (or null)."""
    return msg.decode_messages(tables.messages(spark, folder))


def message_project(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope key and value as UTF-8 text beside topic, partition and offset."""
    return msg.message_project(tables.messages(spark, folder, for_decoding=False))


def drop_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Only envelopes that decode to a complete activity; the rest are skipped."""
    return msg.drop_invalid(msg.decode_messages(tables.messages(spark, folder)))


def storage_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records in the activity table's snake_case bigint columns."""
    return msg.accepted_store_rows(tables.messages(spark, folder))


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reject table, one row per rejected offset, and read it back.

    The table is overwritten per run folder, so writing the same batch again
    leaves one row per offset.
    """
    out = work_dir(spark, "rejects")
    files.overwrite_parquet(msg.reject_report(tables.messages(spark, folder)), out)
    return spark.read.parquet(out)


def activity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the topic to the keyed activity table, write it sorted, read it back."""
    out = work_dir(spark, "activities")
    files.write_sorted_activities(activities(spark, folder), out)
    return spark.read.schema(schemas.ACTIVITY_STORE).parquet(out)


def store_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the resolved messages into the stored activity table.

    The merged table is published as a new version of a versioned folder, so a
    reader sees either the old or the new table, never a half-written one.
    """
    store = tables.read_table(spark, folder, "activity_store")
    merged = upsert.merge_into_store(store, activities(spark, folder))
    table = files.VersionedTable(spark, work_dir(spark, "activity-table"))
    table.publish(merged)
    return table.read(schemas.ACTIVITY_STORE)


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored activity as JSON text with the wire field names."""
    store = tables.read_table(spark, folder, "activity_store")
    return store.select("product_id", "time_stamp", activity_json_from_store().alias("json"))


def jsonl_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export-file lines that fail decoding, with file and reason."""
    return line_rejects(tables.export_lines(spark, folder))


def jsonl_backfill_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load export lines into a keyed activity table; rejects go to a reject table."""
    return load_lines(tables.export_lines(spark, folder), work_dir(spark, "backfill"))


def load_lines(lines: DataFrame, root: str) -> DataFrame:
    """Upsert export lines into the table ``root``/activities and return it.

    Lines that fail decoding are added to ``root``/rejects with their file and reason.  Every line is
    decoded once; the copy repeats the text of the whole export, so it is packed tightly.
    """
    decoded = stored(decode_lines(lines), "decoded-lines", compression="zstd")
    line_rejects(lines, decoded).write.mode("append").parquet(f"{root}/rejects")
    table = files.VersionedTable(lines.sparkSession, f"{root}/activities")
    table.publish(upsert.merge_into_store(table.read(schemas.ACTIVITY_STORE), resolve_lines(lines, decoded)))
    return table.read(schemas.ACTIVITY_STORE)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected offsets per topic, partition and reason, with the partition's share."""
    return quality.reject_reason_counts(tables.messages(spark, folder))


def reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected share of the feed per hour of broker time and reason."""
    env = tables.messages(spark, folder, MAIN).withColumnRenamed("timestamp", "broker_time")
    return quality.reject_trend(msg.decode_messages(env, keep=["partition", "offset", "broker_time"]))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets delivered more than once, and whether the copies agree."""
    return quality.duplicate_delivery_report(tables.messages(spark, folder, for_decoding=False))


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product-millisecond keys carried by several distinct records, and the user kept."""
    rows = msg.accepted_store_rows(tables.messages(spark, folder, MAIN), keep=["partition", "offset"])
    return quality.key_collision_report(rows)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    # Column names resolve case-insensitively: rename the broker time so it
    # cannot clash with the decoded ``timeStamp`` field.
    """Per broker day: accepted messages, late ones (over a minute), worst lateness."""
    env = tables.messages(spark, folder, MAIN).withColumnRenamed("timestamp", "broker_time")
    # Redelivered copies are identical, so they decode alike; fold them after decoding,
    # on fixed-width columns only.
    accepted = (msg.drop_invalid(msg.decode_messages(env, keep=["partition", "offset", "broker_time"]))
                .select("partition", "offset", "broker_time", "timeStamp").distinct())
    return quality.late_arrival_report(accepted)


def store_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved incoming activity classed as insert, update or unchanged."""
    return quality.store_change_set(tables.read_table(spark, folder, "activity_store"),
                                    activities(spark, folder))


def late_upsert_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day: stored rows changed by the resolved messages, late ones, worst lateness."""
    env = tables.messages(spark, folder, MAIN).withColumnRenamed("timestamp", "broker_time")
    rows = msg.accepted_store_rows(env, keep=["partition", "offset", "broker_time"])
    resolved = upsert.resolve_latest(rows, schemas.ACTIVITY_KEY, ["offset", "partition"],
                                     columns=schemas.STORE_COLUMNS + ["broker_time"])
    return quality.late_upsert_impact(tables.read_table(spark, folder, "activity_store"), resolved)


# SQL statements (DuckDB) of what the jobs above return, used to check them.

WIRE = ('"timeStamp", "productId", "userId", referrer, "retailPrice", "productDiscountPct", '
        '"cartDiscountPct", "actionCode", "marginPct"')

JSON_DECODE_SQL = f"""
SELECT topic, "partition", "offset", reason, {WIRE} FROM ({DECODED_MESSAGES})"""

DROP_INVALID_SQL = f"""
SELECT topic, "partition", "offset", {WIRE} FROM ({DECODED_MESSAGES}) WHERE reason IS NULL"""

STORAGE_MAPPING_SQL = f"""
SELECT topic, "partition", "offset", {STORE_MAPPING} FROM ({DECODED_MESSAGES}) WHERE reason IS NULL"""

JSONL_LINE_REJECTS_SQL = f"""
SELECT DISTINCT file_path, line, reason FROM ({DECODED_LINES}) WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = f"""
WITH ids AS (SELECT DISTINCT topic, "partition", "offset", reason FROM ({DECODED_MESSAGES})),
totals AS (SELECT topic, "partition", count(*) AS total FROM ids GROUP BY ALL)
SELECT r.topic, r."partition", r.reason, r.rejected, t.total, r.rejected / t.total AS reject_share
FROM (SELECT topic, "partition", reason, count(*) AS rejected FROM ids WHERE reason IS NOT NULL GROUP BY ALL) r
JOIN totals t USING (topic, "partition")"""

REJECT_TREND_SQL = f"""
WITH once AS (
    SELECT DISTINCT "partition", "offset", reason, make_timestamp(epoch_us(broker_time) // 3600000000 * 3600000000) AS broker_hour
    FROM ({DECODED_MESSAGES}) WHERE topic = 'retail.activity'),
hours AS (SELECT broker_hour, count(*) AS total FROM once GROUP BY ALL)
SELECT h.broker_hour, r.reason, count(o.reason) AS rejected, h.total, count(o.reason) / h.total AS reject_share
FROM hours h CROSS JOIN (VALUES ('empty'), ('not_object'), ('bad_type'), ('missing_field')) r(reason)
LEFT JOIN once o ON o.broker_hour = h.broker_hour AND o.reason = r.reason
GROUP BY h.broker_hour, r.reason, h.total"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key IS NULL, value IS NULL, "timestamp" IS NULL, coalesce(key, ''::BLOB),
                       coalesce(value, ''::BLOB), coalesce("timestamp", '1970-01-01'::TIMESTAMPTZ))) = 1 AS identical
FROM activity_messages GROUP BY ALL HAVING count(*) > 1"""

KEY_COLLISION_REPORT_SQL = with_activity(f"""
SELECT s.product_id, s.time_stamp, s.records, s.users, a.user_id AS kept_user_id
FROM (SELECT product_id, time_stamp, count(*) AS records, count(DISTINCT user_id) AS users
      FROM (SELECT DISTINCT {STORE_COLUMNS} FROM accepted_main) GROUP BY ALL HAVING count(*) > 1) s
JOIN activity a USING (product_id, time_stamp)""")

LATE_ARRIVAL_REPORT_SQL = with_activity("""
SELECT broker_date, count(*) AS messages,
       CAST(sum(CASE WHEN lateness_ms > 60000 THEN 1 ELSE 0 END) AS BIGINT) AS late_messages,
       max(lateness_ms) AS max_lateness_ms,
       sum(CASE WHEN lateness_ms > 60000 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM (SELECT DISTINCT "partition", "offset",
             CAST(timezone('UTC', broker_time) AS DATE) AS broker_date,
             CAST(epoch_us(broker_time) // 1000 AS BIGINT) - time_stamp AS lateness_ms
      FROM accepted_main)
GROUP BY broker_date""")

STORE_CHANGE_SET_SQL = with_activity("""
SELECT n.product_id, n.time_stamp,
       CASE WHEN o.product_id IS NULL THEN 'insert'
            WHEN n.user_id IS NOT DISTINCT FROM o.user_id AND n.referrer IS NOT DISTINCT FROM o.referrer
             AND n.retail_price IS NOT DISTINCT FROM o.retail_price
             AND n.product_discount_pct IS NOT DISTINCT FROM o.product_discount_pct
             AND n.cart_discount_pct IS NOT DISTINCT FROM o.cart_discount_pct
             AND n.action_code IS NOT DISTINCT FROM o.action_code
             AND n.margin_pct IS NOT DISTINCT FROM o.margin_pct THEN 'unchanged'
            ELSE 'update' END AS change,
       o.user_id AS previous_user_id
FROM activity n LEFT JOIN activity_store o USING (product_id, time_stamp)""")

ACTIVITY_TABLE_SQL = with_activity("SELECT * FROM activity")

STORE_MERGE_UPSERT_SQL = with_activity(f"""
SELECT * FROM activity
UNION ALL
SELECT {STORE_COLUMNS} FROM activity_store s
WHERE NOT EXISTS (SELECT 1 FROM activity a WHERE a.product_id = s.product_id AND a.time_stamp = s.time_stamp)""")

JSON_ENCODE_SQL = f"SELECT product_id, time_stamp, {activity_json()} AS json FROM activity_store"

# Among differing accepted lines of one key, the latest file path, then the greatest line, is kept.
JSONL_BACKFILL_INGEST_SQL = f"""
WITH decoded AS ({DECODED_LINES}),
accepted AS (SELECT file_path, line, {STORE_MAPPING} FROM decoded WHERE reason IS NULL)
SELECT {STORE_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, time_stamp ORDER BY file_path DESC, line DESC) AS rn
    FROM accepted) WHERE rn = 1"""

LATE_UPSERT_IMPACT_SQL = with_activity("""
, winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, time_stamp ORDER BY "offset" DESC, "partition" DESC) AS rn
        FROM accepted_main) WHERE rn = 1
)
SELECT CAST(timezone('UTC', n.broker_time) AS DATE) AS broker_date, count(*) AS updates,
       CAST(sum(CASE WHEN CAST(epoch_us(n.broker_time) // 1000 AS BIGINT) - n.time_stamp > 60000 THEN 1 ELSE 0 END) AS BIGINT) AS late_updates,
       max(CAST(epoch_us(n.broker_time) // 1000 AS BIGINT) - n.time_stamp) AS max_lateness_ms
FROM winners n JOIN activity_store o USING (product_id, time_stamp)
WHERE NOT (n.user_id IS NOT DISTINCT FROM o.user_id AND n.referrer IS NOT DISTINCT FROM o.referrer
           AND n.retail_price IS NOT DISTINCT FROM o.retail_price
           AND n.product_discount_pct IS NOT DISTINCT FROM o.product_discount_pct
           AND n.cart_discount_pct IS NOT DISTINCT FROM o.cart_discount_pct
           AND n.action_code IS NOT DISTINCT FROM o.action_code
           AND n.margin_pct IS NOT DISTINCT FROM o.margin_pct)
GROUP BY ALL""")
