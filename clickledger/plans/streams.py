"""Streaming jobs over the envelope table read as a stream.

Each job runs its stream until it has caught up with the input, then returns the
table the stream wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.operators import messages as msg
from clickledger.operators import offsets as off
from clickledger.operators.sessions import sessionize
from clickledger.plans.ingest import JSONL_BACKFILL_INGEST_SQL
from clickledger.session import work_dir
from clickledger.sources import streams, tables
from clickledger.sql import STORE_COLUMNS, with_activity
from clickledger.streaming import aggregates, ingest
from clickledger.streaming.aggregates import SnapshotTable, accepted_records, dedup_by_offset_map, start_update_query
from clickledger.streaming.lines import LineIngestJob

MAIN = schemas.MAIN_TOPIC


def envelope_stream(spark: SparkSession, folder: str, topic: str | None = MAIN) -> DataFrame:
    """The envelope table of ``folder`` read as a file stream."""
    path, glob = streams.table_stream_location(spark, folder, "activity_messages")
    return streams.file_envelopes(spark, path, topic, file_glob=glob)


def activity_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh start from the earliest offset, 4-second trigger, until caught up."""
    root = work_dir(spark, "ingest")
    job = ingest.IngestJob(spark, root, f"{root}/_checkpoint", MAIN)
    ingest.run_until_caught_up(job.start(envelope_stream(spark, folder)))
    return ingest.read_activities(spark, root)


def _sink_parquet(df: DataFrame, out: str, name: str) -> None:
    q = (df.writeStream.queryName(name).format("parquet").option("path", out)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    ingest.run_until_caught_up(q)


def stream_subscribe(spark: SparkSession, folder: str, start: str = "earliest") -> DataFrame:
    """Subscribe to every partition of the topic from ``start`` and land what arrives.

    Offline there is no broker to ask for end offsets, so ``latest`` takes each
    partition's highest offset when the query starts and keeps later offsets.
    """
    env = envelope_stream(spark, folder)
    if start == "latest":
        ends = {r.partition: r.end for r in tables.messages(spark, folder, MAIN, for_decoding=False)
                .groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
        env = env.where(streams.at_or_above(ends, default=0))
    elif start != "earliest":
        raise ValueError("start must be 'earliest' or 'latest'")
    out = work_dir(spark, "subscribe")
    _sink_parquet(env, out, "subscribe")
    return spark.read.schema(env.schema).parquet(out)


def ledger_positions(spark: SparkSession, folder: str, topic: str = MAIN) -> dict[int, int]:
    """Start offset per partition of ``topic``: the ledger's position, or -2 (earliest)
    for a partition the log has but the ledger does not (one small row per partition)."""
    pos = off.resume_positions(tables.ledger_scan(spark, folder, topic), tables.messages(spark, folder, topic, for_decoding=False), topic)
    return {int(r.partition): int(r.next_offset) for r in pos.collect()}


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Read the topic from the ledger's positions; unrecorded partitions from earliest."""
    positions = ledger_positions(spark, folder)
    env = envelope_stream(spark, folder).where(streams.at_or_above(positions, default=schemas.EARLIEST))
    out = work_dir(spark, "resume")
    _sink_parquet(env, out, "resume")
    return spark.read.schema(env.schema).parquet(out)


def stream_dedup_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Drop redelivered envelopes from the stream of all topics."""
    env = dedup_by_offset_map(envelope_stream(spark, folder, topic=None))
    out = work_dir(spark, "dedup")
    _sink_parquet(env, out, "dedup")
    return spark.read.schema(env.schema).parquet(out)


def ingest_restart_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Restart with the checkpoint lost: resume from the ledger over the stored table."""
    positions = ledger_positions(spark, folder)
    root = work_dir(spark, "ingest-restart")
    env = envelope_stream(spark, folder).where(streams.at_or_above(positions, default=schemas.EARLIEST))
    job = ingest.IngestJob(spark, root, f"{root}/_checkpoint-new", MAIN)
    ingest.run_until_caught_up(job.start(env))
    return ingest.read_activities(spark, root, base=tables.read_table(spark, folder, "activity_store"))


class _StopOnce:
    """Stops the job once, after the activity write of the first batch and before
    its ledger write, as a crash there would."""

    def __init__(self):
        self.fired = False

    def __call__(self, step: str, batch_id: int) -> None:
        if not self.fired and step == "activities":
            self.fired = True
            raise RuntimeError("stopped between the data and ledger writes")


def ingest_restart_from_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the ingest job between its data and ledger writes, restart from the checkpoint."""
    root = work_dir(spark, "ingest-ckpt")
    ckpt = f"{root}/_checkpoint"
    stop = _StopOnce()
    first = ingest.IngestJob(spark, root, ckpt, MAIN, hook=stop)
    try:
        ingest.run_until_caught_up(first.start(envelope_stream(spark, folder)))
    except Exception:
        if not stop.fired:
            raise
    again = ingest.IngestJob(spark, root, ckpt, MAIN)
    ingest.run_until_caught_up(again.start(envelope_stream(spark, folder)))
    return ingest.read_activities(spark, root)


def jsonl_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest export lines as a file stream; later batches replace earlier rows of a key."""
    root = work_dir(spark, "jsonl-stream")
    job = LineIngestJob(spark, root, f"{root}/_checkpoint")
    path, glob = streams.table_stream_location(spark, folder, "activity_lines")
    reader = spark.readStream.schema(schemas.ACTIVITY_LINES)
    lines = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(path)
    ingest.run_until_caught_up(job.start(lines))
    return job.read()


def _run_snapshot(spark, agg, key, name, schema):
    root = work_dir(spark, name)
    table = SnapshotTable(spark, f"{root}/snapshot", key, checkpoint=f"{root}/_checkpoint")
    ingest.run_until_caught_up(start_update_query(agg, table, f"{root}/_checkpoint", name))
    return table.read(schema)


def referrer_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running accepted-message and action-2 counts per exact referrer."""
    agg = aggregates.referrer_counts(accepted_records(envelope_stream(spark, folder)))
    return _run_snapshot(spark, agg, ["referrer"], "referrer-counts", agg.schema)


def activity_by_referrer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and exact referrer: counts and last activity time, as stream state."""
    agg = aggregates.product_referrer_counts(accepted_records(envelope_stream(spark, folder)))
    return _run_snapshot(spark, agg, ["product_id", "referrer"], "activity-by-referrer", agg.schema)


def hourly_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Activities per product in tumbling event-time hours; late messages still count."""
    agg = aggregates.hourly_product_counts(accepted_records(envelope_stream(spark, folder)))
    return _run_snapshot(spark, agg, ["window_start", "product_id"], "hourly-windows", agg.schema)


def sliding_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Activities and distinct shoppers in one-hour windows sliding every 15 minutes."""
    agg = aggregates.sliding_user_counts(accepted_records(envelope_stream(spark, folder)))
    per_user = _run_snapshot(spark, agg, ["window_start", "user_id"], "sliding-windows", agg.schema)
    return aggregates.window_totals(per_user)


def stateful_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-product summary: counts, time span and the latest activity's action and user."""
    agg = aggregates.product_summary(accepted_records(envelope_stream(spark, folder)))
    return aggregates.summary_columns(_run_snapshot(spark, agg, ["product_id"], "product-summary", agg.schema))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each shopper, split by 30 minutes without activity.

    The stream lands accepted activities with their partition and offset through
    the exactly-once file sink, keeping no per-offset state; redelivered copies
    are folded when the landed events are read (one hash aggregation), and
    sessions are formed over everything landed, so late messages join or merge
    sessions.
    """
    env = envelope_stream(spark, folder)
    acc = msg.drop_invalid(msg.decode_messages(env, keep=["partition", "offset"])).select(
        "partition", "offset", F.col("userId").cast("bigint").alias("user_id"),
        F.col("timeStamp").alias("time_stamp"), F.col("productId").cast("bigint").alias("product_id"))
    out = work_dir(spark, "session-events")
    _sink_parquet(acc, out, "session-events")
    landed = spark.read.schema(acc.schema).parquet(out).distinct()
    return sessionize(landed.select("user_id", "time_stamp", "product_id"))


# SQL statements (DuckDB) of what the jobs above return, used to check them.

ENVELOPE_SQL_COLUMNS = 'key, value, topic, "partition", "offset", "timestamp"'

STREAM_SUBSCRIBE_SQL = f"""
SELECT {ENVELOPE_SQL_COLUMNS} FROM activity_messages WHERE topic = 'retail.activity'"""

_POSITIONS_SQL = """
positions AS (SELECT CAST("partition" AS INTEGER) AS "partition", max(until_offset) AS pos FROM offset_ledger
              WHERE topic = 'retail.activity' GROUP BY ALL)"""

STREAM_RESUME_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM activity_messages m LEFT JOIN positions p USING ("partition")
WHERE m.topic = 'retail.activity' AND (p.pos IS NULL OR m."offset" >= p.pos)"""

STREAM_DEDUP_BY_OFFSET_SQL = f"SELECT DISTINCT {ENVELOPE_SQL_COLUMNS} FROM activity_messages"

INGEST_RESTART_FROM_LEDGER_SQL = with_activity(f""",
{_POSITIONS_SQL},
resumed AS (
    SELECT {STORE_COLUMNS} FROM (
        SELECT a.*, row_number() OVER (PARTITION BY product_id, time_stamp
                                       ORDER BY a."offset" DESC, a."partition" DESC) AS rn
        FROM accepted_main a LEFT JOIN positions p USING ("partition")
        WHERE p.pos IS NULL OR a."offset" >= p.pos) WHERE rn = 1
)
SELECT * FROM resumed
UNION ALL
SELECT {STORE_COLUMNS} FROM activity_store s
WHERE NOT EXISTS (SELECT 1 FROM resumed r WHERE r.product_id = s.product_id AND r.time_stamp = s.time_stamp)""")

_DISTINCT_ACCEPTED = 'SELECT DISTINCT "partition", "offset", time_stamp, product_id, user_id, referrer, action_code FROM accepted_main'

REFERRER_COUNTS_STREAM_SQL = with_activity(f"""
SELECT referrer, count(*) AS activities,
       CAST(sum(CASE WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS action2
FROM ({_DISTINCT_ACCEPTED}) GROUP BY referrer""")

ACTIVITY_BY_REFERRER_STREAM_SQL = with_activity(f"""
SELECT product_id, referrer, count(*) AS activities,
       CAST(sum(CASE WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS action2,
       max(time_stamp) AS last_time_stamp
FROM ({_DISTINCT_ACCEPTED}) GROUP BY ALL""")

HOURLY_ACTIVITY_WINDOWS_SQL = with_activity(f"""
SELECT make_timestamp((time_stamp - time_stamp % 3600000) * 1000) AS window_start, product_id,
       count(*) AS activities, CAST(sum(CASE WHEN action_code = 2 THEN 1 ELSE 0 END) AS BIGINT) AS action2
FROM ({_DISTINCT_ACCEPTED}) GROUP BY ALL""")

SLIDING_ACTIVITY_WINDOWS_SQL = with_activity(f"""
SELECT make_timestamp((time_stamp - time_stamp % 900000 - k * 900000) * 1000) AS window_start,
       count(*) AS activities, count(DISTINCT user_id) AS users
FROM ({_DISTINCT_ACCEPTED}), range(4) AS r(k)
GROUP BY ALL""")

USER_SESSIONS_SQL = with_activity(f"""
SELECT user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
       count(*) AS activities, count(DISTINCT product_id) AS products
FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR time_stamp - prev >= 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY time_stamp ROWS UNBOUNDED PRECEDING) AS session
    FROM (SELECT *, lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp) AS prev
          FROM ({_DISTINCT_ACCEPTED})))
GROUP BY user_id, session""")

STATEFUL_PRODUCT_SUMMARY_SQL = with_activity(f"""
SELECT product_id, count(*) AS activities, min(time_stamp) AS first_time_stamp, max(time_stamp) AS last_time_stamp,
       CAST(arg_max(action_code, (time_stamp, "offset", "partition")) AS INTEGER) AS last_action_code,
       arg_max(user_id, (time_stamp, "offset", "partition")) AS last_user_id
FROM ({_DISTINCT_ACCEPTED}) GROUP BY product_id""")

# All files arrive in one batch here, so the stream keeps what the backfill keeps.
JSONL_STREAM_INGEST_SQL = JSONL_BACKFILL_INGEST_SQL
