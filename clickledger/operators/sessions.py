"""Sessionisation of shopper activity by inactivity gaps.

A session is a maximal run of one user's events in which each event follows
the previous one by less than ``gap_ms``; equal times stay together.

Grouping all events of a user into one task would let a very active user
overload it.  The work is split by time instead:

1. events are cut into (user, time bucket) groups and sessionised locally,
   giving runs inside one bucket;
2. the buckets of a user are linked in time order: a bucket's first run goes on
   from the bucket before when it starts less than ``gap_ms`` after its last event.

A user's buckets grow in number with the time span covered, not with the number
of events, so step 2 stays small however hot a user is.  Activities and distinct
items per session are counted from (session, item) groups, a two-level aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MS = 1_800_000
DEFAULT_BUCKET_MS = 3_600_000


def assign_sessions(events: DataFrame, gap_ms: int = DEFAULT_GAP_MS, user: str = "user_id",
                    time_ms: str = "time_stamp", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Every event with ``session_start``, the first time of its session (user, session_start
    identify the session).  Other columns of ``events`` are kept."""
    ts = F.col(time_ms)
    ev = events.where(F.col(user).isNotNull() & ts.isNotNull()).withColumn("_b", F.floor(ts / F.lit(bucket_ms)))

    # 1. Local runs inside (user, bucket), each named by its first time.
    local_w = Window.partitionBy(user, "_b").orderBy(time_ms)
    prev = F.lag(time_ms).over(local_w)
    run_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ev.withColumn("_open", F.when(prev.isNull() | (ts - prev >= gap_ms), ts))
             .withColumn("_run", F.max("_open").over(run_w)))
    buckets = local.groupBy(user, "_b").agg(F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"), F.max("_run").alias("_last_run"))

    # 2. Only a bucket's first run can go on from an earlier bucket.  Its session then starts
    #    with the latest run before it that did not itself go on.
    user_w = Window.partitionBy(user).orderBy("_b")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(user_w) < gap_ms, F.lit(False))
    started = F.when(~F.col("_goes_on") | (F.col("_last_run") > F.col("_first")), F.col("_last_run"))
    earlier = F.max("_started").over(user_w.rowsBetween(Window.unboundedPreceding, -1))
    continued = (buckets.withColumn("_goes_on", goes_on).withColumn("_started", started).withColumn("_earlier", earlier)
                 .where("_goes_on").select(user, "_b", "_first", "_earlier"))

    # The events are still dealt by (user, bucket), so this join moves the continued buckets only.
    start = F.when(F.col("_run") == F.col("_first"), F.col("_earlier")).otherwise(F.col("_run"))
    return (local.join(continued, [user, "_b"], "left").withColumn("session_start", start)
            .drop("_b", "_open", "_run", "_first", "_earlier"))


def sessionize(events: DataFrame, gap_ms: int = DEFAULT_GAP_MS, user: str = "user_id",
               time_ms: str = "time_stamp", item: str = "product_id",
               bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per session: user, session_start, session_end, activities, products."""
    tagged = assign_sessions(events.select(user, time_ms, item), gap_ms, user, time_ms, bucket_ms)
    items = tagged.groupBy(user, "session_start", item).agg(F.max(time_ms).alias("_end"), F.count("*").alias("_n"))
    return items.groupBy(user, "session_start").agg(
        F.max("_end").alias("session_end"), F.sum("_n").alias("activities"), F.count("*").alias("products"))


def session_conversion(a: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per referrer of a session's first activity: sessions, converted sessions (with an
    action-2 activity) and their share.

    The first activity is the earliest, ties broken by the smaller product id.
    """
    tagged = assign_sessions(a.select("user_id", "time_stamp", "product_id", "referrer", "action_code"), gap_ms)
    per_session = tagged.groupBy("user_id", "session_start").agg(
        F.min_by("referrer", F.struct("time_stamp", "product_id")).alias("first_referrer"),
        F.max(F.when(F.col("action_code") == 2, 1).otherwise(0)).alias("_converted"))
    return (per_session.groupBy("first_referrer")
            .agg(F.count("*").alias("sessions"), F.sum("_converted").cast("bigint").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("sessions")))
