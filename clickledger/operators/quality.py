"""Feed-quality reports: rejects, duplicate deliveries, key collisions, lateness,
change sets and the shopper action profile."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.functions.times import utc_date
from clickledger.operators import messages as msg

ID = schemas.MESSAGE_ID
KNOWN_REFERRERS = ["seekora", "frendio", "lookvio", "askberry", "site"]
REASONS = ["empty", "not_object", "bad_type", "missing_field"]


def reject_reason_counts(envelopes: DataFrame) -> DataFrame:
    """Rejected offsets per topic, partition and reason, with the partition's share.

    One pass: offsets are counted per (topic, partition, reason), accepted ones
    under a null reason; the partition totals are summed from that small table.
    """
    decoded = msg.decode_messages(envelopes, keep=ID).select(*ID, "reason").distinct()
    counts = decoded.groupBy("topic", "partition", "reason").agg(F.count("*").alias("n"))
    per_part = Window.partitionBy("topic", "partition")
    return (counts.withColumn("total", F.sum("n").over(per_part).cast("bigint"))
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "reason", F.col("n").alias("rejected"), "total",
                    (F.col("n") / F.col("total")).alias("reject_share")))


def reject_trend(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of ``broker_time`` and reason: rejected messages and their share of the hour's messages.

    ``decoded`` has partition, offset, broker_time and reason.  Redelivered copies count once, and
    every hour with a message has a row for each reason.
    """
    ms = F.unix_millis("broker_time")
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))
    once = decoded.select("partition", "offset", hour.alias("broker_hour"), "reason").distinct()
    hours = once.groupBy("broker_hour").agg(F.count("*").alias("total"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    return (hours.unpivot(["broker_hour", "total"], REASONS, "reason", "rejected")
            .select("broker_hour", "reason", "rejected", "total", (F.col("rejected") / F.col("total")).alias("reject_share")))


def duplicate_delivery_report(envelopes: DataFrame) -> DataFrame:
    """Offsets delivered more than once, and whether all copies agree.

    Copies agree when key, value and timestamp each take one value (nulls
    counting as a value).  Hashing them keeps the aggregation buffers small.
    """
    fingerprint = F.xxhash64(F.col("key"), F.col("value"), F.col("timestamp"))
    content = F.struct(F.col("key").isNull(), F.col("value").isNull(), F.col("timestamp").isNull(), fingerprint)
    g = envelopes.groupBy(*ID).agg(
        F.count("*").alias("copies"),
        F.min(fingerprint).alias("_lo"), F.max(fingerprint).alias("_hi"),
        F.count_distinct(content).alias("_variants"))
    return (g.where(F.col("copies") > 1)
            .select(*ID, "copies", ((F.col("_variants") == 1) & (F.col("_lo") == F.col("_hi"))).alias("identical")))


def key_collision_report(rows: DataFrame) -> DataFrame:
    """Keys carried by more than one distinct record, with the user the upsert keeps.

    ``rows`` are accepted activity rows with offset and partition.  Rows are
    first folded to distinct records with their latest position, then to keys;
    both steps aggregate partially before their shuffle, so a key repeated many
    times costs one partial row per task.
    """
    cols = schemas.STORE_COLUMNS
    # Delivery position as one number ordered like (offset, partition): partitions are
    # non-negative ints, so offset * 2^32 + partition fits decimal(38,0) and keeps the
    # aggregation buffers fixed-width (hash aggregation instead of sort aggregation).
    pos = F.col("offset").cast("decimal(38,0)") * F.lit(1 << 32) + F.col("partition").cast("decimal(38,0)")
    records = rows.groupBy(*cols).agg(F.max(pos.cast("decimal(38,0)")).alias("_pos"))
    per_key = records.groupBy(*schemas.ACTIVITY_KEY).agg(
        F.count("*").alias("records"),
        F.count_distinct("user_id").alias("users"),
        F.max_by("user_id", "_pos").alias("kept_user_id"))
    return per_key.where(F.col("records") > 1).select(
        "product_id", "time_stamp", "records", "users", "kept_user_id")


def late_arrival_report(accepted: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per UTC broker day: accepted messages, those later than ``late_ms``, the worst lag.

    ``accepted`` holds decoded records with the broker time as ``broker_time``.
    """
    lateness = F.unix_millis(F.col("broker_time")) - F.col("timeStamp")
    return (accepted.select(utc_date(F.col("broker_time")).alias("broker_date"), lateness.alias("lateness_ms"))
            .groupBy("broker_date")
            .agg(F.count("*").alias("messages"),
                 F.sum(F.when(F.col("lateness_ms") > late_ms, 1).otherwise(0)).cast("bigint").alias("late_messages"),
                 F.max("lateness_ms").alias("max_lateness_ms"))
            .withColumn("late_share", F.col("late_messages") / F.col("messages")))


def store_change_set(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Classify each new row as insert, update or unchanged against the store."""
    cols = schemas.STORE_COLUMNS
    old = store.select(*[F.col(c).alias("_old_" + c) for c in cols])
    cond = [F.col(k) == F.col("_old_" + k) for k in schemas.ACTIVITY_KEY]
    j = new_rows.select(*cols).join(old, cond[0] & cond[1], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col("_old_" + c))
    change = (F.when(F.col("_old_product_id").isNull(), "insert")
              .when(same, "unchanged").otherwise("update"))
    return j.select("product_id", "time_stamp", change.alias("change"),
                    F.col("_old_user_id").alias("previous_user_id"))


def late_upsert_impact(store: DataFrame, resolved: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per UTC broker day: stored rows that resolved messages changed, how many of
    those messages were late (broker time more than ``late_ms`` after the activity
    time), and the largest lateness among them.

    ``resolved`` holds one row per key in store columns plus the winning
    message's ``broker_time``.
    """
    cols = schemas.STORE_COLUMNS
    old = store.select(*[F.col(c).alias("_old_" + c) for c in cols])
    cond = (F.col("product_id") == F.col("_old_product_id")) & (F.col("time_stamp") == F.col("_old_time_stamp"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col("_old_" + c))
    lateness = F.unix_millis(F.col("broker_time")) - F.col("time_stamp")
    changed = (resolved.join(old, cond).where(~same)
               .select(utc_date(F.col("broker_time")).alias("broker_date"), lateness.alias("_late")))
    return changed.groupBy("broker_date").agg(
        F.count("*").alias("updates"),
        F.sum(F.when(F.col("_late") > late_ms, 1).otherwise(0)).cast("bigint").alias("late_updates"),
        F.max("_late").alias("max_lateness_ms"))


def shopper_action_quality(actions: DataFrame) -> DataFrame:
    """One-row profile of the shopper action log.

    Copies of a seq are folded first (one hash aggregation), then every
    measure is taken in a single pass over the distinct actions; ``late_rows``
    compares each action with the preceding seq.
    """
    # Copies of a seq are identical rows, so grouping by every column folds them.
    d = actions.groupBy(*actions.columns).agg(F.count("*").alias("_copies"))
    prev = previous_in_order(d, "seq", "time_stamp")
    known = F.col("seen_referrer").isin(*KNOWN_REFERRERS)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return prev.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count("*").alias("distinct_seq"),
        (F.sum("_copies") - F.count("*")).cast("bigint").alias("repeated_rows"),
        count_if(F.col("seen_referrer").isNull()).alias("null_referrer"),
        count_if(F.col("has_coupon").isNull()).alias("null_coupon"),
        count_if(F.col("seen_action").isNull()).alias("null_action"),
        count_if(F.col("seen_referrer").isNotNull() & ~known).alias("odd_referrer"),
        count_if(F.col("time_stamp") < F.col("_prev")).alias("late_rows"))


def previous_in_order(df: DataFrame, order: str, value: str, ranges: int | None = None) -> DataFrame:
    """Each row of ``df`` with ``_prev``: ``value`` of the row just before it in ``order``.

    ``order`` must be unique.  A global window without a partition key would move
    every row into one task.  Instead the ``order`` values are cut into ranges at
    approximate quantiles (a few split points reach the driver), each range looks
    back inside itself, and the first row of each range takes the last row of the
    nearest earlier range from a table with one row per range.  Ranges are a
    function of the value, so every branch of the plan agrees on them.
    """

    n = ranges or 4 * df.sparkSession.sparkContext.defaultParallelism
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(df.approxQuantile(order, probs, 0.001))) if n > 1 else []
    splits = [float("-inf")] + [float(c) for c in cuts] + [float("inf")]
    keyed = df.withColumn("_order_d", F.col(order).cast("double"))
    ranged = (Bucketizer(splits=splits, inputCol="_order_d", outputCol="_range").transform(keyed)
              .drop("_order_d"))
    inside = Window.partitionBy("_range").orderBy(order)
    local = ranged.withColumn("_prev", F.lag(value).over(inside))
    edges = ranged.groupBy("_range").agg(F.max_by(value, order).alias("_last"))
    # One row per range: a bounded handful of rows, whatever the size of the data.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select("_range", F.last("_last").over(before).alias("_carry"))
    first = F.row_number().over(inside) == 1
    return (local.withColumn("_first", first)
            .join(F.broadcast(carry), "_range", "left")
            .withColumn("_prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_range", "_first", "_carry"))
