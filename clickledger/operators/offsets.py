"""Offset ledger operators: consumed ranges, resume positions, gaps, coverage and lag.

The ledger holds one row per consumed range ``[from_offset, until_offset)`` of a
topic partition.  Ranges are recorded as the source reports them, so a range may
repeat (a replayed batch) or be empty (an idle partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger import schemas

PART = ["topic", "partition"]


def dedup_ledger(ledger: DataFrame) -> DataFrame:
    """One row per distinct range; writing a range twice leaves one row."""
    return ledger.select(*schemas.LEDGER_COLUMNS).dropDuplicates()


def latest_offsets(ledger: DataFrame) -> DataFrame:
    """Highest recorded until_offset per topic and partition."""
    return ledger.groupBy(*PART).agg(F.max("until_offset").alias("until_offset"))


def resume_positions(ledger: DataFrame, envelopes: DataFrame, topic: str) -> DataFrame:
    """Start offset of every partition of ``topic`` for a restart.

    A recorded partition resumes at its highest until_offset (exclusive, so no +1);
    a partition seen in the log but not in the ledger starts at earliest (-2).
    No rows at all means a fresh subscription.
    """
    recorded = (latest_offsets(ledger.where(F.col("topic") == topic))
                .select("topic", F.col("partition").cast("bigint"), F.col("until_offset").alias("next_offset")))
    seen = (envelopes.where(F.col("topic") == topic)
            .select("topic", F.col("partition").cast("bigint")).distinct())
    return (seen.join(recorded, PART, "full_outer")
            .select("topic", "partition",
                    F.coalesce("next_offset", F.lit(schemas.EARLIEST).cast("bigint")).alias("next_offset")))


def offset_ranges(envelopes: DataFrame, batch_seconds: int = 4) -> DataFrame:
    """Consumed range per partition and micro-batch, bad records included.

    A batch is a slice of broker time ``batch_seconds`` long, aligned to the epoch.
    Redelivered copies count once.
    """
    batch_ms = batch_seconds * 1000
    ms = F.unix_millis(F.col("timestamp"))
    start = F.timestamp_millis(ms - F.pmod(ms, F.lit(batch_ms)))
    return (envelopes.select("topic", F.col("partition").cast("bigint").alias("partition"),
                             start.alias("batch_start"), "offset")
            .groupBy("topic", "partition", "batch_start")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count_distinct("offset").alias("messages")))


def offset_spans(envelopes: DataFrame) -> DataFrame:
    """Per partition: the range its offsets span, and how many different ones there are.

    Offsets are counted as bits of a map, so the shuffle carries one bit for each, however often it was delivered.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset"))
    maps = (envelopes.groupBy("topic", F.col("partition").cast("bigint").alias("partition"), F.bitmap_bucket_number("offset").alias("_map"))
            .agg(F.min("offset").alias("from_offset"), F.max("offset").alias("_last"), F.bitmap_count(bits).alias("messages")))
    return maps.groupBy(*PART).agg(F.min("from_offset").alias("from_offset"), (F.max("_last") + 1).alias("until_offset"),
                                   F.sum("messages").alias("messages"))


def new_ranges(batch: DataFrame, covered: DataFrame) -> DataFrame:
    """Runs of consecutive offsets of one micro-batch that no range of the ledger ``covered`` holds yet.

    A redelivered copy in a later batch adds nothing, so every consumed offset is covered once.  A partition
    whose offsets follow each other beyond what is covered, as most do, needs no look at single offsets.
    """
    spans = offset_spans(batch).alias("s")
    meets = ((F.col("s.topic") == F.col("c.topic")) & (F.col("s.partition") == F.col("c.partition"))
             & (F.col("c.from_offset") < F.col("s.until_offset")) & (F.col("s.from_offset") < F.col("c.until_offset")))
    again = spans.join(covered.alias("c"), meets, "left_semi").select(*PART, F.lit(True).alias("again"))
    rows = spans.join(again, PART, "left").collect()  # one row per partition
    plain = [r for r in rows if not r["again"] and r["messages"] == r["until_offset"] - r["from_offset"]]
    whole = batch.sparkSession.createDataFrame([tuple(r[c] for c in schemas.LEDGER_COLUMNS) for r in plain], schemas.LEDGER)
    others = [(r["topic"], r["partition"]) for r in rows if r not in plain]
    if not others:
        return whole
    mixed = F.lit(False)
    for topic, partition in others:
        mixed = mixed | ((F.col("topic") == topic) & (F.col("partition") == partition))
    runs = merge_ranges(covered.where(mixed)).alias("c")
    o = batch.where(mixed).select("topic", F.col("partition").cast("bigint").alias("partition"), "offset").distinct().alias("o")
    held = ((F.col("o.topic") == F.col("c.topic")) & (F.col("o.partition") == F.col("c.partition"))
            & (F.col("o.offset") >= F.col("c.from_offset")) & (F.col("o.offset") < F.col("c.until_offset")))
    return whole.unionByName(offset_runs(o.join(runs, held, "left_anti").select(*PART, "offset")))


def offset_runs(offsets: DataFrame) -> DataFrame:
    """Maximal runs of consecutive offsets as ranges."""
    single = offsets.select(*PART, F.col("offset").alias("from_offset"), (F.col("offset") + 1).alias("until_offset"))
    return ledger_coverage_intervals(single).select(*schemas.LEDGER_COLUMNS)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Maximal runs covered by ranges that are few per partition, as those of a merged ledger are."""
    ordered = Window.partitionBy(*PART).orderBy("from_offset", "until_offset")
    reach = F.max("until_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("from_offset") > reach, F.lit(True)).cast("int")
    run = F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranges.where("from_offset < until_offset").withColumn("_opens", opens).withColumn("_run", run).groupBy(*PART, "_run")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")).select(*schemas.LEDGER_COLUMNS))


# Ranges are audited in buckets of this many offsets (by from_offset).
DEFAULT_BUCKET_OFFSETS = 1 << 20


def _ordered_ranges(ledger: DataFrame, bucket_offsets: int = DEFAULT_BUCKET_OFFSETS) -> DataFrame:
    """Distinct non-empty ranges with ``reach``, the largest until_offset among the
    ranges before each one (ordered by from_offset, then until_offset), and
    ``_opens``, 1 where a range starts above everything before it.

    A partition's ledger grows with every micro-batch, so it is not ordered in
    one task.  Ranges are bucketed by from_offset; each bucket orders its own
    ranges, and the reach carried in from earlier buckets comes from a table with
    one row per bucket.  ``_run`` numbers the maximal covered runs the same way.
    """
    ranges = dedup_ledger(ledger).where(F.col("from_offset") < F.col("until_offset"))
    b = F.floor(F.col("from_offset") / F.lit(bucket_offsets))
    bucketed = ranges.withColumn("_b", b)
    inside = Window.partitionBy(*PART, "_b").orderBy("from_offset", "until_offset")
    local = bucketed.withColumn("_local_reach", F.max("until_offset").over(
        inside.rowsBetween(Window.unboundedPreceding, -1)))
    buckets = bucketed.groupBy(*PART, "_b").agg(F.max("until_offset").alias("_bmax"))
    before = Window.partitionBy(*PART).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*PART, "_b", F.max("_bmax").over(before).alias("_carry"))
    reached = (local.join(carry, [*PART, "_b"])
               .withColumn("reach", F.greatest("_local_reach", "_carry"))
               .drop("_local_reach", "_carry"))
    opens = F.when(F.col("reach").isNull() | (F.col("from_offset") > F.col("reach")), 1).otherwise(0)
    flagged = reached.withColumn("_opens", opens)
    # Run number: runs opened in earlier buckets plus those opened so far in this one.
    opened = flagged.groupBy(*PART, "_b").agg(F.sum("_opens").alias("_bopens"))
    runs_before = opened.select(*PART, "_b", F.coalesce(F.sum("_bopens").over(before), F.lit(0)).alias("_runs_before"))
    local_runs = F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (flagged.withColumn("_local_run", local_runs)
            .join(runs_before, [*PART, "_b"])
            .withColumn("_run", F.col("_runs_before") + F.col("_local_run"))
            .drop("_b", "_local_run", "_runs_before"))


def ledger_gap_audit(ledger: DataFrame) -> DataFrame:
    """Offsets the ledger skipped (gaps) or recorded twice (overlaps), per partition."""
    r = _ordered_ranges(ledger).where(F.col("reach").isNotNull()).drop("_opens", "_run")
    gaps = (r.where(F.col("from_offset") > F.col("reach"))
            .select(*PART, F.lit("gap").alias("kind"), F.col("reach").alias("from_offset"),
                    F.col("from_offset").alias("until_offset")))
    overlaps = (r.where(F.col("from_offset") < F.col("reach"))
                .select(*PART, F.lit("overlap").alias("kind"), "from_offset",
                        F.least("reach", "until_offset").alias("until_offset")))
    both = gaps.unionByName(overlaps)
    return both.withColumn("size", F.col("until_offset") - F.col("from_offset"))


def ledger_coverage_intervals(ledger: DataFrame) -> DataFrame:
    """Maximal runs of consecutive offsets the ledger covers, per partition.

    A range opens a new run when it starts above everything covered before it;
    runs are then one partial aggregation each, however long.
    """
    return (_ordered_ranges(ledger).groupBy(*PART, "_run")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
                 F.count("*").alias("ranges"))
            .drop("_run"))


def consumer_lag(envelopes: DataFrame, ledger: DataFrame, topic: str) -> DataFrame:
    """Per partition of ``topic``: log bounds, resume position and unconsumed messages."""
    log = envelopes.where(F.col("topic") == topic).select("topic", "partition", "offset")
    bounds = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))
    recorded = (latest_offsets(ledger.where(F.col("topic") == topic))
                .select("topic", F.col("partition").cast("int").alias("partition"),
                        F.col("until_offset").alias("recorded")))
    pos = (bounds.join(recorded, ["topic", "partition"], "left")
           .withColumn("next_offset", F.coalesce("recorded", "log_start")).drop("recorded"))
    # One row per partition: small, so it is broadcast to the log scan.
    lag = (log.join(F.broadcast(pos.select("topic", "partition", "next_offset")), ["topic", "partition"])
           .where(F.col("offset") >= F.col("next_offset"))
           .groupBy("topic", "partition").agg(F.count_distinct("offset").alias("lag")))
    return (pos.join(lag, ["topic", "partition"], "left")
            .select("topic", "partition", "log_start", "log_end", "next_offset",
                    F.coalesce("lag", F.lit(0).cast("bigint")).alias("lag")))
