"""Taking in messages that a consumer skipped.

A consumer that first starts at a topic's end, or that restarts one offset too far, leaves gaps below
its position.  Its ledger shows them.  The skipped messages are resolved together with those it did
take in, so a repair never replaces a newer activity.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger import schemas
from clickledger.operators import messages as msg
from clickledger.operators import offsets as off
from clickledger.operators import upsert
from clickledger.session import stored
from clickledger.streaming import ingest

STEP = 1 << 20  # offsets are matched with covered ranges in stretches of this length


def below_position(envelopes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Envelopes below their partition's highest until_offset, with ``taken``: whether a range of the ledger holds them.

    Partitions without ledger rows are left out.
    """
    part = lambda df: df.withColumn("partition", F.col("partition").cast("int"))
    stretch = F.explode(F.sequence(F.expr(f"from_offset div {STEP}"), F.expr(f"(until_offset - 1) div {STEP}")))
    runs = part(off.ledger_coverage_intervals(ledger)).select(*off.PART, "from_offset", "until_offset", stretch.alias("_stretch")).alias("r")
    position = part(off.latest_offsets(ledger)).withColumnRenamed("until_offset", "_position")
    m = envelopes.join(position, off.PART).where("offset < _position").withColumn("_stretch", F.expr(f"offset div {STEP}")).alias("m")
    inside = [F.col(f"m.{c}") == F.col(f"r.{c}") for c in (*off.PART, "_stretch")] + [
        F.col("m.offset") >= F.col("r.from_offset"), F.col("m.offset") < F.col("r.until_offset")]
    taken = F.col("r.from_offset").isNotNull().alias("taken")
    return m.join(runs, inside, "left").select(*[F.col(f"m.{c}") for c in envelopes.columns], taken)


def repair_skipped(spark: SparkSession, root: str, envelopes: DataFrame, topic: str = schemas.MAIN_TOPIC) -> DataFrame:
    """Take in what the ingest below ``root`` skipped, and return the activities recovered, with partition and offset.

    ``envelopes`` is the whole topic.  Of each product and millisecond the latest message wins, whether
    skipped or not; only winners that were skipped are recovered.  Skipped rejects go to the reject table.
    The ledger is written last and then covers every skipped message, so a second run recovers nothing.
    """
    ledger = ingest.read_ledger(spark, root).where(F.col("topic") == topic)
    mine = below_position(envelopes.where(F.col("topic") == topic), ledger)
    skipped_reject = F.col("reason").isNotNull() & ~F.col("taken")
    decoded = stored(msg.decode_messages(mine, keep=[*schemas.MESSAGE_ID, "value", "taken"])
                     .withColumn("value", F.when(skipped_reject, F.col("value").cast("string"))), "below-position")
    rows = msg.storage_mapping(msg.drop_invalid(decoded), keep=["partition", "offset", "taken"])
    latest = upsert.resolve_latest(rows, schemas.ACTIVITY_KEY, ["offset", "partition"], columns=[*ingest.STORE_WITH_POSITION, "taken"])
    run = f"run={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}/batch=0000000000"
    latest.where(~F.col("taken")).drop("taken").write.parquet(f"{root}/activities/{run}")
    decoded.where(skipped_reject).select(*schemas.MESSAGE_ID, "value", "reason").dropDuplicates(schemas.MESSAGE_ID).write.parquet(
        f"{root}/rejects/{run}")
    gaps = decoded.where(~F.col("taken")).select("topic", F.col("partition").cast("bigint").alias("partition"), "offset")
    off.offset_runs(gaps.distinct()).write.parquet(f"{root}/ledger/{run}")
    return spark.read.schema(latest.drop("taken").schema).parquet(f"{root}/activities/{run}")


def adopt_ledger(root: str, ledger: DataFrame) -> None:
    """Start the tables below ``root`` with the ledger of another consumer."""
    ledger.select(*schemas.LEDGER_COLUMNS).write.parquet(f"{root}/ledger/run=adopted-{uuid.uuid4().hex[:8]}/batch=0000000000")
