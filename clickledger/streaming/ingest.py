"""The ingest job: topic -> keyed activity table, reject table and offset ledger.

Every micro-batch is written in this order, each step safe to repeat:

1. **activities** -- accepted records, resolved within the batch to one row per
   ``(product_id, time_stamp)``, written to ``activities/run=<r>/batch=<b>``
   with their ``partition`` and ``offset``;
2. **rejects** -- rejected envelopes with their reason, one row per offset;
3. **ledger** -- the batch's ``[from, until)`` range per partition;
4. **coverage** -- all that the ledger covers by then, as merged ranges.  The next batch reads only this,
   so its cost does not depend on how many batches came before.

Writes overwrite the batch's own folder, so a batch that Structured Streaming
replays after a failure (same id, same rows) rewrites the same files.  The ledger
follows the data, so a range is never recorded for data that was not stored.  Readers
resolve the activity table across batches and runs: the highest offset, then
partition, wins; rows of a base table (the table as it stood before) lose to any
message row.

The run id lives in the checkpoint folder.  A restart with the same checkpoint
continues the run; a new checkpoint starts a new run whose batch ids restart at
0 without overwriting earlier runs.  One job at a time may write below a root.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickledger import fs, schemas
from clickledger.operators import messages as msg
from clickledger.operators import offsets as off
from clickledger.operators import upsert
from clickledger.sinks.files import VersionedTable, write_sorted_activities
from clickledger.sources.tables import spread

ID = schemas.MESSAGE_ID
STORE_WITH_POSITION = schemas.STORE_COLUMNS + ["partition", "offset"]
DEFAULT_TRIGGER = "4 seconds"


class CheckpointError(RuntimeError):
    """The checkpoint folder exists but cannot be used to resume."""


def run_id_for(spark: SparkSession, checkpoint: str) -> str:
    """Run id bound to ``checkpoint``: read it back, or create one for a new checkpoint.

    A checkpoint that already holds stream progress but no run id is not ours
    or is damaged; resuming from it is refused rather than starting afresh.
    """
    marker = f"{checkpoint.rstrip('/')}/_run_id"
    existing = fs.read_text(spark, marker)
    if existing:
        return existing.strip()
    if fs.exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise CheckpointError(f"checkpoint {checkpoint} has progress but no run id")
    # Time first, so that run ids sort in creation order.
    rid = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    fs.write_text(spark, marker, rid)
    return rid


class IngestJob:
    """Writes each micro-batch of envelopes to the activity, reject and ledger tables."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str, topic: str = schemas.MAIN_TOPIC,
                 query_name: str = "activity-ingest",
                 hook: Callable[[str, int], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint
        self.topic = topic
        self.hook = hook
        self.run_id = run_id_for(spark, checkpoint)
        self._last: int | None = None  # the last batch that this object finished
        # Each checkpoint has a query of its own, so several ingests can run in one session.
        self.query_name = f"{query_name}-{self.run_id}"
        if not fs.exists(spark, f"{checkpoint.rstrip('/')}/offsets") and fs.exists(spark, f"{self.root}/activities/run={self.run_id}"):
            raise CheckpointError(f"checkpoint {checkpoint} has lost its progress, but its run has written batches")

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/run={self.run_id}/batch={batch_id:010d}"

    def _step(self, name: str, batch_id: int) -> None:
        if self.hook is not None:
            self.hook(name, batch_id)

    def _covered(self, batch_id: int) -> DataFrame:
        """What the ledger covers without this batch, as merged ranges.

        The first batch after a start reads the whole ledger, which other jobs may have added to since.
        """
        if self._last == batch_id - 1:
            return self.spark.read.schema(schemas.LEDGER).parquet(self._folder("coverage", self._last))
        earlier = [x for x in _batch_folders(self.spark, self.root, "ledger") if x != f"run={self.run_id}/batch={batch_id:010d}"]
        return off.ledger_coverage_intervals(_read_batches(self.spark, self.root, "ledger", schemas.LEDGER, names=earlier)).select(
            *schemas.LEDGER_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        mine = spread(batch.where(F.col("topic") == self.topic))
        decoded = msg.decode_messages(mine, keep=["topic", "partition", "offset", "value"])
        # Only rejects are stored with their text; without the others' the kept batch is a fraction as large.
        decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        try:
            rows = msg.storage_mapping(msg.drop_invalid(decoded), keep=["partition", "offset"])
            resolved = upsert.resolve_latest(rows, schemas.ACTIVITY_KEY, ["offset", "partition"],
                                             columns=STORE_WITH_POSITION)
            resolved.write.mode("overwrite").parquet(self._folder("activities", batch_id))
            self._step("activities", batch_id)
            rejects = (decoded.where(F.col("reason").isNotNull())
                       .select(*ID, F.col("value").cast("string").alias("value"), "reason")
                       .dropDuplicates(ID))
            rejects.write.mode("overwrite").parquet(self._folder("rejects", batch_id))
            self._step("rejects", batch_id)
            covered = self._covered(batch_id)
            off.new_ranges(decoded, covered).write.mode("overwrite").parquet(self._folder("ledger", batch_id))
            self._step("ledger", batch_id)
            taken = self.spark.read.schema(schemas.LEDGER).parquet(self._folder("ledger", batch_id))
            off.merge_ranges(covered.unionByName(taken)).coalesce(1).write.mode("overwrite").parquet(self._folder("coverage", batch_id))
            self._last = batch_id
        finally:
            decoded.unpersist()

    def start(self, envelopes: DataFrame, trigger: str | None = DEFAULT_TRIGGER,
              available_now: bool = False) -> StreamingQuery:
        """Start the query, or return the one already active on this checkpoint."""
        for q in self.spark.streams.active:
            if q.name == self.query_name:
                return q
        writer = (envelopes.writeStream.queryName(self.query_name)
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self.write_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        return writer.start()


_POSITIONED = T.StructType(list(schemas.ACTIVITY_STORE.fields) + [
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
_TAGGED = T.StructType(list(_POSITIONED.fields) + [T.StructField("_src", T.IntegerType())])
_BASE = "base"
_INCLUDED = "_included"


def _batch_folders(spark: SparkSession, root: str, table: str) -> list[str]:
    """``run=<r>/batch=<b>`` names of the finished batch folders of ``table``."""
    base = f"{root.rstrip('/')}/{table}"
    return [f"{run}/{batch}" for run in fs.list_dirs(spark, base) if run.startswith("run=")
            for batch in fs.list_dirs(spark, f"{base}/{run}")
            if batch.startswith("batch=") and fs.is_committed(spark, f"{base}/{run}/{batch}")]


def _read_batches(spark: SparkSession, root: str, table: str, schema, skip=frozenset(), names=None) -> DataFrame:
    base = f"{root.rstrip('/')}/{table}"
    names = _batch_folders(spark, root, table) if names is None else names
    paths = [f"{base}/{name}" for name in names if name not in skip]
    paths = [p for p in paths if fs.list_files(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _compacted(spark: SparkSession, root: str) -> tuple[DataFrame | None, frozenset]:
    """The compacted base (positions and source kept) and the batch folders it folds in."""
    table = VersionedTable(spark, f"{root.rstrip('/')}/{_BASE}")
    path = table.current()
    if path is None:
        return None, frozenset()
    included = (fs.read_text(spark, f"{path}/{_INCLUDED}") or "").split()
    return spark.read.schema(_TAGGED).parquet(path), frozenset(included)


def _tagged_rows(spark: SparkSession, root: str, base: DataFrame | None, names: list[str] | None = None) -> DataFrame:
    compacted, included = _compacted(spark, root)
    rows = _read_batches(spark, root, "activities", _POSITIONED, skip=included, names=names)
    tagged = rows.select(*schemas.STORE_COLUMNS, "partition", "offset", F.lit(1).alias("_src"))
    if compacted is not None:
        tagged = tagged.unionByName(compacted)
    if base is not None:
        tagged = tagged.unionByName(base.select(
            *schemas.STORE_COLUMNS, F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"), F.lit(0).alias("_src")))
    return tagged


def read_activities(spark: SparkSession, root: str, base: DataFrame | None = None, columns: list[str] = schemas.STORE_COLUMNS) -> DataFrame:
    """The activity table: the compacted base and every later batch, resolved per key,
    over an optional base table (the table as it stood before the messages).

    ``STORE_WITH_POSITION`` as ``columns`` adds each row's partition and offset."""
    return upsert.resolve_latest(_tagged_rows(spark, root, base), schemas.ACTIVITY_KEY,
                                 ["_src", "offset", "partition"], columns=columns)


def compact_activities(spark: SparkSession, root: str, base: DataFrame | None = None) -> str:
    """Fold every finished batch into a new compacted base version.

    Reads then resolve only the base plus batches written after it, so their
    cost follows the table's size, not its history of micro-batches.  The base
    keeps each row's offset, partition and source, so later batches still win
    exactly as they would against the raw batches.  Batch folders are left in
    place (the manifest records which ones are folded in); the new version is
    published with a marker written last, so readers never see a partial base.
    """
    folded = _batch_folders(spark, root, "activities")
    tagged = _tagged_rows(spark, root, base, folded)
    resolved = upsert.resolve_latest(tagged, schemas.ACTIVITY_KEY, ["_src", "offset", "partition"],
                                     columns=[f.name for f in _TAGGED.fields])

    def write(df: DataFrame, path: str) -> None:
        write_sorted_activities(df, path)
        fs.write_text(spark, f"{path}/{_INCLUDED}", "\n".join(folded))

    return VersionedTable(spark, f"{root.rstrip('/')}/{_BASE}").publish(resolved, writer=write)


REJECTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The reject table: one row per rejected (topic, partition, offset) across batches."""
    return _read_batches(spark, root, "rejects", REJECTS).dropDuplicates(ID)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ledger ranges written by every batch and run."""
    return off.dedup_ledger(_read_batches(spark, root, "ledger", schemas.LEDGER))


def own_positions(spark: SparkSession, root: str, topic: str = schemas.MAIN_TOPIC) -> dict[int, int]:
    """Where a job that lost its checkpoint resumes: the highest offset its own ledger covers, by partition.

    Empty for a job that never ran, which then subscribes afresh.
    """
    latest = off.latest_offsets(read_ledger(spark, root).where(F.col("topic") == topic))
    return {int(r.partition): int(r.until_offset) for r in latest.collect()}


def consume(spark: SparkSession, root: str, open_topic: Callable[[dict[int, int]], DataFrame],
            topic: str = schemas.MAIN_TOPIC) -> None:
    """Bring the tables below ``root`` up to date with the topic, by their own ledger alone.

    ``open_topic`` returns the topic's stream from the given positions, by partition; partitions
    without one start at their earliest offset.  A first run has no positions and so subscribes to
    everything.  Each run has a checkpoint of its own, which no later run needs.
    """
    job = IngestJob(spark, root, f"{root.rstrip('/')}/_checkpoints/{uuid.uuid4().hex}", topic)
    run_until_caught_up(job.start(open_topic(own_positions(spark, root, topic)), available_now=True))


def consumed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: the range of offsets taken in, how many they are, and how many were accepted or rejected."""
    part = ["topic", "partition"]
    taken = (read_ledger(spark, root).groupBy("topic", F.col("partition").cast("int").alias("partition"))
             .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
                  F.sum(F.col("until_offset") - F.col("from_offset")).alias("consumed")))
    rejected = read_rejects(spark, root).groupBy(*part).agg(F.count("*").alias("rejected"))
    return (taken.join(rejected, part, "left").withColumn("rejected", F.coalesce("rejected", F.lit(0).cast("bigint")))
            .select(*part, "from_offset", "until_offset", "consumed", (F.col("consumed") - F.col("rejected")).alias("accepted"), "rejected"))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until every available input is processed, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
