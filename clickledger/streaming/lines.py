"""Ingest of JSON-lines export files as a file stream.

The file stream source records every processed file in its checkpoint, so each
file is read once across restarts.  Each micro-batch decodes its lines, writes
rejected lines (with file and reason) and the batch's accepted rows, resolved to
one row per key, into its own folder.  Readers resolve keys across batches, a
later batch replacing an earlier batch's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger import schemas
from clickledger.operators.lines import decode_lines, line_rejects, resolve_lines
from clickledger.sources.tables import spread
from clickledger.streaming.batches import KeyedBatchTable
from clickledger.streaming.ingest import run_id_for


class LineIngestJob:
    """Writes each micro-batch of export lines to the keyed activity table and the reject table."""
    def __init__(self, spark: SparkSession, root: str, checkpoint: str, query_name: str = "jsonl-ingest"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint
        self.run_id = run_id_for(spark, checkpoint)
        self.query_name = f"{query_name}-{self.run_id}"
        self.table = KeyedBatchTable(spark, f"{self.root}/activities", schemas.ACTIVITY_KEY, self.run_id)

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/run={self.run_id}/batch={batch_id:010d}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(spread(batch)).persist()
        try:
            self.table.write_batch(resolve_lines(batch, decoded), batch_id)
            line_rejects(batch, decoded).write.mode("overwrite").parquet(self._folder("rejects", batch_id))
        finally:
            decoded.unpersist()

    def start(self, lines: DataFrame, trigger: str = "4 seconds"):
        for q in self.spark.streams.active:
            if q.name == self.query_name:
                return q
        return (lines.writeStream.queryName(self.query_name)
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.write_batch).trigger(processingTime=trigger).start())

    def read(self) -> DataFrame:
        """The activity table: per key, the row of the latest run and batch."""
        return self.table.read(schemas.ACTIVITY_STORE)
