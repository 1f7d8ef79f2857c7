"""File sinks: clustered table layouts, append-only exports, versioned tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger import fs


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what a previous run of the same job wrote there."""
    df.write.mode("overwrite").parquet(path)


def clustered(df: DataFrame, cluster: list[str], order: list, partitions: int | None = None) -> DataFrame:
    """Rows hash-partitioned by ``cluster`` and sorted within each partition.

    All rows of one cluster key land in one task and so in one file, contiguous
    and in ``order``.  The partition count follows the session's shuffle setting
    unless given.
    """
    parted = df.repartition(partitions, *cluster) if partitions else df.repartition(*cluster)
    return parted.sortWithinPartitions(*cluster, *order)


def write_clustered_activities(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the activity table with each product's rows together, newest first."""
    out = clustered(df, ["product_id"], [F.col("time_stamp").desc()], partitions)
    # One file per task keeps a product's rows in one file.
    out.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)


def write_sorted_activities(df: DataFrame, path: str) -> None:
    """Write the activity table ordered by product, newest first, in files of even size.

    A product with very many rows spans several files.
    """
    order = [F.col("product_id"), F.col("time_stamp").desc()]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def append_text(lines: DataFrame, path: str) -> None:
    """Append a one-column frame of text lines as new files; existing files stay."""
    lines.write.mode("append").text(path)


class ConcurrentPublishError(RuntimeError):
    """Another version was published while this one was being built."""


class VersionedTable:
    """A folder of immutable table versions; the newest published one is current.

    ``publish`` writes a new version folder, named so that names sort by
    creation time, and then creates its ``_PUBLISHED`` marker.  Readers take the
    newest version that has the marker, so they never see a partly written
    version, and nothing is overwritten or deleted: a publish is safe on any
    file system or object store.  A version built on what this object read is
    refused if another one was published since, as it would hide that one's rows.
    """

    MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read: list[str | None] = []

    def current(self) -> str | None:
        for name in reversed(fs.list_dirs(self.spark, self.root)):
            if name.startswith("v-") and fs.exists(self.spark, f"{self.root}/{name}/{self.MARKER}"):
                return f"{self.root}/{name}"
        return None

    def publish(self, df: DataFrame, writer=None) -> str:
        """Write ``df`` as a new version with ``writer(df, path)``, then mark it published."""
        name = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}"
        (writer or write_sorted_activities)(df, path)
        if self._read and self.current() != self._read[-1]:
            raise ConcurrentPublishError(f"{self.root} has a newer version than the one {name} was built on; read it again")
        fs.write_text(self.spark, f"{path}/{self.MARKER}", name)
        self._read = []
        return path

    def read(self, schema: StructType) -> DataFrame:
        """The current version, empty before the first."""
        path = self.current()
        self._read = [path]
        if path is None:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so that a merge into it moves no rows
        return self.spark.read.schema(schema).parquet(path)


def write_archive(envelopes: DataFrame, path: str, date_column: str = "archive_date") -> None:
    """Write raw envelopes into one folder per date.

    Dynamic partition overwrite replaces exactly the dates present in this run,
    so rerunning over the same input replaces its output instead of doubling it.
    Rows are gathered by date, and a large date is split over several tasks.
    """
    (envelopes.hint("rebalance", F.col(date_column))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_column).parquet(path))


def write_ordered_ledger(ledger: DataFrame, path: str, partitions: int | None = None) -> None:
    """Distinct ledger rows by topic, newest ranges first; the order runs on from file to file."""
    order = [F.col("topic"), *[F.col(c).desc() for c in ("partition", "from_offset", "until_offset")]]
    rows = ledger.dropDuplicates()
    parted = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    parted.sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
