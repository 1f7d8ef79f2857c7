"""Session settings and the shared work folder.

Jobs that write (sinks, stream outputs, lineage cuts) place their output under
the shared folder the cluster names in ``spark.checkpoint.dir``.  That setting is
read from the session.  Only a local-mode session without it gets a folder of its
own, so that tests and single-machine runs work; a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aim shuffle and scan partitions at ~128 MB; adaptive execution coalesces
    # small shuffle partitions and splits skewed ones at run time.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state for exact de-duplication and running aggregates can grow
    # large; keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "clickledger", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 << 20,
                           minimum: int = 8) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    One partition per ``partition_bytes`` of input keeps every shuffle task's
    share within executor memory; adaptive execution then merges small ones.
    100 TB gives about 800,000; set it as
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set on the context).  A local-mode
    session without one gets a fresh folder; a cluster session must be given one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(HDFS, object store) that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the files, whichever executors are lost, and Spark
    plans with their real size, so a small table is broadcast and a large one is not.
    ``compression`` names a Parquet codec other than the session's.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
