"""Spark session settings and the shared scratch folder.

Jobs that write intermediate folders (count files, stream checkpoints, lineage cuts) put
them under the cluster's ``spark.checkpoint.dir``, a folder every executor can reach. Only
a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_ROWS = 500_000  # of a few short columns


def build_session(
    master: str | None = None, app_name: str = "fraudlens", shuffle_partitions: int | None = None
) -> SparkSession:
    """A session with adaptive execution (coalescing, skew-join splitting) switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (off-heap, spills to local disk) unless a store is set.

    Running totals keep one state row per key for ever and stream de-duplication one per
    transaction number, so state outgrows executor memory on long-running jobs. Takes effect
    for queries whose checkpoint is new.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_STORE)
        # Commit only each micro-batch's changes instead of whole state snapshots.
        changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        if spark.conf.get(changelog, None) is None:
            spark.conf.set(changelog, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; set to a private folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="fraudlens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/fraudlens/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and reads it back, so later steps don't compute it again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(narrow: DataFrame) -> DataFrame:
    """A join side of few short columns, which should already be stored.

    It is counted first: up to ``BROADCAST_ROWS`` rows it is broadcast, so the other side
    stays where it is; beyond that both sides are shuffled.
    """
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow
