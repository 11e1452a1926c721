"""Session settings and the shared scratch area used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for any text rendering, adaptive
# execution for runtime coalescing and skew splitting, and dynamic partition
# overwrite so that rewriting one day's partition leaves the other days alone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for large runs on a cluster with ``total_cores`` executor cores.

    * Shuffles start with three partitions per core; adaptive execution then merges them
      towards 256 MB each, and splits a partition five times larger than the median
      (and over 512 MB) when it feeds a join, so a hot key is read by several tasks.
    * File scans split at 256 MB, so a scan task's input fits comfortably in memory.
    * The planner broadcasts tables below 64 MB; the jobs force no broadcast beyond that.
    * Streaming state (the per-day rollup) lives in RocksDB, off the JVM heap, and its
      changes are checkpointed incrementally.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str = "local[*]", app_name: str = "tidewater", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set (to a location every executor can reach);
    only a local master falls back to a fresh folder of its own, which is then
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "step"):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input a single time,
    stores it column by column, and lives in the shared folder, so a lost executor
    never forces the work to be redone.
    """
    path = new_workspace(df.sparkSession, f"materialized/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
