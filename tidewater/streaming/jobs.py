"""Streaming landings and merges.

Every job takes a streaming DataFrame of topic records (Kafka, or landed record
files), a target and a checkpoint folder kept apart from the data. Sinks are
either Spark's file sink (exactly-once through its metadata log) or
``foreachBatch`` writers that are idempotent per batch, so a restart from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import changes
from tidewater.sinks import storage, tables


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str],
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to partitioned Parquet, resuming from ``checkpoint``."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def batch_stream(
    df: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` per micro-batch; ``handle`` must be idempotent per batch id."""
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def land_changes(records: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Change records to after-images appended by event_date (deletes dropped)."""
    rows = changes.after_images(changes.decode_changes(records))
    return append_stream(rows, path, checkpoint, ["event_date"], **trigger)


def merge_changes(spark: SparkSession, state: str, batch: DataFrame) -> None:
    """Merge a batch of change records into the stored state (tombstones kept), as a new version.

    Per id the change with the greatest lsn wins, whichever batch brought it, so a
    replayed batch or a late delivery leaves the state unchanged. This rewrites the
    whole state; streams use :func:`log_changes` and :func:`compact_changes` instead.
    """
    rows = changes.change_rows(changes.decode_changes(batch))
    stored = tables.read_current(spark, state)
    merged = changes.latest_changes(rows if stored is None else rows.unionByName(stored))
    tables.publish(merged, state)


def log_changes(batch: DataFrame, state: str, batch_id: int) -> None:
    """Record one micro-batch: its latest change per id goes to the log partition of its batch id.

    The partition is overwritten, so a batch replayed after a restart replaces its
    own rows; the work is proportional to the batch, not to the state.
    """
    rows = changes.latest_changes(changes.change_rows(changes.decode_changes(batch)))
    tables.overwrite_partitions(rows.withColumn("batch", F.lit(batch_id)), f"{state}/log", ["batch"], gather=False)


def read_changes_state(spark: SparkSession, state: str) -> DataFrame | None:
    """The change state: the newest snapshot merged with the log batches after it (merge on read).

    Only log partitions newer than the snapshot are read (partition pruning).
    """
    snapshot = tables.read_current(spark, f"{state}/snapshot")
    through = tables.current_number(spark, f"{state}/snapshot")
    parts = [] if snapshot is None else [snapshot]
    if storage.exists(spark, f"{state}/log"):
        log = spark.read.parquet(f"{state}/log")
        if through is not None:
            log = log.where(F.col("batch") > through)
        parts.append(log.drop("batch"))
    if not parts:
        return None
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return changes.latest_changes(merged)


def compact_changes(spark: SparkSession, state: str, through_batch: int) -> None:
    """Fold the log into a new snapshot numbered by the last batch it covers.

    A batch replayed after its snapshot was committed changes nothing.
    """
    covered = tables.current_number(spark, f"{state}/snapshot")
    if covered is not None and covered >= through_batch:
        return
    merged = read_changes_state(spark, state)
    if merged is not None:
        tables.publish(merged, f"{state}/snapshot", version=through_batch)


def merge_changes_stream(
    spark: SparkSession, records: DataFrame, state: str, checkpoint: str, compact_every: int = 20, **trigger
) -> StreamingQuery:
    """Keep a current-state table up to date from a change stream (merge on read).

    Each micro-batch appends its reduced changes to the log; every ``compact_every``
    batches the log is folded into a snapshot. Readers use :func:`read_changes_state`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, state, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_changes(spark, state, batch_id)

    return batch_stream(records, checkpoint, handle, **trigger)


def upsert_counts(spark: SparkSession, table: str, updated: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updated`` in the stored rollup (new version)."""
    stored = tables.read_current(spark, table)
    merged = updated if stored is None else stored.join(updated.select(*keys), keys, "left_anti").unionByName(updated)
    tables.publish(merged, table)


def rollup_stream(
    spark: SparkSession, events: DataFrame, keys: list[str], table: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Running counts per ``keys`` kept in Spark's checkpointed state store.

    Update mode emits the new totals of the keys a micro-batch touched; they
    replace those keys in the stored rollup. No watermark: late records still add
    to their own older key, and the state holds one row per key.
    """
    counts = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    return batch_stream(
        counts, checkpoint, lambda batch, _id: upsert_counts(spark, table, batch, keys), output_mode="update", **trigger
    )
