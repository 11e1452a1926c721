"""Change-data-capture envelopes: decoding, after-images and current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.payloads import CHANGE_ENVELOPE, parsed_ok, with_decoded
from tidewater.functions.temporal import from_epoch_micros, utc_date


def decode_changes(records: DataFrame, value: str = "value") -> DataFrame:
    """Kafka-style records to envelope columns; values that are not JSON objects drop out.

    Output: the record's columns plus ``env`` (before, after, source, op, ts_ms).
    """
    decoded = with_decoded(records, value, CHANGE_ENVELOPE, "env")
    return decoded.where(parsed_ok(F.col("env")))


def after_images(changes: DataFrame) -> DataFrame:
    """Creates and updates as rows (deletes dropped): id, order_id, status, ts_utc, event_date.

    ``ts_utc`` is the row's epoch-microsecond ``ts`` cut to whole seconds. The
    output is a change log, not current state.
    """
    after = changes.where(F.col("env.after").isNotNull())
    ts = from_epoch_micros(F.col("env.after.ts"), whole_seconds=True)
    return after.select(
        F.col("env.after.id").alias("id"),
        F.col("env.after.order_id").alias("order_id"),
        F.col("env.after.status").alias("status"),
        ts.alias("ts_utc"),
        utc_date(ts).alias("event_date"),
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """One row per change: id, lsn, deleted flag and the after image's columns."""
    ident = F.coalesce(F.col("env.after.id"), F.col("env.before.id"))
    return changes.where(ident.isNotNull()).select(
        ident.alias("id"),
        F.col("env.source.lsn").alias("lsn"),
        (F.col("env.op") == F.lit("d")).alias("deleted"),
        F.col("env.after.order_id").alias("order_id"),
        F.col("env.after.status").alias("status"),
        from_epoch_micros(F.col("env.after.ts")).alias("ts"),
    )


def latest_changes(rows: DataFrame) -> DataFrame:
    """Per id the change with the greatest lsn, tombstones kept (deleted = true).

    ``rows`` may mix new changes with a stored state of the same shape, which makes
    merging idempotent: replaying a change can never beat itself or a newer one.
    """
    packed = F.struct("lsn", "deleted", "order_id", "status", "ts")
    best = rows.groupBy("id").agg(F.max(packed).alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in ("lsn", "deleted", "order_id", "status", "ts")])


def current_state(state: DataFrame) -> DataFrame:
    """The visible table: live rows of a change state, columns id, order_id, status, ts."""
    live = state.where(~F.coalesce(F.col("deleted"), F.lit(False)))
    return live.select("id", "order_id", "status", "ts")
