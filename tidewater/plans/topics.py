"""Ingestion health of the topics: offsets per partition and recent undecodable messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.payloads import CORRUPT, parsed_ok, with_decoded
from tidewater.plans.common import raw

_ANY_OBJECT = StructType([StructField(CORRUPT, StringType())])


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, offset span, missing offsets and broker time span."""
    records = raw(spark, root, "topic_messages")
    out = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    gaps = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return out.select(
        "topic", "partition", "records", "first_offset", "last_offset", gaps.alias("gaps"), "first_seen", "last_seen"
    )


def undecodable(records: DataFrame) -> DataFrame:
    """Records whose value is not a complete JSON object."""
    return with_decoded(records, "value", _ANY_OBJECT, "_parsed").where(~parsed_ok(F.col("_parsed"))).drop("_parsed")


def recent_failures(records: DataFrame, window: str = "1 hour", k: int = 50) -> DataFrame:
    """The ``k`` newest undecodable messages within ``window`` of the newest failure.

    The ``k`` newest failures hold the newest one, so the messages are parsed once: first the
    top-k, as a per-task top-k and a merge of k rows per task, then the time window over those
    rows. Ordered newest first, ties by topic, partition and offset.
    """
    failed = undecodable(records).select("topic", "partition", "offset", "timestamp")
    order = [F.col("timestamp").desc(), "topic", "partition", "offset"]
    newest = failed.where(F.col("timestamp").isNotNull()).orderBy(*order).limit(k)
    marked = newest.withColumn("_top", F.max("timestamp").over(Window.partitionBy(F.lit(0))))  # k rows
    return marked.where(F.col("timestamp") >= F.col("_top") - F.expr(f"INTERVAL {window}")).drop("_top").orderBy(*order)


def recent_errors(spark: SparkSession, root: str) -> DataFrame:
    """The fifty newest undecodable messages of the hour before the newest failure, across all topics."""
    return recent_failures(raw(spark, root, "topic_messages"))


# ---------------------------------------------------------------------------
# Expected results stated in DuckDB SQL, over the raw tables registered as views under their names.

PARTITION_OFFSETS_SQL = r"""
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(*) AS gaps, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM topic_messages GROUP BY topic, "partition"
"""

RECENT_ERRORS_SQL = r"""
WITH t AS (SELECT topic, "partition", "offset", "timestamp",
             CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM topic_messages),
f AS (SELECT topic, "partition", "offset", "timestamp" FROM t WHERE COALESCE(json_type(v) = 'OBJECT', false) = false),
m AS (SELECT max("timestamp") AS as_of FROM f)
SELECT topic, "partition", "offset", "timestamp" FROM f, m
WHERE "timestamp" >= as_of - INTERVAL 1 HOUR AND "timestamp" <= as_of
ORDER BY "timestamp" DESC, topic, "partition", "offset" LIMIT 50
"""
