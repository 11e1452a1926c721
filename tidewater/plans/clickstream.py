"""Music clickstream: landing the topic as typed rows, re-publishing, and daily reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.catalog import table_path
from tidewater.functions.network import ipv4_or_null, ipv4_to_long, is_uuid, uuid_or_default
from tidewater.functions.payloads import CLICK_EVENT, CORRUPT, parsed_ok, to_long, with_decoded
from tidewater.functions.temporal import from_epoch_millis, utc_date
from tidewater.session import new_workspace
from tidewater.sinks import tables
from tidewater.sources.topics import source_records, topic_records
from tidewater.streaming import jobs
from tidewater.session import materialize

TOPIC = "music_clickstream"
LANDED_COLUMNS = (
    "event_type_id", "event_type", "user_id", "platform_token", "ipv4", "country",
    "uuid_track_current", "uuid_track_prev", "ts", "kafka_topic", "kafka_partition", "kafka_offset",
)
OBJECT_ONLY = StructType([StructField(CORRUPT, CLICK_EVENT[CORRUPT].dataType)])


def click_records(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Records of the clickstream topic landed in folder ``root``, as a batch or a file stream."""
    return topic_records(spark, table_path(root, "topic_messages"), TOPIC, streaming=streaming)


def decoded(records: DataFrame) -> DataFrame:
    """Records with ``ev`` (the decoded event) and ``ok`` (the value was a JSON object)."""
    return with_decoded(records, "value", CLICK_EVENT, "ev").withColumn("ok", parsed_ok(F.col("ev")))


def _field(name: str) -> Column:
    """A parameter of a well-formed record; NULL for malformed records."""
    return F.when(F.col("ok"), F.col(f"ev.event_params.{name}"))


def ts_ms() -> Column:
    """Event time in epoch milliseconds of a well-formed record; NULL when missing or not integral."""
    return F.when(F.col("ok"), to_long(F.col("ev.event_timestamp_ms.ts_ms")))


def flatten_clickstream(records: DataFrame) -> DataFrame:
    """Twelve typed columns with defaults; a malformed record keeps its Kafka columns and defaults."""
    return flatten_decoded(decoded(records))


def flatten_decoded(ev: DataFrame) -> DataFrame:
    """The twelve landed columns of records already passed through :func:`decoded`."""
    event_type_id = to_long(_field("event_type_id"))
    return ev.select(
        F.coalesce(F.when(event_type_id.between(-2147483648, 2147483647), event_type_id.cast("int")), F.lit(0)).alias("event_type_id"),
        F.coalesce(_field("event_type"), F.lit("")).alias("event_type"),
        uuid_or_default(_field("user_id")).alias("user_id"),
        F.coalesce(_field("platform_token"), F.lit("")).alias("platform_token"),
        ipv4_or_null(_field("ipv4")).alias("ipv4"),
        F.coalesce(_field("country"), F.lit("")).alias("country"),
        uuid_or_default(_field("uuid_track_current")).alias("uuid_track_current"),
        uuid_or_default(_field("uuid_track_prev")).alias("uuid_track_prev"),
        F.coalesce(ts_ms(), F.lit(0)).alias("ts"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").cast("bigint").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    )


def land_clickstream(records: DataFrame, path: str, checkpoint: str, **trigger):
    """Stream raw clickstream records into typed rows partitioned by the UTC event date."""
    rows = flatten_clickstream(records)
    rows = rows.withColumn("event_date", utc_date(from_epoch_millis("ts")))
    return jobs.append_stream(rows, path, checkpoint, ["event_date"], **trigger)


def land_clickstream_topic(
    spark: SparkSession, topic: str, servers: str | None, path: str, checkpoint: str,
    location: str | None = None, **trigger,
):
    """Entry point: stream ``topic`` (Kafka at ``servers``, or landed records at ``location``) into ``path``."""
    records = source_records(spark, location, topic, servers=servers, streaming=True)
    return land_clickstream(records, path, checkpoint, **trigger)


def clickstream_table(spark: SparkSession, root: str) -> DataFrame:
    """Land the clickstream topic as a restartable stream until caught up; read the table back."""
    work = new_workspace(spark, "clickstream")
    jobs.run(land_clickstream(click_records(spark, root, streaming=True), f"{work}/table", f"{work}/checkpoint"))
    # Without any record the table has no file to take the columns from.
    return spark.read.schema(flatten_clickstream(click_records(spark, root)).schema).parquet(f"{work}/table").select(*LANDED_COLUMNS)


def listener_ipv4(spark: SparkSession, root: str) -> DataFrame:
    """Each record's listener address and its 32-bit value when it is a valid dotted quad."""
    ev = decoded(click_records(spark, root))
    ip = _field("ipv4")
    return ev.select("partition", "offset", ip.alias("ipv4"), ipv4_to_long(ip).alias("ipv4_num"))


def encode_events() -> Column:
    """Producer-shaped JSON of a decoded record's own fields; those it lacks are omitted."""
    names = ("event_type", "user_id", "platform_token", "ipv4", "country")
    params = F.struct(to_long(_field("event_type_id")).alias("event_type_id"), *[_field(name).alias(name) for name in names])
    stamp = F.struct(F.floor(ts_ms() / 1000).cast("bigint").alias("ts"), ts_ms().alias("ts_ms"))
    return F.to_json(F.struct(params.alias("event_params"), stamp.alias("event_timestamp_ms")))


def write_topic(messages: DataFrame, target: str, topic: str, servers: str | None = None) -> None:
    """Publish (key, value) messages to Kafka when ``servers`` is given, else to a record folder."""
    if servers:
        messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        ).save()
    else:
        messages.select("key", "value", F.lit(topic).alias("topic")).write.mode("append").parquet(target)


def republished_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream records encoded back into the producer's message shape, with their own fields, and published."""
    ev = decoded(click_records(spark, root))
    present = ev.where(F.col("ok") & F.col("ev.event_params.event_type_id").isNotNull())
    out = present.select(F.col("partition").cast("int"), "offset", encode_events().alias("value"))
    out = materialize(out, "encoded")
    write_topic(
        out.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")),
        f"{new_workspace(spark, 'topic')}/{TOPIC}_encoded",
        TOPIC,
    )
    return out


def timed_events(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Well-formed records with a numeric ts_ms and their UTC event date."""
    ev = decoded(click_records(spark, root, streaming=streaming)).withColumn("ts_ms", ts_ms())
    ev = ev.where(F.col("ts_ms").isNotNull())
    return ev.withColumn("event_date", utc_date(from_epoch_millis("ts_ms")))


def listener_id() -> Column:
    """Lower-cased user id when it has the UUID form, else NULL (not a listener)."""
    uid = F.col("ev.event_params.user_id")
    return F.when(is_uuid(uid), F.lower(uid))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct listeners per day and event type id."""
    type_id = to_long(F.col("ev.event_params.event_type_id"))
    ev = timed_events(spark, root).withColumn("event_type_id", F.when(type_id.between(-2147483648, 2147483647), type_id))
    ev = ev.where(F.col("event_type_id").isNotNull())
    return ev.groupBy("event_date", F.col("event_type_id").cast("int").alias("event_type_id")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(listener_id()).alias("listeners")
    )


def daily_listeners(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per day (HyperLogLog++, mergeable partial sketches)."""
    ev = timed_events(spark, root)
    return ev.groupBy("event_date").agg(F.approx_count_distinct(listener_id(), rsd).alias("listeners"))


def track_skips(spark: SparkSession, root: str) -> DataFrame:
    """Forward (type 4) and backward (type 5) skips per valid track id."""
    ev = decoded(click_records(spark, root)).where(F.col("ok"))
    kind = to_long(F.col("ev.event_params.event_type_id"))
    track = F.col("ev.event_params.uuid_track_current")
    skips = ev.where(kind.isin(4, 5) & is_uuid(track)).select(F.lower(track).alias("track"), kind.alias("kind"))
    return skips.groupBy("track").agg(
        F.count(F.when(F.col("kind") == 4, 1)).alias("skips_next"),
        F.count(F.when(F.col("kind") == 5, 1)).alias("skips_prev"),
    )


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: events, those reaching the broker over an hour late, and the worst lag."""
    ev = timed_events(spark, root)
    lag_us = F.unix_micros("timestamp") - F.col("ts_ms") * 1000
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag_us > 3_600_000_000, 1)).alias("late_events"),
        F.floor(F.max(lag_us) / 1_000_000).cast("bigint").alias("max_lag_seconds"),
    )


def first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct message value: its first delivery and the number of copies."""
    records = click_records(spark, root)
    first = F.min(F.struct("timestamp", "partition", "offset"))
    best = records.groupBy("value").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        F.col("_f.partition").alias("partition"),
        F.col("_f.offset").alias("offset"),
        F.col("_f.timestamp").alias("first_seen"),
        "copies",
    )


def daily_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-day, per-event-type counts maintained by a restartable streaming rollup."""
    work = new_workspace(spark, "click-rollup")
    jobs.run(run_daily_rollup(spark, root, f"{work}/rollup", f"{work}/checkpoint"))
    rollup = tables.read_current(spark, f"{work}/rollup")
    if rollup is None:  # no record has arrived yet
        return spark.createDataFrame([], "event_date date, event_type string, events bigint")
    return rollup.select("event_date", "event_type", F.col("events").cast("bigint"))


def run_daily_rollup(spark: SparkSession, root: str, table: str, checkpoint: str, **trigger):
    """Start the streaming per-day, per-event-type rollup of the clickstream topic."""
    ev = timed_events(spark, root, streaming=True)
    keyed = ev.select("event_date", F.coalesce(F.col("ev.event_params.event_type"), F.lit("")).alias("event_type"))
    return jobs.rollup_stream(spark, keyed, ["event_date", "event_type"], table, checkpoint, **trigger)


def listener_sessions(spark: SparkSession, root: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Listening sessions: a listener's events with no more than ``gap_ms`` between neighbours.

    Events within one time slot of that length always share a session, so slots are summed first
    and only they are put in order: a busy listener brings one row per slot, not one per event.
    """
    ev = decoded(click_records(spark, root).select("value").dropDuplicates())
    track = F.col("ev.event_params.uuid_track")
    ev = ev.select(
        listener_id().alias("user_id"), ts_ms().alias("ts"),
        F.when((to_long(F.col("ev.event_params.event_type_id")) == 1) & is_uuid(track), F.lower(track)).alias("track"),
    ).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    ev = ev.withColumn("slot", F.try_subtract("ts", F.pmod("ts", F.lit(gap_ms))))
    plays = materialize(ev.groupBy("user_id", "slot", "track").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")), "plays")
    slots = plays.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("first")
    apart = F.coalesce(F.try_subtract("first", F.lag("last").over(in_order)) > gap_ms, F.lit(True))
    begun = slots.withColumn("_begin", F.when(apart, F.col("first")))
    placed = begun.withColumn("start_ms", F.last("_begin", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = placed.groupBy("user_id", "start_ms").agg(F.max("last").alias("end_ms"), F.sum("n").alias("events"))
    played = plays.where(F.col("track").isNotNull()).join(placed.select("user_id", "slot", "start_ms"), ["user_id", "slot"])
    tracks = played.groupBy("user_id", "start_ms").agg(F.countDistinct("track").alias("tracks"))
    return sessions.join(tracks, ["user_id", "start_ms"], "left").select(
        "user_id", "start_ms", "end_ms", "events", F.coalesce("tracks", F.lit(0)).alias("tracks")
    )


# ---------------------------------------------------------------------------
# Expected results stated in DuckDB SQL, over the raw tables registered as views under their names.

_CLICKS = r"""
r AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM topic_messages WHERE topic = 'music_clickstream'),
c0 AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS vv FROM r),
c AS (SELECT *, COALESCE(json_type(vv) = 'OBJECT', false) AS good, CASE WHEN json_type(vv) = 'OBJECT' THEN vv END AS jv FROM c0),
e AS (
  SELECT *,
    json_extract_string(jv, '$.event_params.event_type_id') AS type_text,
    json_extract_string(jv, '$.event_params.event_type') AS event_type_text,
    json_extract_string(jv, '$.event_params.user_id') AS user_text,
    json_extract_string(jv, '$.event_params.platform_token') AS platform_text,
    json_extract_string(jv, '$.event_params.ipv4') AS ip_text,
    json_extract_string(jv, '$.event_params.country') AS country_text,
    json_extract_string(jv, '$.event_params.uuid_track_current') AS cur_text,
    json_extract_string(jv, '$.event_params.uuid_track_prev') AS prev_text,
    CASE WHEN regexp_matches(json_extract_string(jv, '$.event_timestamp_ms.ts_ms'), '^-?[0-9]+$')
      THEN CAST(json_extract_string(jv, '$.event_timestamp_ms.ts_ms') AS BIGINT) END AS ts_ms
  FROM c),
k AS (
  SELECT *,
    CASE WHEN regexp_matches(type_text, '^-?[0-9]+$') THEN CAST(type_text AS BIGINT) END AS type_id,
    CASE WHEN regexp_matches(ip_text, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
      AND CAST(split_part(ip_text, '.', 1) AS INT) <= 255 AND CAST(split_part(ip_text, '.', 2) AS INT) <= 255
      AND CAST(split_part(ip_text, '.', 3) AS INT) <= 255 AND CAST(split_part(ip_text, '.', 4) AS INT) <= 255
      THEN ip_text END AS ip_ok,
    CASE WHEN regexp_matches(user_text, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
      THEN lower(user_text) END AS listener
  FROM e)
"""

_UUID = r"""CASE WHEN regexp_matches({c}, '^[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}$')
      THEN lower({c}) ELSE '00000000-0000-0000-0000-000000000000' END"""

LISTENER_IPV4_SQL = r"""
WITH """ + _CLICKS + r"""
SELECT "partition", "offset", ip_text AS ipv4,
  CASE WHEN ip_ok IS NOT NULL THEN CAST(split_part(ip_ok, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip_ok, '.', 2) AS BIGINT) * 65536
    + CAST(split_part(ip_ok, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip_ok, '.', 4) AS BIGINT) END AS ipv4_num
FROM k
"""

CLICKSTREAM_TABLE_SQL = r"""
WITH """ + _CLICKS + r"""
SELECT CAST(COALESCE(CASE WHEN type_id BETWEEN -2147483648 AND 2147483647 THEN type_id END, 0) AS INTEGER) AS event_type_id,
  COALESCE(event_type_text, '') AS event_type,
  """ + _UUID.format(c="user_text") + r""" AS user_id,
  COALESCE(platform_text, '') AS platform_token, ip_ok AS ipv4, COALESCE(country_text, '') AS country,
  """ + _UUID.format(c="cur_text") + r""" AS uuid_track_current,
  """ + _UUID.format(c="prev_text") + r""" AS uuid_track_prev,
  COALESCE(ts_ms, 0) AS ts, topic AS kafka_topic, CAST("partition" AS BIGINT) AS kafka_partition, "offset" AS kafka_offset
FROM k
"""

DAILY_SUMMARY_SQL = r"""
WITH """ + _CLICKS + r"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date, CAST(type_id AS INTEGER) AS event_type_id,
  count(*) AS events, count(DISTINCT listener) AS listeners
FROM k WHERE ts_ms IS NOT NULL AND type_id BETWEEN -2147483648 AND 2147483647 GROUP BY 1, 2
"""

DAILY_ROLLUP_SQL = r"""
WITH """ + _CLICKS + r"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date, COALESCE(event_type_text, '') AS event_type, count(*) AS events
FROM k WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""

TRACK_SKIPS_SQL = r"""
WITH """ + _CLICKS + r"""
SELECT lower(cur_text) AS track, count(*) FILTER (WHERE type_id = 4) AS skips_next, count(*) FILTER (WHERE type_id = 5) AS skips_prev
FROM k WHERE good AND type_id IN (4, 5)
  AND regexp_matches(cur_text, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
GROUP BY 1
"""

LATENESS_SQL = r"""
WITH """ + _CLICKS + r""",
l AS (SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date, epoch_us("timestamp") - ts_ms * 1000 AS lag_us FROM k WHERE ts_ms IS NOT NULL)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE lag_us > 3600000000) AS late_events,
  CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1
"""

FIRST_DELIVERIES_SQL = r"""
SELECT "partition", "offset", "timestamp" AS first_seen, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY value) AS copies FROM topic_messages WHERE topic = 'music_clickstream'
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1)
"""

LISTENER_SESSIONS_SQL = r"""
WITH """ + _CLICKS.replace('SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM', 'SELECT DISTINCT decode(value) AS v FROM') + r""",
u AS (SELECT listener, ts_ms, CASE WHEN type_id = 1 AND regexp_matches(json_extract_string(jv, '$.event_params.uuid_track'),
    '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') THEN lower(json_extract_string(jv, '$.event_params.uuid_track')) END AS track
  FROM k WHERE listener IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY listener ORDER BY ts_ms) <= 1800000 THEN 0 ELSE 1 END AS begins FROM u),
s AS (SELECT *, sum(begins) OVER (PARTITION BY listener ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS number FROM g)
SELECT listener AS user_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events, count(DISTINCT track) AS tracks
FROM s GROUP BY listener, number
"""
