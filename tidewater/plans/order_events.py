"""Order-event change stream: lake landing, current state, mutations and durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.catalog import table_path
from tidewater.operators import changes
from tidewater.operators.mutations import advance_status, delete_latest
from tidewater.functions.temporal import utc_date
from tidewater.plans.common import distinct_lines, raw, utc
from tidewater.session import new_workspace
from tidewater.sinks import tables
from tidewater.sources.topics import source_records, topic_records
from tidewater.streaming import jobs

TOPIC = "backend.public.order_events"
STATE_COLUMNS = ("id", "order_id", "status", "ts")


def change_records(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Records of the order-event change topic landed in folder ``root``, as a batch or a file stream."""
    return topic_records(spark, table_path(root, "topic_messages"), TOPIC, streaming=streaming)


def land_order_events(
    spark: SparkSession, topic: str, servers: str | None, lake_path: str, checkpoint: str,
    location: str | None = None, **trigger,
):
    """Entry point: stream ``topic`` (from Kafka at ``servers``, or landed records at ``location``)
    into the date-partitioned after-image table at ``lake_path``."""
    records = source_records(spark, location, topic, servers=servers, streaming=True)
    return jobs.land_changes(records, lake_path, checkpoint, **trigger)


def lake_after_images(spark: SparkSession, root: str) -> DataFrame:
    """Land creates and updates into a date-partitioned lake table as a restartable stream."""
    work = new_workspace(spark, "cdc")
    jobs.run(jobs.land_changes(change_records(spark, root, streaming=True), f"{work}/order_events", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/order_events").select("id", "order_id", "status", "ts_utc", "event_date")


def current_events(spark: SparkSession, root: str) -> DataFrame:
    """Current order_events rows: per id the change with the greatest lsn, deletes removed."""
    rows = changes.change_rows(changes.decode_changes(change_records(spark, root)))
    return changes.current_state(changes.latest_changes(rows))


def merged_current_events(spark: SparkSession, root: str) -> DataFrame:
    """Merge all change records into a stored state table and read its live rows."""
    state = f"{new_workspace(spark, 'order-events')}/state"
    jobs.merge_changes(spark, state, change_records(spark, root))
    return changes.current_state(tables.read_current(spark, state))


def streamed_current_events(spark: SparkSession, root: str) -> DataFrame:
    """Current state kept by a streaming merge of the change topic (merge on read)."""
    work = new_workspace(spark, "order-events-stream")
    stream = change_records(spark, root, streaming=True)
    jobs.run(jobs.merge_changes_stream(spark, stream, f"{work}/state", f"{work}/checkpoint"))
    state = jobs.read_changes_state(spark, f"{work}/state")
    if state is None:
        return spark.createDataFrame([], "id bigint, order_id bigint, status string, ts timestamp")
    return changes.current_state(state)


def advanced_events(spark: SparkSession, root: str, stamp: str = "2026-07-01 00:00:00") -> DataFrame:
    """Every fifth current event (id % 5 = 0) moved one status step and restamped."""
    state = current_events(spark, root)
    return advance_status(state, F.col("id") % 5 == 0, utc(stamp)).select(*STATE_COLUMNS)


def without_latest_event(spark: SparkSession, root: str) -> DataFrame:
    """The current events minus the newest one (greatest ts, then greatest id)."""
    return delete_latest(current_events(spark, root), ["ts", "id"])


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the new image: how many committed updates moved an order event from one status to another.

    A re-delivered copy of a change (same id and lsn) counts once.
    """
    env = changes.decode_changes(change_records(spark, root))
    updates = env.where(
        (F.col("env.op") == "u") & F.col("env.before").isNotNull() & F.col("env.after").isNotNull()
    ).select(
        F.col("env.after.id").alias("id"),
        F.col("env.source.lsn").alias("lsn"),
        F.col("env.before.status").alias("from_status"),
        F.col("env.after.status").alias("to_status"),
        utc_date(F.timestamp_micros(F.col("env.after.ts"))).alias("event_date"),
    )
    distinct = updates.dropDuplicates(["id", "lsn"])
    return distinct.groupBy("event_date", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def event_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per created id: creation time, first delivery time and the hours between them."""
    env = changes.decode_changes(change_records(spark, root))
    ident = F.coalesce(F.col("env.after.id"), F.col("env.before.id"))
    ts = F.col("env.after.ts")
    per_id = env.groupBy(ident.alias("id")).agg(
        F.min(F.when(F.col("env.op") == "c", ts)).alias("_created"),
        F.min(F.when(F.col("env.after.status") == "delivered", ts)).alias("_delivered"),
    )
    created = per_id.where(F.col("_created").isNotNull())
    return created.select(
        "id",
        F.timestamp_micros("_created").alias("created_ts"),
        F.timestamp_micros("_delivered").alias("delivered_ts"),
        ((F.col("_delivered") - F.col("_created")) / F.lit(3_600_000_000.0)).alias("hours"),
    )


def delivery_clients(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered event: the client who held its order at the first delivery time, and the order's client today."""
    after = changes.decode_changes(change_records(spark, root)).select("env.after", "env.source.lsn")
    delivered = after.where((F.col("after.status") == "delivered") & F.col("after.id").isNotNull())
    first = F.min(F.struct(F.col("after.ts").isNull().alias("n"), F.col("after.ts").alias("ts"), (-F.col("lsn")).alias("l"), F.col("after.order_id").alias("order_id")))
    deliveries = delivered.groupBy(F.col("after.id").alias("id")).agg(first.alias("_d")).select(
        "id", F.col("_d.order_id").alias("order_id"), F.timestamp_micros("_d.ts").alias("delivered_ts")
    )
    lines = distinct_lines(raw(spark, root, "retail_orders").select("sk", "client", "uploaded_at"))
    held = F.struct("uploaded_at", "client")
    found = deliveries.join(lines, F.col("order_id") == F.col("sk"), "left").groupBy("id", "order_id", "delivered_ts").agg(
        F.max(F.when(F.col("uploaded_at") <= F.col("delivered_ts"), held)).alias("_then"),
        F.max(F.when(F.col("sk").isNotNull(), held)).alias("_now"),
    )
    return found.select("id", "order_id", "delivered_ts", F.col("_then.client").alias("client"), F.col("_now.client").alias("current_client"))


def lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes whose before image is not what the preceding change of their row left: one between them is missing."""
    env = changes.decode_changes(change_records(spark, root)).select("env.before", "env.after", "env.source.lsn")
    rows = env.dropDuplicates(["lsn"]).withColumn("id", F.coalesce("after.id", "before.id")).where(F.col("id").isNotNull())
    by_row = Window.partitionBy("id").orderBy("lsn")
    chained = rows.withColumn("_known", F.lag("after").over(by_row)).withColumn("previous_lsn", F.lag("lsn").over(by_row))
    return chained.where(~F.col("before").eqNullSafe(F.col("_known"))).select(
        "id", "lsn", "previous_lsn", F.col("_known.status").alias("known_status"), F.col("before.status").alias("before_status")
    )


# ---------------------------------------------------------------------------
# Expected results stated in DuckDB SQL, over the raw tables registered as views under their names.

_CHANGES = r"""
r0 AS (SELECT "partition", "offset", decode(value) AS v0 FROM topic_messages WHERE topic = 'backend.public.order_events'),
r1 AS (SELECT *, CASE WHEN json_valid(v0) THEN v0 END AS v1 FROM r0),
r AS (SELECT *, CASE WHEN json_type(v1) = 'OBJECT' THEN v1 END AS v FROM r1),
e AS (
  SELECT from_json(v, '{"before":{"id":"BIGINT","order_id":"BIGINT","status":"VARCHAR","ts":"BIGINT"},"after":{"id":"BIGINT","order_id":"BIGINT","status":"VARCHAR","ts":"BIGINT"},"source":{"lsn":"BIGINT"},"op":"VARCHAR"}') AS env
  FROM r WHERE v IS NOT NULL),
latest AS (
  SELECT COALESCE(env.after.id, env.before.id) AS id, env FROM e WHERE COALESCE(env.after.id, env.before.id) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY COALESCE(env.after.id, env.before.id) ORDER BY env.source.lsn DESC NULLS LAST) = 1),
state AS (
  SELECT id, env.after.order_id AS order_id, env.after.status AS status, make_timestamp(env.after.ts) AS ts
  FROM latest WHERE env.op IS DISTINCT FROM 'd')
"""

AFTER_IMAGES_SQL = r"""
WITH """ + _CHANGES + r"""
SELECT env.after.id AS id, env.after.order_id AS order_id, env.after.status AS status,
  make_timestamp(CAST(floor(env.after.ts / 1000000.0) AS BIGINT) * 1000000) AS ts_utc,
  CAST(make_timestamp(CAST(floor(env.after.ts / 1000000.0) AS BIGINT) * 1000000) AS DATE) AS event_date
FROM e WHERE env.after IS NOT NULL
"""

CURRENT_STATE_SQL = r"""
WITH """ + _CHANGES + r"""
SELECT id, order_id, status, ts FROM state
"""

ADVANCED_SQL = r"""
WITH """ + _CHANGES + r"""
SELECT id, order_id,
  CASE WHEN id % 5 = 0 AND status = 'created' THEN 'processing' WHEN id % 5 = 0 AND status = 'processing' THEN 'shipped'
       WHEN id % 5 = 0 AND status = 'shipped' THEN 'delivered' ELSE status END AS status,
  CASE WHEN id % 5 = 0 AND status IN ('created', 'processing', 'shipped') THEN TIMESTAMP '2026-07-01 00:00:00' ELSE ts END AS ts
FROM state
"""

WITHOUT_LATEST_SQL = r"""
WITH """ + _CHANGES + r""",
top AS (SELECT id FROM state WHERE ts IS NOT NULL ORDER BY ts DESC, id DESC LIMIT 1)
SELECT id, order_id, status, ts FROM state WHERE id NOT IN (SELECT id FROM top)
"""

DURATIONS_SQL = r"""
WITH """ + _CHANGES + r""",
per AS (
  SELECT COALESCE(env.after.id, env.before.id) AS id,
    min(CASE WHEN env.op = 'c' THEN env.after.ts END) AS c, min(CASE WHEN env.after.status = 'delivered' THEN env.after.ts END) AS d
  FROM e GROUP BY 1)
SELECT id, make_timestamp(c) AS created_ts, make_timestamp(d) AS delivered_ts, (d - c) / 3600000000.0 AS hours
FROM per WHERE c IS NOT NULL
"""

STATUS_TRANSITIONS_SQL = r"""
WITH """ + _CHANGES + r""",
u AS (SELECT DISTINCT env.after.id AS id, env.source.lsn AS lsn, env.before.status AS from_status,
        env.after.status AS to_status, env.after.ts AS ts
      FROM e WHERE env.op = 'u' AND env.before IS NOT NULL AND env.after IS NOT NULL)
SELECT CAST(make_timestamp(ts) AS DATE) AS event_date, from_status, to_status, count(*) AS transitions
FROM u GROUP BY 1, 2, 3
"""

DELIVERY_CLIENTS_SQL = r"""
WITH """ + _CHANGES + r""",
d AS (SELECT env.after.id AS id, env.after.order_id AS order_id, make_timestamptz(env.after.ts) AS delivered_ts
  FROM e WHERE env.after.status = 'delivered' AND env.after.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY env.after.id ORDER BY env.after.ts NULLS LAST, env.source.lsn DESC) = 1)
SELECT id, order_id, delivered_ts,
  (SELECT arg_max(struct_pack(c := o.client), o.uploaded_at).c FROM retail_orders o WHERE o.sk = d.order_id AND o.uploaded_at <= d.delivered_ts) AS client,
  (SELECT arg_max(struct_pack(c := o.client), o.uploaded_at).c FROM retail_orders o WHERE o.sk = d.order_id) AS current_client
FROM d
"""

LOST_CHANGES_SQL = r"""
WITH """ + _CHANGES + r""",
one AS (SELECT COALESCE(env.after.id, env.before.id) AS id, env.source.lsn AS lsn, env.before AS b, env.after AS a FROM e
  QUALIFY row_number() OVER (PARTITION BY env.source.lsn) = 1),
chained AS (SELECT *, lag(a) OVER w AS known, lag(lsn) OVER w AS previous_lsn FROM one WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT id, lsn, previous_lsn, known.status AS known_status, b.status AS before_status FROM chained WHERE b IS DISTINCT FROM known
"""
