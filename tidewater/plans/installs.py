"""App-install copies to the lake and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.temporal import utc_date
from tidewater.operators.aggregates import high_water_mark
from tidewater.plans.common import raw, utc
from tidewater.session import new_workspace
from tidewater.sinks import storage, tables
from tidewater.sources.files import file_inventory, read_table
from tidewater.sources.jdbc import read_jdbc
from tidewater.session import materialize

INSTALL_COLUMNS = ("user_id", "os", "ts")


def installs_last_day(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Installs with ts at or after ``as_of`` minus one day (only the lower bound applies)."""
    installs = raw(spark, root, "app_installs")
    return installs.where(F.col("ts") >= utc(as_of) - F.expr("INTERVAL 1 DAY"))


def target_mark(spark: SparkSession, path: str, ts_col: str = "ts"):
    """Greatest stored ``ts_col`` of the lake table; None when it is missing or empty.

    An unreadable target raises: it must never be mistaken for a first run.
    """
    if not storage.exists(spark, path):
        return None
    # With a declared schema a target that holds no file yet reads as empty.
    return spark.read.schema(f"`{ts_col}` timestamp").parquet(path).agg(F.max(ts_col)).first()[0]


def copy_after_mark(spark: SparkSession, source: DataFrame, path: str, ts_col: str = "ts") -> DataFrame:
    """Append source rows strictly after the target's high-water mark, partitioned by event_date.

    The mark is a literal in the source filter, so a JDBC or Parquet source
    evaluates it inside the scan. Rows at or before the mark are skipped even when
    they arrived late. Returns the rows copied.
    """
    mark = target_mark(spark, path, ts_col)
    rows = source if mark is None else source.where(F.col(ts_col) > F.lit(mark))
    rows = materialize(rows, "copy")
    tables.append_by_date(rows, path, ts_col)
    return rows.withColumn("event_date", utc_date(ts_col))


def copy_table(spark: SparkSession, source: DataFrame, path: str, ts_col: str | None = None) -> DataFrame:
    """Lake copy of a source table: incremental by ``ts_col``, or a full snapshot without it."""
    if ts_col is None:
        tables.full_refresh(source, path)
        return tables.read_current(spark, path)
    return copy_after_mark(spark, source, path, ts_col)


def copy_from_database(
    spark: SparkSession, url: str, table: str, path: str, ts_col: str | None = None, fetch_size: int = 1000
) -> DataFrame:
    """Copy a database table to the lake: after the stored mark of ``ts_col``, or a full snapshot.

    The target's mark is read first and becomes a literal filter of the JDBC read,
    so the database evaluates it and only new rows cross the connection.
    """
    if ts_col is None:
        return copy_table(spark, read_jdbc(spark, url, table, fetch_size=fetch_size), path)
    mark = target_mark(spark, path, ts_col)
    where = None if mark is None else F.col(ts_col) > F.lit(mark)
    rows = materialize(read_jdbc(spark, url, table, where=where, fetch_size=fetch_size), "copy")
    tables.append_by_date(rows, path, ts_col)
    return rows.withColumn("event_date", utc_date(ts_col))


def installs_first_copy(spark: SparkSession, root: str) -> DataFrame:
    """First incremental copy (missing target): every row, read back from the lake table."""
    path = f"{new_workspace(spark, 'installs')}/app_installs"
    copy_after_mark(spark, raw(spark, root, "app_installs"), path)
    return read_table(spark, path).select(*INSTALL_COLUMNS, "event_date")


def platform(os_col: str = "os"):
    """'iOS' or 'Android' whatever the case and surrounding spaces; anything else 'unknown'."""
    norm = F.lower(F.trim(F.col(os_col)))
    return F.when(norm == "ios", F.lit("iOS")).when(norm == "android", F.lit("Android")).otherwise(F.lit("unknown"))


def installs_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Daily installs and distinct installing users per platform."""
    installs = raw(spark, root, "app_installs").where(F.col("ts").isNotNull())
    return installs.groupBy(utc_date("ts").alias("event_date"), platform().alias("platform")).agg(
        F.count(F.lit(1)).alias("installs"), F.countDistinct("user_id").alias("users")
    )


def installs_mark(spark: SparkSession, root: str) -> DataFrame:
    """The next incremental load's mark: greatest install time, or the epoch when there is none."""
    return high_water_mark(raw(spark, root, "app_installs"), "ts", utc("1970-01-01 00:00:00"))


def installs_lake(spark: SparkSession, root: str) -> str:
    """Write the installs as a lake table partitioned by event date; return its folder."""
    path = f"{new_workspace(spark, 'installs-lake')}/app_installs"
    tables.append_by_date(raw(spark, root, "app_installs"), path, "ts")
    return path


def installs_partition_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write installs partitioned by event_date, then read the dataset root back."""
    return read_table(spark, installs_lake(spark, root)).select(*INSTALL_COLUMNS, "event_date")


def installs_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Row count and time range per stored partition of the installs lake table."""
    return file_inventory(read_table(spark, installs_lake(spark, root)), "event_date", "ts")


def late_installs(spark: SparkSession, root: str) -> DataFrame:
    """Arrived installs that a copy run every minute skips, with the high-water mark that hid them.

    The mark is the greatest ts received in earlier minutes. It is built from one maximum per
    minute, in order within each day, and one per day before that.
    """
    minute = F.date_trunc("minute", "received_at")
    arrivals = raw(spark, root, "install_arrivals")
    minutes = arrivals.groupBy(minute.alias("_minute")).agg(F.max("ts").alias("_top")).withColumn("_day", utc_date("_minute"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("_day").agg(F.max("_top").alias("_top"))
    days = days.select("_day", F.max("_top").over(earlier("_day")).alias("_before"))  # a row per day
    marks = minutes.withColumn("_today", F.max("_top").over(earlier("_day", "_minute"))).join(days, "_day")
    marks = marks.select("_minute", F.greatest("_today", "_before").alias("mark"))
    late = arrivals.withColumn("_minute", minute).join(marks, "_minute").where(F.col("ts") <= F.col("mark"))
    return late.select(*arrivals.columns, "mark")


# ---------------------------------------------------------------------------
# Expected results stated in DuckDB SQL, over the raw tables registered as views under their names.

LAST_DAY_SQL = r"""
SELECT user_id, os, ts FROM app_installs WHERE ts >= TIMESTAMPTZ '2026-06-30 00:00:00+00'
"""

WITH_EVENT_DATE_SQL = r"""
SELECT user_id, os, ts, CAST(ts AS DATE) AS event_date FROM app_installs
"""

BY_PLATFORM_SQL = r"""
SELECT CAST(ts AS DATE) AS event_date,
  CASE lower(trim(os)) WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' ELSE 'unknown' END AS platform,
  count(*) AS installs, count(DISTINCT user_id) AS users
FROM app_installs WHERE ts IS NOT NULL GROUP BY 1, 2
"""

MARK_SQL = r"""
SELECT COALESCE(max(ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS mark, count(*) AS rows FROM app_installs
"""

INVENTORY_SQL = r"""
SELECT CAST(ts AS DATE) AS event_date, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM app_installs GROUP BY 1
"""

LATE_INSTALLS_SQL = r"""
WITH m AS (SELECT a.install_id, max(b.ts) AS mark FROM install_arrivals a
  JOIN install_arrivals b ON date_trunc('minute', b.received_at) < date_trunc('minute', a.received_at) GROUP BY a.install_id)
SELECT a.*, m.mark FROM install_arrivals a JOIN m USING (install_id) WHERE a.ts <= m.mark
"""
