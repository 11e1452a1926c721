"""Debit-card mart: which ordered cards got a first transaction above 300 and were issued.

Each load day D is built only from the rows of the three daily files with
``load_date`` D, so the day is part of every join and grouping key; a range of
days is therefore built in one job and equals separate day-by-day runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import pseudonymize
from tidewater.functions.temporal import parse_local_text
from tidewater.operators.aggregates import audit_summary
from tidewater.operators.relational import new_batches
from tidewater.operators.versions import first_rows
from tidewater.plans.common import raw
from tidewater.session import new_workspace
from tidewater.sinks import storage, tables
from tidewater.sources.files import read_csv
from tidewater.session import materialize

MART_NAME = "debit_cards"
# Status text of an issued card, compared exactly.
ISSUED = "выдана"
AUDIT_SCHEMA = "datamart_name string, load_date string, total_rows bigint, created_at string"
MART_COLUMNS = ("card_order_dt", "card_num", "cookie", "url", "transaction_level", "status_flag", "load_date")


def pseudonymized_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions with the plain card number replaced by its MD5 join key."""
    return pseudonymize(raw(spark, root, "card_transactions"), "card_num", "card_num_md5")


def build_card_mart(orders: DataFrame, statuses: DataFrame, transactions: DataFrame) -> DataFrame:
    """The mart rows of every load day present in the inputs.

    First transactions per (day, card) keep ties; they join statuses on the card
    number and orders on the status's card hash, within the same day.
    """
    # Repeated lines are collapsed first (map-side), so copies never pile up in one join task;
    # the mart is a set of distinct groups, so copies do not change it.
    transactions = transactions.select("load_date", "card_num", "amount", "transaction_datetime").dropDuplicates()
    orders = orders.select("load_date", "card_num_md5", "card_order_dt", "url", "cookie").dropDuplicates()
    tx = transactions.withColumn("_tx_ts", parse_local_text("transaction_datetime"))
    first = first_rows(tx, ["load_date", "card_num"], "_tx_ts").select(
        "load_date", "card_num", "_tx_ts", F.col("amount").try_cast("decimal(38,10)").alias("_amount")
    )
    # Tied first transactions share their time, so only the greatest amount of each card matters.
    first = first.groupBy("load_date", "card_num", "_tx_ts").agg(F.max("_amount").alias("_amount"))
    statuses = statuses.select("load_date", "card_num", "card_num_md5", "status").dropDuplicates()
    linked = first.join(statuses, ["load_date", "card_num"]).join(orders, ["load_date", "card_num_md5"])
    grouped = linked.groupBy("load_date", "card_num", "_tx_ts", "status", "card_order_dt", "url", "cookie").agg(
        F.max("_amount").alias("_top")
    )
    return grouped.select(
        parse_local_text("card_order_dt").alias("card_order_dt"),
        "card_num",
        "cookie",
        "url",
        F.coalesce(F.col("_top") > 300, F.lit(False)).alias("transaction_level"),
        F.coalesce(F.col("status") == F.lit(ISSUED), F.lit(False)).alias("status_flag"),
        F.try_to_date("load_date", "yyyy-MM-dd").alias("load_date"),
    )


def card_inputs(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three daily inputs, restricted to ``days`` (a filter pushed into each scan)."""
    frames = []
    for name in ("card_orders", "card_statuses", "card_transactions"):
        df = raw(spark, root, name)
        if days is not None:
            df = df.where(F.col("load_date").isin(list(days)))
        frames.append(df)
    return tuple(frames)


def day_range(first: str, last: str) -> list[str]:
    """Every day of the inclusive range as yyyy-MM-dd text."""
    import datetime as dt

    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def log_loads(spark: SparkSession, counts: DataFrame, audit_path: str, created_at: str) -> None:
    """Append one audit line (datamart_name, load_date, total_rows, created_at) per built day."""
    lines = counts.select(
        F.lit(MART_NAME).alias("datamart_name"),
        F.col("load_date").cast("string").alias("load_date"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.lit(created_at).alias("created_at"),
    )
    tables.write_csv(lines.coalesce(1), audit_path, mode="append", header=False)


def day_counts(spark: SparkSession, mart: DataFrame, days: Sequence[str]) -> DataFrame:
    """Rows per built day, 0 for a day that produced none."""
    built = spark.createDataFrame([(d,) for d in days], "day string").select(F.to_date("day").alias("load_date"))
    counts = mart.groupBy("load_date").agg(F.count(F.lit(1)).alias("total_rows"))
    return built.join(counts, "load_date", "left").select(
        "load_date", F.coalesce("total_rows", F.lit(0)).alias("total_rows")
    )


def run_card_mart(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    first: str,
    last: str | None = None,
    created_at: str = "2026-07-01 00:00:00",
) -> DataFrame:
    """Build the mart for the execution day (or the inclusive range ``first``..``last``).

    Writes headed CSV partitioned by ``partition_date``; exactly the built days'
    partitions are replaced, also by nothing, and other days are untouched. Appends
    one audit line per built day to ``<out_root>/audit``. Returns the built rows.
    """
    days = day_range(first, last or first)
    mart = materialize(build_card_mart(*card_inputs(spark, raw_root, days)), "card-mart")
    dated, target = mart.withColumn("partition_date", F.col("load_date")), f"{out_root}/{MART_NAME}"
    tables.write_csv(dated, target, partition_by=["partition_date"])
    tables.clear_stale(dated, target, ["partition_date"], "partition_date", days, tables.write_csv)
    log_loads(spark, day_counts(spark, mart, days), f"{out_root}/audit", created_at)
    return mart


def load_days(spark: SparkSession, root: str) -> list[str]:
    """Load days present in the card inputs (a calendar-bounded list)."""
    days = raw(spark, root, "card_orders").select("load_date")
    for name in ("card_statuses", "card_transactions"):
        days = days.unionByName(raw(spark, root, name).select("load_date"))
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def card_mart_report(spark: SparkSession, root: str) -> DataFrame:
    """The debit-card mart of every load day present in the inputs, built in one job."""
    days = load_days(spark, root)
    return run_card_mart(spark, root, new_workspace(spark, "card-mart"), days[0], days[-1])


def card_mart_range(spark: SparkSession, root: str, first: str = "2026-06-01", last: str = "2026-06-30") -> DataFrame:
    """Backfill of an inclusive range in one job, equal to day-by-day runs."""
    return run_card_mart(spark, root, new_workspace(spark, "card-backfill"), first, last)


def publish_mart(
    spark: SparkSession, mart: DataFrame, target: str, audit_path: str, days: Sequence[str], created_at: str
) -> None:
    """Publish the mart's days not yet in the warehouse table and log each built day.

    A missing target is empty. Days already present add nothing, so a repeated
    publish adds no rows; every built day still gets its audit line.
    """
    if any(d is None for d in days):
        raise ValueError("a mart day (load_date) is NULL")
    if mart.where(F.col("load_date").isNull()).limit(1).count():
        raise ValueError("mart rows without a load_date")
    existing = spark.read.schema(mart.schema).parquet(target) if storage.exists(spark, target) else None
    new = new_batches(mart, existing, "load_date")
    new = materialize(new, "card-mart-new")
    new.write.mode("append").partitionBy("load_date").parquet(target)
    counts = day_counts(spark, new, days)
    log_loads(spark, counts, audit_path, created_at)


def rebuild_monitoring(spark: SparkSession, audit_path: str) -> DataFrame:
    """Monitoring table from the audit log: latest log time per (mart, day, row count)."""
    log = read_csv(spark, audit_path, _audit_struct(spark), header=False)
    summary = audit_summary(log)
    return summary.select(
        "datamart_name",
        F.try_to_date("load_date", "yyyy-MM-dd").alias("load_date"),
        "total_rows",
        parse_local_text("created_at").alias("created_at"),
    )


def _audit_struct(spark: SparkSession):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(AUDIT_SCHEMA)


def published_mart_monitoring(spark: SparkSession, root: str, created_at: str = "2026-07-01 00:00:00") -> DataFrame:
    """Publish every mart day (ascending) into an empty warehouse table and rebuild monitoring."""
    work = new_workspace(spark, "card-publish")
    days = load_days(spark, root)
    mart = build_card_mart(*card_inputs(spark, root))
    publish_mart(spark, mart, f"{work}/warehouse/{MART_NAME}", f"{work}/audit", days, created_at)
    return rebuild_monitoring(spark, f"{work}/audit")


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Per load day: transactions, and distinct cards, whose card was never ordered on any day.

    The card number is hashed to the order key and anti-joined with the distinct ordered keys.
    """
    ordered = raw(spark, root, "card_orders").select("card_num_md5").distinct()
    # Collapse transactions per (day, card) before the join, so a card with most of the
    # transactions reaches it as one row per day.
    per_card = raw(spark, root, "card_transactions").groupBy("load_date", "card_num").agg(F.count(F.lit(1)).alias("_n"))
    unmatched = per_card.withColumn("card_num_md5", F.md5("card_num")).join(ordered, "card_num_md5", "left_anti")
    return unmatched.groupBy(F.try_to_date("load_date", "yyyy-MM-dd").alias("load_date")).agg(
        F.sum("_n").alias("transactions"), F.countDistinct("card_num").alias("cards")
    )


def card_issue_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per load day of card orders: distinct ordered cards, how many were issued that day, and the rate."""
    ordered = raw(spark, root, "card_orders").select("load_date", "card_num_md5").distinct()
    issued = (
        raw(spark, root, "card_statuses")
        .where(F.col("status") == F.lit(ISSUED))
        .select("load_date", "card_num_md5")
        .distinct()
        .withColumn("_issued", F.lit(1))
    )
    flagged = ordered.join(issued, ["load_date", "card_num_md5"], "left")
    per_day = flagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("ordered"), F.count("_issued").alias("issued")
    )
    return per_day.select(
        F.try_to_date("load_date", "yyyy-MM-dd").alias("load_date"),
        "ordered",
        "issued",
        (F.col("issued") / F.col("ordered")).cast("double").alias("issue_rate"),
    )


# ---------------------------------------------------------------------------
# Expected results stated in DuckDB SQL, over the raw tables registered as views under their names.

PSEUDONYMIZED_SQL = r"""
SELECT md5(card_num) AS card_num_md5, amount, transaction_datetime, load_date FROM card_transactions
"""

_MART_BODY = r"""
tx AS (SELECT *, try_strptime(transaction_datetime, '%Y-%m-%d %H:%M:%S') AS t FROM card_transactions {where}),
f AS (SELECT * FROM tx WHERE t IS NOT NULL AND card_num IS NOT NULL AND load_date IS NOT NULL
      QUALIFY t = min(t) OVER (PARTITION BY load_date, card_num)),
j AS (
  SELECT f.load_date, f.card_num, f.t, s.status, o.card_order_dt, o.url, o.cookie, try_cast(f.amount AS DECIMAL(38,10)) AS amt
  FROM f JOIN card_statuses s ON s.load_date = f.load_date AND s.card_num = f.card_num
  JOIN card_orders o ON o.load_date = f.load_date AND o.card_num_md5 = s.card_num_md5)
SELECT try_strptime(card_order_dt, '%Y-%m-%d %H:%M:%S') AS card_order_dt, card_num, cookie, url,
  COALESCE(max(amt) > 300, false) AS transaction_level, COALESCE(status = 'выдана', false) AS status_flag,
  try_cast(load_date AS DATE) AS load_date
FROM j GROUP BY load_date, card_num, t, status, card_order_dt, url, cookie
"""

CARD_MART_SQL = "WITH " + _MART_BODY.format(where="")

CARD_BACKFILL_SQL = "WITH " + _MART_BODY.format(where="WHERE load_date BETWEEN '2026-06-01' AND '2026-06-30'")

MART_MONITORING_SQL = r"""
WITH mart AS (""" + CARD_MART_SQL + r"""),
days AS (SELECT DISTINCT load_date FROM card_orders UNION SELECT DISTINCT load_date FROM card_statuses
         UNION SELECT DISTINCT load_date FROM card_transactions),
counts AS (SELECT load_date, count(*) AS n FROM mart GROUP BY load_date)
SELECT 'debit_cards' AS datamart_name, CAST(d.load_date AS DATE) AS load_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS total_rows,
  TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM days d LEFT JOIN counts c ON c.load_date = CAST(d.load_date AS DATE)
WHERE d.load_date IS NOT NULL
"""

ISSUE_RATES_SQL = r"""
WITH o AS (SELECT DISTINCT load_date, card_num_md5 FROM card_orders),
s AS (SELECT DISTINCT load_date, card_num_md5 FROM card_statuses WHERE status = 'выдана')
SELECT CAST(o.load_date AS DATE) AS load_date, count(*) AS ordered, count(s.card_num_md5) AS issued,
  CAST(count(s.card_num_md5) AS DOUBLE) / count(*) AS issue_rate
FROM o LEFT JOIN s ON s.load_date = o.load_date AND s.card_num_md5 = o.card_num_md5
GROUP BY o.load_date
"""

ORPHAN_TRANSACTIONS_SQL = r"""
SELECT CAST(load_date AS DATE) AS load_date, count(*) AS transactions, count(DISTINCT card_num) AS cards
FROM card_transactions t
WHERE md5(t.card_num) NOT IN (SELECT card_num_md5 FROM card_orders WHERE card_num_md5 IS NOT NULL)
GROUP BY 1
"""
