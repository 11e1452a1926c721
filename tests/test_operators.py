"""Relational operators on small tables made up for the tests (keys, names and codes are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import aggregates, hierarchy, quality
from tidewater.operators.keys import assign_dense_keys
from tidewater.operators.mutations import advance_status, delete_latest
from tidewater.operators.upsert import upsert
from tidewater.operators.versions import change_versions, first_rows, latest_rows


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minute)


def test_replaying_a_a_b_b_a_gives_three_versions_and_reruns_add_nothing(spark):
    lines = spark.createDataFrame(
        [(1, "A", _t(0)), (1, "A", _t(10)), (1, "B", _t(20)), (1, "B", _t(30)), (1, "A", _t(40)), (1, "A", _t(40))],
        "sk long, bk string, uploaded_at timestamp",
    )
    versions = change_versions(lines, ["sk"], ["bk"])
    assert [(r["bk"], r["uploaded_at"]) for r in versions.orderBy("uploaded_at").collect()] == [
        ("A", _t(0)),
        ("B", _t(20)),
        ("A", _t(40)),
    ]
    assert change_versions(lines, ["sk"], ["bk"], history=versions).count() == 0
    later = spark.createDataFrame([(1, "A", _t(50)), (1, None, _t(60)), (2, "C", _t(60))], lines.schema)
    added = change_versions(lines.unionByName(later), ["sk"], ["bk"], history=versions)
    assert sorted((r["sk"], r["bk"]) for r in added.collect()) == [(1, None), (2, "C")]


def test_latest_and_first_rows(spark):
    df = spark.createDataFrame(
        [(1, 10, _t(1)), (2, 10, _t(1)), (3, 10, _t(2)), (4, 20, None), (5, None, _t(0)), (6, 20, _t(5))],
        "sk long, client long, ts timestamp",
    )
    firsts = sorted(r["sk"] for r in first_rows(df, ["client"], "ts").collect())
    assert firsts == [1, 2, 6]
    versions = spark.createDataFrame(
        [(7, "x", _t(1)), (7, "y", _t(3)), (8, "z", _t(2))], "sk long, bk string, uploaded_at timestamp"
    )
    assert sorted((r["sk"], r["bk"]) for r in latest_rows(versions).collect()) == [(7, "y"), (8, "z")]


def test_upsert_actions_with_nulls(spark):
    target = spark.createDataFrame(
        [(1, None), (2, "v"), (3, None), (4, "k"), (5, "same")], "sk long, bk string"
    )
    source = spark.createDataFrame([(1, "v"), (2, None), (3, None), (5, "same"), (6, "new")], "sk long, bk string")
    got = {r["sk"]: (r["bk"], r["action"]) for r in upsert(target, source, ["sk"], ["bk"]).collect()}
    assert got == {
        1: ("v", "update"),
        2: (None, "update"),
        3: (None, "unchanged"),
        4: ("k", "kept"),
        5: ("same", "unchanged"),
        6: ("new", "insert"),
    }


def test_revenue_keeps_scale_four_and_files_orphans_under_empty_id(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, Decimal("0.10"), Decimal("0.05")), (2, 99, 2, Decimal("5.00"), None), (3, 1, None, Decimal("1.00"), None)],
        "sk long, product long, amount int, price decimal(12,2), discount decimal(4,2)",
    )
    products = spark.createDataFrame([(1, "P")], "sk long, bk string")
    got = {r["id"]: r for r in aggregates.product_revenue(items, products).collect()}
    assert got["P"]["discount_total"] == Decimal("0.0050")
    assert got["P"]["ordered_amount"] == 1
    assert got[""]["earned_total"] == Decimal("10.00")
    assert got[""]["discount_total"] == Decimal("0.0000")


def test_merge_sums_drops_all_zero_keys(spark):
    parts = spark.createDataFrame([(1, 5), (1, -5), (2, 3), (3, None)], "k long, v long")
    got = aggregates.merge_sums(parts, ["k"], {"v": F.coalesce(F.col("v"), F.lit(0))}).collect()
    assert [(r["k"], r["v"]) for r in got] == [(2, 3)]


def test_dense_keys_match_a_global_numbering_across_ranges(spark):
    names = spark.range(0, 2000).select(
        F.concat(F.lit("n"), F.col("id").cast("string")).alias("bk"), (F.col("id") % 37).alias("arrival")
    )
    keyed = assign_dense_keys(names, ["arrival", "bk"], start_after=100, buckets=7)
    expected = names.withColumn("want", F.row_number().over(Window.orderBy("arrival", "bk")) + 100)
    bad = keyed.join(expected, ["bk", "arrival"]).where(F.col("new_sk") != F.col("want")).count()
    assert bad == 0 and keyed.count() == 2000


def test_hierarchy_roots_broken_chains_and_cycles(spark):
    cats = spark.createDataFrame(
        [(1, "root", None), (2, "mid", 1), (3, "leaf", 2), (4, "lost", 999), (5, "a", 6), (6, "b", 5)],
        "sk long, bk string, category long",
    )
    got = {r["sk"]: tuple(r)[1:] for r in hierarchy.resolve_paths(cats).collect()}
    assert got[3] == (1, 3, "root > mid > leaf", False)
    assert got[1] == (1, 1, "root", False)
    assert got[4] == (4, 1, "lost", True)
    assert got[5] == (None, None, None, True)
    assert sorted(r["sk"] for r in hierarchy.leaves(cats).collect()) == [3, 4]


def test_quality_rules(spark):
    clients = spark.createDataFrame(
        [(1, "a", None, "1"), (2, "b", None, "2"), (3, "c", "1234567890123", "3"), (4, "d", "7", "3")],
        "sk long, bk string, inn string, ogrn string",
    ).withColumn("uploaded_at", F.current_timestamp())
    found = {(r["sk"], r["rule"]) for r in quality.violations({"retail_clients": clients}).collect()}
    assert found == {(3, "width"), (3, "unique"), (4, "unique")}


def test_mutations(spark):
    events = spark.createDataFrame(
        [(5, "created", _t(1)), (10, "delivered", _t(2)), (15, "cancelled", _t(9)), (3, "created", _t(9)), (7, "x", None)],
        "id long, status string, ts timestamp",
    )
    moved = {r["id"]: (r["status"], r["ts"]) for r in advance_status(events, F.col("id") % 5 == 0, F.lit(_t(30))).collect()}
    assert moved[5] == ("processing", _t(30)) and moved[10] == ("delivered", _t(2)) and moved[15] == ("cancelled", _t(9))
    remaining = sorted(r["id"] for r in delete_latest(events, ["ts", "id"]).collect())
    assert remaining == [3, 5, 7, 10]
