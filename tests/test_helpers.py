"""Smaller library helpers: projections, layers, series, feed source, JSON totals, inventories."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.conftest import data_dir
from tidewater.functions.payloads import json_total
from tidewater.functions.temporal import shift
from tidewater.plans.common import raw, utc
from tidewater.session import new_workspace
from tidewater.sinks import layers, storage, tables
from tidewater.operators.keys import assign_dense_keys
from tidewater.sources.daily_feed import read_daily_feed
from tidewater.sources.files import file_inventory, read_json
from tidewater.sources.series import series


def test_json_totals_and_shifts(spark):
    df = spark.createDataFrame([('{"a": 1, "b": 2.5}',), ('{"a": "x"}',), ("{bad",), (None,)], "j string")
    assert [r[0] for r in df.select(json_total("j")).collect()] == [3.5, 0.0, None, None]
    t = spark.createDataFrame([(dt.datetime(2026, 1, 31, 10),)], "ts timestamp")
    assert t.select(shift("ts", months=1, micros=1)).first()[0] == dt.datetime(2026, 2, 28, 10, 0, 0, 1)


def test_series_dates_each_id_hours_back(spark):
    rows = series(spark, 30, ["a", "b"], utc("2026-06-02 05:00:00")).collect()
    assert len(rows) == 60
    got = {(r["id"], r["name"]): r["dt"] for r in rows}
    assert got[(5, "a")] == dt.date(2026, 6, 2) and got[(6, "b")] == dt.date(2026, 6, 1)


def test_layers_are_created_and_dropped(spark):
    location = new_workspace(spark, "layer")
    made = layers.create_layer(spark, "stg_test", location, {"orders": StructType.fromDDL("sk bigint, bk string")})
    assert made == ["stg_test.orders"]
    spark.createDataFrame([(1, "a")], "sk bigint, bk string").write.insertInto("stg_test.orders")
    assert spark.table("stg_test.orders").count() == 1
    layers.drop_layer(spark, "stg_test")
    assert not spark.catalog.databaseExists("stg_test")


def test_daily_feed_source_fetches_one_document_per_day(spark, tmp_path):
    # Made-up feed documents: one day with a feature, one empty day, one missing day.
    day1 = {"type": "FeatureCollection", "features": [{"id": "q1", "properties": {"mag": 5.5}}]}
    (tmp_path / "2026-05-02.json").write_text(json.dumps(day1))
    (tmp_path / "2026-05-03.json").write_text(json.dumps({"type": "FeatureCollection", "features": []}))
    url = "file://" + str(tmp_path) + "/{day}.json"
    rows = read_daily_feed(spark, url, "2026-05-02", "2026-05-04").collect()
    assert [(r["feed_day"], r["page"]) for r in rows] == [(dt.date(2026, 5, 2), 0)]
    assert json.loads(rows[0]["body"]) == day1
    with pytest.raises(Exception, match="2026-05-04"):
        read_daily_feed(spark, url, "2026-05-02", "2026-05-05").collect()
    (tmp_path / "2026-05-04.json").write_text("Service unavailable")
    with pytest.raises(Exception):
        read_daily_feed(spark, url, "2026-05-04", "2026-05-05").collect()


def test_dense_keys_repeat_for_no_row_with_further_columns(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("a"), "id", F.col("id").cast("string").alias("extra"))
    keys = assign_dense_keys(rows.repartition(7), ["a", "id"]).select("new_sk").agg(F.countDistinct("new_sk"), F.min("new_sk"), F.max("new_sk")).first()
    assert tuple(keys) == (400_000, 1, 400_000)


def test_json_documents_and_per_file_inventory(spark):
    root = os.path.join(data_dir(), "sf0.01")
    folder = new_workspace(spark, "json-docs")
    pages = raw(spark, root, "quake_pages")
    tables.overwrite_partitions(pages.select("feed_day", "body"), folder, ["feed_day"], fmt="text")
    docs = read_json(spark, folder, StructType.fromDDL("features array<struct<id string>>"))
    total = docs.select(F.size("features").alias("n")).where(F.col("n") > 0).agg(F.sum("n")).first()[0]
    expected = pages.select(F.size(F.from_json("body", "features array<struct<id string>>").getField("features")).alias("n"))
    assert total == expected.where(F.col("n") > 0).agg(F.sum("n")).first()[0]
    installs = raw(spark, root, "app_installs")
    path = new_workspace(spark, "inv")
    tables.append_by_date(installs, path, "ts")
    per_file = file_inventory(spark.read.parquet(path), None, "ts")
    assert per_file.agg(F.sum("rows")).first()[0] == installs.count()


def test_cluster_settings_are_accepted_by_a_session(spark):
    from tidewater.session import cluster_settings

    conf = cluster_settings(4000)
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    runtime = {k: v for k, v in conf.items() if not k.startswith("spark.sql.streaming.stateStore")}
    before = {k: spark.conf.get(k, None) for k in runtime}
    try:
        for key, value in runtime.items():
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_compaction_merges_small_files_and_nothing_else(spark, tmp_path):
    path = str(tmp_path / "lake")
    rows = "select id, timestamp'2026-06-01 12:00:00' + make_interval(0, 0, 0, int(id % 2)) as ts from range(20)"
    for part in range(3):
        tables.append_by_date(spark.sql(rows).where(F.col("id") % 3 == part), path, "ts")
        tables.append_by_date(spark.sql("select id, cast(null as timestamp) as ts from range(5)"), path, "ts")
    tables.append_by_date(spark.sql("select 99L as id, timestamp'2026-07-01 12:00:00' as ts"), path, "ts")
    names = lambda: {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}
    content = lambda: sorted(map(str, spark.read.parquet(path).collect()))
    before, files = content(), names()
    broken = spark.read.parquet(path).withColumn("id", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        tables.compact_by_date(broken, path)
    assert (content(), names()) == (before, files)
    assert len(tables.compact_by_date(spark.read.parquet(path), path)) == 3
    assert content() == before and len(names()) == 4
    assert {f for f in files if "2026-07-01" in f} <= names()
    files = names()
    assert tables.compact_by_date(spark.read.parquet(path), path) == [] and names() == files


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert storage.qualified(spark, "/data/x") == "file:/data/x"
    default = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://shared/")
    conf.set("fs.viewfs.mounttable.shared.link./data", "file:///data")
    try:
        assert storage.qualified(spark, "/data/x") == "viewfs://shared/data/x"
        assert storage.qualified(spark, "file:///data/x") == "file:/data/x"
    finally:
        conf.set("fs.defaultFS", default)
