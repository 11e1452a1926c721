"""Jobs on made-up inputs that pin down the awkward cases, and laws over the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import table_folder
from tidewater.catalog import SCHEMAS
from tidewater.functions.temporal import utc_date
from tidewater.operators import changes
from tidewater.plans import cards, clickstream, installs, order_events, retail
from tidewater.plans.common import raw
from tidewater.session import new_workspace
from tidewater.sinks import storage, tables
from tidewater.sources.files import read_csv, read_partition
from tidewater.streaming import jobs

ISSUED = "выдана"


def test_card_flags_ties_thresholds_and_missing_transactions(spark):
    # Made-up cards: c1 has two tied first transactions, c2 exactly 300, c3 300.50, c4 none.
    day = "2026-06-10"
    orders = [(f"h{i}", "2026-06-10 09:00:00", f"u{i}", f"k{i}", day) for i in range(1, 5)]
    statuses = [(ISSUED, "2026-06-10 10:00:00", f"c{i}", f"h{i}", day) for i in range(1, 5)]
    statuses.append((" выдана", "2026-06-10 11:00:00", "c2", "h2", day))
    tx = [
        ("c1", "99.50", "2026-06-10 12:00:00", day),
        ("c1", "450.00", "2026-06-10 12:00:00", day),
        ("c1", "999", "2026-06-10 13:00:00", day),
        ("c2", "300.00", "2026-06-10 12:00:00", day),
        ("c3", "300.50", "2026-06-10 12:00:00", day),
        ("c3", "n/a", "2026-06-10 12:00:00", day),
    ]
    folder = table_folder(spark, {"card_orders": orders, "card_statuses": statuses, "card_transactions": tx})
    mart = cards.build_card_mart(*cards.card_inputs(spark, folder))
    got = sorted((r["card_num"], r["transaction_level"], r["status_flag"]) for r in mart.collect())
    assert got == [("c1", True, True), ("c2", False, False), ("c2", False, True), ("c3", True, True)]


def test_backfill_equals_day_by_day_runs(spark):
    root = os.path.join(data_dir(), "sf0.01")
    out = new_workspace(spark, "backfill")
    whole = cards.run_card_mart(spark, root, f"{out}/range", "2026-06-01", "2026-06-30")
    days = [cards.run_card_mart(spark, root, f"{out}/daily", d) for d in cards.day_range("2026-06-01", "2026-06-30")]
    daily = days[0]
    for d in days[1:]:
        daily = daily.unionByName(d)
    assert whole.exceptAll(daily).count() == 0 and daily.exceptAll(whole).count() == 0
    written = spark.read.option("header", "true").csv(f"{out}/daily/debit_cards")
    assert written.count() == whole.count()


def test_rerunning_a_day_replaces_only_that_partition(spark):
    root = os.path.join(data_dir(), "sf0.01")
    out = new_workspace(spark, "rerun")
    cards.run_card_mart(spark, root, out, "2026-06-01", "2026-06-30")
    before = spark.read.option("header", "true").csv(f"{out}/debit_cards").count()
    cards.run_card_mart(spark, root, out, "2026-06-15")
    after = spark.read.option("header", "true").csv(f"{out}/debit_cards")
    assert after.count() == before
    audit = spark.read.csv(f"{out}/audit")
    assert audit.count() == 31


def test_publish_twice_adds_no_rows_and_logs_every_run(spark):
    root = os.path.join(data_dir(), "sf0.01")
    work = new_workspace(spark, "publish")
    days = cards.load_days(spark, root)
    mart = cards.build_card_mart(*cards.card_inputs(spark, root))
    for _ in range(2):
        cards.publish_mart(spark, mart, f"{work}/wh", f"{work}/audit", days, "2026-07-01 00:00:00")
    assert spark.read.parquet(f"{work}/wh").count() == mart.count()
    monitoring = cards.rebuild_monitoring(spark, f"{work}/audit")
    assert monitoring.where(F.col("total_rows") == 0).count() == len(days)
    with pytest.raises(ValueError):
        cards.publish_mart(spark, mart, f"{work}/wh", f"{work}/audit", [None], "2026-07-01 00:00:00")


def _page(features):
    return json.dumps({"type": "FeatureCollection", "metadata": {"count": len(features)}, "features": features})


def _feature(fid, mag, place, ms, coords=(1.0, 2.0, 3.0)):
    return {
        "type": "Feature",
        "id": fid,
        "properties": {"mag": mag, "place": place, "time": ms, "updated": ms + 5, "url": "u", "felt": None, "tsunami": 0},
        "geometry": {"type": "Point", "coordinates": list(coords)},
    }


def test_csv_by_position_with_quotes_newlines_and_leading_zeros(spark, tmp_path):
    # Made-up CSV: the header names differ from the schema, one field spans lines.
    path = tmp_path / "items.csv"
    path.write_text('sk,bk,order,inn\n1,"a, ""b""\nc",7,0012\n2,,8,\n', encoding="utf-8")
    schema = "sk long, bk string, order_id long, inn string"
    from pyspark.sql.types import StructType

    rows = read_csv(spark, str(path), StructType.fromDDL(schema)).orderBy("sk").collect()
    assert [tuple(r) for r in rows] == [(1, 'a, "b"\nc', 7, "0012"), (2, None, 8, None)]


def test_partition_scan_reads_only_the_asked_folder(spark):
    root = new_workspace(spark, "parts")
    df = spark.createDataFrame([("a", "2026-06-01"), ("b", "2026-06-02")], "v string, load_date string")
    tables.write_csv(df.withColumn("partition_date", F.col("load_date")), root, partition_by=["partition_date"])
    from pyspark.sql.types import StructType

    scan = read_partition(spark, root, StructType.fromDDL("v string, load_date string"), "2026-06-02")
    assert [r["v"] for r in scan.collect()] == ["b"]
    assert "PartitionFilters: [isnotnull(partition_date" in scan._jdf.queryExecution().executedPlan().toString()


def test_high_water_mark_copy(spark):
    work = new_workspace(spark, "hwm")
    src = spark.createDataFrame(
        [(1, "iOS", dt.datetime(2026, 6, 1)), (2, "iOS", dt.datetime(2026, 6, 2)), (3, None, None)],
        "user_id long, os string, ts timestamp",
    )
    first = installs.copy_after_mark(spark, src, f"{work}/t")
    assert first.count() == 3
    late = spark.createDataFrame(
        [(4, "iOS", dt.datetime(2026, 6, 2)), (5, "iOS", dt.datetime(2026, 6, 3))], src.schema
    )
    second = installs.copy_after_mark(spark, late, f"{work}/t")
    assert [r["user_id"] for r in second.collect()] == [5]
    storage.write_text(spark, f"{work}/broken/part-0.parquet", "not parquet")
    with pytest.raises(Exception):
        installs.copy_after_mark(spark, src, f"{work}/broken")


def test_uncommitted_version_is_never_read(spark):
    root = new_workspace(spark, "versions")
    tables.publish(spark.createDataFrame([(1,)], "x int"), root)
    storage.write_text(spark, f"{root}/v000002/part-0.parquet", "half written")
    assert [r["x"] for r in tables.read_current(spark, root).collect()] == [1]


def test_clickstream_defaults_for_bad_fields(spark):
    # Made-up clickstream records, one of them cut off mid-JSON.
    values = [
        '{"event_params": {"event_type_id": 1, "event_type": "track_playback", "user_id": "BAD", "ipv4": "999.1.1.1", "uuid_track": "0f0f0f0f-0f0f-0f0f-0f0f-0f0f0f0f0f0f"}, "event_timestamp_ms": {"ts": 1, "ts_ms": 1500}}',
        '{"event_params": {"event_type_id": 4, "user_id": "ABCDEF01-2345-6789-abcd-ef0123456789", "ipv4": "10.0.0.1", "country": "X", "uuid_track_current": "0f0f0f0f-0f0f-0f0f-0f0f-0f0f0f0f0f0f"}, "event_timestamp_ms": {"ts_ms": 2000}}',
        '{"event_params": {"event_type_id": 3, "event_type": "resume',
    ]
    rows = [(None, v.encode(), "music_clickstream", 0, i, dt.datetime(2026, 6, 1), 0) for i, v in enumerate(values)]
    folder = table_folder(spark, {"topic_messages": rows})
    got = [tuple(r) for r in clickstream.flatten_clickstream(clickstream.click_records(spark, folder)).orderBy("kafka_offset").collect()]
    nil = "00000000-0000-0000-0000-000000000000"
    assert got[0][:9] == (1, "track_playback", nil, "", None, "", nil, nil, 1500)
    assert got[1][:9] == (4, "", "abcdef01-2345-6789-abcd-ef0123456789", "", "10.0.0.1", "X", "0f0f0f0f-0f0f-0f0f-0f0f-0f0f0f0f0f0f", nil, 2000)
    assert got[2][:9] == (0, "", nil, "", None, "", nil, nil, 0)


def test_create_update_delete_of_one_id(spark):
    # Made-up change records of one row: created, updated, then deleted.
    def env(op, before, after, lsn):
        return json.dumps({"before": before, "after": after, "source": {"lsn": lsn}, "op": op, "ts_ms": 1}).encode()

    row = {"id": 1, "order_id": 9, "status": "created", "ts": 1780000000123456}
    upd = dict(row, status="processing")
    values = [env("c", None, row, 1), env("u", row, upd, 2), env("d", upd, None, 3)]
    records = spark.createDataFrame(
        [(None, v, "t", 0, i, dt.datetime(2026, 6, 1), 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    decoded = changes.decode_changes(records)
    assert changes.after_images(decoded).count() == 2
    assert changes.current_state(changes.latest_changes(changes.change_rows(decoded))).count() == 0
    late = records.where(F.col("offset") == 0)
    state = new_workspace(spark, "state")
    jobs.merge_changes(spark, state, records)
    jobs.merge_changes(spark, state, late)
    assert changes.current_state(tables.read_current(spark, state)).count() == 0


def test_stream_restart_only_adds_new_files(spark):
    src = new_workspace(spark, "arrivals")
    root = os.path.join(data_dir(), "sf0.01")
    recs = spark.read.parquet(os.path.join(root, "topic_messages.parquet"))
    recs.where(F.col("partition") == 0).write.parquet(f"{src}/batch1")
    work = new_workspace(spark, "landing")

    def stream():
        return spark.readStream.schema(recs.schema).parquet(f"{src}/*")

    jobs.run(jobs.land_changes(stream().where(F.col("topic") == order_events.TOPIC), f"{work}/t", f"{work}/c"))
    first = spark.read.parquet(f"{work}/t").count()
    jobs.run(jobs.land_changes(stream().where(F.col("topic") == order_events.TOPIC), f"{work}/t", f"{work}/c"))
    assert spark.read.parquet(f"{work}/t").count() == first
    recs.where(F.col("partition") == 1).write.parquet(f"{src}/batch2")
    jobs.run(jobs.land_changes(stream().where(F.col("topic") == order_events.TOPIC), f"{work}/t", f"{work}/c"))
    expected = changes.after_images(changes.decode_changes(recs.where(F.col("partition") <= 1).where(F.col("topic") == order_events.TOPIC))).count()
    assert spark.read.parquet(f"{work}/t").count() == expected


def topic_folder(spark) -> str:
    """Made-up records: one order event and the same click twice, in a table that is a folder of part files."""
    order = {"op": "c", "before": None, "after": {"id": 1, "order_id": 9, "status": "created", "ts": 1780000000123456}, "source": {"lsn": 1}, "ts_ms": 1}
    click = {"event_params": {"event_type_id": 1, "event_type": "track_playback"}, "event_timestamp_ms": {"ts": 1, "ts_ms": 1500}}
    records = [(order_events.TOPIC, order), (clickstream.TOPIC, click), (clickstream.TOPIC, click)]
    rows = [(None, json.dumps(value).encode(), topic, 0, i, dt.datetime(2026, 6, 1), 0) for i, (topic, value) in enumerate(records)]
    return table_folder(spark, {"topic_messages": rows})


def test_order_events_stream_from_a_folder_of_part_files(spark):
    landed = order_events.lake_after_images(spark, topic_folder(spark)).collect()
    assert [tuple(r) for r in landed] == [(1, 9, "created", dt.datetime(2026, 5, 28, 20, 26, 40), dt.date(2026, 5, 28))]


def test_clickstream_rollup_streams_from_a_folder_of_part_files(spark):
    totals = clickstream.daily_rollup_stream(spark, topic_folder(spark)).collect()
    assert [tuple(r) for r in totals] == [(dt.date(1970, 1, 1), "track_playback", 2)]


def test_clickstream_rollup_without_records_is_empty(spark, tmp_path):
    (tmp_path / "topic_messages.parquet").mkdir()
    totals = clickstream.daily_rollup_stream(spark, str(tmp_path))
    assert (totals.columns, totals.collect()) == (["event_date", "event_type", "events"], [])


def test_clickstream_lands_from_a_folder_of_part_files(spark):
    landed = clickstream.clickstream_table(spark, topic_folder(spark)).orderBy("kafka_offset").collect()
    assert [(r["event_type"], r["ts"], r["kafka_offset"]) for r in landed] == [("track_playback", 1500, 1), ("track_playback", 1500, 2)]


def test_clickstream_lands_an_empty_table_without_records(spark, tmp_path):
    (tmp_path / "topic_messages.parquet").mkdir()
    landed = clickstream.clickstream_table(spark, str(tmp_path))
    assert (tuple(landed.columns), landed.collect()) == (clickstream.LANDED_COLUMNS, [])


def test_encoded_messages_hold_the_source_fields(spark):
    root = os.path.join(data_dir(), "sf0.01")
    out = {(r["partition"], r["offset"]): json.loads(r["value"]) for r in clickstream.republished_clickstream(spark, root).collect()}
    seen = 0
    for r in clickstream.click_records(spark, root).select("partition", "offset", F.col("value").cast("string")).collect():
        try:
            source = json.loads(r["value"])
        except ValueError:
            continue
        names = ("event_type_id", "event_type", "user_id", "platform_token", "ipv4", "country")
        own = {k: source["event_params"][k] for k in names if source["event_params"].get(k) is not None}
        found = out[r["partition"], r["offset"]]
        assert found["event_params"] == own
        assert found["event_timestamp_ms"]["ts_ms"] == source["event_timestamp_ms"]["ts_ms"]
        assert found["event_timestamp_ms"]["ts"] == source["event_timestamp_ms"]["ts_ms"] // 1000
        seen += 1
    assert seen == len(out) > 0


def test_a_record_with_any_event_time_lands(spark):
    # Made-up records: event times in nanoseconds, negative, beyond every calendar, and ordinary.
    times = [1_780_000_000_000_000_000, -(2**62), 2**63 - 1, 1_780_000_000_000]
    rows = [(json.dumps({"event_params": {"event_type_id": 1}, "event_timestamp_ms": {"ts": 0, "ts_ms": t}}).encode(), "t", 0, i) for i, t in enumerate(times)]
    records, work = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long"), new_workspace(spark, "any-time")
    records.write.parquet(f"{work}/in/1")
    stream = spark.readStream.schema(records.schema).parquet(f"{work}/in/*")
    jobs.run(clickstream.land_clickstream(stream, f"{work}/t", f"{work}/c"))
    assert sorted(r["ts"] for r in spark.read.parquet(f"{work}/t").collect()) == sorted(times)


def test_an_empty_first_copy_is_followed_by_a_full_one(spark):
    source = raw(spark, os.path.join(data_dir(), "sf0.001"), "app_installs")
    path = f"{new_workspace(spark, 'late-start')}/installs"
    installs.copy_after_mark(spark, source.limit(0), path)
    assert installs.copy_after_mark(spark, source, path).count() == source.count()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_listeners_within_five_percent(spark, folder):
    root = os.path.join(data_dir(), folder)
    approx = {r["event_date"]: r["listeners"] for r in clickstream.daily_listeners(spark, root).collect()}
    ev = clickstream.timed_events(spark, root)
    exact = {r[0]: r[1] for r in ev.groupBy("event_date").agg(F.countDistinct(clickstream.listener_id())).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_warehouse_rerun_appends_nothing(spark):
    root = os.path.join(data_dir(), "sf0.01")
    work = new_workspace(spark, "wh")
    first = retail.load_warehouse(spark, root, f"{work}/stg", f"{work}/prod").collect()
    names = ("retail_orders", "retail_order_items", "retail_order_items_quarantine")
    sizes = {t: spark.read.parquet(f"{work}/stg/{t}").count() for t in names}
    second = retail.load_warehouse(spark, root, f"{work}/stg", f"{work}/prod").collect()
    assert sorted(first) == sorted(second)
    assert sizes == {t: spark.read.parquet(f"{work}/stg/{t}").count() for t in sizes}


def test_clean_star_is_published_parents_first(spark):
    # A tiny star made up for the test, with one row per table and every reference satisfied.
    ts = dt.datetime(2026, 6, 1)
    folder = table_folder(
        spark,
        {
            "retail_categories": [(1, "c", None, None, ts)],
            "retail_clients": [(1, "cl", None, None, None, None, None, ts)],
            "retail_products": [(1, "p", 1, None, "3 years", ts)],
            "retail_orders": [(1, "o", 1, "2026-01-01T00:00:00+00:00", None, ts)],
            "retail_order_items": [(1, "i", 1, 1, 2, __import__("decimal").Decimal("1.00"), None, ts)],
        },
    )
    target = new_workspace(spark, "star")
    report = retail.load_star(spark, folder, target)
    assert report.agg(F.sum("violations")).first()[0] == 0
    assert tables.read_current(spark, f"{target}/retail_order_items").count() == 1


def _small_star(spark, items=1, bk="0b0e4ad6-7a5f-4a0e-9a53-2f0f5bdb0a11", day=1):
    """A star made up for the test, with valid references and types, and some items of one order."""
    ts = dt.datetime(2026, 6, day)
    return table_folder(spark, {
        "retail_categories": [(1, "c", None, None, ts)],
        "retail_clients": [(1, f"client {items}", None, None, None, None, None, ts)],
        "retail_products": [(1, "p", 1, None, "3 years", ts)],
        "retail_orders": [(1, bk, 1, "2026-01-01T00:00:00+00:00", None, ts)],
        "retail_order_items": [(k, "0b0e4ad6-7a5f-4a0e-9a53-2f0f5bdb0a12", 1, 1, 2, __import__("decimal").Decimal("1.00"), None, ts) for k in range(items)],
    })


def test_a_load_stopped_between_two_tables_leaves_the_old_star(spark, monkeypatch):
    target = f"{new_workspace(spark, 'star-whole')}/star"
    state = lambda: (tables.read_current(spark, f"{target}/retail_clients"), tables.read_current(spark, f"{target}/retail_order_items"))
    write = tables._write_version

    def failing(df, root, *rest):
        if root.endswith("retail_order_items"):
            raise OSError("disk full")  # made-up fault, after the other tables are written
        return write(df, root, *rest)

    monkeypatch.setattr(tables, "_write_version", failing)
    with pytest.raises(OSError):
        retail.load_star(spark, _small_star(spark), target)
    assert state() == (None, None)
    monkeypatch.setattr(tables, "_write_version", write)
    retail.load_star(spark, _small_star(spark), target)
    monkeypatch.setattr(tables, "_write_version", failing)
    with pytest.raises(OSError):
        retail.load_star(spark, _small_star(spark, items=3, day=2), target)
    clients, items = state()
    assert [r.bk for r in clients.collect()] == ["client 1"] and items.count() == 1
    monkeypatch.setattr(tables, "_write_version", write)
    retail.load_star(spark, _small_star(spark, items=3, day=2), target)
    clients, items = state()
    assert [r.bk for r in clients.collect()] == ["client 3"] and items.count() == 3
    tables.publish(items.limit(2), f"{target}/retail_order_items")  # a table can still be published alone
    assert state()[1].count() == 2 and state()[0].count() == 1


def test_dirty_star_writes_nothing(spark):
    root = os.path.join(data_dir(), "sf0.01")
    target = new_workspace(spark, "star-dirty")
    from tidewater.operators.quality import QualityError

    with pytest.raises(QualityError):
        retail.load_star(spark, root, target)
    assert not storage.exists(spark, target)


def test_replaying_loads_changes_nothing(spark):
    root = os.path.join(data_dir(), "sf0.01")
    folder = new_workspace(spark, "rollup")
    items = raw_items(spark, root)
    retail.fold_loads(spark, items, folder)
    products = retail.current(spark, root, "retail_products")
    once = sorted(retail.rollup_summary(spark, folder, products).collect())
    retail.fold_loads(spark, items.where(utc_date("uploaded_at") == F.lit("2026-06-10").cast("date")), folder)
    assert sorted(retail.rollup_summary(spark, folder, products).collect()) == once


def test_loads_folded_one_by_one_equal_a_recompute(spark):
    # Made-up lines of three loads, two of them on one day; the second load is replayed.
    from decimal import Decimal

    def line(sk, product, amount, hour):
        return (sk, f"i{sk}", 1, product, amount, Decimal("2.00"), None, dt.datetime(2026, 6, 1) + dt.timedelta(hours=hour))

    loads = [[line(1, 7, 2, 1), line(2, 7, 5, 1)], [line(1, 7, 3, 2), line(3, 8, 1, 2)], [line(1, 8, 4, 30), line(4, 8, 1, 30)]]
    products = spark.createDataFrame([(7, "P7"), (8, "P8")], "sk long, bk string")
    folder, seen = new_workspace(spark, "one-by-one"), []
    for k in (0, 1, 1, 2):
        retail.fold_loads(spark, spark.createDataFrame(loads[k], SCHEMAS["retail_order_items"]), folder)
        seen += loads[k]
        items = retail.latest_rows(spark.createDataFrame(seen, SCHEMAS["retail_order_items"]))
        expected = sorted(map(tuple, retail.aggregates.product_revenue(items, products).collect()))
        assert sorted(map(tuple, retail.rollup_summary(spark, folder, products).collect())) == expected
    # The last load again, as if its run had ended before its versions were stored.
    versions, ledger = spark.read.parquet(f"{folder}/versions"), spark.read.parquet(f"{folder}/ledger")
    again = new_workspace(spark, "interrupted")
    versions.where("uploaded_at < '2026-06-02'").write.parquet(f"{again}/versions")
    ledger.write.parquet(f"{again}/ledger")
    retail.fold_loads(spark, spark.createDataFrame(loads[2], SCHEMAS["retail_order_items"]), again)
    assert sorted(map(tuple, retail.rollup_summary(spark, again, products).collect())) == expected


def test_rerun_days_that_lost_their_rows_are_emptied(spark):
    root = os.path.join(data_dir(), "sf0.01")
    orders, statuses, transactions = cards.card_inputs(spark, root)
    out = new_workspace(spark, "emptied")
    built = cards.run_card_mart(spark, root, out, "2026-06-14", "2026-06-16")
    fewer = table_folder(spark, {"card_orders": orders.where("load_date <> '2026-06-15'"), "card_statuses": statuses, "card_transactions": transactions})
    cards.run_card_mart(spark, fewer, out, "2026-06-15")
    kept = spark.read.option("header", "true").csv(f"{out}/debit_cards")
    assert kept.count() == built.where("load_date <> '2026-06-15'").count() > 0
    assert built.where("load_date = '2026-06-15'").count() > 0


def raw_items(spark, root):
    from tidewater.plans.common import raw

    return raw(spark, root, "retail_order_items")


def test_history_and_state_merges_are_idempotent(spark):
    root = os.path.join(data_dir(), "sf0.01")
    work = new_workspace(spark, "idempotent")
    lines = raw_items(spark, root).sparkSession.read.parquet(os.path.join(root, "retail_orders.parquet"))
    retail.append_history(spark, lines, f"{work}/h", retail.ORDER_ATTRS)
    size = spark.read.parquet(f"{work}/h").count()
    retail.append_history(spark, lines, f"{work}/h", retail.ORDER_ATTRS)
    assert spark.read.parquet(f"{work}/h").count() == size
    records = order_events.change_records(spark, root)
    jobs.merge_changes(spark, f"{work}/s", records)
    once = sorted(tuple(r) for r in tables.read_current(spark, f"{work}/s").collect())
    jobs.merge_changes(spark, f"{work}/s", records)
    assert sorted(tuple(r) for r in tables.read_current(spark, f"{work}/s").collect()) == once


def test_change_log_with_compaction_equals_a_full_merge(spark):
    root = os.path.join(data_dir(), "sf0.01")
    records = order_events.change_records(spark, root)
    work = new_workspace(spark, "merge-on-read")
    parts = [records.where(F.col("partition") == p) for p in range(4)]
    for batch_id, part in enumerate(parts):
        jobs.log_changes(part, f"{work}/state", batch_id)
        if batch_id == 1:
            jobs.compact_changes(spark, f"{work}/state", batch_id)
        if batch_id == 2:  # the second batch again, after its snapshot was committed
            jobs.compact_changes(spark, f"{work}/state", 1)
    jobs.log_changes(parts[2], f"{work}/state", 2)
    merged = sorted(tuple(r) for r in changes.current_state(jobs.read_changes_state(spark, f"{work}/state")).collect())
    expected = sorted(tuple(r) for r in order_events.current_events(spark, root).collect())
    assert merged == expected


def test_topic_entry_points_read_landed_records(spark):
    root = os.path.join(data_dir(), "sf0.01")
    location = os.path.join(root, "topic_messages.parquet")
    work = new_workspace(spark, "topic-entry")
    jobs.run(order_events.land_order_events(spark, order_events.TOPIC, None, f"{work}/oe", f"{work}/c1", location=location))
    assert spark.read.parquet(f"{work}/oe").count() == order_events.lake_after_images(spark, root).count()
    jobs.run(clickstream.land_clickstream_topic(spark, clickstream.TOPIC, None, f"{work}/cs", f"{work}/c2", location=location))
    assert spark.read.parquet(f"{work}/cs").count() == clickstream.click_records(spark, root).count()


def test_rollup_follows_changes_replays_and_unknown_products(spark):
    # Made-up item lines: one item's amount goes from 2 to 3; a second item's product is unknown.
    from decimal import Decimal

    t0, t1 = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)
    items = spark.createDataFrame(
        [
            (1, "i1", 10, 7, 2, Decimal("1.00"), None, t0),
            (1, "i1", 10, 7, 3, Decimal("1.00"), None, t1),
            (2, "i2", 10, 99, 5, Decimal("2.00"), Decimal("0.10"), t0),
        ],
        "sk long, bk string, order_id long, product long, amount int, price decimal(12,2), discount decimal(4,2), uploaded_at timestamp",
    )
    products = spark.createDataFrame([(7, "P7")], "sk long, bk string")
    ledger = new_workspace(spark, "rollup-case")
    retail.fold_loads(spark, items, ledger)
    first = {r["id"]: (r["ordered_amount"], r["earned_total"], r["discount_total"]) for r in retail.rollup_summary(spark, ledger, products).collect()}
    assert first == {"P7": (3, Decimal("3.00"), Decimal("0.0000")), "": (5, Decimal("10.00"), Decimal("1.0000"))}
    retail.fold_loads(spark, items, ledger)
    again = {r["id"]: (r["ordered_amount"], r["earned_total"], r["discount_total"]) for r in retail.rollup_summary(spark, ledger, products).collect()}
    assert again == first


def test_item_checks_and_references(spark):
    # A small star made up for the test: one clean item, then items breaking one rule each.
    from decimal import Decimal

    from tidewater.operators import quality

    ts = dt.datetime(2026, 6, 1)
    item_schema = "sk long, bk string, order_id long, product long, amount int, price decimal(12,2), discount decimal(4,2), uploaded_at timestamp"
    star = {
        "retail_categories": spark.createDataFrame([(1, "root", None, None, ts)], "sk long, bk string, category long, description string, uploaded_at timestamp"),
        "retail_products": spark.createDataFrame([(1, "p", 1, None, "3 years", ts)], "sk long, bk string, category long, description string, service_time string, uploaded_at timestamp"),
        "retail_clients": spark.createDataFrame([(1, "c", None, None, None, None, None, ts), (2, "d", None, None, None, None, None, ts)], "sk long, bk string, inn string, ogrn string, address string, email string, phone string, uploaded_at timestamp"),
        "retail_orders": spark.createDataFrame([(1, "o", 1, "2026-01-01", None, ts)], "sk long, bk string, client long, created_at string, closed_at string, uploaded_at timestamp"),
        "retail_order_items": spark.createDataFrame(
            [
                (1, "ok", 1, 1, 1, Decimal("1.00"), None, ts),
                (2, "orphan", 9, 1, 1, Decimal("1.00"), None, ts),
                (3, "zero", 1, 1, 0, Decimal("1.00"), None, ts),
                (4, "full", 1, 1, 1, Decimal("1.00"), Decimal("1.00"), ts),
                (5, "negative", 1, 1, 1, Decimal("1.00"), Decimal("-0.05"), ts),
            ],
            item_schema,
        ),
    }
    found = {(r["table_name"], r["sk"], r["rule"]) for r in quality.violations(star).collect()}
    assert found == {
        ("retail_order_items", 2, "reference"),
        ("retail_order_items", 3, "check"),
        ("retail_order_items", 4, "check"),
        ("retail_order_items", 5, "check"),
    }
