"""Properties of the core operators on inputs generated for the tests, checked against plain-Python models."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.operators.aggregates import merge_sums
from tidewater.operators.keys import assign_dense_keys
from tidewater.operators.upsert import upsert
from tidewater.operators.versions import change_versions, latest_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.one_of(st.none(), st.text(alphabet="ab,;:V N", max_size=4))
BASE = dt.datetime(2026, 6, 1)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6), st.sampled_from([None, "x", "y"])), max_size=40))
def test_change_versions_match_a_replay_of_the_loads(spark, lines):
    # One value per (key, load): later duplicates of a (key, load) pair are copies of the first.
    first = {}
    for key, load, value in lines:
        first.setdefault((key, load), value)
    rows = [(k, v, BASE + dt.timedelta(minutes=10 * load)) for (k, load), v in first.items()]
    df = spark.createDataFrame(rows, "sk long, v string, uploaded_at timestamp")
    got = sorted((r["sk"], r["uploaded_at"], r["v"]) for r in change_versions(df, ["sk"], ["v"]).collect())
    expected = []
    for key in sorted({k for k, _ in first}):
        missing = previous = object()
        for load in sorted(load for k, load in first if k == key):
            value = first[(key, load)]
            if previous is missing or value != previous:
                expected.append((key, BASE + dt.timedelta(minutes=10 * load), value))
            previous = value
    assert got == sorted(expected)


@SETTINGS
@given(
    st.dictionaries(st.integers(0, 20), st.sampled_from([None, "a", "b"]), max_size=15),
    st.dictionaries(st.integers(0, 20), st.sampled_from([None, "a", "b"]), max_size=15),
)
def test_upsert_equals_the_latest_of_both_snapshots(spark, target, source):
    schema = "sk long, v string"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    upserted = sorted(tuple(r) for r in upsert(t, s, ["sk"], ["v"]).drop("action").collect())
    both = t.withColumn("uploaded_at", F.lit(BASE)).unionByName(
        s.withColumn("uploaded_at", F.lit(BASE + dt.timedelta(days=1)))
    )
    latest = sorted(tuple(r) for r in latest_rows(both).drop("uploaded_at").collect())
    assert upserted == latest == sorted({**target, **source}.items())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(-5, 5)), max_size=40), st.integers(1, 5))
def test_additive_merge_does_not_depend_on_batching(spark, parts, batches):
    df = spark.createDataFrame(parts, "k long, v long") if parts else spark.createDataFrame([], "k long, v long")
    measures = {"v": F.col("v")}
    at_once = sorted(tuple(r) for r in merge_sums(df, ["k"], measures).collect())
    batched = df.withColumn("_b", F.col("k") * 7 % batches)
    partial = batched.groupBy("_b", "k").agg(F.sum("v").alias("v"))
    in_batches = sorted(tuple(r) for r in merge_sums(partial, ["k"], measures).collect())
    totals = {}
    for k, v in parts:
        totals[k] = totals.get(k, 0) + v
    assert at_once == in_batches == sorted((k, v) for k, v in totals.items() if v != 0)


@SETTINGS
@given(st.dictionaries(st.text(alphabet="abcXYZ", min_size=1, max_size=5), st.integers(0, 5), max_size=40), st.integers(1, 6))
def test_dense_keys_equal_a_sorted_enumeration(spark, arrivals, buckets):
    rows = list(arrivals.items())
    df = spark.createDataFrame(rows, "bk string, arrival long") if rows else spark.createDataFrame([], "bk string, arrival long")
    got = {r["bk"]: r["new_sk"] for r in assign_dense_keys(df, ["arrival", "bk"], start_after=10, buckets=buckets).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0].encode()))
    assert got == {bk: 11 + i for i, (bk, _) in enumerate(order)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5), st.sampled_from([None, "p", "q"])), max_size=40))
def test_both_latest_methods_agree_when_ties_are_copies(spark, lines):
    first = {}
    for key, load, value in lines:
        first.setdefault((key, load), value)
    # Every (key, load) line appears twice, as exact copies.
    rows = [(k, v, BASE + dt.timedelta(minutes=load)) for (k, load), v in first.items()] * 2
    df = spark.createDataFrame(rows, "sk long, v string, uploaded_at timestamp")
    by_aggregate = sorted(tuple(r) for r in latest_rows(df).collect())
    by_join = sorted(tuple(r) for r in latest_rows(df, method="join").collect())
    assert by_aggregate == by_join and len(by_aggregate) == len({k for k, _ in first})
