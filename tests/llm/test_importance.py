"""Importance weights and Gumbel draws."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import importance


def test_weights_equal_sums_of_log_ratios(spark):
    docs = documents(spark, log_weight="clash", raw="clash").selectExpr("*", "doc_id = 4 as wanted")
    raw, target = importance.count_ngrams(docs, buckets=50_021)
    words = [(t or "").encode().lower().split() for t in ODD_TEXTS]
    assert raw.sum() == sum(len(w) + max(0, len(w) - 1) for w in words)
    assert target.sum() == 2 * len(words[4]) - 1
    rows = {r.doc_id: r for r in importance.importance_weights(docs, importance.log_ratio(raw, target)).collect()}
    assert rows[4].log_weight == pytest.approx(rows[5].log_weight)
    assert rows[4].log_weight / rows[4].n_ngrams > rows[10].log_weight / rows[10].n_ngrams
    assert [rows[i].log_weight for i in (0, 1, 2)] == [0, 0, 0]


def test_exactly_the_largest_keys_are_drawn(spark):
    draw = np.random.default_rng(0)
    values = [*draw.normal(size=500).tolist(), *[0.25] * 300]
    weights = spark.createDataFrame(list(enumerate(values)), "doc_id long, log_weight double")
    for share in (0, 0.1, 0.5, 1):
        rows = importance.select_by_importance(weights, share).collect()
        drawn = sorted((r.gumbel_key for r in rows if r.selected), reverse=True)
        assert drawn == sorted((r.gumbel_key for r in rows), reverse=True)[:round(share * len(values))]
    assert importance.select_by_importance(weights.limit(0), 0.5).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_drawn_one_by_one(spark):
    rows = [(None, 1.0)] * 50 + [(7, 1.0)] * 20 + [(i, 1.0) for i in range(100, 130)]
    weights = spark.createDataFrame(rows, "doc_id long, log_weight double")
    for share in (0.3, 0.5):
        drawn = importance.select_by_importance(weights, share).filter("selected").collect()
        assert len(drawn) == round(share * len(rows))
        assert 0 < sum(r.doc_id is None for r in drawn) < 50


def test_good_documents_are_drawn(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    rows = importance.selection_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    share = lambda keep: np.mean([r.selected for r in rows if keep(r)])
    assert share(lambda r: r.quality == 1 and not r.toxic) > 0.95
    assert share(lambda r: r.quality == 0) < 0.1


def test_texts_are_marked_by_their_labels(spark):
    docs = documents(spark, wanted="clash", id="clash")
    labels = spark.createDataFrame([(1, True), (1, True), (2, False), (3, None), (4, True), (None, True)], "doc_id long, wanted boolean")
    rows = importance.mark_wanted(docs, labels).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert sorted(r.text or "" for r in rows if r.wanted) == sorted(ODD_TEXTS[i] or "" for i in (1, 4))
    many = spark.range(20_000).selectExpr("id as doc_id", "'a' as text")
    picked = importance.mark_wanted(many, many.selectExpr("doc_id", "true as wanted"), learn_from=5_000).filter("wanted").count()
    assert 4_500 < picked < 5_500
