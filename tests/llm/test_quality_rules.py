"""Quality rules against a plain computation of the same measures."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm.quality_rules import judge, keep_good, quality_report

GOOD = "The committee met in the old town hall and agreed on a plan for the new bridge over the river this spring."


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures_match_plain_python(spark, tables_dir):
    docs = documents(spark, ODD_TEXTS + [GOOD], words="clash", quality="clash", text_="x")
    found = {r.row.doc_id: tuple(r.quality)[:6] for r in judge(docs).collect()}
    assert found == {i: measures(t) for i, t in enumerate(ODD_TEXTS + [GOOD])}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/sf0.001/documents.parquet").collect()}
    report = quality_report(spark, f"{tables_dir}/sf0.001").collect()
    assert {r.doc_id: tuple(r)[1:7] for r in report} == {i: measures(t) for i, t in texts.items()}


def test_only_good_rows_stay_with_their_columns(spark):
    docs = documents(spark, [GOOD, GOOD, None, "# | % " * 30, "ZQX!! " * 40], quality="own")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert keep_good(docs.limit(0)).count() == 0


def test_labelled_good_documents_are_kept(spark, tables_dir):
    folder = f"{tables_dir}/sf0.01"
    rows = quality_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1 and not r.base_failed]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)
