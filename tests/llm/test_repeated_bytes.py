"""Removed bytes against a search for every string of the given length."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import repeated_bytes


def plain(texts, length):
    """Per text: bytes, removed bytes, removed runs and what is left."""
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(d), sum(gone), len([1 for a, b in zip(b"\0" + gone, gone) if b > a]), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def sharing(texts, words):
    """Per text: whether another one has ``words`` successive words in common with it."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for t in texts]
    passages = [{tuple(w[i:i + words]) for i in range(len(w) - words + 1)} for w in split]
    often = Counter(p for some in passages for p in some)
    return [any(often[p] > 1 for p in some) for some in passages]


def draw(n, letters="abcdefgh "):
    return "".join(random.choices(letters, k=n))


def test_merged_runs_are_in_order_and_know_what_they_share():
    random.seed(2)
    for count in (1, 2, 3, 5, 8):
        runs = [sorted(draw(random.randrange(12), "ab").encode() for _ in range(random.randrange(30))) for _ in range(count)]
        merged = list(repeated_bytes.merge_runs([repeated_bytes.front_coded(r) for r in runs]))
        texts = [m[0] for m in merged]
        assert texts == sorted(t for r in runs for t in r)
        assert all(runs[run][place] == text for text, run, place, _ in merged)
        assert [m[3] for m in merged[1:]] == [repeated_bytes.shared(a, b) for a, b in zip(texts, texts[1:])]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_removal_matches_a_plain_search(spark, crowd, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MERGED", 7)
    random.seed(9)
    passages = [draw(n) for n in (39, 40, 41, 120, 300)]
    texts = [draw(random.randrange(60)) + random.choice(passages)[random.randrange(5):] + draw(random.randrange(60), "xyz")
             + random.choice(passages) for _ in range(40)]
    texts += [draw(200), "ab" * 100, "é" * 45, "q" * 39, "q" * 15 + draw(17), texts[0], texts[1][:150], None, ""] + ODD_TEXTS
    texts += [draw(24, "uvw") * 9]
    docs = documents(spark, texts, key="clash", data="clash", cut="clash").repartition(4)
    rows = {r.row.doc_id: r.cut for r in repeated_bytes.remove_repeats(docs, length=40, crowd=crowd).collect()}
    assert [(c.n_bytes, c.n_removed, c.n_spans, bytes(c.kept or b"")) for _, c in sorted(rows.items())] == plain(texts, 40)


def test_repeated_rows_and_whole_texts(spark, tables_dir):
    text = draw(500)
    docs = documents(spark, [text, draw(900), None])
    twice = repeated_bytes.remove_repeats(docs.union(docs.limit(1))).collect()
    assert sorted((r.row.doc_id, r.cut.n_removed) for r in twice) == [(0, 500), (0, 500), (1, 0), (2, 0)]
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0
    rows = spark.read.parquet(f"{tables_dir}/sf0.001/documents.parquet").orderBy("doc_id").collect()
    report = repeated_bytes.repeated_bytes_report(spark, f"{tables_dir}/sf0.001").orderBy("doc_id").collect()
    expected = plain([r.text for r in rows], 400)
    assert [tuple(r)[1:-1] for r in report] == [(*e[:3], hashlib.sha256(e[3]).hexdigest()) for e in expected]
    always, at_most = (sharing([r.text for r in rows], n) for n in (repeated_bytes.PASSAGE_WORDS, repeated_bytes.MARK_WORDS))
    assert any(always) and not all(at_most)
    assert all(a <= r.shares_passage <= b for a, r, b in zip(always, report, at_most, strict=True))


def test_documents_that_share_fifty_words_are_found(spark):
    random.seed(6)
    words = lambda n: " ".join(draw(random.randrange(2, 6), "abcdefghijklmnop") for _ in range(n))
    passages = [words(50) for _ in range(30)]
    assert max(map(len, passages)) < repeated_bytes.LENGTH
    texts = [f"{words(random.randrange(40))} {p} {words(random.randrange(40))}" for p in passages for _ in range(2)]
    texts[1] = texts[1].upper().replace(" ", "\n")
    short, own = words(31), words(60)
    alone = [f"{short} {words(70)}", f"{words(9)} {short}  {words(70)}", f"{own} {words(5)} {own}", words(49), "", None]
    docs = documents(spark, texts + alone).repartition(3)
    assert sharing(texts + alone, 50) == [True] * len(texts) + [False] * len(alone)
    again = docs.union(docs.filter(f"doc_id = {len(texts) + 2}"))  # a repeated row is no other document
    assert sorted(r.doc_id for r in repeated_bytes.sharing_documents(again).collect()) == list(range(len(texts)))


def test_texts_stay_readable_and_emptied_ones_go(spark):
    passage = "Zürich – " * 60
    docs = documents(spark, [f"ä{passage}ö", f"x{passage}", passage, "short", None])
    kept = repeated_bytes.without_repeats(docs)
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert sorted(rows) == [0, 1, 3, 4]
    assert all(r.text is None or "�" not in r.text and r.n_chars == len(r.text) for r in rows.values())


def test_the_pipeline_cuts_shared_passages_of_fifty_words(spark):
    random.seed(4)
    words = lambda n: " ".join(draw(random.randrange(3, 7), "abcdefghijklmnop") for _ in range(n))
    passage, own = words(51), [words(80) for _ in range(3)]
    assert len(passage) < repeated_bytes.LENGTH
    docs = documents(spark, [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage}", own[1][:150]])
    rows = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert len(rows) == 3 and not any(passage[5:-5] in text for text in rows.values())
    assert rows[0].startswith(own[0]) and rows[0].endswith(own[1]) and rows[1].startswith(own[2]) and rows[2] == own[1][:150]
