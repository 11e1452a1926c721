"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re
from types import SimpleNamespace

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import decontaminate

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    """Covered word places and the items found, window by window."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_match_a_search_for_every_window(spark, monkeypatch):
    random.seed(11)
    draw = lambda n: " ".join(random.choices("ab cd ef gh".split(), k=n))
    items = [(i, draw(random.choice([3, 9, 10, 14, 30]))) for i in range(12)] + [(98, None), (99, "--"), (100, "Cat! sat; on")]
    texts = [draw(random.randrange(80)) for _ in range(60)] + ODD_TEXTS
    docs, benchmark = documents(spark, texts, found="clash", row="clash"), spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 20):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        for r in decontaminate.find_passages(docs, benchmark).collect():
            hit = sum(s.after - s.first for s in r.found.spans)
            digest = hashlib.sha256(",".join(r.found["items"]).encode()).hexdigest()
            assert (r.found.n_words, hit, len(r.found["items"]), digest, hit > 0) == plain(texts[r.row.doc_id], items)


def test_report_matches_a_plain_search(spark, tables_dir):
    read = lambda name: spark.read.parquet(f"{tables_dir}/sf0.001/{name}.parquet").collect()
    items = [(r.item_id, r.text) for r in read("benchmark")]
    texts = {r.doc_id: r.text for r in read("documents")}
    rows = decontaminate.contamination_report(spark, f"{tables_dir}/sf0.001").collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: plain(t, items) for i, t in texts.items()}


def test_passages_are_cut_and_covered_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    around = "Früh am Morgen ging sie ohne Eile durch den stillen Wald nach Hause."
    docs = documents(spark, [f"{around} One, two three four five six seven eight nine ten: eleven! {around}", item, around, None], cut_text="own")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.remove_passages(docs, benchmark).collect()}
    assert {i: r.text for i, r in rows.items()} == {0: f"{around} ! {around}", 2: around, 3: None}
    assert rows[0].n_chars == len(rows[0].text) and rows[0].cut_text == "own"
    assert decontaminate.remove_passages(docs, benchmark.limit(0)).count() == 4
    assert decontaminate.remove_passages(docs.limit(0), benchmark).count() == 0


def test_another_block_at_the_same_address_gets_its_own_automaton():
    items = []
    for name in ("one", "two"):
        items[:] = [(name, [name.encode()])]
        automaton = decontaminate._automaton(SimpleNamespace(value=(name, items)))
        assert automaton.match([b"one", b"two"])[1] == {name}
