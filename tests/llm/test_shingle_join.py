"""Groups of similar documents against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import shingle_join


def plain_set(text, size=4):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = (text or "").translate(lower).encode().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def plain_groups(sets, percent=85):
    """Smallest member reachable over links; ``sets`` maps ids to sets."""
    ids = sorted(sets)
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def near_copies(seed=1, groups=12, copies=12):
    """Made up for the test: texts with copies that differ by more and more words, around the wanted similarity."""
    random.seed(seed)
    word = lambda: random.choice("abcdefgh") + str(random.randrange(60))
    line = " ".join(word() for _ in range(12))
    texts = []
    for _ in range(groups):
        words = [word() for _ in range(random.choice([3, 8, 30, 120, 300]))]
        for _ in range(copies):
            texts.append(" ".join(words) + random.choice(["", " " + line]))
            for _ in range(random.randint(0, 3)):
                words[random.randrange(len(words))] = word()
    random.shuffle(texts)
    return texts


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = ODD_TEXTS + near_copies()
    expected = {i: plain_set(t) for i, t in enumerate(texts)}
    groups = plain_groups(expected)
    assert 10 < len(set(groups.values())) < len(texts) - 20
    docs = documents(spark, texts, key="clash", n="clash", node="clash")
    for together in (shingle_join.TOGETHER, 500):  # the second cuts the larger groups into blocks
        monkeypatch.setattr(shingle_join, "TOGETHER", together)
        rows = shingle_join.similar_documents(docs).collect()
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in expected.items()}
        assert {r.doc_id: r.component_id for r in rows} == groups and len(rows) == len(texts)


def test_the_trie_finds_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(5)
    for percent in (50, 85, 100):
        for _ in range(40):
            base = rng.choice(400, 60, replace=False)
            sets = []
            for _ in range(rng.integers(1, 25)):
                kept = base[rng.random(60) > rng.choice([0.02, 0.05, 0.2])]
                sets.append(np.unique(np.r_[kept, rng.integers(400, 10_000, rng.integers(0, 6)), rng.integers(0, 400, 1)]))
            found = shingle_join.linked_sets(sets, percent)
            assert dict(enumerate(found.tolist())) == plain_groups({i: set(s.tolist()) for i, s in enumerate(sets)}, percent)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "the quick brown fox jumps over the lazy dog near the quiet river bank"
    docs = documents(spark, [text, text, None, ""])
    docs = docs.union(docs.limit(1)).union(spark.createDataFrame([(None, text, None, None, None), (None, "some other words stand here", None, None, None)], docs.schema))
    rows = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()), key=str)
    assert rows == sorted([(0, 11, 0), (0, 11, 0), (1, 11, 0), (2, 0, 2), (3, 0, 3), (None, 11, 0), (None, 2, None)], key=str)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_their_texts(spark):
    first, second = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "xy")
    docs = documents(spark, [second + " end", first + " end"])
    docs = docs.union(spark.createDataFrame([(7, first, None, None, None), (7, second, None, None, None)], docs.schema))
    rows = {(r.doc_id, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert rows == {(0, 0), (1, 1), (7, 0), (7, 1)}


def test_report_matches_plain_python_on_documents(spark, tables_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/sf0.001/documents.parquet").collect()}
    rows = shingle_join.similarity_report(spark, f"{tables_dir}/sf0.001").collect()
    sets = {i: plain_set(t) for i, t in texts.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), g) for i, g in plain_groups(sets).items()}
