"""Runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def invented_texts(seed=1, count=120):
    """Made up for the test: words drawn from small and large sets, with stretches that repeat."""
    random.seed(seed)
    texts = []
    for _ in range(count):
        size, kinds = random.choice([0, 5, 23, 24, 25, 60, 200, 500, 900]), random.choice([1, 2, 3, 50])
        words = [f"W{random.randrange(kinds)}" for _ in range(size)]
        for _ in range(random.randint(0, 3) if size >= 24 else 0):
            start = random.randrange(size)
            period = 1 + random.randrange(max(1, min(size // 3, size - start)))
            for i in range(start + period, min(size, start + random.randint(2, 6) * period)):
                words[i] = words[i - period]
        texts.append(random.choice([" ", "\n", "\t  "]).join(words))
    return texts


def test_runs_and_collapsed_texts_match_plain_python(spark):
    texts = ODD_TEXTS + invented_texts()
    rows = periodic_runs.periodic_runs(documents(spark, texts, runs="clash", collapsed="clash")).collect()
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows) > 30
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == plain_collapse(words, runs)


def test_transform_gives_exact_correlations():
    rng = np.random.default_rng(2)
    for size in (16, 64, 256, 8192):
        x = rng.integers(-9, 9, (2, size)).astype(float)
        there = periodic_runs.transform(x.copy())
        assert np.array_equal(np.rint(periodic_runs._reduced(periodic_runs.inverse(there) * pow(size, -1, periodic_runs.PRIME))), x)
        # The frequency k of a shifted row is the row's own times the k-th power of the root.
        root = pow(periodic_runs.GENERATOR, (periodic_runs.PRIME - 1) // size, periodic_runs.PRIME)
        turn = np.array([pow(root, int(k), periodic_runs.PRIME) for k in periodic_runs.frequencies(size)], dtype=float)
        shifted = periodic_runs.transform(np.roll(x, 1, axis=1))
        assert np.array_equal(periodic_runs._reduced(shifted - periodic_runs._reduced(there * periodic_runs._reduced(turn))), np.zeros((2, size)))


def test_periods_beyond_the_largest_block_are_found(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LAST_BLOCK", 16)
    rng = np.random.default_rng(3)
    text = rng.integers(0, 50, 900)
    text[50:850] = np.resize(text[50:50 + 190], 800)
    assert periodic_runs.find_runs([text]) == [plain_runs(text.tolist())]


def test_a_text_of_one_word_and_a_very_long_text():
    assert periodic_runs.find_runs([np.zeros(300_000, dtype=np.int64)]) == [[(0, 300_000, 1)]]
    long = np.random.default_rng(4).integers(0, 1000, 1_000_000)
    long[7:900_007] = np.resize(long[7:250_007], 900_000)
    assert periodic_runs.find_runs([long])[0] == [(7, 900_000, 250_000)]


def test_report_names_the_run_with_most_periods(spark):
    texts = ["a b c " * 10 + "x " + "d e " * 15, "a " * 24 + "b " * 24, "plain text", None]
    rows = {r.doc_id: r for r in periodic_runs.run_report(documents(spark, texts)).collect()}
    assert [(rows[i].n_runs, rows[i].start, rows[i].length, rows[i].period, rows[i].exponent_milli) for i in range(4)] == [
        (2, 31, 30, 2, 15000), (2, 0, 24, 1, 24000), (0, None, None, None, None), (0, None, None, None, None)]
    import hashlib
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,30,3\n31,30,2\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b c x d e").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
