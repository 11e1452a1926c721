"""Scores by partial matching against a plain walk down the contexts, and on held-out text."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import prediction
from tidewater.llm.prediction import scoring_report, score_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


class PlainModel:
    """Counts per context over whole texts, one byte at a time."""

    def __init__(self, texts, order=prediction.ORDER):
        self.order, self.after = order, defaultdict(Counter)
        self.tokens = Counter(t for text in texts for t in tokens(text))
        for text in texts:
            for context, byte in self.steps(text):
                for k in range(len(context) + 1):
                    self.after[context[len(context) - k:]][byte] += 1

    def steps(self, text):
        whole = b" " + b"".join(token + b" " for token in tokens(text))
        return [(whole[max(0, i - self.order):i], whole[i]) for i in range(1, len(whole))]

    def score(self, text):
        total = 0.0
        for context, byte in self.steps(text):
            out: set[int] = set()
            for k in range(len(context), -1, -1):
                seen = {b: n for b, n in self.after.get(context[len(context) - k:], {}).items() if b not in out}
                if byte in seen:
                    total += math.log10(seen[byte] / (sum(seen.values()) + len(seen)))
                    break
                if seen:
                    total += math.log10(len(seen) / (sum(seen.values()) + len(seen)))
                    out |= set(seen)
            else:
                total -= math.log10(256 - min(len(self.after.get(b"", {})), 255))
        return total


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_scores_match_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(prediction, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(prediction, "CHUNK_BYTES", 300)
    docs = documents(spark, word="clash", score="clash", row="clash").selectExpr("*", "doc_id % 3 <> 1 as learn")
    learned = [t for i, t in enumerate(ODD_TEXTS) if i % 3 != 1]
    model = PlainModel(learned)
    n, kinds = sum(model.tokens.values()), len(model.tokens)
    for row in score_texts(docs, "learn").collect():
        own = tokens(ODD_TEXTS[row.doc_id])
        base = sum(math.log10((model.tokens[t] + 0.5) / (n + 0.5 * (kinds + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(model.tokens[t] > 0 for t in own), n)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(model.score(ODD_TEXTS[row.doc_id]))


def test_the_order_of_words_counts(spark):
    text = "the old ship left the harbour before the storm reached the coast"
    docs = documents(spark, [text] * 3 + [text, " ".join(sorted(text.split()))]).selectExpr("*", "doc_id < 3 as learn")
    rows = {r.doc_id: r for r in score_texts(docs, "learn").collect()}
    assert rows[3].base_score == pytest.approx(rows[4].base_score)
    assert rows[3].score > rows[4].score + 1


def test_nothing_learned_and_no_rows(spark):
    docs = documents(spark, ["ab", "ab", None]).selectExpr("*", "false as learn")
    rows = score_texts(docs, "learn").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in sorted(rows, key=lambda r: r.doc_id)] == [(2, 0, 0), (2, 0, 0), (1, 0, 0)]
    assert rows[0].score == pytest.approx(-4 * math.log10(256))
    assert score_texts(docs.limit(0), "learn").count() == 0


def test_contexts_predict_held_out_text(spark, tables_dir):
    rows = [r for r in scoring_report(spark, f"{tables_dir}/sf0.01").collect() if r.held_out]
    docs = spark.read.parquet(f"{tables_dir}/sf0.01/documents.parquet").selectExpr("*", "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) <> 1 as learn")
    without = {r.doc_id: r.score for r in score_texts(docs, "learn", order=0).collect()}
    assert len(rows) > 100
    assert sum(r.score for r in rows) > 0.7 * sum(without[r.doc_id] for r in rows)


def test_counting_a_chunk_never_holds_all_its_events():
    rng = random.Random(5)
    texts = [prediction.joined_words(rng.choices([b"tide", b"mill", b"ebb", b"of", b"the"], k=rng.randrange(400))) for _ in range(6000)]
    data, sizes, learn = b"".join(texts), np.array(list(map(len, texts))), np.arange(len(texts)) % 3 > 0
    every = prediction.events(data, sizes)
    expected = Counter(every[np.repeat(learn, sizes)].tolist()) + Counter()
    tracemalloc.start()
    keys, counts = prediction._counted(data, sizes, learn, prediction.ORDER)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < every.nbytes
    assert keys.tolist() == sorted(set(every.tolist()) - {0})
    assert {k: n for k, n in zip(keys.tolist(), counts.tolist()) if n} == {k: n for k, n in expected.items() if k}
