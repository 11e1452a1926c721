"""Language identification on held-out documents, switching text and odd rows."""

from __future__ import annotations

import numpy as np

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import language_crf
from tidewater.llm.word_bytes import WordBytes


def test_forward_backward_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(4)
    model = language_crf.LanguageModel(["a", "b"])
    model.transitions = draw.normal(size=(2, 2))
    factors, first = draw.random((7, 2)), np.array([0, 4, 4, 7])
    found = model.posteriors(factors, first)
    for a, b in ((0, 4), (4, 7)):
        total = np.zeros((b - a, 2))
        for path in np.ndindex(*[2] * (b - a)):
            weight = np.prod([factors[a + t, s] for t, s in enumerate(path)]) * np.exp(sum(model.transitions[p, q] for p, q in zip(path, path[1:])))
            total[np.arange(b - a), path] += weight
        assert np.allclose(found[a:b], total / total.sum(axis=1, keepdims=True))


def test_held_out_documents_and_text_that_switches(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/sf0.01/documents.parquet")
    rows = language_crf.language_report(spark, f"{tables_dir}/sf0.01").join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and len(held_out) > 200
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.97 * len(held_out)
    model = language_crf.train(docs, documents=60)
    first, second = (next(r.text for r in held_out if r.lang == lang and len(r.text.split()) > 40) for lang in ("en", "de"))
    words = WordBytes([" ".join(first.split()[:30] + second.split()[:30])])
    found = model.posteriors(model.emissions(words), words.first).argmax(axis=1)
    right = np.repeat([model.labels.index("en"), model.labels.index("de")], 30)
    assert (found == right).mean() >= 0.85


def test_odd_rows(spark):
    model = language_crf.fit(["one two three four " * 20, "eins zwei drei vier " * 20], ["en", "de"])
    docs = documents(spark, lang_pred="clash", score="clash")
    rows = {r.doc_id: r for r in language_crf.identify(docs, model).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 6}
    assert all(0 <= r.score <= 1 for r in rows.values())
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in language_crf.identify(docs, language_crf.train(unlabelled)).collect()} == {"und"}
    assert language_crf.identify(docs.limit(0), model).count() == 0


def test_short_texts_and_texts_without_blanks_teach_their_language():
    draw = np.random.default_rng(2)
    # Invented words: each language has its own letters.
    text = lambda letters, words: " ".join("".join(draw.choice(list(letters), 5)) for _ in range(words))
    texts = [f(k) for k in range(60) for f in (lambda k: text("abcde", 40), lambda k: text("vwxyz", 5), lambda k: text("天地人山川", 1))]
    model = language_crf.fit(texts, ["long", "short", "joined"] * 60)
    assert model.predict([text("abcde", 8), text("vwxyz", 8), text("天地人山川", 1)])[0] == ["long", "short", "joined"]


def test_digits_and_fractions_are_no_letters():
    model = language_crf.fit(["the cat sat on the mat", "der hund und die katze"], ["en", "de"])
    names, _ = model.predict(["½ ² ① 12", "½ cup", ""])
    assert names[0] == names[2] == "und" and names[1] in ("en", "de")
