"""Ids and decoded text against the tokenizers library, and constant-memory encoding of long words."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import bpe


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE), encoding="utf-8") as file:
        return bpe.Encoder(bpe.Vocabulary(file.read()))


def test_ids_equal_the_library(encoder, library):
    random.seed(3)
    texts = [t or "" for t in ODD_TEXTS] + ["don't we'll", "ΣΑΣ İ ½²ªº <|endoftext|>x<|startoftext|>", "the" * 3000, "é ́"]
    texts += ["".join(random.choices("theinarso'!é1 ", k=300)) for _ in range(100)]
    texts += ["".join(random.choices("theinarso", k=600)) for _ in range(50)]
    for text in texts:
        ids = np.frombuffer(encoder.text(text), dtype="<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        decoder = bpe.PieceDecoder(encoder.v)
        steps = [decoder.feed(ids[k:k + 7]) for k in range(0, len(ids), 7)]
        assert "".join(steps) == library.decode(ids, skip_special_tokens=False)


def test_words_come_back_from_bytes_split_between_tokens(encoder):
    ids = np.frombuffer(encoder.text("漢字 ünï 🙂 don't"), dtype="<u4").tolist()
    decoder = bpe.WordDecoder(encoder.v)
    assert "".join([*(decoder.feed([k]) for k in ids), decoder.feed([], True)]) == "漢字 ünï 🙂 don 't "


def test_remembered_words_end_with_their_task(spark):
    encoder_of = bpe.load_encoder(spark)
    one, next_one = encoder_of(), encoder_of()
    one.text("some words to remember")
    assert one.known and not next_one.known
    assert one.v is next_one.v


def test_every_row_is_encoded(spark, library, tables_dir):
    docs = documents(spark, ids="clash", n_tokens="clash", decoded="clash")
    rows = {r.doc_id: r for r in bpe.round_trip(docs.union(docs.limit(1))).collect()}
    for i, text in enumerate(ODD_TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, dtype="<u4").tolist() == expected
        assert (rows[i].n_tokens, rows[i].decoded) == (len(expected), library.decode(expected, skip_special_tokens=False))
    assert bpe.round_trip_report(spark, f"{tables_dir}/sf0.001").count() == 200
    assert bpe.round_trip(docs.limit(0)).count() == 0


def test_the_pipeline_returns_readable_text(spark):
    rows = corpus_pipeline.tokens(spark, documents(spark, ["Überraschung in 漢字 🙂", None]), "").collect()
    assert {r.doc_id: r.decoded for r in rows} == {0: "überraschung in 漢字 🙂 ", 1: ""}
