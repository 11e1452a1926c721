"""Token files: exact round trip, order, random access and damage."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import bpe, token_records


def test_files_give_back_every_document_in_order(spark, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    docs = documents(spark, part="clash", start="clash").repartition(5)
    files = token_records.write_tokens(docs, folder)
    rows = token_records.read_tokens(files, folder).orderBy("doc_id").collect()
    encoder, start = bpe.load_encoder(spark)(), 0
    assert [r.doc_id for r in rows] == list(range(len(ODD_TEXTS)))
    for row, text in zip(rows, ODD_TEXTS):
        ids = np.frombuffer(encoder.text(text or ""), dtype="<u4").tolist() + [1]
        assert (np.frombuffer(row.ids, dtype="<u4").tolist(), row.start, row.n_tokens) == (ids, start, len(ids))
        start += len(ids)
    part = files.first().part
    index = pq.read_table(f"{tmp_path}/tokens/part-{part:05d}.index.parquet").to_pylist()
    last = index[-1]
    assert len(token_records.read_at(folder, part, last["offset"])) == last["n_tokens"]


def test_library_encoder_gives_the_same_ids(spark):
    own = bpe.load_encoder(spark)()
    library = bpe.load_encoder(spark, build=token_records.LibraryEncoder)()
    for text in [*(t or "" for t in ODD_TEXTS), "ΣΑΣ don't ½²ªº <|endoftext|>x 漢字", "theinarso" * 500]:
        assert library.text(text) == own.text(text)


@pytest.mark.parametrize("ids, width", [([], 2), ([0, 65_535], 2), ([1, 65_536], 4)])
def test_ids_take_as_many_bytes_as_they_need(ids, width):
    data = token_records.serialized(np.array(ids, dtype="<u4"))
    assert len(data) == 1 + width * len(ids)
    assert token_records.restored(data).tolist() == ids


def test_damage_is_noticed():
    whole = token_records.frame(b"12345678")
    assert token_records.read_record(io.BytesIO(whole)) == b"12345678"
    for place in (0, 9, 14, len(whole) - 1):
        broken = bytearray(whole)
        broken[place] ^= 1
        with pytest.raises(ValueError):
            token_records.read_record(io.BytesIO(bytes(broken)))


def test_report_and_empty_table(spark, tables_dir, tmp_path):
    rows = token_records.token_file_report(spark, f"{tables_dir}/sf0.001").orderBy("doc_id").collect()
    assert len(rows) == 200
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:]))
    ids = bpe.round_trip(spark.read.parquet(f"{tables_dir}/sf0.001/documents.parquet")).orderBy("doc_id").first().ids
    assert rows[0].ids_crc32 == zlib.crc32(bytes(ids) + b"\x01\x00\x00\x00")
    files = token_records.write_tokens(documents(spark).limit(0), f"{tmp_path}/none")
    assert token_records.read_tokens(files, f"{tmp_path}/none").count() == 0
