"""Fingerprints and groups against a comparison of every pair."""

from __future__ import annotations

import random

import xxhash

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups_match_plain_python(spark, tables_dir):
    docs = documents(spark, bits="clash", component_id="clash", node="clash")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(ODD_TEXTS)}
    assert {i: r.bits % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)
    rows = spark.read.parquet(f"{tables_dir}/sf0.001/documents.parquet").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    report = {r.doc_id: r for r in simhash.near_duplicate_report(spark, f"{tables_dir}/sf0.001").collect()}
    assert {i: r.fingerprint for i, r in report.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in report.items()} == plain_groups(prints)


def test_chains_of_near_fingerprints_form_one_group(spark):
    random.seed(5)
    prints = {}
    for start in range(0, 400, 40):
        bits = random.getrandbits(64)
        for i in range(start, start + 40):
            prints[i] = bits
            for _ in range(random.randint(1, 4)):
                bits ^= 1 << random.randrange(64)
    signed = lambda x: x - 2**64 if x >> 63 else x
    nodes = spark.createDataFrame([(signed(p), i) for i, p in prints.items()], "bits long, node long").dropDuplicates(["bits"])
    expected = plain_groups({r.node: r.bits % 2**64 for r in nodes.collect()})
    found = {r.node: r.component for r in simhash.components(simhash.near_pairs(nodes)).collect()}
    assert {i: found.get(i, i) for i in expected} == expected


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog near the quiet river bank"
    docs = documents(spark, [text, text, "another text about nothing in particular at all", None, ""])
    docs = docs.union(docs.limit(0)).union(spark.createDataFrame([(None, text, None, None, None)], docs.schema))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 2), (False, 3)]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_a_repeated_long_row_is_kept_once_and_whole(spark):
    random.seed(6)
    long, unnamed, other = (" ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(120)) for _ in range(3))
    docs = documents(spark, [long, other])
    rows = [(0, long, "en", None, len(long)), (0, long, "de", None, len(long)), *[(None, unnamed, "en", None, len(unnamed))] * 3]
    docs = docs.union(docs.limit(1)).union(spark.createDataFrame(rows, docs.schema))
    single = corpus_pipeline.near_duplicates(spark, docs, "")
    assert single.columns == docs.columns
    kept = corpus_pipeline.repeated_passages(spark, single, "").collect()
    assert sorted((r.doc_id is None, r.text) for r in kept) == sorted([(False, long), (False, other), (True, unnamed)])
