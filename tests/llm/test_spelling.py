"""Near words, forms and roots against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.samples import ODD_TEXTS, documents
from tidewater.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(texts, shortest=6, least=5, times=5):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= times * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def invented_texts():
    """Made up for the test: words of few letters, so that many are near, with chains of rarer forms."""
    random.seed(3)
    words = ["".join(random.choices("abé", k=random.randint(5, 7))) for _ in range(250)]
    texts = [" ".join(random.choices(words, weights=[4.0 ** (k % 6) for k in range(250)], k=2000)) for _ in range(20)]
    return texts + ["banana bannana bananna Banana BANANA banana's " * 5, "banana " * 200, "orchard " * 125 + "orchars " * 25 + "orchavs " * 5, "aaaaaa aaaaaaa aaaaaaaa " * 6, "ÀÉÎõü×÷ àéîõü×÷ " * 7]


def test_variants_match_a_comparison_of_all_pairs(spark):
    texts = invented_texts() + ODD_TEXTS
    found = spelling.variants(documents(spark, texts, word="clash", n="clash", place="clash"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_variants(texts)
    assert sum(r[1] is not None for r in rows) > 20 and any(r[1] != r[2] for r in rows if r[1])


def test_parts_numbered_apart_give_the_same_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 15)
    texts = invented_texts()
    found = spelling.variants(documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == plain_variants(texts)


def test_equal_beginnings_share_a_node_and_others_do_not(spark):
    random.seed(4)
    words = sorted({"".join(random.choices("ab", k=random.randint(1, 9))) for _ in range(300)})
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    rows = spelling.trie_nodes(frame, sorted(random.sample(words, 12))).collect()
    node = {}
    for row in rows:
        assert len(row.nodes) == len(row.word) + 1
        for depth, number in enumerate(row.nodes):
            assert node.setdefault(row.word[:depth], number) == number
    assert len(set(node.values())) == len(node)
    assert [r.word for r in sorted(rows, key=lambda r: r.place)] == words


def test_tables_without_words_have_no_variants(spark):
    assert spelling.variants(documents(spark, [None, "", "1234 &"])).count() == 0
    assert spelling.variants(documents(spark).limit(0)).count() == 0


def test_a_very_long_word_is_taken_whole(spark):
    long = "".join(random.Random(5).choices("abcdefgh", k=20_000))
    rows = {r.word: r for r in spelling.variants(documents(spark, [f"{long} " * 30, f"{long[:9000]}{long[9001:]} " * 5])).collect()}
    assert [(r.n, r.n_near, r.form_n) for r in sorted(rows.values(), key=lambda r: r.n)] == [(5, 1, 30), (30, 1, None)]
    assert rows[long[:9000] + long[9001:]].root == long
