"""Spelling variants: words that one inserted, deleted or replaced letter turns into another.

Every beginning of a word is a node of a trie, every ending one of the trie of reversed words. A
word that skips the letter at some place is the pair of the nodes before and after it; a word cut
at some place, with nothing skipped, is such a pair too. Two words with the same skipping pair
differ in that letter alone, and a cut pair equal to a skipping pair is the shorter of two words.
So one grouping of integer pairs finds exactly the near words, without comparing any two.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import pieces
from tidewater.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT, TIMES = 6, 5, 5
#: Different words that a task counts before it passes them on.
HELD = 200_000
#: Words whose trie nodes one task numbers, and the most such parts.
PART, PARTS = 50_000, 4_000
_LOWER = {c: c + 32 for c in range(65, 91)}


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, shortest: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of ``letters`` with A-Z lower-cased."""
    def count(batches):
        found, held = re.compile(letters).findall, Counter()

        def flush():
            words = [(word.translate(_LOWER), n) for word, n in held.items() if len(word) >= shortest]
            held.clear()
            return pa.record_batch([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], names=["word", "n"])

        for piece in pieces(batches, text=0):
            for text in piece.column(0).to_pylist():
                held.update(found(text or ""))
            if len(held) > HELD:
                yield flush()
        yield flush()

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """Length of the common beginning of ``a`` and ``b``."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _numbered(word: str, before: str, path: list[int], new) -> list[int]:
    """Nodes from the root down to ``word``, given those of ``before``; ``new`` numbers the node at a depth."""
    same = _shared(word, before)
    return path[:same + 1] + [new(depth) for depth in range(same + 1, len(word) + 1)]


def trie_nodes(words: DataFrame, fences: list[str]) -> DataFrame:
    """Numbers of each word's trie nodes, root first, and ``place``, which grows with the word.

    ``words`` has distinct strings ``word``. ``fences``, some of them in order, cut the sorted words into
    parts that are numbered apart. Only a node above a fence can lie in two parts; these get negative
    numbers, the same in every task.
    """
    def paths():
        """Nodes of every fence."""
        before, path, made, found = "", [-1], 1, []
        for fence in fences:
            base, same = made, _shared(fence, before)
            path = _numbered(fence, before, path, lambda depth: -(base + depth - same))
            made += len(fence) - same
            before = fence
            found.append(path)
        return found

    def deal(batches):
        for batch in batches:
            parts = [bisect_right(fences, word) for word in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(parts, pa.int64())], names=["word", "part"])

    def number(batches):
        known, part, row, made = paths(), None, 0, 0
        before, path, after, above = "", [-1], "", [-1]
        for batch in batches:
            places, nodes = [], []
            for word, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != part:
                    part, row, made = own, 0, 0
                    before, path = (fences[own - 1], known[own - 1]) if own else ("", [-1])
                    after, above = (fences[own], known[own]) if own < len(fences) else ("", [-1])
                base, same, shared = (part << 40) + made, _shared(word, before), _shared(word, after)
                path = _numbered(word, before, path, lambda depth: above[depth] if depth <= shared else base + depth - same)
                made += len(word) - same
                places.append((part << 40) + row)
                row += 1
                nodes.append(path)
                before = word
            yield pa.record_batch([batch.column(0), pa.array(places, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], names=["word", "place", "nodes"])

    dealt = words.select("word").mapInArrow(deal, "word string, part long")
    return (dealt.repartition(len(fences) + 1, "part").sortWithinPartitions("part", "word")
            .mapInArrow(number, "word string, place long, nodes array<long>"))


def _fences(words: DataFrame, total: int) -> list[str]:
    """A few words that cut all of them into parts of about ``PART``."""
    chosen = words.orderBy(F.xxhash64("word"), "word").limit(min(PARTS, total // PART))
    return sorted(row.word for row in chosen.collect())


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near words their number ``n_near`` and the most frequent of them.

    ``words`` has distinct, non-empty strings ``word`` with their count ``n``. Returns ``word``, ``place`` (a number that
    grows with the word), ``n``, ``n_near`` and ``best``, a struct of the near word's ``less`` (its count, negated) and ``place``;
    of equal counts the first word in code-point order. Words without near words have 0 and null.
    """
    total = words.count()
    turned = words.select(F.reverse("word").alias("word"))
    ahead = trie_nodes(words, _fences(words, total))
    back = trie_nodes(turned, _fences(turned, total)).select(F.reverse("word").alias("word"), F.col("nodes").alias("ends"))
    named = materialize(words.join(ahead, "word").join(back, "word"), "trie_nodes")
    # A skipped letter counts as deleted only where it starts a run of equal letters: "aab" gives "ab" once.
    pairs = named.withColumn("letters", F.split("word", "")).selectExpr("place", "n", """inline(flatten(transform(sequence(0, size(nodes) - 1), i -> array(
        struct(nodes[i] as head, ends[size(ends) - 1 - i] as tail, false as skips, true as drops),
        if(i < size(nodes) - 1, struct(nodes[i] as head, ends[size(ends) - 2 - i] as tail, true as skips,
            i = 0 or letters[i] <> letters[greatest(i - 1, 0)] as drops), null)))))""").filter("head is not null")
    # A group holds at most one word for each letter of the alphabet, and one cut word.
    groups = pairs.groupBy("head", "tail").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "place", "skips", "drops"))).alias("found"))
    groups = groups.filter("size(found) > 1 and exists(found, x -> x.skips)")
    near = "filter(found, y -> y.place <> x.place and if(x.skips, y.skips or x.drops, y.skips and y.drops))"
    each = groups.selectExpr(f"inline(transform(found, x -> struct(x.place as place, {near} as others)))").filter("size(others) > 0")
    each = each.selectExpr("place", "size(others) as k", "struct(others[0].less as less, others[0].place as place) as other")
    best = each.groupBy("place").agg(F.sum("k").alias("n_near"), F.min("other").alias("best"))
    return named.select("word", "place", "n").join(best, "place", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)).cast("long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``place`` and ``root``, the end of its chain of forms, for each row of ``place`` and ``form``.

    Chains have no cycles. Each turn doubles the steps taken, so few turns are needed.
    """
    reached = materialize(forms.select("place", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("place").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(ahead, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("place", "root")
        if moved.filter("moved").isEmpty():
            return reached


def variants(docs: DataFrame, text_col: str = "text", shortest: int = MIN_LETTERS, least: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Words of all texts with the more frequent spelling that each is a variant of.

    Takes runs of Latin letters, A-Z lower-cased, with at least ``shortest`` letters and ``least`` occurrences.
    Returns ``word``, ``form`` (its most frequent near word, if that occurs at least ``times`` as often, else
    null; ties go to the first in code-point order), ``root`` (where the chain of forms ends, the word
    itself if it has none), ``n``, ``n_near`` and ``form_n``. Null and empty texts have no words; repeated
    rows count again.
    """
    words = materialize(word_counts(docs, text_col, shortest=shortest).filter(F.col("n") >= least), "words")
    found = near_words(words).withColumn("form", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.place")))
    found = materialize(found, "near_words")
    roots = last_forms(found.filter("form is not null"))
    name = found.select(F.col("place").alias("at"), F.col("word").alias("name"))
    linked = found.filter("form is not null").join(roots, "place")
    linked = linked.join(name.withColumnsRenamed({"at": "form", "name": "form_word"}), "form").join(name.withColumnsRenamed({"at": "root", "name": "root_word"}), "root")
    variant = linked.select("word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", (-F.col("best.less")).alias("form_n"))
    alone = found.filter("form is null").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", F.lit(None).cast("long").alias("form_n"))
    return variant.union(alone)
