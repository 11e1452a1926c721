"""Benchmark passages in training text, found with a suffix automaton of the test items.

The automaton holds every run of words of every item. Training words stream through it, and at
each word it gives the longest run ending there that some item also has. Runs of at least
``WINDOW`` words, or a whole shorter item, mark the words they cover.
"""

from __future__ import annotations

import re
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.frames import pieces, read_table

WINDOW = 10
#: Documents with a larger share of their words inside benchmark passages go as a whole.
MAX_COVERAGE = 0.5
#: Words of test items held by one automaton; a larger benchmark takes several, each over all documents.
BLOCK_WORDS = 1_000_000

#: Lower-cases A-Z and blanks out every byte that belongs to no word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def normalized(text: str | None) -> bytes:
    """The text's bytes with letters lower-cased and everything between words blank, at unchanged places."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)


class ItemAutomaton:
    """Generalised suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window, self.numbers = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items = [(name, [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]) for name, words in items if words]
        for _, words in self.items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: For the state of each window its items and its length.
        self.owners: dict[int, list[tuple[int, str]]] = {}
        for name, words in self.items:
            size = min(window, len(words))
            for state, _ in {self._holding(s, size): e for e, s, n in self.run(words) if n >= size}.items():
                self.owners.setdefault(state, []).append((size, name))
        self.shortest = min((min(window, len(words)) for _, words in self.items), default=0)
        #: For each state the nearest state up its links, itself included, that holds a window.
        self.windows_at = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.windows_at[state] = state if state in self.owners else self.windows_at[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        if (old := self.next[last].get(word)) is not None:
            return old if self.length[old] == self.length[last] + 1 else self._copy(last, word, old)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[state] = old if self.length[old] == self.length[last] + 1 else self._copy(last, word, old)
        return state

    def _add(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _copy(self, at: int, word: int, old: int) -> int:
        """Split ``old``, whose longest run is longer than the one that ends here."""
        copy = self._add(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = copy
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _holding(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a run in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def run(self, words: list[int], first: int = 0):
        """For each word: its place, the state and length of the longest run that ends there."""
        state, length = 0, 0
        for place, word in enumerate(words, first):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield place, state, length

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows of the items, merged, and the items that own them."""
        if not self.shortest or len(words) < self.shortest:
            return [], set()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        gaps = np.flatnonzero(np.r_[0, numbers, 0] == 0)  # words that no item has end every run
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            a, b = int(gaps[k]), int(gaps[k + 1]) - 1
            for place, state, length in self.run(numbers[a:b].tolist(), a):
                if length < self.shortest:
                    continue
                longest, at = 0, self.windows_at[state]
                while at:
                    for size, name in self.owners[at]:
                        if size <= length:
                            longest = max(longest, size)
                            names.add(name)
                    at = self.windows_at[self.link[at]] if self.link[at] > 0 else 0
                if longest:
                    start = place + 1 - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, place + 1))
        return spans, names


def _automata(benchmark: DataFrame, item_col: str, text_col: str):
    """Broadcast word lists of the items in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        words = normalized(row[1]).split()
        block.append((row[0] or "", words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


_built: dict[str, ItemAutomaton] = {}


def _automaton(block) -> ItemAutomaton:
    """The automaton of a broadcast block, built once per worker process; blocks carry a name that no other has."""
    name, items = block.value
    if name not in _built:
        _built.clear()
        _built[name] = ItemAutomaton(items)
    return _built[name]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Add to the rows of ``docs`` the benchmark passages in each whole text.

    Returns two struct columns: ``row`` with the columns of ``docs`` untouched, and ``found`` with
    ``n_words``, ``spans`` (merged word ranges ``first``, ``after``) and ``items`` (sorted item ids as
    strings). A null text and a null item have no words. Every text meets every item: a benchmark
    beyond ``BLOCK_WORDS`` words is taken in blocks, each over all documents.
    """
    found_type = "struct<n_words: bigint, spans: array<struct<first: bigint, after: bigint>>, items: array<string>>"
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(None).cast(found_type).alias("found"))
    schema = StructType(frame.schema.fields)
    share = lambda items: docs.sparkSession.sparkContext.broadcast((uuid4().hex, items))
    blocks = [share(items) for items in _automata(benchmark, item_col, item_text_col)] or [share([])]
    for block in blocks:
        def search(batches, block=block):
            automaton = _automaton(block)
            for batch in batches:
                out = []
                earlier = batch.column(1).to_pylist()
                for text, old in zip(batch.column(0).field(text_col).cast(pa.string()).to_pylist(), earlier):
                    words = normalized(text).split()
                    spans, items = automaton.match(words)
                    if old:
                        spans = merged(spans + [(s["first"], s["after"]) for s in old["spans"]])
                        items |= set(old["items"])
                    out.append({"n_words": len(words), "spans": [{"first": a, "after": b} for a, b in spans], "items": sorted(items)})
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, batch.schema.field(1).type)], ["row", "found"])

        frame = frame.mapInArrow(search, schema)
    return frame


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word ranges, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(normalized(text))]
    kept, at = [], 0
    for first, after in spans:
        kept.append(data[at:places[first][0]])
        at = places[after - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut benchmark passages out of the texts; documents covered beyond ``max_coverage`` go as a whole.

    Columns stay as they are, except that ``n_chars``, where there is one, follows the new text.
    """
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["after"] - s["first"])
    cut = F.udf(lambda text, spans: text and without_words(text, [(s["first"], s["after"]) for s in spans]), "string", useArrow=True)
    kept = find_passages(docs, benchmark, text_col).filter(hit <= max_coverage * F.col("found.n_words"))
    touched = F.when(F.size("found.spans") > 0, F.col(f"row.{text_col}"))  # clean texts stay in the JVM
    out = kept.withColumn("cut_text", F.coalesce(cut(touched, "found.spans"), f"row.{text_col}"))
    columns = {text_col: F.col("cut_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.size("found.spans") > 0, F.length("cut_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return out.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document inside benchmark passages, and a fingerprint of the items they come from."""
    found = find_passages(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, s: total + s["after"] - s["first"])
    return found.select(
        "row.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
