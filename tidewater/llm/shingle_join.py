"""Documents that share most of their word shingles, by a prefix-tree join.

1. Shingles that occur in one document only cannot be shared. Counted over a fixed quarter of all
   shingles, they rule out every document that has too many of them; the others are candidates.
2. All candidates' sets are put into one global order. Two similar sets share a shingle among the
   first few of both, so only candidates with such a shingle in common meet.
3. Where they meet, the sets are stored in a trie. A set walks down the trie and counts its overlap with
   each shared path once; a subtree is left as soon as the lengths that remain cannot reach the
   wanted similarity, or when all its sets are linked with the walker already.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts, pieces, read_table
from tidewater.llm.simhash import components
from tidewater.llm.word_bytes import WordBytes, scrambled
from tidewater.session import materialize

SHINGLE, PERCENT = 4, 85
#: Shingles below this fingerprint are counted to find candidates.
COUNTED = np.uint64(1 << 62)
#: Bits of the table that marks candidates.
SPOTS = 1 << 24
#: A bucket of shingles is crowded beyond this many times the mean.
CROWDED = 4
#: Greatest count that the global order tells apart; crowded shingles have it.
MOST_SHARED = (1 << 15) - 1
#: Shingles of the sets that meet in one trie; larger groups are cut into blocks that meet in pairs.
TOGETHER = 2_000_000

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def shingle_sets(texts: list[str], size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted fingerprints of each text's different shingles of ``size`` words; fewer words are one shingle."""
    words = WordBytes(texts)
    prints = words.fingerprints()
    place = lambda k: _PLACES[k % len(_PLACES)] * np.uint64(2 * (k // len(_PLACES)) + 1)
    mixed = sum((prints[k:len(prints) - size + 1 + k] * place(k) for k in range(size)), np.zeros(max(0, len(prints) - size + 1), dtype=np.uint64))
    shingles, sets = scrambled(mixed), []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= size:
            sets.append(np.unique(shingles[begin:end - size + 1]))
        else:
            short = sum((prints[begin + k:begin + k + 1] * place(k) for k in range(end - begin)), np.full(min(1, end - begin), end - begin, dtype=np.uint64))
            sets.append(scrambled(short))
    return sets


def _key(shingles: np.ndarray) -> int:
    """Fingerprint of a whole set."""
    return int(scrambled(shingles ^ _PLACES[0]).sum(dtype=np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


class _Trie:
    """Sets of increasing numbers in lexical order, as nodes that each hold a stretch of shared numbers."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int]):
        same = [0]
        for a, b in zip(sets, sets[1:]):
            short = min(len(a), len(b))
            differ = a[:short] != b[:short]
            same.append(int(differ.argmax()) if differ.any() else short)
        same = np.array(same)
        self.nodes: list[tuple] = []
        self.below: list[list[int]] = []
        todo = [(0, len(sets), 0, -1)]
        while todo:
            low, high, depth, parent = todo.pop()
            end = len(sets[low]) if high - low == 1 else int(same[low + 1:high].min())
            number, part = len(self.nodes), sets[low][depth:end].tolist()
            longest = max(len(s) for s in sets[low:high]) - end
            last = int(sets[low][end - 1]) if end else -1
            self.nodes.append((low, high, frozenset(part), last, longest, min(sizes[low:high])))
            self.below.append([])
            if parent >= 0:
                self.below[parent].append(number)
            if high - low > 1:
                cuts = [low, *(low + 1 + np.flatnonzero(same[low + 1:high] == end)).tolist(), high]
                todo += [(a, b, end, number) for a, b in zip(cuts, cuts[1:])]


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the first set that it is linked with, directly or over others.

    Two sets are linked if 100 times their overlap is at least ``percent`` times their union.
    """
    found, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(found), dtype=np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(found))
    shared = np.count_nonzero(times > 1)  # numbers of one set alone only count in its size
    parts = np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])
    parts = [np.sort(p[p < shared]) for p in parts]
    order = sorted(range(len(sets)), key=lambda k: parts[k].astype(">u8").tobytes())
    parts, sizes = [parts[k] for k in order], [len(sets[k]) for k in order]
    trie, label = _Trie(parts, sizes), np.arange(len(sets))
    for k, part in enumerate(parts):
        numbers, todo = part.tolist(), [(0, 0)]
        own = frozenset(numbers)
        while todo:
            number, overlap = todo.pop()
            low, high, stretch, last, longest, smallest = trie.nodes[number]
            low = max(low, k + 1)
            if low >= high or (label[low:high] == label[k]).all():
                continue
            overlap += len(own & stretch)
            left = min(len(numbers) - bisect_right(numbers, last), longest)
            if (100 + percent) * (overlap + left) < percent * (sizes[k] + smallest):
                continue
            if trie.below[number]:
                todo += [(child, overlap) for child in trie.below[number]]
            else:  # one set, and all of it is counted
                label[label == label[low]] = label[k]
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, label, order)
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = first[label]
    return out


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node`` and ``n``: of each set the first few shingles, the rarest among all sets first.

    Of two similar sets the first common shingle is among these in both. Shingles in crowded buckets count as
    the most frequent ones, so none of the others fills more than a small part of the rows that are counted.
    """
    bucket = F.shiftrightunsigned("shingle", 48)
    rows = sets.select(F.explode("shingles").alias("shingle")).groupBy(bucket.alias("bucket")).count().collect()
    loads = np.zeros(1 << 16, dtype=np.int64)  # one number for each bucket, however many shingles there are
    for row in rows:
        loads[row[0]] = row[1]
    loads[loads <= CROWDED * (loads.mean() + 25)] = 0

    def spread(batches):
        for batch in batches:
            for piece in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                shingles = piece.column(2).flatten().to_numpy()
                times = piece.column(2).value_lengths().to_numpy()
                columns = [np.repeat(piece.column(k).to_numpy(), times) for k in (0, 1)]
                load = loads[shingles.view(np.uint64) >> np.uint64(48)]
                yield pa.record_batch([*map(pa.array, columns), pa.array(shingles), pa.array(load)], names=["node", "n", "shingle", "load"])

    each = sets.select("node", "n", "shingles").mapInArrow(spread, "node long, n long, shingle long, load long")
    # Crowded shingles need no count, so they are dealt by their set and not by their own value.
    dealt = F.when(F.col("load") == 0, F.col("shingle")).otherwise(F.xxhash64("node"))
    count = F.when(F.col("load") > 0, MOST_SHARED).otherwise(F.least(F.count("*").over(Window.partitionBy(dealt, "load")), F.lit(MOST_SHARED - 1)))
    # One number sorts by the count and tells shingles apart; the rare two that it mixes up only meet in vain.
    packed = F.shiftleft(F.col("c"), 48).bitwiseOR(F.col("shingle").bitwiseAND(F.lit((1 << 48) - 1)))
    counted = each.withColumn("c", count.cast("long")).filter("c > 1").select("node", "n", packed.alias("shingle"))
    shared = counted.groupBy("node").agg(F.max("n").alias("n"), F.sort_array(F.collect_list("shingle")).alias("shared"))
    # Shingles of one set alone come before all others and take up places.
    places = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    chosen = shared.withColumn("places", places.cast("int")).filter("places > 0")
    return chosen.select(F.explode(F.slice("shared", 1, F.col("places"))).alias("shingle"), "node", "n")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle`` and ``node`` for first shingles that several candidates have, with their number ``c``, summed ``size`` and least node ``hub``."""
    entries = materialize(_first_shingles(sets, percent), "first_shingles")
    groups = entries.groupBy("shingle").agg(F.count("*").alias("c"), F.sum("n").alias("size"), F.min("node").alias("hub")).filter("c > 1")
    return materialize(entries.join(groups, "shingle"), "meetings")


def _large_units(meetings: DataFrame) -> DataFrame:
    """``node`` and ``unit`` for candidates that cannot all meet in one place: they meet for each shingle, in blocks if need be."""
    # All members of a group may also meet in one larger group; then the smaller one finds nothing new.
    best = meetings.groupBy("node").agg(F.max(F.struct("c", "shingle")).alias("best"))
    spans = meetings.join(best, "node").groupBy("shingle").agg(F.min("best").alias("low"), F.max("best").alias("high"))
    needed = meetings.join(spans.filter("low <> high or low.shingle = shingle").select("shingle"), "shingle")
    blocks = F.ceil(F.col("size") / TOGETHER).cast("int")
    cut = needed.select("shingle", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return cut.select("node", F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("unit"))


def _units(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``unit``: every two candidates with a first shingle in common are in one unit at least.

    Candidates that such shingles connect form one unit, so that each set moves once; only where
    their sets are too large for one task do they meet shingle by shingle.
    """
    meetings = _meetings(sets, percent)
    connected = components(meetings.filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    members = connected.union(connected.select("component", "component").distinct())
    members = materialize(members.join(sets.select("node", "n"), "node"), "members")
    sizes = members.groupBy("component").agg(F.sum("n").alias("size"))
    large = materialize(members.join(sizes.filter(F.col("size") > TOGETHER).select("component"), "component").select("node"), "large")
    small = members.join(sizes.filter(F.col("size") <= TOGETHER).select("component"), "component").select("node", F.xxhash64("component").alias("unit"))
    return small if large.isEmpty() else small.union(_large_units(meetings.join(large, "node")))


def similar_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a > b`` that connect every two sets of similarity ``percent`` or more.

    ``sets`` has a number ``node`` and ``shingles``, an ascending array of different numbers, with its size ``n``.
    """
    units = materialize(_units(sets, percent), "units")  # stored, so that the planner knows whether it is small
    met = units.join(sets.select("node", "shingles"), "node").select("unit", "node", "shingles")

    def join(batches):
        """Links within each unit; rows arrive sorted by unit."""
        unit, nodes, held = None, [], []

        def flush():
            first = np.array(nodes)[linked_sets(held, percent)]
            least = {}
            for root, node in zip(first.tolist(), nodes):
                least[root] = min(node, least.get(root, node))
            pairs = [(node, least[root]) for root, node in zip(first.tolist(), nodes) if least[root] < node]
            return pa.record_batch([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"])

        for batch in batches:
            for own, node, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if own != unit and nodes:
                    yield flush()
                    nodes, held = [], []
                unit = own
                nodes.append(node)
                held.append(shingles.values.to_numpy())
        if nodes:
            yield flush()

    return met.repartition("unit").sortWithinPartitions("unit").mapInArrow(join, "a long, b long").distinct()


def _candidate_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node``, ``n`` and ``shingles`` of the rows of ``docs`` (``mark``, ``text``) that ``wanted`` names by ``mark`` and ``node``.

    A bit table of fixed size drops nearly all other rows where they are read, so no text is moved. What it
    lets through by chance goes in the join.
    """
    spot = F.col("node").bitwiseXOR(F.col("mark")).bitwiseAND(F.lit(SPOTS - 1))
    words = wanted.select(spot.alias("spot")).groupBy(F.shiftright("spot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits"))
    found, bits = words.toArrow(), np.zeros(SPOTS // 64, dtype=np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()

    def measure(batches):
        for piece in pieces(batches):
            marks, sets = piece.column(0).to_numpy(), shingle_sets([text or "" for text in piece.column(1).to_pylist()], size)
            keys = np.array([_key(s) if len(s) else 0 for s in sets], dtype=np.int64)
            spots = (keys ^ marks) & (SPOTS - 1)
            kept = np.flatnonzero((bits[spots >> 6] >> (spots & 63)) & 1)
            yield pa.record_batch([pa.array(marks[kept]), pa.array(keys[kept]), _lists([np.sort(sets[k].view(np.int64)) for k in kept])],
                                  names=["mark", "node", "shingles"])

    measured = docs.mapInArrow(measure, "mark long, node long, shingles array<long>")
    return measured.join(wanted, ["mark", "node"]).select("node", "n", "shingles")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Shingle count and group of every document.

    Returns ``id_col``, ``n_shingles`` (different shingles of ``size`` words) and ``component_id``, the smallest id
    reachable over links of at least ``percent`` in a hundred shared shingles. Null and empty texts have no
    shingles and stay alone. Documents with equal sets are linked through one of them. A row with a
    null id takes part only through rows that have an id. Repeated rows return repeated, and rows that share
    an id but not a text are told apart.
    """
    def measure():
        def function(texts):
            sets = shingle_sets(texts, size)
            return [pa.array([_key(s) if len(s) else None for s in sets], pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                    _lists([s[:np.searchsorted(s, COUNTED)] for s in sets])]

        return function

    marked = materialize(map_texts(docs, measure, "key long, n long, counted array<long>", id_col, text_col), "shingle_counts")
    seen = marked.select(F.explode("counted").alias("shingle"), "key").groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    alone = seen.filter("key = other").groupBy("key").agg(F.count("*").alias("alone"))
    known = marked.filter(F.col("key").isNotNull() & F.col(id_col).isNotNull())
    nodes = materialize(known.groupBy("key", "n").agg(F.min(id_col).alias("id")), "sets")
    # At least ``percent`` of a set's shingles are in any similar set.
    wanted = nodes.join(alone, "key", "left").filter(F.coalesce("alone", F.lit(0)) <= F.floor(F.col("n") * (100 - percent) / 100))
    wanted = materialize(wanted.select(F.xxhash64("id").alias("mark"), F.col("key").alias("node"), "n"), "candidates")
    sets = _candidate_sets(docs.select(F.xxhash64(id_col).alias("mark"), F.col(text_col).cast("string").alias("text")), wanted, size)
    sets = materialize(sets, "candidate_sets")
    if not sets.groupBy("node").count().filter("count > 1").isEmpty():
        sets = materialize(sets.dropDuplicates(["node"]), "candidate_sets")
    groups = components(similar_sets(sets, percent)).withColumnRenamed("node", "key")
    members = nodes.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = members.groupBy("component").agg(F.min("id").alias("component_id"))
    found = marked.join(members.join(least, "component").select("key", "n", "component_id"), ["key", "n"], "left")
    return found.select(id_col, F.col("n").alias("n_shingles"), F.coalesce("component_id", F.col(id_col)).alias("component_id"))


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and group of similar documents for every document."""
    return similar_documents(read_table(spark, root, "documents"))
