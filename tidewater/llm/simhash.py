"""Near-duplicate documents by 64-bit similarity fingerprints and pivot distance tables.

Equal fingerprints collapse to one row first. Two fingerprints that differ in at most ``d``
bits agree on at least ``blocks - d`` of ``blocks`` bit blocks, so every such choice of
blocks is one table, and only rows with equal bits there meet. Inside a table each row carries
its Hamming distances to a fixed set of reference fingerprints (pivots). By the triangle
inequality a pair whose distances to any pivot differ by more than ``d`` is too far apart;
only the survivors are compared bit by bit.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts, read_table
from tidewater.session import materialize

SHINGLE = 4
MAX_BITS = 4
BLOCKS = 6
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 12, dtype=np.uint64)

#: For each byte value its eight bits, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """A bit is set if more than half of the word shingles' hashes have it; no words give zero."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[shingle - 1:])]
                      or [digest(joined, 42)], dtype="<u8")
    parts = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(parts[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed 64-bit number, for every whole text."""
    def make():
        return lambda texts: [pa.array(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))]

    return map_texts(docs, make, "bits long", id_col, text_col)


def _roots(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable over the links a-b."""
    label = np.arange(n) if label is None else label
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _linked(keys: np.ndarray, bits: np.ndarray, distances: np.ndarray, most: int) -> np.ndarray:
    """Smallest reachable row for each row; rows are sorted by key and first pivot distance.

    Rows are compared with the one 1, 2, 3... places ahead, all keys at once, until every
    row has left its key or the reach of its first pivot distance.
    """
    label, rows, step = np.arange(len(keys)), np.arange(len(keys)), 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while True:
        rows = rows[rows + step < len(keys)]
        ahead = rows + step
        near = (keys[rows] == keys[ahead]) & (distances[ahead, 0] - distances[rows, 0] <= most)
        rows, ahead = rows[near], ahead[near]
        if not len(rows):
            break
        close = np.ones(len(rows), dtype=bool)
        for pivot in range(1, distances.shape[1]):
            close &= np.abs(distances[rows, pivot] - distances[ahead, pivot]) <= most
        a, b = rows[close], ahead[close]
        same = np.bitwise_count(bits[a] ^ bits[b]) <= most
        if same.any():
            found.append((a[same], b[same]))
            held += int(same.sum())
        if held > 2_000_000:
            label = _roots(len(keys), *map(np.concatenate, zip(*found)), label)
            found, held = [], 0
        step += 1
    return _roots(len(keys), *map(np.concatenate, zip(*found)), label) if found else label


def _table_links(batches, most: int):
    """Links inside each group of equal key, as (node, smaller node), a spanning set per group."""
    held: list[pa.RecordBatch] = []

    def flush(table):
        keys = table["key"].to_numpy()
        bits = table["bits"].to_numpy().view(np.uint64)
        node = table["node"].to_numpy()
        distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int16)
        order = np.lexsort((node, distances[:, 0], keys))
        root = _linked(keys[order], bits[order], distances[order], most)
        nodes = node[order]
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, root, nodes)
        smaller = least[root]
        kept = smaller < nodes
        return pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(smaller[kept])], ["a", "b"])

    for batch in batches:
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield flush(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield flush(pa.Table.from_batches(held))


def near_pairs(nodes: DataFrame, most: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a > b`` that connect every two nodes whose ``bits`` differ in at most ``most`` places.

    ``nodes`` has one row per distinct fingerprint (``bits``) with its number ``node``. Within a
    group the links form a spanning set, so copies are never written out as all pairs.
    """
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - most):
        mask = sum(((1 << cuts[k + 1]) - (1 << cuts[k])) for k in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])
    spread = nodes.select(F.explode(keys).alias("key"), "bits", "node")
    return (spread.repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _table_links(batches, most), "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    Each turn hangs every node's larger neighbours and then the node itself under its smallest
    neighbour, until all links point straight at the smallest node. A turn uses one partial
    minimum per node and a join, never a list of neighbours, and is stored in the shared folder.
    """
    def turn(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        if larger:
            out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return out.filter("a <> b").distinct()

    state = lambda df: df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
    edges = materialize(links, "links")
    before = state(edges)
    while before[0]:
        edges = materialize(turn(turn(edges, True), False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    most: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``bits`` and ``component_id``, the smallest id reachable over links of at
    most ``most`` differing bits. A null text counts as empty; texts without words share the
    fingerprint zero and are linked like any other. A row with a null id keeps its fingerprint
    and takes part only through rows that have an id. Repeated rows return repeated.
    """
    marked = materialize(fingerprints(docs, id_col, text_col), "fingerprints")
    nodes = materialize(marked.filter(F.col(id_col).isNotNull()).groupBy("bits").agg(F.min(id_col).alias("node")), "nodes")
    moved = components(near_pairs(nodes, most))
    groups = nodes.join(moved, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits", "left").select(id_col, "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Rows are told apart by a hash of all their columns, since ids may repeat or be null. Of equal
    rows one stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("node"))
    ranked = rows.select(F.struct(F.col(f"row.`{id_col}`").isNull().alias("unnamed"), F.col(f"row.`{id_col}`").alias("id"), "node").alias("rank"),
                         F.col(f"row.`{text_col}`").alias("text"))
    marked = materialize(fingerprints(ranked, "rank", "text"), "fingerprints")
    nodes = materialize(marked.groupBy("bits").agg(F.min("rank").alias("rank")).select("bits", "rank", "rank.node"), "nodes")
    moved = components(near_pairs(nodes, MAX_BITS))
    first = nodes.join(moved, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("rank").alias("rank")).select("rank.node", F.lit(True).alias("first"))
    times = marked.groupBy("rank.node").agg(F.count("*").alias("times"))
    # Stored, so that the planner knows whether it is small enough to be broadcast.
    copies = materialize(times.join(first, "node", "left").filter("first is null or times > 1").select("node", "first"), "copies")
    kept = rows.join(copies, "node", "left_anti")
    repeated = copies.filter("first").select("node")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(repeated, "node", "left_semi").dropDuplicates(["node"]).select(*kept.columns))
    return kept.select("row.*")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
