"""Removal of long byte strings that occur more than once, by a distributed merge sort of sampled suffixes.

A window is a string of ``LENGTH`` bytes. Its least gram fingerprint is the same wherever the
window occurs, so only windows with equal least grams can be equal. Neighbouring windows share
it, which cuts a text into a few hundred bytes long stretches, the sampled suffixes:

1. Stretches whose least gram is unique hold no repeated window; if all stretches with that gram
   are the same string, all their windows are repeated. Neither needs its text moved.
2. The others are sorted in each task and exchanged as front-coded runs: each string as the
   number of bytes it shares with the one before it, and the rest. A loser tree merges the runs.
   It remembers how much each waiting string shares with the last winner and compares only from
   there on. Equal strings meet as neighbours, and windows are then compared within each gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.frames import pieces, read_table
from tidewater.llm.word_bytes import WordBytes, scrambled
from tidewater.session import materialize

LENGTH, GRAM = 400, 16
#: Stretches that one merge takes, and the most that may share a gram there; beyond, Spark counts their windows.
MERGED, CROWD = 5_000, 20_000
#: Bytes of text that a task sorts into one run.
RUN_BYTES = 16_000_000
#: Words of a passage whose sharing always shows, and of the shortest one that may show.
PASSAGE_WORDS, MARK_WORDS = 50, 32

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power(n: int) -> list[np.ndarray]:
    """Powers of the rolling base and of its inverse, up to ``n`` of them."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[k] = np.cumprod(np.r_[np.uint64(1), np.full(n + n // 8, np.uint64(base))])
    return _powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the fingerprint of any substring follows."""
    return np.r_[np.uint64(0), np.cumsum(_BYTE[data] * _power(len(data))[0][:len(data)])]


def fingerprints(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the substrings ``begin:end``."""
    return scrambled((sums[end] - sums[begin]) * _power(len(sums))[1][begin])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def stretches(data: np.ndarray, length: int = LENGTH):
    """Runs of neighbouring windows with the same least gram.

    Returns for each the first window, the number of windows, the gram, a fingerprint of the whole
    stretch, and whether the gram occurs in it twice, so that it may repeat itself.
    """
    if len(data) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64, bool))
    sums, width = prefix_sums(data), length - GRAM + 1
    places = np.arange(len(data) - GRAM + 1)
    grams = fingerprints(sums, places, places + GRAM) & ~np.uint64(1023)
    low = (places & 1023).astype(np.uint64)
    first, last = _least(grams | low, width), _least(grams | (np.uint64(1023) - low), width)
    twice = (first & np.uint64(1023)) != np.uint64(1023) - (last & np.uint64(1023))
    gram = first >> np.uint64(10)
    begin = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    count = np.diff(np.r_[begin, len(gram)])
    whole = fingerprints(sums, begin, begin + count - 1 + length)
    return begin, count, gram[begin].view(np.int64), whole.view(np.int64), np.logical_or.reduceat(twice, begin) | (count > width)


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are settled."""
    most, step = min(len(a), len(b)), 16
    while known < most and a[known:known + step] == b[known:known + step]:
        known, step = min(known + step, most), 2 * step
    while known < most and step > 1:
        step //= 2
        if a[known:known + step] == b[known:known + step]:
            known = min(known + step, most)
    return known


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the bytes each shares with the one before it, and the rest."""
    same = [0, *(shared(a, b) for a, b in zip(strings, strings[1:]))][:len(strings)]
    return same, [s[k:] for s, k in zip(strings, same)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]):
    """Merge front-coded runs with a loser tree.

    Yields each string with its run, its place there, and the bytes it shares with the string
    before it. All waiting strings know what they share with the last winner: of two, the one that
    shares more comes first, and only at a tie are bytes compared, from the first unknown one.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    place, text, known = [0] * size, [b""] * size, [0] * size
    done = [k >= len(runs) or not runs[k][1] for k in range(size)]
    for k, (_, rest) in enumerate(runs):
        text[k] = rest[0] if rest else b""
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The smaller and the larger; the larger then knows what it shares with the smaller."""
        if done[a] or done[b]:
            return (b, a) if done[a] else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = shared(text[a], text[b], known[a])
        first, second = (a, b) if (text[a][same:same + 1], a) <= (text[b][same:same + 1], b) else (b, a)
        known[second] = same
        return first, second

    level = list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        pairs = [play(a, b) for a, b in zip(level[::2], level[1::2])]
        level = [a for a, _ in pairs]
        losers[node:2 * node] = [b for _, b in pairs]
    winner = level[0]
    while not done[winner]:
        yield text[winner], winner, place[winner], known[winner]
        place[winner] += 1
        same, rest = runs[winner]
        if place[winner] < len(rest):
            known[winner] = same[place[winner]]
            text[winner] = text[winner][:known[winner]] + rest[place[winner]]
        else:
            done[winner] = True
        node = (size + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _ranges(flags: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags that stay with one owner: owner, first place, and the place after the last."""
    at = np.flatnonzero(flags)
    new = np.r_[True, (np.diff(at) > 1) | (np.diff(owner[at]) != 0)] if len(at) else np.zeros(0, dtype=bool)
    begin, end = at[new], at[np.r_[new[1:], True]] if len(at) else at
    return owner[begin], place[begin], place[end] + 1


def _merge_bucket(runs: list[dict], length: int):
    """Repeated windows of one bucket: document key, first window, and the window after the last."""
    owners: list[list[tuple[int, int]]] = []
    strings: list[bytes] = []
    for text, run, place, same in merge_runs([(r["same"], r["rest"]) for r in runs]):
        if not strings or same < len(text) or len(text) != len(strings[-1]):
            strings.append(text)
            owners.append([])
        owners[-1].append((runs[run]["key"][place], runs[run]["start"][place]))
    sizes = np.array([len(s) - 8 for s in strings], dtype=np.int64)  # the first eight bytes are the gram
    sums = prefix_sums(np.frombuffer(b"".join(s[8:] for s in strings), dtype=np.uint8))
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(strings)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = place + (np.cumsum(sizes) - sizes)[owner]
    _, at, times = np.unique(fingerprints(sums, begin, begin + length), return_inverse=True, return_counts=True)
    several = np.array([len(o) > 1 for o in owners])
    found = [(key, start + a, start + b) for o, a, b in zip(*(x.tolist() for x in _ranges((times[at] > 1) | several[owner], owner, place))) for key, start in owners[o]]
    return pa.record_batch([pa.array(column, pa.int64()) for column in (zip(*found) if found else ([], [], []))], names=["key", "first", "after"])


_RUN = "bucket long, key array<long>, start array<long>, same array<int>, rest array<binary>"


def repeated_windows(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Ranges of window starts (``key``, ``first``, ``after``) whose window also starts elsewhere.

    ``docs`` has a number ``key`` per distinct row, its text as ``packed`` bytes, and, where rows
    repeat, how often (``times``).
    """
    def cut(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for piece in pieces(batches):
            parts = [stretches(np.frombuffer(unpack(data), dtype=np.uint8), length) for data in piece.column(1).to_pylist()]
            keys = np.repeat(piece.column(0).to_numpy(), [len(p[0]) for p in parts])
            yield pa.record_batch([pa.array(keys), *(pa.array(np.concatenate(column)) for column in zip(*parts))],
                                  names=["key", "start", "n", "gram", "whole", "twice"])

    found = docs.select("key", "packed").mapInArrow(cut, "key long, start long, n long, gram long, whole long, twice boolean")
    found = materialize(found.join(docs.filter("times > 1").select("key", "times"), "key", "left") if "times" in docs.columns
                        else found.withColumn("times", F.lit(None).cast("long")), "stretches")
    times = F.coalesce("times", F.lit(1))
    grams = found.groupBy("gram").agg(F.sum(times).alias("c"), F.min("whole").alias("a"), F.max("whole").alias("b"), F.max("twice").alias("twice"))
    grams = grams.filter("c > 1 or twice").select("gram", "c", ((F.col("c") > 1) & (F.col("a") == F.col("b"))).alias("alike"))
    marked = materialize(found.drop("twice", "whole").join(grams, "gram"), "marked")
    sure = marked.filter((F.col("alike")) | (times > 1)).select("key", F.col("start").alias("first"), (F.col("start") + F.col("n")).alias("after"))
    open_rows = marked.filter(~F.col("alike"))
    buckets = open_rows.count() // MERGED + 1
    wanted = open_rows.groupBy("key").agg(F.collect_list(F.struct("start", "n", "gram", (F.col("c") > crowd).alias("crowded"))).alias("parts"))
    texts = docs.select("key", "packed").join(wanted, "key")

    def sort(batches):
        """Front-coded runs, one for each bucket, of the strings that the task has read since the last."""
        held: dict[int, list] = {}
        size, unpack = 0, zstandard.ZstdDecompressor().decompress

        def flush():
            for bucket, rows in held.items():
                rows.sort()
                same, rest = front_coded([r[0] for r in rows])
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, "key": [r[1] for r in rows], "start": [r[2] for r in rows], "same": same, "rest": rest}],
                                                 pa.schema([("bucket", pa.int64()), ("key", pa.list_(pa.int64())), ("start", pa.list_(pa.int64())),
                                                            ("same", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary()))]))
            held.clear()

        for piece in pieces(batches):
            for key, packed, parts in zip(*(piece.column(k).to_pylist() for k in range(3))):
                data = unpack(packed)
                for part in parts:
                    if not part["crowded"]:
                        text = part["gram"].to_bytes(8, "big", signed=True) + data[part["start"]:part["start"] + part["n"] - 1 + length]
                        held.setdefault(part["gram"] % buckets, []).append((text, key, part["start"]))
                        size += len(text)
            if size > RUN_BYTES:
                yield from flush()
                size = 0
        yield from flush()

    def merge(batches):
        """Merge the runs of each bucket; rows arrive sorted by bucket."""
        runs: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if runs and runs[0]["bucket"] != row["bucket"]:
                    yield _merge_bucket(runs, length)
                    runs = []
                runs.append(row)
        if runs:
            yield _merge_bucket(runs, length)

    ranges = "key long, first long, after long"
    merged = texts.mapInArrow(sort, _RUN).repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, ranges)
    result = sure.union(merged)
    if not open_rows.filter(F.col("c") > crowd).isEmpty():
        result = result.union(_crowded(texts, length))
    return result


def _crowded(texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of grams that too many stretches share: Spark counts each window's fingerprint.

    Partial counts keep a window that fills a third of all rows to one row per task.
    """
    def windows(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for piece in pieces(batches):
            for key, data, parts in zip(*(piece.column(k).to_pylist() for k in range(3))):
                begin = np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in parts if p["crowded"]] or [np.zeros(0, dtype=np.int64)])
                prints = fingerprints(prefix_sums(np.frombuffer(unpack(data), dtype=np.uint8)), begin, begin + length)
                yield pa.record_batch([pa.array(np.full(len(begin), key)), pa.array(begin), pa.array(prints.view(np.int64))], names=["key", "first", "print"])

    rows = materialize(texts.mapInArrow(windows, "key long, first long, print long"), "windows")
    often = rows.groupBy("print").count().filter("count > 1").select("print")
    return rows.join(often, "print").select("key", "first", (F.col("first") + 1).alias("after"))


def _packed(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """Each row's other columns (``row``), a number for it (``key``), and its text compressed for the joins to come."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    frame = docs.select(F.struct(F.lit(True).alias("present"), *others).alias("row"), F.xxhash64(*columns).alias("key"),
                        F.col(f"`{text_col}`").cast("string").cast("binary").alias("packed"))
    schema = StructType([*frame.schema.fields, *StructType.fromDDL("long_enough boolean").fields])

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for piece in pieces(batches, text=2):
            texts = piece.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array([t if t is None else compress(t) for t in texts], pa.binary()),
                                              pa.array([len(t or b"") >= length for t in texts])], schema.fieldNames())

    return frame.mapInArrow(pack, schema)


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts elsewhere in the table.

    Strings never cross texts, may overlap, and are judged on the texts as given. Returns two
    struct columns: ``row`` with the other columns of ``docs`` untouched, and ``cut`` with ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes (null for a null text, which
    otherwise counts as empty). A repeated row repeats all its windows.
    """
    rows = materialize(_packed(docs, text_col, length), "packed_texts")
    texts = rows.filter("long_enough").select("key", "packed")
    times = texts.groupBy("key").agg(F.count("*").alias("times")).filter("times > 1")
    if not times.isEmpty():
        texts = materialize(texts.join(times, "key", "left").dropDuplicates(["key"]), "distinct_texts")
    ranges = repeated_windows(texts, length, crowd)
    spans = ranges.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "after"))).alias("spans"))
    result = StructType.fromDDL("cut struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    result_type = pa.struct([(k, pa.int64()) for k in ("n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())])

    def cut(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in pieces(batches):
            out = []
            for packed, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = b"" if packed is None else unpack(packed)
                parts, at, n = [], 0, 0
                for span in ranges or ():
                    begin, end = span["first"], span["after"] - 1 + length
                    if begin > at or not n:  # touching runs are one
                        parts.append(text[at:begin])
                        n += 1
                    at = max(at, end)
                kept = b"".join([*parts, text[at:]])
                out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": n, "kept": None if packed is None else kept})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, result_type)], ["row", "cut"])

    joined = rows.join(spans, "key", "left").select("row", "packed", "spans")
    return joined.mapInArrow(cut, StructType([joined.schema["row"], *result.fields])).withColumn("row", F.col("row").dropFields("present"))


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """The rows of ``docs`` with repeated strings of ``length`` bytes or more cut from their texts; texts of nothing else go.

    A character that a cut has split goes as a whole. ``n_chars``, where there is one, follows the text.
    """
    cut = remove_repeats(docs, text_col, length).filter("cut.n_removed = 0 or cut.n_removed < cut.n_bytes")
    whole, text = F.col("cut.n_removed") == 0, F.col("cut.kept").cast("string")
    mended = F.replace(F.make_valid_utf8(text), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    out = cut.select("row", whole.alias("whole"), F.when(whole, text).otherwise(mended).alias("new_text"))
    columns = {text_col: F.col("new_text")}
    if "n_chars" in docs.columns and text_col != "n_chars":
        columns["n_chars"] = F.when(F.col("whole"), F.col("row.n_chars")).otherwise(F.length("new_text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[(columns[c] if c in columns else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def passage_marks(texts: list[str], words: int = PASSAGE_WORDS, mark: int = MARK_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``mark`` words, of which every passage of ``words`` words holds one that it has wherever it occurs.

    Returns the number of the text and the fingerprint. A-Z count as a-z, and white space only parts words.
    """
    found = WordBytes(texts)
    if len(found) < words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    values, place = found.fingerprints(), np.arange(len(found) - mark + 1)
    sums = np.r_[np.uint64(0), np.cumsum(values * _power(len(values))[0][:len(values)])]
    least = _least(fingerprints(sums, place, place + mark), words - mark + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    inside = owner[:len(least)] == owner[words - 1:]
    owner, least = owner[:len(least)][inside], least[inside]
    new = np.r_[True, (np.diff(owner) != 0) | (least[1:] != least[:-1])][:len(least)]
    return owner[new], least[new].view(np.int64)


def sharing_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of the documents that have a passage of ``PASSAGE_WORDS`` words in common with another document.

    No text is moved: documents meet by fingerprints sampled from their passages. Common passages from
    ``MARK_WORDS`` words on can show as well, shorter ones never do.
    """
    def marks(batches):
        for piece in pieces(batches):
            owner, mark = passage_marks([text or "" for text in piece.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(owner)), pa.array(mark)], schema.fieldNames())

    ids = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
    schema = StructType([ids.schema["id"], *StructType.fromDDL("mark long").fields])
    alike, number = Window.partitionBy("mark"), F.xxhash64("id")
    met = ids.mapInArrow(marks, schema).repartition("mark").select("id", F.min(number).over(alike).alias("a"), F.max(number).over(alike).alias("b"))
    return met.filter("a < b").select(F.col("id").alias(id_col)).distinct()


def repeated_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes cut from every document, a fingerprint of those that remain, and whether it shares a passage with another.

    Many passages of 50 words are shorter than the strings that are cut, so they stay and only show in ``shares_passage``.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = remove_repeats(docs).select("row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                                      F.sha2(F.coalesce("cut.kept", F.lit(b"")), 256).alias("kept_sha256"))
    sharing = sharing_documents(docs).select(F.col("doc_id").alias("id"), F.lit(True).alias("shares"))
    return cut.join(sharing, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(*cut.columns, F.coalesce("shares", F.lit(False)).alias("shares_passage"))
