"""Scores of texts under prediction by partial matching.

A trie of byte contexts holds how often each byte followed the bytes before it. Contexts run
over the whole text, across the borders of its words, which are joined by one blank each. A byte
that its longest known context never saw costs an escape to the next shorter one, in which
bytes already ruled out no longer count. A blank where a word would begin ends the text.

The trie grows with the corpus and is never in one place. Texts are stored in chunks, and each
chunk sends every distinct event (a byte with its context) once, with how often it was learned,
to the part of the trie that holds the last bytes of that context. The part adds up what all
chunks have learned and answers with one score for each event. Only contexts of up to two bytes,
of which there is a limited number, are known to every part.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.frames import pieces, read_table
from tidewater.llm.word_bytes import scrambled
from tidewater.session import materialize

#: Bytes of the longest context (six at most), of the contexts that every part knows, and words in the broadcast table.
ORDER, SHORT, FREQUENT_WORDS = 5, 2, 200_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
#: Bytes of text in one chunk, and chunks for each part of the trie.
CHUNK_BYTES, CHUNKS_A_PART = 8_000_000, 4
#: Bytes of a chunk whose events are in memory at a time; an event takes eight bytes, and sorting copies it.
BLOCK_BYTES = 1_000_000


def joined_words(words: list[bytes]) -> bytes:
    """A text as it is scored: a blank before its first word, one after each, and one for its end."""
    return b" ".join([b"", *words, b"", b""])


def events(data: bytes, sizes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Each byte of texts of the given ``sizes`` with the ``order`` bytes before it as one number.

    The number is tagged with how many bytes it holds, fewer at the start of a text. It is zero for
    the blank before a text, which is context only.
    """
    values = np.frombuffer(data, dtype=np.uint8)
    keys = np.full(len(values), (order + 1) << 56, dtype="<u8")
    places = keys.view(np.uint8).reshape(-1, 8)
    for k in range(min(order + 1, len(values))):
        places[k:, k] = values[:len(values) - k]
    opening = np.cumsum(sizes) - sizes
    for place in range(1, order):
        at = opening[sizes > place] + place
        keys[at] = (keys[at] & np.uint64((1 << 8 * (place + 1)) - 1)) + np.uint64((place + 1) << 56)
    keys[opening] = 0
    return keys


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct numbers and how often each occurs; zeros are left out."""
    keys = np.sort(keys)
    keys = keys[np.searchsorted(keys, 1):]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.diff(np.r_[first, len(keys)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)


def _blocks(data: bytes, sizes: np.ndarray, order: int):
    """The events of a chunk, some whole texts at a time, each time with the slice of these texts."""
    end = np.cumsum(sizes)
    cuts = np.r_[0, np.flatnonzero(np.diff(end // BLOCK_BYTES)) + 1, len(sizes)]
    for i, j in zip(cuts[:-1], cuts[1:]):
        yield slice(i, j), events(data[end[i] - sizes[i]:end[j - 1]], sizes[i:j], order)


def _counted(data: bytes, sizes: np.ndarray, learn: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct events of a chunk and how often each occurs in the texts that are learned."""
    found = []
    for texts, every in _blocks(data, sizes, order):
        learned = np.repeat(learn[texts], sizes[texts])
        others, _ = _distinct(every[~learned])
        found += [_distinct(every[learned]), (others, np.zeros(len(others), dtype=np.int64))]
    return _summed(*(np.concatenate(column) for column in zip(*found)))


def shortened(keys: np.ndarray, order: int) -> np.ndarray:
    """Row k holds each event with k bytes of context; zero where it has fewer."""
    rows = np.zeros((order + 1, len(keys)), dtype=np.uint64)
    for k in range(order, -1, -1):
        own = keys >> np.uint64(56) == k + 1
        rows[k][own] = keys[own]
        keys = np.where(own, Trie._shorter(keys), keys)
    return rows


class Trie:
    """Byte contexts of every length with what followed them; ``keys`` as in ``events``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order].astype(np.float64)
        contexts = self.keys >> np.uint64(8)
        self.contexts, begin, self.node = np.unique(contexts, return_index=True, return_inverse=True)
        total = lambda values: np.add.reduceat(values, begin) if len(begin) else np.zeros(0)
        self.total, self.kinds = total(self.counts), total(np.ones(len(self.keys)))
        #: What the next shorter context has left once the bytes seen here are ruled out.
        shorter = self._shorter(self.keys)
        seen = np.where(shorter > 0, self._count(shorter), 0)
        node, known = self._find(self.contexts, self._shorter(self.contexts << np.uint64(8)) >> np.uint64(8))
        self.left_kinds = np.where(known, self.kinds[node] - self.kinds, 0) if len(begin) else self.kinds
        self.left_total = np.where(known, self.total[node] - total(seen), 0) if len(begin) else self.total

    @staticmethod
    def _shorter(keys: np.ndarray) -> np.ndarray:
        """The same byte after a context without its earliest byte; zero if there is none to drop."""
        k = keys >> np.uint64(56)
        inner = keys & ((np.uint64(1) << (np.uint64(8) * np.maximum(k, np.uint64(1)) - np.uint64(8))) - np.uint64(1))
        return np.where(k > 1, inner + ((k - np.uint64(1)) << np.uint64(56)), np.uint64(0))

    @staticmethod
    def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return at, table[at] == wanted

    def _count(self, keys: np.ndarray) -> np.ndarray:
        at, known = self._find(self.keys, keys)
        return np.where(known, self.counts[at], 0)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each event, from its longest known context down; ``keys`` as in ``shortened``."""
        result, rest = np.zeros(keys.shape[1]), np.arange(keys.shape[1])
        above = np.full(keys.shape[1], -1)  # the context just escaped from
        for k in range(len(keys) - 1, -1, -1):
            wanted = keys[k][rest]
            at, hit = self._find(self.keys, wanted)
            node, known = (self.node[at], hit.copy()) if len(self.keys) else (at, hit)
            lost = np.flatnonzero(~hit)
            if len(lost):
                node[lost], known[lost] = self._find(self.contexts, wanted[lost] >> np.uint64(8))
            if known.any():
                came = above[rest]
                first = came < 0
                kinds = np.where(first, self.kinds[node], self.left_kinds[came])
                total = np.where(first, self.total[node], self.left_total[came]) + kinds
                ways = np.where(hit, self.counts[at], kinds)
                pays = known & (ways > 0)
                result[rest[pays]] += np.log10(ways[pays] / total[pays])
            above[rest[known]] = node[known]
            rest = rest[~hit]
        met = len(np.unique(self.keys[self.keys >> np.uint64(56) == 1]))
        result[rest] -= np.log10(256 - min(met, 255))
        return result


def _count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``c``, how often it occurs in the rows whose ``learn`` is true; words of other rows are listed too."""
    def run(batches):
        learned, other = Counter(), set()

        def flush():
            words = list(learned.keys() | other)
            out = pa.record_batch([pa.array(words, pa.binary()), pa.array([learned[w] for w in words], pa.int64())], names=["word", "c"])
            learned.clear()
            other.clear()
            return out

        for piece in pieces(batches, text=0):
            for text, learn in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").lower().split()
                learned.update(words) if learn else other.update(words)
            if len(learned) + len(other) > HELD_WORDS:
                yield flush()
        yield flush()

    return docs.select("text", "learn").mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte place by byte place, since the high ones hardly change."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    plain = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(plain.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the trie that holds an event: all contexts with the same last bytes are in one."""
    return (scrambled((keys >> np.uint64(8)) & np.uint64((1 << 8 * (SHORT + 1)) - 1)) % np.uint64(parts)).astype(np.int64)


def _chunks(batches):
    """Each chunk's number, bytes, text sizes, and for each text whether it is learned."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.column(0)[k].as_py(), unpack(batch.column(1)[k].as_py()), *(batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in (2, 3))


def _short_contexts(chunks: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All learned events with at most ``SHORT`` bytes of context, and how often each occurs."""
    order = min(order, SHORT)

    def run(batches):
        for _, data, sizes, learn in _chunks(batches):
            keys, counts = _counted(data, sizes, learn, order)
            keys, counts = keys[counts > 0], counts[counts > 0]
            rows = shortened(keys, order)
            keys, counts = _summed(rows[rows > 0], np.tile(counts, order + 1)[rows.ravel() > 0])
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    seen = chunks.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return seen["key"].to_numpy().view(np.uint64), seen["n"].to_numpy()


def _answers(rows: list[dict], short: tuple[np.ndarray, np.ndarray], order: int):
    """Scores for the events that the chunks have sent to one part of the trie."""
    sent = [_unpacked(r["keys"], "<u8") for r in rows]
    keys, at = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate([_unpacked(r["counts"], "<u4") for r in rows]))
    rest, held = (keys[counts > 0], counts[counts > 0]), [short]
    for k in range(order, SHORT, -1):  # context by context, so that each step starts from the sums of the last
        own = rest[0] >> np.uint64(56) == k + 1
        held.append((rest[0][own], rest[1][own]))
        rest = _summed(np.where(own, Trie._shorter(rest[0]), rest[0]), rest[1])
    trie = Trie(*(np.concatenate(both) for both in zip(*held)))
    scores = np.concatenate([trie.log10(shortened(keys[k:k + 200_000], order)) for k in range(0, len(keys), 200_000)]).astype("<f4")
    end = np.cumsum([len(k) for k in sent])
    for row, a, b in zip(rows, end - [len(k) for k in sent], end):
        yield pa.record_batch([pa.array([row["chunk"]]), pa.array([row["part"]]), pa.array([_packed(scores[at[a:b]])])], names=["chunk", "part", "data"])


def _partial_matching(chunks: DataFrame, order: int) -> DataFrame:
    """``row`` and ``s``, the score of each text; a chunk is numbered by its first row."""
    parts = chunks.count() // CHUNKS_A_PART + 1
    short = chunks.sparkSession.sparkContext.broadcast(_short_contexts(chunks, order))

    def ask(batches):
        for chunk, data, sizes, learn in _chunks(batches):
            keys, counts = _counted(data, sizes, learn, order)
            part = _part_of(keys, parts)
            by_part = np.argsort(part, kind="stable")
            for at in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
                if len(at):
                    yield pa.record_batch([pa.array([part[at[0]]]), pa.array([chunk]), pa.array([_packed(keys[at])]), pa.array([_packed(counts[at].astype("<u4"))])],
                                          names=["part", "chunk", "keys", "counts"])

    def answer(batches):
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and rows[0]["part"] != row["part"]:
                    yield from _answers(rows, short.value, order)
                    rows = []
                rows.append(row)
        if rows:
            yield from _answers(rows, short.value, order)

    def add_up(batches):
        """Scores of a chunk's texts; its text comes first and then the answers, part by part."""
        def finish():
            known, values, sums = pa.array(keys), np.r_[scores, 0.0], []
            for texts, every in _blocks(text, sizes, order):
                places = pc.index_in(pa.array(every), known).fill_null(len(keys)).to_numpy()
                sums.append(np.add.reduceat(values[places], np.cumsum(sizes[texts]) - sizes[texts]))
            return pa.record_batch([pa.array(chunk + np.arange(len(sizes))), pa.array(np.concatenate(sums))], names=["row", "s"])

        chunk = None
        for batch in batches:
            for k in range(batch.num_rows):
                part, data = batch.column(1)[k].as_py(), batch.column(2)[k].as_py()
                if part < 0:
                    if chunk is not None:
                        yield finish()
                    chunk, sizes = batch.column(0)[k].as_py(), batch.column(3)[k].values.to_numpy()
                    text = zstandard.ZstdDecompressor().decompress(data)
                    keys = np.unique(np.concatenate([_distinct(every)[0] for _, every in _blocks(text, sizes, order)]))
                    own, scores = _part_of(keys, parts), np.zeros(len(keys))
                else:
                    scores[own == part] = _unpacked(data, "<f4")
        if chunk is not None:
            yield finish()

    asked = chunks.mapInArrow(ask, "part long, chunk long, keys binary, counts binary")
    answers = asked.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(answer, "chunk long, part long, data binary")
    texts = chunks.select("chunk", F.lit(-1).cast("long").alias("part"), F.col("packed").alias("data"), "sizes")
    both = texts.union(answers.withColumn("sizes", F.lit(None).cast("array<long>")))
    return both.repartition(parts, "chunk").sortWithinPartitions("chunk", "part").mapInArrow(add_up, "row long, s double")


def score_texts(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score every whole text under a model of the rows whose ``learn_col`` is true.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in the
    learned texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed token counts) and
    ``score`` (by partial matching). A null text counts as empty: its end is its only token.
    Repeated rows are scored each for itself; with nothing learned every byte is equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(learn_col), F.lit(False)).alias("learn"))
    words = materialize(_count_words(rows), "words")
    endings = rows.filter("learn").count()
    n, kinds = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    n, kinds = n + endings, kinds + (endings > 0)
    top = words.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = spark.sparkContext.broadcast((top["word"].to_pylist(), top["c"].to_numpy()))
    base = lambda c: np.log10((c + 0.5) / (n + 0.5 * (kinds + 1)))
    end_base = float(base(endings))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(
        "row long, word binary, times long, n_tokens long, n_known long, base_score double, packed binary, sizes array<long>, learn array<boolean>").fields])

    def add_up(batches):
        """One row per text with its frequent words added up, one per other word in it, and one per chunk of texts."""
        listed, counts = frequent.value
        number = dict(zip(listed, range(1, len(listed) + 1)))
        counts, bases = np.r_[0, counts], np.r_[0, base(counts)]
        row = chunk = TaskContext.get().partitionId() << 40
        texts, learned, held = [], [], 0

        def record(size, **columns):
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in arrow], schema.fieldNames())

        def packed():
            data = zstandard.ZstdCompressor(level=1).compress(b"".join(texts))
            return record(1, row=[chunk], packed=[data], sizes=[list(map(len, texts))], learn=[learned])

        arrow = None
        for piece in pieces(batches):
            arrow = arrow or [piece.schema.field(0).with_name("id"), *(pa.field(k, t) for k, t in (
                ("row", pa.int64()), ("word", pa.binary()), ("times", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
                ("packed", pa.binary()), ("sizes", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_()))))]
            first, rest, sums = row, [], []
            for text, learn in zip(piece.column(1).to_pylist(), piece.column(2).to_pylist()):
                found = (text or "").encode("utf-8", "surrogatepass").lower().split()
                at = np.fromiter(map(number.get, found, repeat(0)), dtype=np.int64, count=len(found))
                rest += [(row, word, times) for word, times in Counter([found[i] for i in np.flatnonzero(at == 0)]).items()]
                sums.append((len(found) + 1, int((counts[at] > 0).sum()) + (endings > 0), bases[at].sum() + end_base))
                texts.append(joined_words(found))
                learned.append(learn)
                held += len(texts[-1])
                row += 1
                if held >= CHUNK_BYTES:
                    yield packed()
                    texts, learned, held, chunk = [], [], 0, row
            tokens, known, bases_of = zip(*sums)
            yield record(len(sums), id=piece.column(0), row=range(first, row), n_tokens=tokens, n_known=known, base_score=bases_of)
            for start in range(0, len(rest), 100_000):
                own, word, times = zip(*rest[start:start + 100_000])
                yield record(len(own), row=own, word=word, times=times)
        if texts:
            yield packed()

    parts = materialize(rows.mapInArrow(add_up, schema), "text_sums")
    scores = _partial_matching(parts.filter("packed is not null").select(F.col("row").alias("chunk"), "packed", "sizes", "learn"), order)
    one = F.log10((F.col("c") + 0.5) / F.lit(n + 0.5 * (kinds + 1)))
    rare = parts.filter("word is not null").select("row", "word", "times").join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * one).alias("b"))
    plus = lambda column, more: (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias(column)
    return parts.filter("n_tokens is not null").select("id", "row", "n_tokens", "n_known", "base_score").join(rare, "row", "left").join(scores, "row").select(
        F.col("id").alias(id_col), "n_tokens", plus("n_known", "known"), F.lit(n).cast("long").alias("train_tokens"), plus("base_score", "b"), F.col("s").alias("score"))


def scoring_report(spark: SparkSession, root: str) -> DataFrame:
    """Both scores of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    scored = score_texts(docs, "learn")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
