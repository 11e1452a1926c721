"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over all texts, one over texts
labelled as wanted. A document's log importance weight is how much likelier the wanted model
makes its n-grams. Adding Gumbel noise and keeping the k largest draws k documents without
replacement, each in proportion to its weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts, pieces, read_table
from tidewater.llm.word_bytes import WordBytes, scrambled
from tidewater.session import materialize

BUCKETS = 1 << 16
SMOOTHING = 1.0
#: About as many labelled documents the wanted model learns from at most.
LEARN_FROM = 200_000


def ngram_buckets(words: WordBytes, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every pair of neighbouring words, and the text each belongs to."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    single = words.fingerprints()
    inside = owner[1:] == owner[:-1]
    pairs = scrambled(single[:-1] * np.uint64(3) + single[1:])[inside]
    return (np.r_[single, pairs] % np.uint64(buckets)).astype(np.int64), np.r_[owner, owner[:-1][inside] if len(owner) else owner]


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS, text_col: str = "text", wanted_col: str = "wanted") -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram counts over all texts, and over those whose ``wanted_col`` is true.

    Each task sends its counts once; the sums are two arrays of fixed size.
    """
    def run(batches):
        total = np.zeros((2, buckets), dtype=np.int64)
        for piece in pieces(batches, text=0):
            found, owner = ngram_buckets(WordBytes([t or "" for t in piece.column(0).to_pylist()]), buckets)
            wanted = piece.column(1).to_numpy(zero_copy_only=False).astype(bool)
            total[0] += np.bincount(found, minlength=buckets)
            total[1] += np.bincount(found[wanted[owner]], minlength=buckets)
        seen = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], names=["bucket", "raw", "target"])

    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(wanted_col), F.lit(False)).alias("wanted"))
    table = (rows.mapInArrow(run, "bucket long, raw long, target long")
             .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    counts = np.zeros((2, buckets), dtype=np.int64)
    counts[:, table["bucket"].to_numpy()] = table["raw"].to_numpy(), table["target"].to_numpy()
    return counts[0], counts[1]


def log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket the log of its smoothed share in the wanted texts over that in all texts."""
    share = lambda c: np.log((c + SMOOTHING) / (c.sum() + SMOOTHING * len(c)))
    return (share(target) - share(raw)) if target.sum() else np.zeros(len(raw))


def importance_weights(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_ngrams`` and ``log_weight`` (zero for a text without words) of every whole text."""
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    def make():
        def function(texts):
            found, owner = ngram_buckets(WordBytes(texts), len(model.value))
            return [pa.array(np.bincount(owner, minlength=len(texts))),
                    pa.array(np.bincount(owner, weights=model.value[found], minlength=len(texts)).astype(float))]

        return function

    return map_texts(docs, make, "n_ngrams long, log_weight double", id_col, text_col)


def select_by_importance(weights: DataFrame, share: float, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Mark the ``share`` of rows with the largest log weight plus Gumbel noise as ``selected``.

    The noise depends on the id and ``seed`` alone, so a repeated task draws the same rows; rows
    without an id get noise by their position. Rows with the same id share their noise, and equal keys are settled
    by position, so exactly the asked number of rows is drawn in every case. The k-th largest key is found by halving
    an interval with counts, so no task ever sorts or holds all rows.
    """
    placed = weights.withColumn("_position", F.monotonically_increasing_id())
    # A null is left out of the hash, so only rows without an id are told apart by position.
    noise = F.xxhash64(F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col("_position")))
    uniform = (F.pmod(noise, F.lit(2**52)) + 0.5) / float(2**52)
    keyed = materialize(placed.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    rows, low, high = keyed.agg(F.count("*"), F.min("gumbel_key"), F.max("gumbel_key")).first()
    k = round(share * rows)
    if not rows or k >= rows or k <= 0:
        return keyed.drop("_position").withColumn("selected", F.lit(bool(rows) and k >= rows))
    order = F.struct(F.col("gumbel_key"), F.xxhash64("_position").alias("tie"))
    while True:  # each turn leaves a 64th of the interval
        cuts = np.unique(np.linspace(low, high, 65)).tolist()
        above = keyed.agg(*[F.count_if(F.col("gumbel_key") >= F.lit(c)).alias(f"c{i}") for i, c in enumerate(cuts)]).first()
        at = max(i for i, n in enumerate(above) if n >= k)
        low, high = cuts[at], cuts[min(at + 1, len(cuts) - 1)]
        rest = above[at] - (above[at + 1] if at + 1 < len(cuts) else 0)
        if rest <= 10_000 or len(cuts) < 65:
            break
    near = keyed.filter(F.col("gumbel_key") >= F.lit(low))
    near = near.filter(F.col("gumbel_key") < F.lit(high)) if at + 1 < len(cuts) else near
    taken = above[at + 1] if at + 1 < len(cuts) else 0
    last = near.select(order.alias("o")).orderBy(F.desc("o")).limit(k - taken).agg(F.min("o").alias("o")).first().o
    drawn = order >= F.struct(F.lit(last.gumbel_key).alias("gumbel_key"), F.lit(last.tie).alias("tie"))
    return keyed.withColumn("selected", drawn).drop("_position")


def mark_wanted(docs: DataFrame, labels: DataFrame, learn_from: int = LEARN_FROM, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``text`` and ``wanted`` of every document: true if ``labels`` (``id_col``, ``wanted``) wants it and the model learns from it.

    Of more than ``learn_from`` wanted ids about that many are taken, chosen by a hash of the id,
    so the broadcast set of ids has a fixed bound and no text is shuffled.
    """
    ids = labels.filter("wanted").select(F.col(id_col).alias("id")).distinct()
    share = min(1.0, learn_from / max(1, ids.count()))
    ids = ids.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(share * (1 << 30))).withColumn("wanted", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(ids), "id", "left").select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))


def selection_report(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether it is drawn.

    Wanted are documents labelled good and not toxic; as large a share of all documents is drawn
    as is wanted among the labelled ones. The model of all texts counts every document.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"))
    wanted, labelled = labels.agg(F.count_if("wanted"), F.count("*")).first()
    raw, target = count_ngrams(mark_wanted(docs, labels))
    return select_by_importance(importance_weights(docs, log_ratio(raw, target)), wanted / labelled if labelled else 1.0)
