"""Language identification with a linear-chain conditional random field over words.

Each word scores every language by its affixes and byte n-grams (blanks at its ends count as
bytes) and by the word itself as a lexicon entry; learned transitions tie neighbouring words.
Forward-backward gives each word's language probabilities, also in text that switches
language, and a document takes the language that most of its words have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts, read_table
from tidewater.llm.word_bytes import _BLANK, WordBytes, scrambled

#: Documents per language that the model is fitted on, and passes over them.
TRAINING_DOCUMENTS, PASSES = 300, 4
ROWS = 1 << 17
UNKNOWN = "und"


def feature_rows(words: WordBytes) -> list[np.ndarray]:
    """For each byte the weight rows of the 2, 3 and 4 bytes from there; row ``ROWS`` where they leave the word."""
    data = np.where(_BLANK[words.data], 32, words.data).astype(np.uint64)
    ends = np.repeat(np.r_[0, words.ends], np.diff(np.r_[0, words.starts - 1, len(data)]))  # of the word that byte i or i + 1 begins or is in
    place, code, out = np.arange(len(data)), data, []
    for size in (2, 3, 4):
        code = code[:-1] * np.uint64(256) + data[size - 1:]
        rows = np.full(len(data), ROWS)
        fits = place[:len(code)] + size <= ends[:len(code)] + 1
        rows[:len(code)][fits] = (scrambled(code[fits] + np.uint64(size << 40)) % np.uint64(ROWS)).astype(np.int64)
        out.append(rows)
    return out


class LanguageModel:
    """Weights of a chain over the words of a text; ``labels`` are the languages."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((ROWS + 1, len(labels)), dtype=np.float32)
        self.transitions = np.zeros((len(labels), len(labels)))

    def emissions(self, words: WordBytes, rows: list[np.ndarray] | None = None) -> np.ndarray:
        """Score of every word for every language, as factors with a largest of one."""
        lexicon = (words.fingerprints() % np.uint64(ROWS)).astype(np.int64)
        total = self.weights[lexicon].copy()
        for r in rows or feature_rows(words):
            total += np.add.reduceat(self.weights[r], words.starts - 1, axis=0)
        return np.exp(total - total.max(axis=1, keepdims=True))

    def posteriors(self, factors: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each word's language probabilities by forward-backward, all texts side by side."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = first[:-1][order], sizes[order]
        step = np.exp(self.transitions - self.transitions.max())
        ahead, behind = np.empty_like(factors), np.ones_like(factors)
        longest = int(sizes[0]) if len(sizes) else 0
        open_texts = np.searchsorted(-sizes, -np.arange(longest), side="left")
        now = None
        for t in range(longest):
            at = begin[:open_texts[t]] + t
            now = factors[at] if t == 0 else (now[:len(at)] @ step) * factors[at]
            now /= now.sum(axis=1, keepdims=True)
            ahead[at] = now
        for t in range(longest - 2, -1, -1):
            at = begin[:open_texts[t + 1]] + t
            now = (behind[at + 1] * factors[at + 1]) @ step.T
            behind[at] = now / now.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both / both.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its share of the words' probability for each whole text."""
        words = WordBytes(texts)
        shares = np.zeros((len(texts), len(self.labels)))
        if len(words) and self.labels:
            found = self.posteriors(self.emissions(words), words.first)
            owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
            for k in range(len(self.labels)):
                shares[:, k] = np.bincount(owner, weights=found[:, k], minlength=len(texts))
            shares /= np.maximum(1, np.diff(words.first))[:, None]
        known = np.array([bool(self.labels) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        names = [self.labels[k] if ok else UNKNOWN for k, ok in zip(shares.argmax(axis=1) if self.labels else known, known)]
        return names, np.where(known, np.clip(shares.max(axis=1, initial=0), 0, 1), 0.0)


def fit(texts: list[str], languages: list[str], passes: int = PASSES, run: int = 12, seed: int = 1) -> LanguageModel:
    """Fit emissions and transitions by gradient steps on the chain's log-likelihood.

    Training chains join two runs of at most ``run`` words, which together hold every word of every
    text. One chain in five takes its second run from another text, so that the transitions learn how
    often a text switches language; the others take the next run of the same text, or its first.
    """
    model, draw = LanguageModel(sorted(set(languages))), np.random.default_rng(seed)
    number = {name: k for k, name in enumerate(model.labels)}
    size = len(model.labels)
    grown, grown_steps = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1e-2)
    for _ in range(passes):
        for part in np.array_split(draw.permutation(len(texts)), max(1, len(texts) // 24)):
            words = WordBytes([texts[i] for i in part])
            if not len(words):
                continue
            starts = np.concatenate([np.arange(a, b, run) for a, b in zip(words.first, words.first[1:])])
            sizes = np.minimum(run, words.first[np.searchsorted(words.first, starts, side="right")] - starts)
            runs = -(-np.diff(words.first) // run)
            runs = runs[runs > 0]
            following = np.arange(1, len(starts) + 1)
            following[np.cumsum(runs) - 1] = np.cumsum(runs) - runs
            owner = np.repeat(np.arange(len(part)), np.diff(words.first))
            label = np.array([number[languages[i]] for i in part])[owner]
            second = np.where(draw.random(len(starts)) < 0.8, following, draw.permutation(len(starts)))
            halves = np.stack([np.arange(len(starts)), second], axis=1).ravel()
            ends = np.cumsum(sizes[halves])
            chain = np.arange(ends[-1]) + np.repeat(starts[halves] - ends + sizes[halves], sizes[halves])
            first = np.r_[0, ends[1::2]]
            rows = feature_rows(words)
            found = model.posteriors(model.emissions(words, rows)[chain], first)
            truth = np.eye(size)[label[chain]]
            error = np.zeros((len(words), size))
            np.add.at(error, chain, truth - found)
            pulls = np.zeros_like(model.weights, dtype=np.float64)
            places = np.repeat(np.arange(len(words)), np.diff(np.r_[words.starts - 1, len(words.data)]))
            lexicon = (words.fingerprints() % np.uint64(ROWS)).astype(np.int64)
            for k in range(size):
                pulls[:, k] = np.bincount(lexicon, weights=error[:, k], minlength=ROWS + 1)
                for r in rows:
                    pulls[:, k] += np.bincount(r[words.starts[0] - 1:], weights=error[places, k], minlength=ROWS + 1)
            pulls[ROWS] = 0
            step = np.exp(model.transitions - model.transitions.max())
            tied = np.setdiff1d(np.arange(len(chain) - 1), first[1:-1] - 1)  # words whose next one is in the same chain
            pair = found[tied][:, :, None] * step * found[tied + 1][:, None, :]  # two neighbours' probabilities, tied by the transitions
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            turn = truth[tied].T @ truth[tied + 1] - pair.sum(axis=0)
            pulls, turn = pulls / len(starts), turn / len(starts)
            grown += pulls ** 2
            grown_steps += turn ** 2
            model.weights += (0.3 * pulls / np.sqrt(grown)).astype(np.float32)
            model.transitions += 0.3 * turn / np.sqrt(grown_steps)
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on at most ``documents`` whole texts of each language, chosen by a hash of their id."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    names = [r.lang for r in rows.select("lang").distinct().collect()]  # a row per language
    texts, languages = [], []
    for name in sorted(names):
        last = rows.filter(F.col("lang") == name).select(F.xxhash64("id").alias("h")).orderBy("h").limit(documents).agg(F.max("h")).first()[0]
        some = rows.filter((F.col("lang") == name) & (F.xxhash64("id") <= last)).select("text").limit(documents).collect()
        texts += [r.text for r in some]
        languages += [name] * len(some)
    return fit(texts, languages)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every whole text; ``und`` and 0 where there is no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def function(texts):
            names, scores = shared.value.predict(texts)
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return function

    return map_texts(docs, make, "lang_pred string, score double", id_col, text_col)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model that has seen two thirds of them at most."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
