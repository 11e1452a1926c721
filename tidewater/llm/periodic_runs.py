"""Stretches of text that repeat themselves over and over, found by block convolution.

A run is a stretch of words with smallest period ``q`` that is at least ``max(MIN_WORDS, 3 * q)``
words long and that no neighbouring word extends. Whatever its place, it contains a whole block of
the grid with ``B`` words, where ``B <= q < 2 * B``, together with that block's copy ``q`` words on. So for
each dyadic scale ``B`` the sum of squared differences between every block and the text at each
distance is computed by a number-theoretic transform. The sums are exact integers modulo a prime:
a true copy always gives zero, and the extension that follows throws out any other zero.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts

MIN_WORDS, MIN_PERIODS = 24, 3
#: 7 * 2**20 + 1, with the generator 3; sums of 64 products of residues stay exact in 64-bit floats.
PRIME, GENERATOR = 7_340_033, 3
FIRST_BLOCK, LAST_BLOCK, RADIX = 8, 1 << 18, 64


def _reduced(x: np.ndarray) -> np.ndarray:
    """Residues nearest to zero; changes ``x``."""
    x -= np.rint(x * (1.0 / PRIME)) * PRIME
    return x


@cache
def _powers(size: int, rows: int, columns: int, back: bool) -> np.ndarray:
    """``root ** (row * column)`` for a root of unity of order ``size``, or for its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // size * (size - 1 if back else 1), PRIME)
    powers = np.ones(size, dtype=np.int64)
    for k in range(1, size):
        powers[k] = powers[k - 1] * root % PRIME
    return _reduced(powers[np.outer(np.arange(rows), np.arange(columns)) % size].astype(np.float64))


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the frequencies come in the order of ``frequencies``."""
    size = x.shape[1]
    if size <= RADIX:
        return _reduced(x @ _powers(size, size, size, False))
    rest = size // RADIX
    y = _reduced(_powers(RADIX, RADIX, RADIX, False) @ x.reshape(-1, RADIX, rest))
    y = _reduced(y * _powers(size, RADIX, rest, False))
    return transform(y.reshape(-1, rest)).reshape(x.shape)


def inverse(x: np.ndarray) -> np.ndarray:
    """Undo ``transform``, but for a factor of the row length."""
    size = x.shape[1]
    if size <= RADIX:
        return _reduced(x @ _powers(size, size, size, True))
    rest = size // RADIX
    y = _reduced(inverse(x.reshape(-1, rest)).reshape(-1, RADIX, rest) * _powers(size, RADIX, rest, True))
    return _reduced(_powers(RADIX, RADIX, RADIX, True) @ y).reshape(x.shape)


@cache
def frequencies(size: int) -> np.ndarray:
    """Frequency at each place of a transformed row."""
    if size <= RADIX:
        return np.arange(size)
    return (np.arange(RADIX)[:, None] + RADIX * frequencies(size // RADIX)).ravel()


def copies(words: np.ndarray, block: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of the grid that occur again ``window * block`` up to ``(window + 1) * block - 1`` words on.

    Returns the first word of each such block and the distance; a few may be no copies.
    """
    blocks, size = len(words) // block, 2 * block
    grid = np.zeros((blocks + window + 2, size))
    padded = np.zeros((blocks + window + 2) * block)
    padded[:len(words)] = words
    _reduced(padded)
    grid[:, :block] = padded.reshape(-1, block)
    spectrum, order = transform(grid), frequencies(size)
    place = np.argsort(order)
    mirrored = spectrum[:blocks, place[-order % size]]
    ahead = spectrum[window:window + blocks] + np.where(order % 2, -1.0, 1.0) * spectrum[window + 1:window + blocks + 1]
    products = inverse(_reduced(mirrored * _reduced(ahead)))[:, :block]
    squares = np.r_[0.0, np.cumsum(_reduced(padded * padded))]
    begin = np.arange(blocks) * block
    at = begin[:, None] + window * block + np.arange(block)
    of_window = squares[np.minimum(at + block, len(padded))] - squares[np.minimum(at, len(padded))]
    scale = float(pow(size, -1, PRIME))
    differences = (squares[begin + block] - squares[begin])[:, None] + of_window - 2 * _reduced(products * scale)
    row, shift = np.nonzero(_reduced(differences) == 0)
    return begin[row], window * block + shift


def _reach(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around word ``at`` in which words ``distance`` apart are equal."""
    end, step = at, 64
    while end + distance < len(words):
        same = words[end:end + step][:len(words) - distance - end] == words[end + distance:end + distance + step]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + len(same), 2 * step
    start, step = at, 64
    while start:
        low = max(0, start - step)
        same = words[low:start] == words[low + distance:start + distance]
        if not same.all():
            start -= int(same[::-1].argmin())
            break
        start, step = low, 2 * step
    return start, end + distance if end > start else start


class _Runs:
    """Runs of one text, found in the order of their periods."""

    def __init__(self, words: np.ndarray):
        self.words, self.found = words, {}

    def seed(self, begins: np.ndarray, distances: np.ndarray, block: int) -> None:
        """Extend copies, given by ascending place; a multiple of a known period inside its run is nothing new."""
        new = np.ones(len(begins), dtype=bool)
        if self.found:
            reach = np.searchsorted(begins, np.array(list(self.found)))
            for (low, high), ((_, end), period) in zip(reach.tolist(), self.found.items()):
                if low < high:
                    new[low:high] &= (begins[low:high] + distances[low:high] + block > end) | (distances[low:high] % period != 0)
        order = np.lexsort((begins[new], distances[new]))
        last, done = 0, 0
        for begin, distance in zip(begins[new][order].tolist(), distances[new][order].tolist()):
            if distance == last and begin < done:
                continue
            start, end = _reach(self.words, begin, distance)
            last, done = distance, max(end - distance, begin + 1)
            if end - start >= max(MIN_WORDS, MIN_PERIODS * distance):
                self.found.setdefault((start, end), distance)


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run in each text, given as numbers that stand for its words."""
    runs = [_Runs(text) for text in texts]
    block = FIRST_BLOCK
    while True:
        shortest = MIN_WORDS if block == FIRST_BLOCK else MIN_PERIODS * block
        chosen = [k for k, text in enumerate(texts) if len(text) >= shortest]
        if not chosen:
            break
        words = np.concatenate([texts[k] for k in chosen])
        starts = np.cumsum([0, *(len(texts[k]) for k in chosen)])
        longest = max(len(texts[k]) for k in chosen) // MIN_PERIODS
        # The first scale also takes all shorter periods, the last one all longer ones.
        windows = range(0 if block == FIRST_BLOCK else 1, 2 if block < LAST_BLOCK else longest // block + 1)
        for window in windows:
            begins, distances = copies(words, block, window)
            owner = np.searchsorted(starts, begins, side="right") - 1
            inside = (distances > 0) & (begins + distances + block <= starts[owner + 1])
            begins, distances, owner = begins[inside], distances[inside], owner[inside]
            cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True]) if len(owner) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                runs[chosen[owner[a]]].seed(begins[a:b] - starts[owner[a]], distances[a:b], block)
        if block == LAST_BLOCK:
            break
        block *= 2
    return [sorted((start, end - start, period) for (start, end), period in r.found.items()) for r in runs]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single blanks, without those that follow the first period of any run."""
    parts, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        parts += words[at:start]
        at = max(at, end)
    return b" ".join(parts + words[at:])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every whole text and the text without their repetitions.

    Returns ``id_col``, ``runs`` (array of ``start``, ``length`` and ``period`` in words, by start, then
    period) and ``collapsed``, where each run keeps its first period and single blanks part the words.
    Words are what stands between blanks, in their given case. Null and empty texts have no
    runs and collapse to the empty text. Repeated rows, and rows without an id, return as they came.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def make():
        def function(texts):
            words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
            numbers = []
            for text in words:
                last = dict(zip(text, range(len(text))))
                numbers.append(np.fromiter(map(last.__getitem__, text), np.int64, len(text)))
            runs = find_runs(numbers)
            rows = [[{"start": a, "length": b, "period": c} for a, b, c in found] for found in runs]
            return [pa.array(rows, pa.list_(run)), pa.array(map(collapse, words, runs), pa.binary()).cast(pa.string())]

        return function

    return map_texts(docs, make, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", id_col, text_col)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Of two runs the one with the greater length / period comes first, compared without rounding.
    exact = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: (F.when(exact(a, b) != 0, F.signum(exact(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                          .otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    best = F.get(F.array_sort("runs", order), 0)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
