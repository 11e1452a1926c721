"""Byte-pair encoding as a streaming transducer, and decoding back to text.

For every prefix of a word exactly one last token is possible: the one that stays unmerged
next to the last token of the prefix before it. The encoder keeps that token for each
position. Whatever follows, the next token begins within the longest piece of the merge
list, so tokens that all those positions share are final: they are emitted and forgotten,
and memory stays constant however long a word is. Words repeat, so each task remembers the
ids of those it has seen, up to a fixed number.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import map_texts, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words remembered by one task, and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 600_000, 40

#: Words in texts within Latin-1, where Python's own engine is faster: letters, one digit, other marks.
_LATIN_LETTERS = "a-zªµºß-öø-ÿ"
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN_LETTERS}]+|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0{_LATIN_LETTERS}0-9²³¹¼-¾]+")
_BEYOND_LATIN = re.compile("[^\x00-\xff]")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, mapped back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Pieces, merges and special tokens of a tokenizer file whose words are lower-cased and end-marked."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.end = spec["model"]["end_of_word_suffix"]
        self.words = self._words_pattern(spec)
        letters = byte_letters()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.texts = [""] * (max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for piece, number in spec["model"]["vocab"].items():
            self.texts[number] = piece
            last = piece.endswith(self.end)
            key = bytes(letters[c] for c in (piece.removesuffix(self.end) if last else piece))
            (self.final if last else self.inner)[key] = number
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, number in self.special.items():
            self.texts[number] = text
        vocab = spec["model"]["vocab"]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.bytes_of = {number: (key, last) for last, table in ((False, self.inner), (True, self.final)) for key, number in table.items()}
        #: What each id adds to a readable text.
        self.written = [text.encode() + b" " for text in self.texts]
        for number, (piece, last) in self.bytes_of.items():
            self.written[number] = piece + b" " * last
        #: Bytes that decide a token: no piece reaches further ahead.
        self.lookahead = max(map(len, [*self.inner, *self.final]))

    @staticmethod
    def _words_pattern(spec):
        import regex

        split = spec["pre_tokenizer"]["pretokenizers"][0]
        return regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.fits: dict[tuple[int, int], bool] = {}
        self.known = _Words(self)
        self.marks = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a few symbols, the earliest in the list first."""
        symbols = list(symbols)
        while len(symbols) > 1:
            best = min(((self.v.merges[pair][0], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.v.merges), default=None)
            if best is None:
                break
            k = best[1]
            symbols[k:k + 2] = [self.v.merges[symbols[k], symbols[k + 1]][1]]
        return symbols

    def symbols(self, token: int) -> list[int]:
        piece, last = self.v.bytes_of[token]
        singles = [self.v.inner[piece[k:k + 1]] for k in range(len(piece))]
        return [*singles[:-1], self.v.final[piece[-1:]]] if last else singles

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays as it is right after ``before`` (-1: at the word's start)."""
        pair = (before, token)
        if (fits := self.fits.get(pair)) is None:
            if len(self.fits) >= 1_000_000:
                self.fits.clear()
            head = [] if before < 0 else self.symbols(before)
            fits = self.fits[pair] = self.merged([*head, *self.symbols(token)]) == [*([] if before < 0 else [before]), token]
        return fits

    def word(self, word: bytes) -> bytes:
        """Ids of one word."""
        ids = self._search(word) if len(word) <= self.v.lookahead else self._stream(word)
        return np.array(ids, dtype="<u4").tobytes()

    def _search(self, word: bytes) -> list[int]:
        """Tokens of a word that lies within the lookahead: the longest piece that fits, stepping back at a dead end."""
        inner, final, fits, n = self.v.inner, self.v.final, self.fits, len(word)
        path: list[int] = []
        begins: list[int] = []
        begin, before, end = 0, -1, n
        while True:
            while end > begin:
                token = (final if end == n else inner).get(word[begin:end])
                if token is not None and (fits.get((before, token)) or self.follows(before, token)):
                    break
                end -= 1
            if end > begin:
                path.append(token)
                begins.append(begin)
                if end == n:
                    return path
                before, begin, end = token, end, n
            elif path:
                end, begin = begin - 1, begins.pop()
                path.pop()
                before = path[-1] if path else -1
            else:
                raise ValueError(f"the pieces do not cover {word!r}")

    def _stream(self, word: bytes) -> list[int]:
        """Tokens of a longer word, emitted as soon as nothing that follows can change them."""
        inner, reach, n = self.v.inner, self.v.lookahead, len(word)
        out: list[int] = []
        base, last, start = 0, [-1], [0]  # for each prefix that is still open: its last token, where that begins
        for end in range(1, n + 1):
            table = self.v.final if end == n else inner
            for begin in range(max(base, end - reach), end):
                token = table.get(word[begin:end])
                if token is not None and self.follows(last[begin - base], token):
                    break
            else:
                raise ValueError(f"no token ends at byte {end} of {word[:80]!r}")
            last.append(token)
            start.append(begin)
            if len(last) > 8 * reach:
                base, last, start = self._settle(base, last, start, out)
        return out + self._path(base, last, start, n)

    @staticmethod
    def _path(base, last, start, end) -> list[int]:
        path = []
        while end > base:
            path.append(last[end - base])
            end = start[end - base]
        return path[::-1]

    def _settle(self, base, last, start, out):
        """Emit the tokens that every prefix a later token can start from has in common."""
        top = base + len(last) - 1
        open_ends = set(range(top - self.v.lookahead + 1, top + 1))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(start[latest - base])
        (sure,) = open_ends
        out += self._path(base, last, start, sure)
        return sure, last[sure - base:], start[sure - base:]

    def text(self, text: str) -> bytes:
        """Ids of a whole text; the marks of special tokens count as those tokens."""
        if self.marks is None or not self.marks.search(text):
            return self._plain(text)
        return b"".join(np.array([self.v.special[part]], dtype="<u4").tobytes() if part in self.v.special else self._plain(part)
                        for part in self.marks.split(text))

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = (self.v.words if _BEYOND_LATIN.search(text) else _LATIN_WORDS).findall(text)
        return b"".join(map(self.known.__getitem__, words))


class _Words(dict):
    """Ids of the words met so far; when full, the older half makes room."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.word(word.encode("utf-8", "surrogatepass"))
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                for old in list(islice(self, REMEMBERED // 2)):
                    del self[old]
            self[word] = ids
        return ids


class PieceDecoder:
    """Turns ids into text step by step; between steps it keeps only whether a blank is due.

    Tokenizer files without a decoder join the pieces as they are written, with one blank between.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.texts, self.begun = vocabulary.texts, False

    def feed(self, ids: list[int]) -> str:
        text = " ".join(map(self.texts.__getitem__, ids))
        text = " " + text if self.begun and ids else text
        self.begun = self.begun or bool(ids)
        return text


class WordDecoder:
    """Turns ids into readable words step by step: bytes become characters once they are complete."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.utf8 = vocabulary, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.v.written.__getitem__, ids)), final)


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def _encoder(source: str) -> Encoder:
    """An encoder for one task. The words it remembers go with it, so that idle Python workers hold only the vocabulary."""
    return Encoder(_vocabulary(source))


def load_encoder(spark: SparkSession, tokenizer: str | None = None, build=_encoder):
    """A function for tasks that gives the encoder of ``tokenizer``, a file on the driver's machine.

    The default is the 49k word vocabulary in the folder that TOKENIZER_DIR names. The file, a
    few MB of fixed size, is broadcast, so tasks need no copy of their own. ``build`` makes the
    encoder from the file's content.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())
    return lambda: build(source.value)


def round_trip(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
               readable: bool = False) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit numbers) and
    ``decoded``: the pieces as the vocabulary writes them, joined by blanks, or with ``readable``
    the words that they stand for. A null text counts as empty and has no ids; repeated rows repeat.
    """
    encoder_of = load_encoder(docs.sparkSession, tokenizer)

    def make():
        encoder = encoder_of()

        def decode(ids: bytes) -> str:
            decoder, numbers = (WordDecoder if readable else PieceDecoder)(encoder.v), np.frombuffer(ids, dtype="<u4")
            text = "".join(decoder.feed(numbers[k:k + 100_000].tolist()) for k in range(0, len(numbers), 100_000))
            return text + decoder.feed([], True) if readable else text

        def function(texts):
            ids = [encoder.text(text) for text in texts]
            return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(list(map(decode, ids)), pa.string())]

        return function

    return map_texts(docs, make, "n_tokens long, ids binary, decoded string", id_col, text_col)


def round_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Token count and fingerprints of the ids and of the decoded text of every document."""
    done = round_trip(read_table(spark, root, "documents"))
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
