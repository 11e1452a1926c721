"""Words of many texts at once, as places in one array of bytes."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Odd multiplier of the rolling word fingerprint.
_BASE = np.uint64(0x9E3779B97F4A7C15)


class WordBytes:
    """The words `[^\\x20\\x09-\\x0D]+` of ``texts``, with A-Z lower-cased.

    ``data`` holds all texts, each between blanks; word k spans ``starts[k]:ends[k]``, and the words
    of text i are number ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: list[str]):
        encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
        self.data = np.frombuffer(b" " + b"".join(x + b" " for x in encoded).translate(LOWER), dtype=np.uint8)
        blank = _BLANK[self.data]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        places = 1 + np.cumsum([0, *(len(x) + 1 for x in encoded)])
        self.first = np.searchsorted(self.starts, places)

    def __len__(self) -> int:
        return len(self.starts)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit fingerprint of each word's bytes."""
        if not len(self):
            return np.zeros(0, dtype=np.uint64)
        place = np.arange(len(self.data)) - np.repeat(np.r_[0, self.starts], np.diff(np.r_[0, self.starts, len(self.data)]))
        powers = np.cumprod(np.full(int((self.ends - self.starts).max()) + 1, _BASE))
        values = (self.data.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, len(powers) - 1)]
        values[_BLANK[self.data]] = 0
        return scrambled(np.add.reduceat(values, self.starts))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
