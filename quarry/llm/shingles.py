"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
word's hash is taken from running sums over the whole buffer, so there is no
step per word or character in Python.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(1 << (count - 1).bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any stretches of one byte buffer; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        weighed = (data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data))
        self._total = np.concatenate([[np.uint64(0)], np.cumsum(weighed)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the bytes from each start to each end."""
        return mix((self._total[end] - self._total[start]) * _power(_INVERSE, len(self.data))[start])


class Words(Spans):
    """The words of many texts: where each starts and ends in one buffer of lower-cased bytes.

    ``outside`` marks the 256 byte values that separate words.
    """

    def __init__(self, texts: list[str], outside: np.ndarray = _SPACE) -> None:
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        super().__init__(_LOWER[np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)])
        edges = np.flatnonzero(np.diff(~outside[self.data], prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.text_start = np.cumsum([0, *(len(r) + 1 for r in raw)])
        self.counts = np.diff(np.searchsorted(self.start, self.text_start))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and how many words each text has."""
    words = Words(texts)
    return words.hashes(words.start, words.end), words.counts


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    sets = []
    for end, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
        own, k = hashes[end - n : end], min(n, words)
        if n:
            joined = np.full(n - k + 1, k, dtype=np.uint64)
            for i in range(k):
                joined = joined * np.uint64(_BASE) + own[i : n - k + 1 + i]
            own = np.unique(mix(joined))
        sets.append(own)
    return sets
