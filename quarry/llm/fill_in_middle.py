"""Turn documents into fill-in-the-middle examples: a text's middle moves behind its end.

Where a text is cut is drawn in tokens: runs of the letters A-Z and a-z, and
single other characters.  Corpora repeat long passages, so texts are not counted
token by token each time.  They are cut into chunks wherever a hash of the last
sixteen bytes says so; equal passages thus give equal chunks, wherever they stand.
A chunk's summary is its number of tokens and whether it begins and ends with a
letter; summaries are kept in a cache under the chunk's content, so a hit means
equal bytes.  Joining two chunks adds their counts, less one if a run of letters
crosses the border.  The counts up to each chunk lead to the one that holds a
cut, and only that chunk is looked at closely.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import text_groups, texts_of

#: What stands before the prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_TOKEN = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*")
_LETTERS = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_WINDOW = 16
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def chunk_ends(data: bytes, bits: int = 9) -> list[int]:
    """Where chunks of 2 ** ``bits`` bytes on average end, decided by the bytes before each end alone."""
    if len(data) <= _WINDOW:
        return [len(data)] if data else []
    eight = np.ndarray((len(data) - 8,), dtype="<u8", buffer=data, strides=(1,))  # eight bytes from every position
    hit = (eight[:-8] * _FACTORS[0] + eight[8:] * _FACTORS[1]) >> np.uint64(64 - bits) == 0
    hit[1:] &= ~hit[:-1]  # a run of one character gives one end, not one for each
    ends = np.flatnonzero(hit) + _WINDOW
    following = np.frombuffer(data, dtype=np.uint8)[ends]
    return [*ends[following & 0xC0 != 0x80].tolist(), len(data)]  # never inside a character


class ChunkCounts:
    """Token counts of chunks, remembered for up to ``capacity`` bytes of them."""

    def __init__(self, capacity: int = 1 << 26) -> None:
        self._capacity = capacity
        self._used = 0
        self._known: dict[bytes, tuple[int, bool, bool]] = {}

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """The number of tokens of a chunk, and whether it begins and ends with a letter."""
        found = self._known.get(chunk)
        if found is None:
            found = len(_TOKEN.findall(chunk)), chunk[0] in _LETTERS, chunk[-1] in _LETTERS
            self._used += len(chunk) + 200
            if self._used > self._capacity:
                self._known.clear()
                self._used = len(chunk) + 200
            self._known[chunk] = found
        return found


class TokenPlaces:
    """Finds the tokens of one text by the counts of its chunks."""

    def __init__(self, data: bytes, counts: ChunkCounts) -> None:
        self._data = data
        self._ends = chunk_ends(data)
        self._starts = [0, *self._ends[:-1]]
        found = [counts.summary(data[s:e]) for s, e in zip(self._starts, self._ends)]
        self._crossed = [False, *(a[2] and b[1] for a, b in zip(found, found[1:]))]
        self._tokens = list(accumulate(f[0] - crossed for f, crossed in zip(found, self._crossed)))
        self.count = self._tokens[-1] if found else 0

    def start(self, token: int) -> int:
        """The byte where a token begins, or the end of the text if there are only so many."""
        if token >= self.count:
            return len(self._data)
        chunk = bisect_left(self._tokens, token + 1)
        inside = token - (self._tokens[chunk - 1] if chunk else 0) + self._crossed[chunk]
        for i, match in enumerate(_TOKEN.finditer(self._data, self._starts[chunk], self._ends[chunk])):
            if i == inside:
                return match.start()
        raise AssertionError("a chunk has fewer tokens than its summary says")


def rearrange(doc_id: int | None, text: str, seed: int, counts: ChunkCounts) -> tuple[int, str, str, int | None, int | None]:
    """Tokens, form, output, and characters of prefix and middle of one document."""
    data = text.encode()
    places = TokenPlaces(data, counts)
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, kept, order = (int.from_bytes(drawn[i : i + 4]) for i in (0, 4, 8, 12))
    if not data or kept % 100 >= 90 or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return places.count, "plain", text, None, None
    a, b = sorted(places.start(h % (places.count + 1)) for h in (first, second))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if order % 100 < 20:
        form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return places.count, form, output.decode(), len(prefix.decode()), len(middle.decode())


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearranged texts of ``docs`` (``doc_id``, ``text``), one row for each row.

    Nine in ten documents are cut at two places drawn from ``seed`` and their
    id.  Four in five of these become ``<P>prefix<S>suffix<M>middle`` (``form``
    psm), the others ``<S>suffix<P>prefix<M>middle`` (spm).  The rest stay as
    they are (plain), as do empty texts and texts that hold one of the marks.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``output``, ``prefix_chars``
    and ``middle_chars`` (null if plain).  A null text is empty.  Rows that
    share an id are cut at the same share of their tokens, those without an id
    too.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for part in text_groups(batches):
            rows = [rearrange(i, t, seed, counts) for i, t in zip(part.column("doc_id").to_pylist(), texts_of(part))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    names = ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"
    )


def restored(form: Column, output: Column) -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    prefix, suffix, middle = (F.lit(m.decode()) for m in (PREFIX, SUFFIX, MIDDLE))
    before, last = F.split_part(output, middle, F.lit(1)), F.split_part(output, middle, F.lit(2))
    psm = F.concat(F.split_part(F.split_part(before, suffix, F.lit(1)), prefix, F.lit(2)), last, F.split_part(before, suffix, F.lit(2)))
    spm = F.concat(F.split_part(before, prefix, F.lit(2)), last, F.split_part(F.split_part(before, prefix, F.lit(1)), suffix, F.lit(2)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
