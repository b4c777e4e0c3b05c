"""Pack tokenized documents into sequences of one length with little padding.

Every task packs its documents online and in bounded space.  Whole lengths of a
long document become sequences of their own.  The rest of a document, which is
shorter than a sequence, goes into the open window that it fills best; when it
fits none, the fullest window is emitted and a new one opened.  At the end of a
partition some windows are still open.  Their pieces are merged over groups of
partitions by placing the longest first, again where they fit best.

A document's pieces are cut only at multiples of the sequence length, so each
of its ids lies in exactly one piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder
from quarry.session import stored

_DOCS = 256
_MERGED = 1 << 62
#: Ids travel as text, because pandas rounds large ones next to a null.
_PIECES = "doc_id string, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Windows:
    """Open windows of ``length`` tokens, at most ``limit`` at a time (0: any number)."""

    def __init__(self, length: int, limit: int) -> None:
        self._length, self._limit = length, limit
        self._open: list[tuple[int, int, list]] = []  # free space, number, pieces; by free space
        self._opened = 0

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece into the window it fills best; returns a window that is thereby finished."""
        done = None
        at = bisect_left(self._open, (size,))
        if at < len(self._open):
            free, number, pieces = self._open.pop(at)
        else:
            if self._limit and len(self._open) == self._limit:
                done = self._open.pop(0)[2]
            free, number, pieces = self._length, self._opened, []
            self._opened += 1
        pieces.append((*piece, self._length - free))
        if free == size:
            # A new window is never full at once, so at most one window is finished here.
            return pieces
        insort(self._open, (free - size, number, pieces))
        return done

    def rest(self) -> list[list]:
        return [pieces for _, _, pieces in self._open]


def _rows(windows: list[tuple[int, list]]) -> pd.DataFrame:
    """One row per piece of finished windows given with their sequence ids."""
    rows = [(doc, start, ids, total, sequence, offset) for sequence, pieces in windows for doc, start, ids, total, offset in pieces]
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, open_windows: int = 64, merge_partitions: int = 64
) -> DataFrame:
    """Sequences of at most ``length`` tokens from ``doc_id`` and ``text``.

    Each document is its token ids followed by ``end_id``; a null text is
    empty, so it is ``end_id`` alone.  Returns one row per piece: ``doc_id``,
    ``start`` (the document's ids before it), ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Offsets of a sequence are gapless from 0.  Repeated rows are
    packed each for itself, and an empty table gives none.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode_all
        windows = Windows(length, open_windows)
        sequence = TaskContext.get().partitionId() << 32
        for pdf in batches:
            for at in range(0, len(pdf), _DOCS):
                part = pdf.iloc[at : at + _DOCS]
                ids, counts = encode([t if isinstance(t, str) else "" for t in part["text"]])
                ends = np.cumsum(counts)
                done = []
                for doc, end, count in zip(part["doc_id"], ends.tolist(), counts.tolist()):
                    own = np.append(ids[end - count : end], np.uint32(end_id)).astype("<u4")
                    whole = len(own) // length * length
                    done += [[(doc, i, own[i : i + length].tobytes(), len(own), 0)] for i in range(0, whole, length)]
                    if len(own) > whole:
                        finished = windows.place((doc, whole, own[whole:].tobytes(), len(own)), len(own) - whole)
                        if finished:
                            done.append(finished)
                if done:
                    yield _rows(list(enumerate(done, sequence))).assign(open=False)
                    sequence += len(done)
        if rest := windows.rest():
            yield _rows(list(enumerate(rest, sequence))).assign(open=True)

    def merge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        windows = Windows(length, 0)
        pdf = pdf.assign(size=pdf["ids"].str.len() // 4).sort_values(["size", "sequence_id", "offset"], ascending=False)
        done = []
        for row in pdf.itertuples():
            finished = windows.place((row.doc_id, row.start, row.ids, row.doc_tokens), row.size)
            if finished:
                done.append(finished)
        return _rows(list(enumerate(done + windows.rest(), _MERGED + (int(key[0]) << 32))))

    filled = stored(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(fill, _PIECES + ", open boolean"), "packed")
    group = F.floor(F.shiftright("sequence_id", 32) / merge_partitions)
    merged = filled.filter("open").drop("open").groupBy(group.alias("part_group")).applyInPandas(merge, _PIECES)
    return filled.filter("NOT open").drop("open").unionByName(merged).withColumn("doc_id", F.col("doc_id").cast("long"))
