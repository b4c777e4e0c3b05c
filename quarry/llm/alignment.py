"""Align the tokens of a byte-level BPE with those of a SentencePiece model over the same texts.

Both tokenizers cut the same bytes.  Tokens whose byte ranges overlap belong
together, and a group ends where both have a token end.  Groups are found by
pointer jumping: every token points to the overlapping token that reaches
farthest to the right, and all pointers are doubled at once until each arrives
at the last token of its group.

How strongly two token ids belong together shows in how often they overlap in
the whole corpus.  Each task counts the pairs of a block of documents; only
distinct pairs per block are exchanged, never single occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import binaries, text_groups, texts_of
from quarry.llm.tokens import PieceEncoder
from quarry.session import stored

_PIECES = 1 << 19

#: Bytes that a byte-level BPE writes as the character of the same number; the others follow from 256 on.
_SHOWN = (*range(33, 127), *range(161, 173), *range(174, 256))
_BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, of_id: list[bytes]) -> None:
        self._data = np.frombuffer(b"".join(of_id), dtype=np.uint8)
        self.length = np.fromiter(map(len, of_id), dtype=np.int64, count=len(of_id))
        self._start = np.cumsum(self.length) - self.length

    def join(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        ends = np.cumsum(length)
        return self._data[np.repeat(self._start[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class BytePieces(PieceEncoder):
    """A byte-level BPE file of the ``tokenizers`` library, without special tokens."""

    def __init__(self, path: str, capacity: int = _PIECES) -> None:
        super().__init__(path, capacity, plain=True)
        names = (self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size()))
        self.bytes = TokenBytes([bytes(map(_BYTE_OF.get, n)) if set(n) <= _BYTE_OF.keys() else b"" for n in names])


class SentencePieces(PieceEncoder):
    """A SentencePiece model; texts begin with the space that the model itself would add."""

    def __init__(self, path: str, capacity: int = _PIECES) -> None:
        super().__init__(path, capacity)

        def read(i: int) -> bytes:
            name = self._model.id_to_piece(i)
            if self._model.is_byte(i):
                return bytes([int(name[1:-1], 16)])
            return name.replace("▁", " ").encode()

        self.bytes = TokenBytes(list(map(read, range(self._model.get_piece_size()))))

    def _load(self, path: str, plain: bool) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)

    def _ids_of(self, pieces: list[str]) -> list[list[int]]:
        return self._model.encode([p[1:] for p in pieces], num_threads=1)


@lru_cache(maxsize=1)
def _encoders(byte_file: str, piece_file: str) -> tuple[BytePieces, SentencePieces]:
    return BytePieces(byte_file), SentencePieces(piece_file)


def _ends_before(ends: np.ndarray) -> np.ndarray:
    """For every byte up to one past the last end, how many of the ascending ends lie before it."""
    marks = np.zeros(int(ends[-1]) + 2 if len(ends) else 1, dtype=np.int32)
    marks[ends + 1] = 1
    return np.cumsum(marks, dtype=np.int32)


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of two tokenizers, given by where they end, the last token of ``b`` in their group.

    Both cut the same bytes, so their last ends are equal.
    """
    to_b, beyond, own = len(a) + _ends_before(b)[a], _ends_before(a)[b], np.arange(len(a), len(a) + len(b))
    pointer = np.concatenate([to_b, np.where(a[beyond] > b, beyond, own)])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer[: len(a)] - len(a), pointer[len(a) :] - len(a)
        pointer = farther


@lru_cache
def _decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of 0 to ``count`` - 1 as rows of characters, and which of them are in use."""
    digits = np.arange(count)[:, None] // 10 ** np.arange(len(str(count)) - 1, -1, -1) % 10
    used = np.maximum.accumulate(digits > 0, axis=1)
    used[:, -1] = True
    return (digits + 48).astype(np.uint8), used


def _written(ids: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal with a mark behind it, in rows of characters, and which of them are in use."""
    digits, used = _decimals(1 << 17)
    return np.column_stack([digits[ids], mark.astype(np.uint8)]), np.column_stack([used[ids], mark > 0])


class Aligned(NamedTuple):
    """Aligned tokens of several texts: counts per text, written groups, and both ids of each link in order."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    link_a: np.ndarray
    link_b: np.ndarray


def align(texts: list[str], byte_file: str, piece_file: str) -> Aligned:
    """Align the tokens of ``texts``; a text that is empty or that a tokenizer changes has none."""
    encoder_a, encoder_b = _encoders(byte_file, piece_file)
    spaced = [" " + t for t in texts]
    (ids_a, n_a), (ids_b, n_b) = encoder_a.encode_all(spaced), encoder_b.encode_all(spaced)
    sizes = np.array([len(t.encode()) for t in spaced], dtype=np.int64)
    whole = np.frombuffer("".join(spaced).encode(), dtype=np.uint8)
    good = sizes > 1
    for encoder, ids, counts in ((encoder_a, ids_a, n_a), (encoder_b, ids_b, n_b)):
        joined = encoder.bytes.join(ids)
        if np.array_equal(joined, whole):
            continue
        ends = np.append(0, np.cumsum(encoder.bytes.length[ids]))[np.append(0, np.cumsum(counts))]
        at = np.append(0, np.cumsum(sizes))
        good &= [np.array_equal(joined[ends[i] : ends[i + 1]], whole[at[i] : at[i + 1]]) for i in range(len(texts))]
    ids_a, ids_b = ids_a[np.repeat(good, n_a)].astype(np.int64), ids_b[np.repeat(good, n_b)].astype(np.int64)
    n_a, n_b = n_a * good, n_b * good

    end_a, end_b = np.cumsum(encoder_a.bytes.length[ids_a]), np.cumsum(encoder_b.bytes.length[ids_b])
    last_a, last_b = group_ends(end_a, end_b)
    borders = np.cumsum(sizes * good)

    def per_text(ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, borders, "right"), prepend=0)

    closes_a, closes_b = (np.append(last[1:] != last[:-1], True)[: len(last)] for last in (last_a, last_b))
    ends_text = np.isin(end_b, borders)
    # Where a group ends its last token is followed by | or ;, at the end of a text by nothing.
    written_a, used_a = _written(ids_a, np.where(closes_a, ord("|"), ord(",")))
    written_b, used_b = _written(ids_b, np.where(ends_text, 0, np.where(closes_b, ord(";"), ord(","))))
    # A token of b comes after all of a's tokens in its own and earlier groups.
    from_b = np.zeros(len(ids_a) + len(ids_b), dtype=bool)
    from_b[np.arange(len(ids_b)) + _ends_before(end_a)[end_b[last_b] + 1]] = True
    used, written = np.empty((len(from_b), used_a.shape[1]), dtype=bool), np.empty((len(from_b), used_a.shape[1]), dtype=np.uint8)
    used[from_b], used[~from_b], written[from_b], written[~from_b] = used_b, used_a, written_b, written_a
    letters = written[used].tobytes()
    tokens = np.cumsum(n_a + n_b)
    cuts = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, tokens)].tolist()

    either = np.zeros(int(borders[-1]) + 1 if len(borders) else 0, dtype=bool)
    either[end_a] = either[end_b] = True
    cells = np.flatnonzero(either)  # what lies between two ends is one overlap
    return Aligned(
        n_a, n_b, per_text(end_b[closes_b]), per_text(cells), [letters[s:e] for s, e in zip(cuts, cuts[1:])],
        ids_a[_ends_before(end_a)[cells]], ids_b[_ends_before(end_b)[cells]],
    )


def align_rows(part: pa.RecordBatch, byte_file: str, piece_file: str) -> Aligned:
    """Align the texts of a batch, few at a time: the work takes some hundred times their memory, the result little."""
    found = zip(*(align(texts_of(few), byte_file, piece_file) for few in text_groups([part], 1 << 17)))
    return Aligned(*(np.concatenate(c) if isinstance(c[0], np.ndarray) else list(chain.from_iterable(c)) for c in found))


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id`` and ``groups`` of every row of ``docs``, such as ``11,12|7;13|8,9``.

    Groups follow the text; each lists the ids of the byte-level tokenizer, then
    those of the SentencePiece model.  A text that is null, empty or changed by
    a tokenizer has no groups.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches):
            groups = [g.decode() for g in align_rows(part, byte_file, piece_file).groups]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "groups": pa.array(groups, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, groups string")


def link_strength(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How well the tokens of each document fit the pairs that are usual in the whole corpus.

    A link is a pair of overlapping tokens; its count is the number of links
    between the same two ids in all of ``docs``.  Returns per row ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links with the
    highest count of their SentencePiece id, ties included), ``count_sum`` and
    ``groups_sha256`` (of what :func:`token_groups` gives; empty without
    tokens).  Rows without tokens have zeros.
    """
    numbers = ("n_a", "n_b", "n_groups", "n_links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in text_groups(batches):
            found = align_rows(part, byte_file, piece_file)
            place, pairs = pd.factorize(found.link_a << 32 | found.link_b)
            times = np.bincount(place, minlength=len(pairs))
            documents = {
                "doc_id": part.column("doc_id"), **{n: pa.array(getattr(found, n), pa.int64()) for n in numbers},
                "groups_sha256": pa.array([sha256(g).hexdigest() if g else "" for g in found.groups], pa.string()),
                "links": binaries(place.astype("<i4"), np.cumsum(found.n_links)),
            }
            usual = {"place": pa.array(np.arange(len(pairs), dtype=np.int32)), "pair": pa.array(pairs, pa.int64()), "times": pa.array(times, pa.int64())}
            for columns, size in ((documents, len(part)), (usual, len(pairs))):
                known = {"block": pa.array(np.full(size, block)), **columns}
                yield pa.RecordBatch.from_arrays([known.get(f.name, pa.nulls(size, f.type)) for f in arrow], schema=arrow)
            block += 1

    def judge(documents: pa.Table, known: pa.Table) -> pa.Table:
        _encoders.cache_clear()  # a worker that encoded before needs its memory for other things now
        values = np.zeros((2, len(known)), dtype=np.int64)
        values[:, known.column("place").to_numpy()] = known.column("best").to_numpy(), known.column("count").to_numpy()
        links = np.frombuffer(b"".join(documents.column("links").to_pylist()), dtype="<i4")
        ends = np.append(0, np.cumsum(documents.column("n_links").to_numpy()))
        best, total = (np.diff(np.append(0, np.cumsum(v[links]))[ends]) for v in values)
        added = {"n_best": pa.array(best), "count_sum": pa.array(total), "groups_sha256": documents.column("groups_sha256")}
        return pa.table({n: documents.column(n) for n in ("doc_id", *numbers)} | added)

    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, place int, pair long, times long"
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(","))])
    # A block's documents and pairs are rows of their own: Spark handles thousands of rows at a time, so each must be small.
    blocks = stored(docs.select("doc_id", "text").mapInArrow(count, schema), "aligned")
    pairs = blocks.filter("pair IS NOT NULL").select("block", "place", "pair", "times")
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    known = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", (F.col("count") == highest).cast("int"))
    placed = pairs.select(F.col("block").alias("of_block"), "place", "pair").join(known, "pair").select("of_block", "place", "count", "best")
    documents = blocks.filter("links IS NOT NULL").select("block", "doc_id", *numbers, "groups_sha256", "links")
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    # One block at a time is in a worker's memory, and its size bounds its links and pairs.
    return documents.groupBy("block").cogroup(placed.groupBy("of_block")).applyInArrow(judge, result)
