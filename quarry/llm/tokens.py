"""Token ids of whole texts with a Hugging Face ``tokenizers`` file, fast enough for a corpus.

Text that is cut at a single space between two words can be encoded piece by
piece: pre-tokenizers that never join characters across white space give the
same ids for the pieces (each with its leading space) as for the whole.  Most
pieces of a corpus occur many times, so :class:`PieceEncoder` encodes a piece
once and finds it again by a 64-bit hash, for many texts at a time and without
making strings of them.  Its memory is bounded: when it is full, it keeps the
pieces that it met again.  A Python worker keeps its encoder from task to task.

Many tokenizers also part a letter from the punctuation behind it.  Their texts
are cut there too, as "word", "word," and "word." then share a piece.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from quarry.llm.shingles import Spans

_CHARS = 1 << 18
_LEARNED = 1 << 13
_JOINED = 1 << 8

_LETTER = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
# The second byte of an accented letter from À to ÿ; × and ÷ are between them.
_ACCENTED = np.isin(np.arange(256), [b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)])
_STOPS = ',.;:!?)"#$%&*/-'
_STOP = np.isin(np.arange(256), [*_STOPS.encode()])


class HashTable:
    """Places of 64-bit keys, looked up and added many at a time (linear probing)."""

    def __init__(self, bits: int = 16) -> None:
        self._keys = np.zeros(1 << bits, dtype=np.uint64)
        self._places = np.zeros(1 << bits, dtype=np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        mask, found = np.uint64(len(self._keys) - 1), np.full(len(keys), -1, dtype=np.int32)
        at, left = keys & mask, np.arange(len(keys))
        while len(left):
            there = self._keys[at]
            hit = there == keys[left]
            found[left[hit]] = self._places[at[hit]]
            on = ~hit & (there != 0)
            left, at = left[on], (at[on] + np.uint64(1)) & mask
        return found

    def keys(self) -> np.ndarray:
        """All keys, in the order of their places."""
        used, keys = self._keys != 0, np.empty(self.size, dtype=np.uint64)
        keys[self._places[used]] = self._keys[used]
        return keys

    def add(self, keys: np.ndarray) -> None:
        """Give new, distinct keys the next places in order."""
        places = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            old = self._keys != 0
            keys, places = np.concatenate([self._keys[old], keys]), np.concatenate([self._places[old], places])
            room = 1 << (2 * self.size).bit_length()
            self._keys, self._places = np.zeros(room, dtype=np.uint64), np.zeros(room, dtype=np.int32)
        mask = np.uint64(len(self._keys) - 1)
        at = keys & mask
        while len(keys):
            free = np.flatnonzero(self._keys[at] == 0)
            self._keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            mine = self._keys[at] == keys
            self._places[at[mine]] = places[mine]
            keys, places, at = keys[~mine], places[~mine], (at[~mine] + np.uint64(1)) & mask


class PieceEncoder:
    """Encodes texts with one tokenizer file, remembering up to ``capacity`` pieces.

    With ``plain``, the strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, capacity: int = 1 << 19, plain: bool = False) -> None:
        self._stops_apart = False
        self._load(path, plain)
        self._capacity = capacity
        self._forget()

    def _load(self, path: str, plain: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        added = " ".join(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        if (cutter := self._tokenizer.pre_tokenizer) and not re.search(f"[A-Za-z][{re.escape(_STOPS)}]", added):
            self._stops_apart = all([p for p, _ in cutter.pre_tokenize_str(f"ab{stop}")] == ["ab", stop] for stop in _STOPS)

    def _ids_of(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece.  Single words go through the tokenizer in lines of many, which takes far less time."""
        found: list[list[int]] = [[]] * len(pieces)
        single = [p[:1] == " " and p[1:].isalpha() for p in pieces]
        alone = [i for i, word in enumerate(single) if not word]
        words = [i for i, word in enumerate(single) if word]
        lines = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        joined = ["".join([pieces[i] for i in line]) for line in lines]
        for line, e in zip(lines, self._tokenizer.encode_batch(joined, add_special_tokens=False)):
            ids, of_word = e.ids, e.word_ids
            if not ids or of_word[-1] != len(line) - 1:
                alone += line  # the tokenizer parts some of these words
                continue
            ends = np.searchsorted(of_word, np.arange(len(line) + 1)).tolist()
            for i, start, end in zip(line, ends, ends[1:]):
                found[i] = ids[start:end]
        for i, e in zip(alone, self._tokenizer.encode_batch_fast([pieces[i] for i in alone], add_special_tokens=False)):
            found[i] = e.ids
        return found

    def _forget(self) -> None:
        self._table = HashTable()
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._start = np.zeros(1 << 16, dtype=np.int64)
        self._again = np.zeros(1 << 16, dtype=bool)

    def _make_room(self) -> None:
        """Forget the pieces that weren't met again, or all if too many were."""
        kept = np.flatnonzero(self._again[: self._table.size])
        if 2 * len(kept) > self._capacity:
            kept = kept[:0]
        keys, (ids, lengths) = self._table.keys()[kept], self._ids_at(kept)
        self._forget()
        self._add(keys, ids, lengths)

    def _ids_at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces at the given places, and how many each has."""
        source = self._start[place]
        length = self._start[place + 1] - source
        before = np.cumsum(length) - length
        return self._ids[np.repeat(source - before, length) + np.arange(length.sum())], length

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        # Few at a time: what a tokenizer returns takes far more memory than the ids.
        for at in range(0, len(pieces), _LEARNED):
            found = self._ids_of(pieces[at : at + _LEARNED])
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            self._add(keys[at : at + _LEARNED], np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum())), lengths)

    def _add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        known, size = self._table.size, self._table.size + len(keys)
        used = int(self._start[known])
        end = used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), end), dtype=np.uint32)])
        if size >= len(self._start):
            more = max(len(self._start), len(keys) + 1)
            self._start = np.concatenate([self._start, np.zeros(more, dtype=np.int64)])
            self._again = np.concatenate([self._again, np.zeros(more, dtype=bool)])
        self._ids[used:end] = ids
        self._start[known + 1 : size + 1] = used + np.cumsum(lengths)
        self._table.add(keys)

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts in one array of unsigned 32-bit integers, and how many each text has."""
        parts, at = [self._encode([])], 0
        while at < len(texts):
            size, first = 0, at
            while at < len(texts) and (at == first or size + len(texts[at]) <= _CHARS):
                size += len(texts[at])
                at += 1
            parts.append(self._encode(texts[first:at]))
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not texts:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        raw = [t.encode() for t in texts]
        # A zero byte before each text keeps the texts apart.
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", dtype=np.uint8)
        begin = np.cumsum([1, *(len(r) + 1 for r in raw)])
        space = data == 32
        gap = space | (data == 10) | (data == 0)
        cut = np.flatnonzero(space[1:-1] & ~gap[:-2] & ~gap[2:]) + 1
        if self._stops_apart:
            letter = _LETTER[data]
            letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
            cut = np.concatenate([cut, np.flatnonzero(letter[:-1] & _STOP[data[1:]]) + 1])
        # Texts with other white space, or with control characters, stay whole.
        plain = np.array([t.replace("\n", "").isprintable() for t in texts])
        if not plain.all():
            cut = cut[plain[np.searchsorted(begin, cut, "right") - 1]]
        start = np.sort(np.concatenate([begin[:-1], cut]))
        end = np.append(start[1:], begin[-1])
        first = np.searchsorted(start, begin[:-1])
        end[np.append(first[1:], len(start)) - 1] -= 1
        keys = Spans(data).hashes(start, end) | np.uint64(1 << 63)  # 0 marks free slots
        place = self._table.find(keys)
        new, at = np.unique(keys[place < 0], return_index=True)
        if self._table.size + len(new) > self._capacity:
            self._make_room()
            place = self._table.find(keys)
            new, at = np.unique(keys[place < 0], return_index=True)
        missing = np.flatnonzero(place < 0)
        self._again[place[place >= 0]] = True
        if len(missing):
            at, whole = missing[at], data.tobytes()
            self._learn(new, [whole[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            place[missing] = self._table.find(keys[missing])
        ids, length = self._ids_at(place)
        return ids, np.add.reduceat(length, first)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, which every worker must be able to open."""
    return PieceEncoder(path)
