"""What the encoders of whole texts keep in memory, and that their ids stay those of the tokenizer."""

from __future__ import annotations

import os
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.alignment import align, align_rows
from quarry.llm.texts import binaries
from quarry.llm.token_files import decode_documents, encode_documents
from quarry.llm.tokens import PieceEncoder

FOLDER = os.environ["TOKENIZER_DIR"]


class Lengths(PieceEncoder):
    """Gives each piece its length as its only id, and counts the pieces it is asked for."""

    asked = 0

    def _load(self, path, plain):
        pass

    def _ids_of(self, pieces):
        self.asked += len(pieces)
        return [[len(p)] * 4 for p in pieces]


def test_memory_stays_small_over_many_different_words():
    encoder = Lengths("")
    for first in range(0, 1_600_000, 20_000):
        encoder.encode_all([" ".join(map(str, range(first, first + 20_000)))])
    arrays = [a for part in (encoder, encoder._table) for a in vars(part).values() if isinstance(a, np.ndarray)]
    assert sum(a.nbytes for a in arrays) < 50 << 20


def test_a_full_encoder_keeps_the_words_it_met_again():
    encoder, usual = Lengths("", capacity=1000), " ".join(f"w{i}" for i in range(200))
    for i in range(50):
        ids, counts = encoder.encode_all([f"{usual} " + " ".join(f"x{i}-{j}" for j in range(100))])
        assert counts.tolist() == [1200] and ids[:4].tolist() == [2] * 4
    assert encoder.asked < 5000 + 3 * 200


def test_ids_next_to_punctuation_are_those_of_the_whole_text():
    # Made-up texts with names of special tokens inside.
    texts = ["don't, a<|endoftext|>b, it's.'s \u00e9,\u0301 x!!? (a) \"q\" U.S.A. 3.5,a  b ,c", "<|startoftext|>,a.", "", "word, word. Word; (word) word"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        for plain in (False, True):
            tokenizer = Tokenizer.from_file(f"{FOLDER}/{name}")
            tokenizer.encode_special_tokens = plain
            want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
            ids, counts = PieceEncoder(f"{FOLDER}/{name}", plain=plain).encode_all(texts)
            assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))


def test_rows_are_aligned_few_at_a_time():
    texts = [f"Text {i}: some words, then {i * i} more." * 50 for i in range(600)]
    files = (f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    whole, peaks = align(texts, *files), []
    for work in (lambda: align(texts, *files), lambda: align_rows(pa.RecordBatch.from_pydict({"text": texts}), *files)):
        tracemalloc.start()
        found = work()
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert all(np.array_equal(a, b) for a, b in zip(found, whole))
    assert 2 * peaks[1] < peaks[0]


def test_binary_columns_let_go_of_their_values():
    values = np.arange(6, dtype="<u4")
    alive, column = weakref.ref(values), binaries(values, np.array([2, 2, 6]))
    assert column.to_pylist() == [values[:2].tobytes(), b"", values[2:].tobytes()]
    del values, column
    assert alive() is None


def test_words_are_encoded_in_lines_of_many():
    encoder, calls = PieceEncoder(f"{FOLDER}/word_bpe_49k.json"), []
    tokenizer = encoder._tokenizer

    class Counted:
        def __getattr__(self, name):
            return lambda texts, **how: calls.extend(texts) or getattr(tokenizer, name)(texts, **how)

    encoder._tokenizer = Counted()
    # Made-up words; the tokenizer parts a letter from the mark behind it.
    text = "a " + " ".join(f"{a}{b}{a}\u00e9{end}" for a in "bcdfghklmn" for b in "aeiou" for end in ("", ".", "$$$", "&&"))
    ids, _ = encoder.encode_all([text])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and len(calls) < 10


def test_ranks_of_many_documents_come_back():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 3, 4], dtype=np.uint32)
    sizes = np.array([5, 0, 1, 3])
    control, control_ends, data, data_ends = encode_documents(ranks, sizes)
    assert control_ends.tolist() == [2, 2, 3, 4] and data_ends.tolist() == [9, 9, 13, 19]
    assert decode_documents(control, data, sizes).tolist() == ranks.tolist()
