"""Fingerprints of documents from the phrases a Lempel-Ziv compressor would find in them.

A text is cut from left to right: each phrase is the shortest stretch that is
not in the dictionary yet, and then joins it.  Texts that would compress well
together share many phrases.  A fingerprint keeps the ``SIZE`` smallest hashes
of the phrase set, from which :func:`likeness` estimates the share of phrases
that two texts have in common (standard error at most 0.045).

Every text is parsed to its end.  When the dictionary holds ``DICTIONARY``
phrases it starts afresh, which bounds a task's memory; the fingerprint covers
the phrases of all dictionaries.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shards import LOWEST, find_cuts, range_of
from quarry.llm.shingles import Spans
from quarry.llm.texts import text_groups, texts_of

SIZE = 128
DICTIONARY = 1 << 18
_STEP = 1 << 16


class Phrases:
    """The phrases of a text that may be given in several parts."""

    def __init__(self, text: str = "") -> None:
        self._known: set[str] = set()
        self._new: list[str] = []
        self._open = ""
        self._least = np.zeros(0, dtype=np.uint32)
        self.extend(text)

    def extend(self, text: str) -> None:
        for at in range(0, len(text), _STEP):
            known, phrase = self._known, self._open
            add, new = known.add, self._new.append
            for letter in text[at : at + _STEP]:
                phrase += letter
                if phrase not in known:
                    add(phrase)
                    new(phrase)
                    phrase = ""
            self._open = phrase
            if len(known) >= DICTIONARY:
                self.minima()
                self._known = set()

    def minima(self) -> np.ndarray:
        """The smallest hashes of all phrases so far, ascending."""
        if self._new:
            letters = np.frombuffer("".join(self._new).encode("utf-32-le", "surrogatepass"), dtype="<u4")
            ends = np.cumsum(np.fromiter(map(len, self._new), dtype=np.int64, count=len(self._new)))
            hashes = Spans(letters).hashes(np.append(0, ends[:-1]), ends) >> np.uint64(32)
            self._least = np.unique(np.concatenate([self._least, hashes.astype(np.uint32)]))[:SIZE]
            self._new = []
        return self._least

    def followed_by(self, text: str) -> Phrases:
        """The phrases of the text so far with another part behind it."""
        longer = Phrases()
        longer._least, longer._known, longer._open = self.minima(), self._known.copy(), self._open
        longer.extend(text)
        return longer


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of common phrases, from 0 to 1, of two arrays of minima; 1 if both are empty."""
    both = np.sort(np.concatenate([a, b]))
    repeated = np.append(both[1:] == both[:-1], False)
    union = len(both) - np.count_nonzero(repeated)
    if union > SIZE:  # only the smallest hashes of the union are known in full
        last = np.flatnonzero(~np.append(False, repeated[:-1]))[SIZE]
        repeated, union = repeated[:last], SIZE
    return float(np.count_nonzero(repeated)) / union if union else 1.0


def to_string(minima: np.ndarray) -> str:
    return b64encode(minima.astype("<u4").tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), dtype="<u4")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs`` (``doc_id``, ``text``).

    Equal texts have equal fingerprints.  That of a null or empty text is empty.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches):
            found = [to_string(Phrases(text).minima()) for text in texts_of(part)]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "fingerprint": pa.array(found, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, fingerprint string")


def _in_order_with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``guest`` in sorted partitions that descend by id from the last one to the first.

    Each partition ends with a guest: the document that follows its last one,
    and after the very last document the first.  Where to cut is found from ids
    and sizes alone, so texts are moved once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(LOWEST))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    cuts = find_cuts(docs.select(key.alias("k1"), F.lit(0).cast("long").alias("k2"), size.cast("long").alias("weight")), parts, 1, 0.05)
    ranged = docs.select("doc_id", "text", key.alias("key")).withColumn("range", range_of(F.col("key"), F.lit(0).cast("long"), cuts))
    # One row per range: its highest document is the guest of the next range above it, or of the lowest.
    tops = ranged.groupBy("range").agg(F.max("key").alias("top"))
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    hosts = F.broadcast(tops.select("top", above.alias("host")))
    placed = ranged.join(hosts, F.col("key") == F.col("top"), "left")
    own, visit = F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))
    places = F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, visit))).alias("place")
    dealt = placed.select("doc_id", "text", "key", places).select("doc_id", "text", "key", "place.*").repartitionById(parts, "range")
    return dealt.sortWithinPartitions("guest", F.desc("key"), F.asc_nulls_first("text")).select("doc_id", "text", "guest")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document.

    Documents follow each other by descending ``doc_id``, null last; after the
    last comes the first.  Rows that share an id are taken by text.  In the
    edited copy, the last third of the characters is replaced by as many from
    the beginning of the next document, or by all it has.

    Returns ``doc_id``, ``n_chars`` (of the text), ``edited`` (the edited text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    one row for each row of ``docs``.  A null text is empty.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        waiting = None  # a document that waits for the next one
        for part in text_groups(batches):
            for doc_id, text, guest in zip(part.column("doc_id").to_pylist(), texts_of(part), part.column("guest").to_pylist()):
                if guest and not waiting:
                    continue  # rows that share the guest's id
                cut = len(text) - len(text) // 3
                start = Phrases(text[:cut])
                own = start.followed_by(text[cut:]).minima()
                if waiting:
                    last_id, last_text, last_cut, last_start, last_own = waiting
                    head = text[: len(last_text) - last_cut]
                    edited = last_start.followed_by(head).minima()
                    rows.append(
                        (
                            last_id, len(last_text), last_text[:last_cut] + head, to_string(last_own), to_string(edited),
                            likeness(last_own, edited), likeness(last_own, own),
                        )
                    )
                waiting = None if guest else (doc_id, text, cut, start, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order_with_next(docs).mapInArrow(work, schema)
