"""Language identification by prediction by partial matching over bytes.

For each language, a tree of contexts of up to ``ORDER`` bytes holds how often
each byte followed.  A byte unseen in a context is coded by an escape to the
next shorter one, with the probability that the number of different followers
gives it (method C).  The counts are frozen after training, so the exact code
length of every context and byte is worked out once, and a text's code length
is a sum over its bytes.  The language that codes the text shortest wins.

The letters A-Z are lower-cased; apart from that, all byte values count, so every
script is told apart by its letters.  A tree holds only what occurred, as sorted
arrays: 8 bytes for each different combination of ``ORDER`` + 1 bytes, and less
for the shorter ones.  The trees are sent to every executor.  They don't grow
with the corpus, because each is learned from about ``LEARNED`` bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import text_groups, texts_of

ORDER = 3
#: Bytes of text to learn each language from.
LEARNED = 1 << 26
#: So many bytes at a time are looked up in the trees.
_AT_ONCE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as lower-cased bytes, each after ``ORDER`` spaces, and where each begins."""
    raw = [b" " * ORDER + t.encode("utf-8", "surrogatepass") for t in texts]
    return _LOWER[np.frombuffer(b"".join(raw), dtype=np.uint8)], np.cumsum([0, *map(len, raw)])


def _contexts(data: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` + 1 bytes at each place as one number; the first ``ORDER`` places have none of their own."""
    code = np.zeros(len(data) - ORDER, dtype=np.uint32)
    for i in range(ORDER + 1):
        code = code << 8 | data[i : len(data) - ORDER + i]
    return code


#: For each order from 0: combinations of a context and a byte, their bits, contexts, and the bits of their escapes.
Tree = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in the sorted ``known``, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def code_lengths(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """Bits for the last byte of each of ``codes`` (see :func:`_contexts`) after the bytes before it."""
    bits, left = np.zeros(len(codes)), np.arange(len(codes))
    for order in reversed(range(len(tree))):
        pairs, lengths, contexts, escapes = tree[order]
        own = codes[left] & np.uint32(256 ** (order + 1) - 1)
        at, found = _find(pairs, own)
        bits[left[found]] += lengths[at[found]]
        left, own = left[~found], own[~found] >> 8
        at, found = _find(contexts, own)
        bits[left[found]] += escapes[at[found]]
    bits[left] += 8
    return bits


def grow(codes: np.ndarray, n: np.ndarray) -> Tree:
    """The tree of a language in which each of ``codes`` occurred ``n`` times."""
    tree: Tree = []
    for order in range(ORDER + 1):
        pairs, place = np.unique(codes & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
        own = np.bincount(place, weights=n)
        contexts, place, followers = np.unique(pairs >> 8, return_inverse=True, return_counts=True)
        total = np.bincount(place, weights=own) + followers
        escape = followers / total
        p = own / total[place] + escape[place] * np.exp2(-code_lengths(tree, pairs))
        tree.append((pairs, -np.log2(p).astype(np.float32), contexts, -np.log2(escape).astype(np.float32)))
    return tree


def sample(docs: DataFrame, size: int = LEARNED) -> DataFrame:
    """``lang`` and ``text`` of whole documents of each language, about ``size`` bytes by a hash of their ids and texts.

    A language with less text is taken whole.  Rows with a null in either column are left out.
    """
    known = docs.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    shares = known.groupBy("lang").agg((F.lit(float(size)) / F.sum(F.octet_length("text") + 1)).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    # One row per language; each of them has a tree on every executor later.
    return known.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("lang", "text")


def train(docs: DataFrame, size: int = LEARNED) -> dict[str, Tree]:
    """The tree of each language, from ``doc_id``, ``text`` and ``lang``.

    Each is learned from a :func:`sample` of about ``size`` bytes, so the counts
    that the driver receives are bounded for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches):
            for lang in pc.unique(part.column("lang")):
                codes = _contexts(_bytes(texts_of(part.filter(pc.equal(part.column("lang"), lang))))[0])
                for at in range(0, len(codes), _AT_ONCE):
                    found, n = np.unique(codes[at : at + _AT_ONCE], return_counts=True)
                    columns = [pa.array([lang.as_py()] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    known = sample(docs, size).mapInArrow(count, "lang string, code long, n long")
    counts = known.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow().to_pandas(categories=["lang"])
    by_lang = counts.groupby("lang", observed=True)
    return {lang: grow(rows["code"].to_numpy(np.uint32), rows["n"].to_numpy()) for lang, rows in sorted(by_lang, key=lambda x: x[0])}


def _text_bits(texts: list[str], trees: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
    """The code length of every text (rows) by every tree (columns), and the bytes of each text."""
    data, start = _bytes(texts)
    codes, size = _contexts(data), np.diff(start) - ORDER
    # A text's own bytes follow its leading spaces; those of the next text belong to none.
    none, total = len(texts), np.zeros((len(texts) + 1, len(trees)))
    owner = np.repeat(
        np.stack([np.arange(none), np.full(none, none)], axis=1).ravel(), np.stack([size, np.full(none, ORDER)], axis=1).ravel()
    )
    for at in range(0, len(codes), _AT_ONCE):
        different, place = np.unique(codes[at : at + _AT_ONCE], return_inverse=True)
        own = owner[at : at + len(place)]
        for column, tree in enumerate(trees):
            total[:, column] += np.bincount(own, code_lengths(tree, different)[place], none + 1)
    return total[:none], size


def identify(docs: DataFrame, model: dict[str, Tree]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of the language given the text, all languages
    being equally likely beforehand.  A text that is null or has no letter, or
    any text if nothing was learned, is ``und`` with score 0.
    """
    langs = list(model)
    trees = docs.sparkSession.sparkContext.broadcast(list(model.values()))
    names = ["doc_id", "lang_pred", "score", "bits_per_byte"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches, _AT_ONCE):
            total, size = _text_bits(texts_of(part), trees.value)
            least = total.min(axis=1, keepdims=True)
            odds = np.exp2(np.maximum(least - total, -1000)).sum(axis=1)
            best = pa.array(langs, pa.string()).take(pa.array(total.argmin(axis=1)))
            columns = [part.column("doc_id"), best, pa.array(1 / odds), pa.array(least[:, 0] / size)]
            yield pa.RecordBatch.from_arrays(columns, names)

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(langs))
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    scored = docs.select("doc_id", "text").filter(readable).mapInArrow(score, schema)
    unread = docs.filter(~readable).select(
        "doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")
    )
    return scored.unionByName(unread)
