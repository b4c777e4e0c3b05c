"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. One scan turns every text into its set of word shingles, a fingerprint of
   that set, the minima of many universal hash functions over it, and bands of
   those minima.  Texts with the same set are linked at once, and only the first
   of each such class goes on.
2. Texts that share a band are candidates.  Instead of all pairs in a band,
   each text is first compared with one hub: the smallest id of a band it is in.
   That links nearly all copies of a large group.
3. Only where a band still holds texts of different components are these
   compared with each other, in blocks.  No pair that could join two components
   is left out, and none is written out before it is confirmed.
4. Links become components by alternating large-star and small-star.

Whole texts are shuffled once, to fetch those of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import mix, shingle_sets
from quarry.llm.texts import text_groups, texts_of
from quarry.session import stored

BANDS, ROWS = 32, 5
#: Documents compared with each other in one task.
STRAYS, BLOCK = 256, 1024
_DOCS = 256
_DRAW = np.random.default_rng(20240229)
_FACTOR = _DRAW.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _DRAW.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Least value of every hash function over each set; the sets are not empty."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_FACTOR, _SHIFT)], axis=1)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, set fingerprint and one key per band of minima."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_groups(batches):
            sets = shingle_sets(texts_of(part), words)
            size = np.array([len(s) for s in sets])
            low = np.zeros((len(sets), BANDS * ROWS), dtype=np.uint32)
            if size.any():
                low[size > 0] = minima([s for s in sets if len(s)])
            keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys + low[:, row::ROWS] + np.uint64(1))
            marks = [pa.array([int(f(s).sum()) - (1 << 63) for s in sets], pa.int64()) for f in (np.asarray, mix)]
            bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), *marks, bands], names)

    names = ["doc_id", "n_shingles", "set1", "set2", "bands"]
    schema = "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>"
    return stored(docs.select("doc_id", "text").mapInArrow(sign, schema), "signatures")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), _DOCS):
                part = pdf.iloc[at : at + _DOCS]
                known = dict(zip(part["a"], part["text_a"])) | dict(zip(part["b"], part["text_b"]))
                sets = dict(zip(known, shingle_sets(list(known.values()), words)))
                both = np.array([len(np.intersect1d(sets[a], sets[b], True)) for a, b in zip(part["a"], part["b"])])
                either = np.array([len(sets[a]) + len(sets[b]) for a, b in zip(part["a"], part["b"])]) - both
                yield part.loc[100 * both >= percent * either, ["a", "b"]]

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return stored(pairs.join(a, "a").join(b, "b").mapInPandas(confirm, "a long, b long"), "links")


def _across_components(bands: DataFrame, linked: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents that share a band (``band``, ``key``, ``doc_id``) but no component yet.

    In each band, the documents outside its most frequent component are compared
    in full with those of all other components, in blocks.  A block hands on one
    link for each document and component, never its pairs.  Of bands that hold
    the same documents, one is worked through.
    """
    of_node = linked.select(F.col("node").alias("doc_id"), "component")
    placed = bands.join(of_node, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    per_part = placed.groupBy("band", "key", "component").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    mixed = per_part.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("components"), F.max_by("component", F.struct("n", "component")).alias("main"),
        F.sum("n").alias("all"), F.max("n").alias("most"), F.bit_xor("members").alias("members"),
    )
    chosen = mixed.filter("components > 1").groupBy("members", "all").agg(F.min(F.struct("band", "key", "main", "most")).alias("b"))
    chosen = chosen.select(
        "b.*", F.ceil((F.col("all") - F.col("b.most")) / STRAYS).cast("int").alias("rows"), F.ceil(F.col("all") / BLOCK).cast("int").alias("columns")
    )
    members = stored(placed.join(chosen, ["band", "key"]), "open-bands")
    block = F.xxhash64("doc_id")
    row, column = F.pmod(block, F.col("rows")), F.pmod(block, F.col("columns"))
    every_row, every_column = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - F.lit(1).cast("long"))) for n in ("rows", "columns"))
    own = ["band", "key", "doc_id", "component"]
    strays = members.filter("component <> main").select(*own, F.lit(True).alias("stray"), row.alias("row"), every_column.alias("column"))
    others = members.select(*own, F.lit(False).alias("stray"), every_row.alias("row"), column.alias("column"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(pdf["text"].tolist(), words)
        size = np.array([len(s) for s in sets])
        starts = np.cumsum(size) - size
        names, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        ids, component, stray = (pdf[c].to_numpy() for c in ("doc_id", "component", "stray"))
        marked, found = np.zeros(len(names), dtype=np.int32), []
        for i in np.flatnonzero(stray):
            mine = shingle[starts[i] : starts[i] + size[i]]
            marked[mine] = 1
            both = np.add.reduceat(marked[shingle], starts)
            marked[mine] = 0
            near = (100 * both >= percent * (size + size[i] - both)) & (component != component[i]) & ~stray
            found += [(ids[i], ids[near][at]) for at in np.unique(component[near], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks = strays.unionByName(others).join(texts, "doc_id")
    return stored(blocks.groupBy("band", "key", "row", "column").applyInPandas(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their sets of ``words``-word shingles have at
    least ``percent`` % of their union in common.  ``component_id`` is the
    smallest id reachable by links, and the document with that id is kept.  A
    text that is null or has no word is linked with nothing.  Rows that share an
    id count as one document, with one row each in the result.
    """
    signed = _signatures(docs, words)
    some = signed.filter("n_shingles > 0")
    classes = some.groupBy("n_shingles", "set1", "set2").agg(F.min("doc_id").alias("first"))
    same = stored(some.join(classes, ["n_shingles", "set1", "set2"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "same-sets")
    distinct = some.join(same.filter("a = b").select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")

    bands = distinct.select("doc_id", F.posexplode("bands").alias("band", "key"))
    hubs = bands.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("last > hub")
    shared = stored(bands.join(hubs.drop("last"), ["band", "key"]), "shared-bands")
    best = (
        shared.filter("doc_id > hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("doc_id").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("hub"))
    )
    candidates = shared.select("doc_id").distinct()
    texts = stored(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    links = _confirmed(best.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), texts, words, percent)

    more = _across_components(shared.drop("hub"), connected_components(links), texts, words, percent)
    grouped = connected_components(same.unionByName(links).unionByName(more))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
