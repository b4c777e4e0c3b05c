"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Equal vectors are folded into one first.  Each vector belongs to the cell of
the centroid it has the largest product with.  Two vectors that are similar
enough may still lie on either side of a border between cells.  They are then
both within the angle of the limit from that border, so a vector is also sent,
as a guest, to every earlier cell whose border is that near.  No link is lost.

Within a cell, rows are cut into blocks, and each block of vectors at home meets
every other block once, in one matrix product.  So a large cell is spread over many
tasks, and guests never meet guests.  A product hands on counts and one link per
vector, not all pairs.  There are so many cells that one holds about a block of the
largest label, as smaller ones would mostly hold guests.

Centroids are fitted to at most ``SAMPLE`` vectors, chosen by a hash of their
ids.  They only steer the work: which links are found doesn't depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import stored

SAMPLE, MOST_CELLS = 20_000, 256
BLOCK = 1024


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors of vectors of one length."""
    rows = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of the rest neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_centroids(vectors: np.ndarray, cells: int, steps: int = 10) -> np.ndarray:
    """Unit centroids of ``cells`` groups of unit vectors."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(axis=1)
        total = np.zeros_like(centroids)
        np.add.at(total, own, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centroids = np.where(length > 0, total / np.maximum(length, 1e-300), centroids)
    return centroids


def _local_roots(rows: np.ndarray, columns: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links between ``rows`` and ``columns``."""
    root = ids.copy()
    while len(rows):
        before = root.copy()
        np.minimum.at(root, rows, before[columns])
        np.minimum.at(root, columns, before[rows])
        if (root == before).all():
            break
    return root


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row (``vec_id``, ``embedding``, ``label``).

    Rows are linked if their labels are equal and their cosine is at least
    ``cosine``.  ``n_links`` counts the linked rows, ``component_id`` is the
    smallest id reachable, and the row with that id is kept.  A vector that is
    null, empty or zero, has a component that is null or not finite, or has no
    label is linked with nothing; so are vectors of different lengths.
    """
    usable = F.expr(
        "label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    rows = vectors.filter(F.coalesce(usable, F.lit(False)))
    classes = stored(rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    size = classes.groupBy(F.size("embedding").alias("size"), "label").count().orderBy(F.desc("count"), "size").first()
    if size is None:
        centroids = np.zeros((1, 1))
    else:
        cells = int(np.clip(size["count"] / BLOCK, 1, MOST_CELLS))
        some = classes.filter(F.size("embedding") == size["size"]).orderBy(F.xxhash64("id"), "id").limit(min(SAMPLE, 1000 * cells))
        sample = _unit(some.select("embedding").toArrow()["embedding"])
        centroids = spherical_centroids(sample, min(cells, len(sample)))
    gaps = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    reach = (1 - cosine**2) ** 0.5 + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, length))
                # Centroids of another length are cut or filled with zeros; any directions will do.
                own = np.zeros((len(centroids), length))
                own[:, : centroids.shape[1]] = centroids[:, :length]
                apart = gaps if length == centroids.shape[1] else np.linalg.norm(own[:, None] - own[None], axis=2)
                product = _unit(part["embedding"]) @ own.T
                home = product.argmax(axis=1)
                border = product.max(axis=1, keepdims=True) - product
                row, cell = np.nonzero((border <= reach * apart[home]) & (np.arange(len(own)) < home[:, None]))
                row, cell = np.concatenate([np.arange(len(home)), row]), np.concatenate([home, cell])
                beside = {"cell": cell.astype(np.int32), "guest": np.arange(len(row)) >= len(home), "length": np.full(len(row), length, np.int32)}
                yield pa.RecordBatch.from_pydict(dict(zip(part.schema.names, part.take(pa.array(row)).columns)) | beside)

    kind = dict(classes.dtypes)
    schema = ", ".join(f"{c} {kind[c]}" for c in classes.columns) + ", cell int, guest boolean, length int"
    placed = stored(classes.mapInArrow(place, schema), "vector-cells")
    key = ["label", "length", "cell"]
    blocks = placed.groupBy(*key).agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK).cast("int").alias("homes"), F.ceil(F.count_if("guest") / BLOCK).cast("int").alias("guests")
    )
    blocks = stored(blocks.filter("homes > 0"), "vector-blocks")  # of known size, so Spark needn't shuffle the vectors if it is small
    # The blocks of guests have the numbers after those of vectors at home.
    block = F.when(F.col("guest"), F.col("homes") + F.pmod(F.xxhash64("id"), "guests")).otherwise(F.pmod(F.xxhash64("id"), "homes")).cast("int")
    met = F.col("homes") + F.when(F.col("guest"), 0).otherwise(F.col("guests"))
    dealt = (
        placed.join(blocks, key)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .select(*key, "id", "copies", "embedding", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        unit, ids, copies, block = (_unit(table["embedding"]), *(table[name].to_numpy() for name in ("id", "copies", "block")))
        low, high = (np.flatnonzero(block == table[name][0].as_py()) for name in ("low", "high"))
        rows, columns = np.divmod(np.flatnonzero(unit[low] @ unit[high].T >= cosine), max(1, len(high)))
        rows, columns = low[rows], high[columns]
        if table["low"][0] == table["high"][0]:
            rows, columns = rows[rows < columns], columns[rows < columns]
        links = np.bincount(rows, copies[columns], len(ids)) + np.bincount(columns, copies[rows], len(ids))
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "root": _local_roots(rows, columns, ids)[found]})

    compared = dealt.groupBy(*key, "low", "high").applyInArrow(compare, "id long, links long, root long")
    compared = stored(compared, "vector-links")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # Equal vectors are found again by two hashes, which are shorter than a vector.
    name = {"name1": F.xxhash64(F.lit(1), "embedding"), "name2": F.xxhash64(F.lit(2), "embedding")}
    found = classes.withColumns(name).join(links, "id", "left").join(grouped, F.col("id") == F.col("node"), "left").select(
        "label", *name,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.withColumns(name).select("vec_id", "label", *name).join(found, ["label", *name]).select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
