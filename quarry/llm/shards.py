"""Cut a table into shards of near-equal bytes by histogram sort.

Rows are ordered by a pair of integers.  The cuts between shards are searched
without moving rows: candidate keys (probes) divide the order, every task
counts the exact bytes and rows between the probes, and the counts are added
up.  A cut whose count is close enough is settled; for the others the next
probes are laid inside the one interval that holds the wanted position, whose
lowest and highest key the same count has found.  A key that holds a large
share of all rows is therefore reached at once and then divided by its second
part.  When every cut is settled, the rows are exchanged once.

To spread that exchange over the cluster, each shard is cut into several cells
in the same way, only less exactly.  A row's slot in its shard is the number of
rows in earlier cells, known from the counts, plus its place in its cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

PROBES = 16
LOWEST = -(1 << 63)
_TOP = 1 << 63
_SPAN = 1 << 64


def _joined(high: int, low: int) -> int:
    """One integer that orders like the pair of signed 64-bit keys."""
    return (high + _TOP) * _SPAN + low + _TOP


def _split(key: int) -> tuple[int, int]:
    return key // _SPAN - _TOP, key % _SPAN - _TOP


@dataclass
class _Cut:
    """A wanted position in bytes, the tolerance, also for keeping a first key whole, and the keys on either side."""

    want: float
    slack: float
    whole: float
    low: int
    high: int
    key: int | None = None
    weight: int = 0
    rows: int = 0


def _bucket(high: np.ndarray, low: np.ndarray, probes_high: np.ndarray, probes_low: np.ndarray) -> np.ndarray:
    """How many probes are at or below each key; probes are sorted."""
    first = np.searchsorted(probes_high, high, "left")
    last = np.searchsorted(probes_high, high, "right")
    place = last.copy()
    equal = np.flatnonzero(first < last)
    equal = equal[np.argsort(first[equal], kind="stable")]
    for rows in np.split(equal, np.flatnonzero(np.diff(first[equal])) + 1) if len(equal) else ():
        start, end = first[rows[0]], last[rows[0]]
        place[rows] = start + np.searchsorted(probes_low[start:end], low[rows], "right")
    return place


def _probes(cut: _Cut) -> set[int]:
    """Keys that divide the interval of a cut, between different first keys as long as it holds several."""
    inside = (cut.low + (cut.high + 1 - cut.low) * j // PROBES for j in range(1, PROBES))
    if cut.low // _SPAN < cut.high // _SPAN:
        inside = {i // _SPAN * _SPAN for i in (*inside, cut.high)}
    return {cut.low, cut.high + 1, *(i for i in inside if i > cut.low)}


def _counts(keys: DataFrame, probes: list[int]) -> pd.DataFrame:
    """Exact bytes and rows, and the lowest and highest key, between neighbouring probes."""
    pairs = np.array([_split(p) for p in probes], dtype=np.int64).reshape(-1, 2)

    def count(batches):
        parts = []
        for pdf in batches:
            high, low = pdf["k1"].to_numpy(), pdf["k2"].to_numpy()
            place = _bucket(high, low, pairs[:, 0], pairs[:, 1])
            order = np.lexsort((low, high, place))
            place, high, low, weight = place[order], high[order], low[order], pdf["weight"].to_numpy()[order]
            start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
            end = np.r_[start[1:], len(place)][: len(start)] - 1
            if len(start):
                parts.append(
                    pd.DataFrame(
                        {
                            "place": place[start], "weight": np.add.reduceat(weight, start), "n": end - start + 1,
                            "low1": high[start], "low2": low[start], "high1": high[end], "high2": low[end],
                        }
                    )
                )
        if parts:
            yield pd.concat(parts)

    counted = keys.select("k1", "k2", "weight").mapInPandas(
        count, "place long, weight long, n long, low1 long, low2 long, high1 long, high2 long"
    )
    return (
        counted.groupBy("place")
        .agg(
            F.sum("weight").alias("weight"), F.sum("n").alias("n"),
            F.min(F.struct("low1", "low2")).alias("low"), F.max(F.struct("high1", "high2")).alias("high"),
        )
        .orderBy("place")
        .toPandas()
    )


def find_cuts(keys: DataFrame, shards: int, cells: int, tolerance: float = 0.001) -> list[tuple[int, int, int]]:
    """``shards * cells - 1`` cut keys with the rows below each, as (k1, k2, rows).

    ``keys`` has ``k1``, ``k2`` and ``weight``, none of them null.  Every
    ``cells``-th cut ends a shard and is off by at most ``tolerance`` of a shard
    or by what a single key holds; the others by a tenth of a cell.
    The end of a shard may be off by five times as much to keep rows of equal ``k1`` together.
    The driver sees at most ``PROBES`` + 2 counts per cut and step.
    """
    whole = _counts(keys, [])
    if whole.empty:
        return []
    total, rows = int(whole.weight[0]), int(whole.n[0])
    lowest, highest = _joined(*whole.low[0]), _joined(*whole.high[0])
    size = total / shards
    cuts = [
        _Cut(i * size / cells, slack, max(slack, 5 * tolerance * size * (i % cells == 0)), lowest, highest)
        for i in range(1, shards * cells)
        for slack in (size * (tolerance if i % cells == 0 else 0.1 / cells),)
    ]
    while unsettled := [c for c in cuts if c.key is None]:
        probes = sorted(set().union(*map(_probes, unsettled)))
        found = _counts(keys, probes)
        weight = np.zeros(len(probes) + 1, dtype=np.int64)
        count = np.zeros(len(probes) + 1, dtype=np.int64)
        weight[found.place], count[found.place] = found.weight, found.n
        below, rows_below = np.cumsum(weight), np.cumsum(count)
        ends = {int(r.place): (_joined(*r.low), _joined(*r.high)) for r in found.itertuples()}
        for c in unsettled:
            after = int(np.searchsorted(below[:-1], c.want, "left"))  # the first probe with enough bytes below it
            near = min((i for i in (after - 1, after) if 0 <= i < len(probes)), key=lambda i: abs(below[i] - c.want))
            inside = ends.get(after)
            one = inside is None or inside[0] // _SPAN == inside[1] // _SPAN
            if abs(below[near] - c.want) <= (c.whole if one else c.slack) or inside is None or inside[0] == inside[1]:
                c.key, c.weight, c.rows = probes[near], int(below[near]), int(rows_below[near])
            else:
                c.low, c.high = inside
    return [(*_split(c.key), c.rows) for c in sorted(cuts, key=lambda c: c.key)]


def range_of(first: Column, second: Column, cuts: list[tuple[int, int, int]]) -> Column:
    """How many of the cuts are at or below a pair of long keys, null counting as the lowest value."""
    pairs = np.array([c[:2] for c in cuts], dtype=np.int64).reshape(-1, 2)

    @F.pandas_udf("int")
    def place(high: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series(_bucket(high.to_numpy(), low.to_numpy(), pairs[:, 0], pairs[:, 1]).astype("int32"))

    return place(F.coalesce(first, F.lit(LOWEST)), F.coalesce(second, F.lit(LOWEST)))


def shard_by_bytes(df: DataFrame, key: tuple[Column, Column], weight: Column, shards: int, cells: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` orders the rows by two long columns, where null counts as the
    lowest value; rows with the same pair are never separated from each other
    by the search, so the pair should be unique or nearly so.  ``weight`` is
    the size of a row (null: 0).  Rows that share only their first key lie side
    by side, and in one shard unless they hold too many bytes for that.  ``df`` is read twice: for
    its keys, which the search then reads once per step, and for the exchange of whole rows.
    ``cells`` per shard set the parallelism of the exchange and default to the
    session's shuffle partitions.  An empty table stays empty.
    """
    if cells is None:
        cells = max(1, -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards))
    first, second = (F.coalesce(k.cast("long"), F.lit(LOWEST)) for k in key)
    keys = df.select(first.alias("k1"), second.alias("k2"), F.coalesce(weight, F.lit(0)).cast("long").alias("weight"))
    cuts = find_cuts(stored(keys, "shard-keys"), shards, cells)
    before = [0, *(c[2] for c in cuts)] + [0] * (shards * cells - 1 - len(cuts))
    starts = [rows - before[i // cells * cells] for i, rows in enumerate(before)]

    dealt = df.withColumn("__cell", range_of(first, second, cuts)).repartitionById(shards * cells, "__cell")
    place = F.row_number().over(Window.partitionBy("__cell").orderBy(first, second)) - 1
    start = F.element_at(F.lit(starts), F.col("__cell") + 1)
    return dealt.select(
        *[df[c] for c in df.columns],
        F.floor(F.col("__cell") / cells).cast("int").alias("shard"),
        (start + place).cast("long").alias("slot"),
    )
