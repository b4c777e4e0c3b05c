"""Factors of tall matrices that are stored one row per table row.

Each task reduces its rows to one small triangle, and triangles are merged in a
tree of three levels.  Rows of the matrix are never exchanged, and no task
sees more than some 64 triangles, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 4096
_TRIANGLE = "part long, width int, cells binary"


def _reduced(blocks: list[np.ndarray]) -> np.ndarray:
    """The square triangular factor of blocks stacked on each other."""
    if len({b.shape[1] for b in blocks}) > 1:
        raise ValueError("matrix rows differ in width")
    whole = np.vstack(blocks)
    width = whole.shape[1]
    if len(whole) < width:
        whole = np.vstack([whole, np.zeros((width - len(whole), width))])
    return np.linalg.qr(whole, mode="r")


def _row(part: int, triangle: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "width": [triangle.shape[1]], "cells": [triangle.tobytes()]})


def triangular_factor(rows: DataFrame, values: str = "row_values") -> DataFrame:
    """``(i, j, value)``: the upper triangular R of the QR decomposition of a matrix.

    ``rows`` has one array of numbers per matrix row, in any order; cells are
    widened to double.  R has as many rows and columns as the matrix has
    columns, and no negative value on its diagonal; every cell on or above the
    diagonal is returned.  A matrix without rows gives none.  Fails if rows
    differ in width, or if a row or cell is null.
    """

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle = None
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                found = batch["cells"].iloc[at : at + _BLOCK]
                if found.map(len).nunique() > 1:
                    raise ValueError("matrix rows differ in width")
                block = np.stack(found.to_list()).astype(np.float64)
                triangle = _reduced([block] if triangle is None else [triangle, block])
        if triangle is not None:
            yield _row(TaskContext.get().partitionId(), triangle)

    def merge(triangles: pd.DataFrame) -> pd.DataFrame:
        ordered = triangles.sort_values("part")
        blocks = [np.frombuffer(c).reshape(-1, w) for c, w in zip(ordered["cells"], ordered["width"])]
        return _row(int(ordered["part"].iloc[0]) // 64, _reduced(blocks))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stored, width in zip(batch["cells"], batch["width"]):
                triangle = np.frombuffer(stored).reshape(-1, width)
                triangle = triangle * np.where(np.diag(triangle) < 0, -1.0, 1.0)[:, None]
                i, j = np.triu_indices(width)
                yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "value": triangle[i, j] + 0.0})

    cell = F.col(values)
    whole = F.when(cell.isNull() | F.exists(cell, lambda x: x.isNull()), F.raise_error(F.lit("matrix has a null row or cell"))).otherwise(cell)
    triangles = rows.select(whole.cast("array<double>").alias("cells")).mapInPandas(reduce_rows, _TRIANGLE)
    for group in (F.floor(F.col("part") / 64), F.floor(F.col("part") / 64), F.lit(0)):
        triangles = triangles.groupBy(group.alias("group")).applyInPandas(merge, _TRIANGLE)
    return triangles.mapInPandas(cells, "i int, j int, value double")
