"""Dense matrix addition over row vectors.

A matrix is stored one row per ``row_index`` with its cells as an
``array<float>`` in column order.  Rows of the two operands meet in one
equi-join on the row index; the cell-wise sum is a ``zip_with`` inside the
row, so no per-cell shuffle is needed.  Shapes are checked on the joined rows:
a full outer join keeps rows present on one side only, and any mismatch raises
instead of silently dropping cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_operands(rows: DataFrame, left: str = "a", right: str = "b") -> tuple[DataFrame, DataFrame]:
    """The two operands of a ``(matrix, row_index, row_values)`` table."""
    a = rows.where(F.col("matrix") == F.lit(left)).select("row_index", F.col("row_values").alias("a"))
    b = rows.where(F.col("matrix") == F.lit(right)).select("row_index", F.col("row_values").alias("b"))
    return a, b


def add_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(row_index, row_values)`` of ``a + b``; fails on any shape mismatch.

    Cells are added as 32-bit floats, so each sum is rounded once to float.
    """
    joined = a.join(b, "row_index", "full_outer")
    mismatch = F.col("a").isNull() | F.col("b").isNull() | (F.size("a") != F.size("b"))
    summed = F.zip_with("a", "b", lambda x, y: x + y)
    checked = F.when(
        mismatch,
        F.raise_error(
            F.concat(F.lit("matrix shapes differ at row "), F.col("row_index").cast("string"))
        ),
    ).otherwise(summed)
    return joined.select("row_index", checked.cast("array<float>").alias("row_values"))


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """``(i, j, value)`` cells of a row-vector matrix."""
    return rows.select(
        F.col("row_index").alias("i"), F.posexplode("row_values").alias("j", "value")
    ).select("i", F.col("j").cast("int").alias("j"), F.col("value").cast("float").alias("value"))


def matrix_add(rows: DataFrame) -> DataFrame:
    """Cells ``(i, j, value)`` of ``a + b`` from a two-matrix row table."""
    a, b = split_operands(rows)
    return rows_to_cells(add_rows(a, b))


def row_max_abs_error(values: str, expected: float) -> F.Column:
    """Largest ``|cell - expected|`` of one row, cells widened to double first."""
    return F.array_max(F.transform(values, lambda x: F.abs(x.cast("double") - F.lit(expected))))


def max_abs_error(summed_rows: DataFrame, expected: float = 1.0) -> DataFrame:
    """One row ``(max_abs_error)``; 0.0 for an empty matrix, as the maximum starts from zero."""
    return summed_rows.agg(
        F.coalesce(F.max(row_max_abs_error("row_values", expected)), F.lit(0.0)).alias("max_abs_error")
    )


def sum_report(summed_rows: DataFrame, expected: float = 1.0) -> DataFrame:
    """``(rows, cols, max_abs_error)`` of a summed matrix; fails when rows differ in width."""
    width = F.size("row_values")
    stats = summed_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(width).alias("min_w"),
        F.max(width).alias("max_w"),
        F.coalesce(F.max(row_max_abs_error("row_values", expected)), F.lit(0.0)).alias("max_abs_error"),
    )
    cols = F.when(
        F.col("min_w") != F.col("max_w"), F.raise_error(F.lit("matrix rows differ in width"))
    ).otherwise(F.coalesce(F.col("max_w"), F.lit(0)))
    return stats.select("rows", cols.cast("int").alias("cols"), "max_abs_error")
