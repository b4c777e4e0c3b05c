"""Matrix reports over the ``matrix_rows`` table (operands ``a`` and ``b``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import matrix as ops
from quarry.operators.factorization import triangular_factor
from quarry.session import fresh_dir, read_table


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_rows").select("matrix", "row_index", "row_values")


def matrix_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.matrix_add(matrix_rows(spark, tables_dir))


def matrix_max_abs_error(spark: SparkSession, tables_dir: str, expected: float = 1.0) -> DataFrame:
    a, b = ops.split_operands(matrix_rows(spark, tables_dir))
    return ops.max_abs_error(ops.add_rows(a, b), expected)


def run_matrix_add_job(rows: DataFrame, target: str, expected: float = 1.0) -> DataFrame:
    """Write ``a + b`` as Parquet row vectors to ``target`` and report its shape and error.

    The report is computed from the written files, so it describes exactly
    what was stored; a shape mismatch fails the write before anything lands.
    """
    a, b = ops.split_operands(rows)
    ops.add_rows(a, b).write.mode("overwrite").parquet(target)
    stored = rows.sparkSession.read.parquet(target)
    return ops.sum_report(stored, expected)


def matrix_add_job(spark: SparkSession, tables_dir: str, expected: float = 1.0) -> DataFrame:
    return run_matrix_add_job(matrix_rows(spark, tables_dir), fresh_dir(spark, "matrix-sum"), expected)


def matrix_tall_qr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triangular factor of matrix ``a``, from which least-squares fits are solved."""
    return triangular_factor(matrix_rows(spark, tables_dir).where("matrix = 'a'"))


_OPERANDS = """a AS (SELECT row_index, row_values AS av FROM matrix_rows WHERE matrix = 'a'),
b AS (SELECT row_index, row_values AS bv FROM matrix_rows WHERE matrix = 'b'),
s AS (SELECT row_index, list_transform(range(len(av)), lambda k: av[k + 1] + bv[k + 1]) AS sv
      FROM a JOIN b USING (row_index))"""

MATRIX_ADD_SQL = f"""WITH {_OPERANDS}
SELECT row_index AS i, unnest(range(len(sv)))::INTEGER AS j, unnest(sv)::FLOAT AS value FROM s"""

MATRIX_MAX_ABS_ERROR_SQL = f"""WITH {_OPERANDS},
c AS (SELECT unnest(sv)::DOUBLE AS v FROM s)
SELECT coalesce(max(abs(v - 1.0)), 0.0) AS max_abs_error FROM c"""

MATRIX_ADD_JOB_SQL = f"""WITH {_OPERANDS}
SELECT count(*)::BIGINT AS rows, coalesce(max(len(sv)), 0)::INTEGER AS cols,
       coalesce(max(list_max(list_transform(sv, lambda x: abs(x::DOUBLE - 1.0)))), 0.0) AS max_abs_error
FROM s"""
