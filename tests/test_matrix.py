"""Matrix addition: agreement with SQL, shape checks and the error report."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from quarry.operators import matrix as ops
from quarry.plans import matrix as plans
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "name,sql",
    [
        ("matrix_add", plans.MATRIX_ADD_SQL),
        ("matrix_max_abs_error", plans.MATRIX_MAX_ABS_ERROR_SQL),
        ("matrix_add_job", plans.MATRIX_ADD_JOB_SQL),
    ],
)
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)


def test_sum_is_one_within_float_rounding(spark, sf001):
    err = plans.matrix_max_abs_error(spark, sf001).collect()[0][0]
    assert 0.0 <= err < 1e-6


def _rows(spark, data):
    return spark.createDataFrame(data, "matrix string, row_index bigint, row_values array<float>")


def test_mismatched_width_fails(spark):
    rows = _rows(spark, [("a", 0, [1.0, 2.0]), ("a", 1, [3.0, 4.0]),
                         ("b", 0, [1.0, 2.0, 3.0]), ("b", 1, [1.0, 1.0, 1.0])])
    with pytest.raises((PySparkException, Py4JJavaError)):
        ops.matrix_add(rows).collect()


def test_missing_row_fails(spark):
    rows = _rows(spark, [("a", 0, [1.0]), ("a", 1, [2.0]), ("b", 0, [1.0])])
    with pytest.raises((PySparkException, Py4JJavaError)):
        ops.matrix_add(rows).collect()


def test_empty_matrices_report_zero(spark):
    rows = _rows(spark, [])
    a, b = ops.split_operands(rows)
    assert ops.max_abs_error(ops.add_rows(a, b)).collect()[0][0] == 0.0
    assert ops.matrix_add(rows).count() == 0


def test_small_sum(spark):
    rows = _rows(spark, [("a", 0, [0.25, 1.5]), ("b", 0, [0.75, -0.5])])
    cells = sorted(tuple(r) for r in ops.matrix_add(rows).collect())
    assert cells == [(0, 0, 1.0), (0, 1, 1.0)]
