"""Jobs over folders of files, repeated records on a stream, gaps in the year and factors of tall matrices."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from quarry.operators import trip_flow
from quarry.operators.factorization import triangular_factor
from quarry.plans import trip_jobs
from quarry.plans import trip_flow as flow_plans
from quarry.session import fresh_dir
from quarry.sources.trips import STAGING_SCHEMA
from quarry.streaming.trips import start_deduplicated_stream
from tests.conftest import assert_same_rows

SECOND, HOUR = 1_000_000, 3_600_000_000
NEW_YEAR = 1_767_225_600 * SECOND


def trip(**values) -> tuple:
    return tuple(values.get(name) for name in STAGING_SCHEMA.names)


def test_warehouse_writes_reports_as_hive_text(spark, tmp_path):
    def month(number: int, *rows: tuple) -> None:
        spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(str(tmp_path / f"trips_2026-{number:02d}.parquet"))

    month(1, trip(tpep_pickup_datetime=NEW_YEAR + 5, trip_distance=2.0, total_amount=9.5), trip(tpep_pickup_datetime=5))
    month(3, trip(tpep_pickup_datetime=NEW_YEAR + HOUR, payment_type=1))
    base = fresh_dir(spark, "test-warehouse")
    for _ in range(2):
        trip_jobs.run_trip_warehouse(spark, str(tmp_path), base)
        assert Counter(map(tuple, trip_jobs.read_report_fields(spark, f"{base}/reports").collect())) == Counter([
            ("metrics_summary", "2", 2.0, None), ("traffic_hours", "0", 1.0, None), ("traffic_hours", "1", 1.0, None),
            ("payment_methods", "1", 1.0, None), ("payment_methods", "\\N", 1.0, None),
            ("expensive_trips", "2026-01-01 00:00:00", 2.0, 9.5), ("expensive_trips", "2026-01-01 01:00:00", None, None),
            ("january_metrics", "0", 9.5, 2.0), ("january_metrics", "1", None, None),
        ])
    with pytest.raises(AnalysisException):
        trip_jobs.run_trip_warehouse(spark, str(tmp_path), base, year=2030)


def test_stream_drops_records_that_came_before(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path)
    first = [trip(VendorID=1, fare_amount=0.0), trip(VendorID=1, fare_amount=-0.0), trip(VendorID=1), trip(), trip()]
    later = [trip(VendorID=1), trip(VendorID=2, fare_amount=-0.0), trip(VendorID=2, fare_amount=-0.0, tpep_pickup_datetime=3)]
    for rows in (first, later, first + later):
        spark.createDataFrame(rows, STAGING_SCHEMA).write.mode("append").parquet(landing)
        start_deduplicated_stream(spark, landing, f"{root}/checkpoint", f"{root}/trips").awaitTermination()
    found = spark.read.parquet(f"{root}/trips").select("VendorID", "fare_amount", "tpep_pickup_datetime").collect()
    assert Counter(map(tuple, found)) == Counter([(1, 0.0, None), (1, None, None), (None,) * 3, (2, 0.0, None), (2, 0.0, 3)])
    assert {str(r.fare_amount) for r in found if r.VendorID == 2} == {"-0.0"}


def test_gaps_of_the_year(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(flow_plans.trip_coverage_gaps(spark, tables), flow_plans.TRIP_COVERAGE_GAPS_SQL, tables)

    def gaps(*pickups: int | None) -> list[tuple]:
        rows = spark.createDataFrame([(p,) for p in pickups], "tpep_pickup_datetime long")
        return sorted(map(tuple, trip_flow.coverage_gaps(rows).collect()))

    assert gaps() == gaps(None, NEW_YEAR - 1) == [(datetime(2026, 1, 1), 8760)]
    assert gaps(NEW_YEAR, NEW_YEAR + 3 * HOUR - 1, NEW_YEAR + 8760 * HOUR - 1) == [(datetime(2026, 1, 1, 1), 1), (datetime(2026, 1, 1, 3), 8756)]


def as_matrix(cells: list, width: int) -> np.ndarray:
    triangle = np.zeros((width, width))
    for i, j, value in cells:
        triangle[i, j] = value
    assert len(cells) == width * (width + 1) // 2 and (np.diag(triangle) >= 0).all()
    return triangle


@pytest.mark.parametrize("shape,parts", [((5000, 7), 1), ((900, 5), 130), ((3, 6), 2), ((1, 1), 1)])
def test_triangular_factor_keeps_all_products_of_columns(spark, shape, parts):
    matrix = np.random.default_rng(1).normal(size=shape) * 10.0 ** np.arange(shape[1])
    matrix[:, -1] = matrix[:, 0]  # dependent columns
    rows = spark.createDataFrame([(row,) for row in matrix.tolist()], "row_values array<double>").repartition(parts)
    found = as_matrix(triangular_factor(rows).collect(), shape[1])
    lengths = np.linalg.norm(matrix, axis=0)
    assert (abs(found.T @ found - matrix.T @ matrix) <= 1e-12 * np.outer(lengths, lengths)).all()


def test_triangular_factor_of_odd_matrices(spark):
    def factor(*rows: list | None):
        return triangular_factor(spark.createDataFrame([(r,) for r in rows], "row_values array<float>").repartition(3)).collect()

    assert factor() == []
    for rows in (([1.0, 2.0], [1.0]), ([1.0, None],), (None, [1.0])):
        with pytest.raises(Exception, match="differ in width|null row or cell"):
            factor(*rows)


def test_matrix_a_has_its_factor(spark, sf001):
    from quarry.plans.matrix import matrix_rows, matrix_tall_qr

    matrix = np.array([r.row_values for r in matrix_rows(spark, sf001).where("matrix = 'a'").collect()], dtype=np.float64)
    found = as_matrix(matrix_tall_qr(spark, sf001).collect(), matrix.shape[1])
    lengths = np.linalg.norm(matrix, axis=0)
    assert (abs(found.T @ found - matrix.T @ matrix) <= 1e-9 * np.outer(lengths, lengths)).all()
