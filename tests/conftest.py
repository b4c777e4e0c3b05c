"""Shared fixtures: one local SparkSession, the table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("trip_records", "corpus_lines", "posting_lines", "matrix_rows")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        v = round(v, 6)
        return 0.0 if v == 0 else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _same_value(a, b, rel: float) -> bool:
    """Floats within ``rel`` or 1e-6 of each other; lists element by element; others equal."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, tables_dir: str, rel: float = 1e-9) -> None:
    """Compare a DataFrame with the rows of ``sql`` in DuckDB, as multisets.

    Rows are paired by sorting on their values rounded to 6 decimals; the
    paired values are then compared unrounded, so two results that differ
    only in the last bits of a double never fall on opposite sides of a
    rounding boundary.
    """
    got = rows_of_spark(df)
    want = [tuple(r) for r in duck(tables_dir).execute(sql).fetchall()]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"

    def order(rows):
        return sorted(rows, key=lambda r: _key(tuple(_norm(v) for v in r)))

    for g, w in zip(order(got), order(want)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _same_value(a, b, rel), (g, w)
