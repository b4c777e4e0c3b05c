"""Characters, numbers and settings that the supplied tables do not hold."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.formatting import hive_text_field
from quarry.plans import text as text_plans

# Made-up lines that end in characters which only some regex engines take for line ends.
ODD_ENDS = ["\u0085", "\u2028", "\u2029"]


def test_doubles_keep_their_digits(spark):
    values = [1.2345678901234568e-05, 1e-20, 1e25, -1.5e7, 12345678901.25, 0.0, 1.0e-3, 4.9e-324, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(hive_text_field(F.col("v"), T.DoubleType())).collect()]
    assert [float(t) for t in texts] == values
    assert all("E" not in t and "." in t for t in texts)
    assert texts[1:4] == ["0.00000000000000000001", "10000000000000000000000000.0", "-15000000.0"]


def test_no_shuffle_of_raw_lines(spark, sf001):
    plan = text_plans.corpus(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_runs_without_a_checkpoint_setting(sf001, tmp_path):
    code = (
        "import sys; from pyspark.sql import SparkSession; from quarry.plans import text, trip_jobs\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert text.words_by_frequency(s, sys.argv[1]).count() and trip_jobs.trip_etl_job(s, sys.argv[1]).count()\n"
    )
    env = os.environ | {"TMPDIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    assert subprocess.run([sys.executable, "-c", code, sf001], env=env, timeout=300).returncode == 0
