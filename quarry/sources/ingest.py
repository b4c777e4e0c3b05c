"""Gathering a year of monthly trip files into one staging dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.trips import read_staged_trips


def monthly_glob(source_dir: str, year: int, prefix: str = "trips_") -> str:
    """A brace glob matching every month file of ``year``, e.g. ``trips_2026-{01,...,12}*``.

    A brace glob skips months whose files are absent and matches nothing only
    when no month is present, in which case the read fails.
    """
    months = ",".join(f"{m:02d}" for m in range(1, 13))
    return f"{source_dir.rstrip('/')}/{prefix}{year}-{{{months}}}*"


def ingest_monthly_files(
    spark: SparkSession, source_dir: str, staging_target: str, year: int = 2026, prefix: str = "trips_"
) -> DataFrame:
    """Read the year's present month files under the staging schema and write them as Parquet.

    Returns the staging dataset read back.  Fails when no month file exists.
    """
    staged = read_staged_trips(spark, monthly_glob(source_dir, year, prefix))
    staged.write.mode("overwrite").parquet(staging_target)
    return read_staged_trips(spark, staging_target)
