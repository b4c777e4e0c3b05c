"""User SQL over named datasets.

``run_sql`` binds DataFrames as temporary views and hands the statement to
Spark SQL, so common table expressions, derived tables and everything else
Spark SQL accepts run through the same optimizer as the DataFrame reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import trips as trip_ops
from quarry.plans.text import corpus
from quarry.plans.trips import CURATED_CTE, staged


def run_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql`` over each DataFrame under its name; the names are free again afterwards."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)


def standard_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The datasets user SQL sees: staged trips, curated trips and corpus lines."""
    staged_df = staged(spark, tables_dir)
    return {
        "staged_trips": staged_df,
        "trips": trip_ops.curate(staged_df),
        "corpus": corpus(spark, tables_dir),
    }


# Peak hour of every month next to the month's share of corpus lines that mention a
# year, written with a CTE and a derived table.
MONTHLY_PEAK_HOURS_SQL = """
WITH hourly AS (
  SELECT pickup_month, hour(tpep_pickup_datetime) AS hour, count(1) AS trips
  FROM trips GROUP BY pickup_month, hour(tpep_pickup_datetime)
)
SELECT h.pickup_month, h.hour AS peak_hour, h.trips AS peak_trips, t.month_trips,
       (SELECT count(1) FROM corpus WHERE line LIKE '%2026%') AS year_lines
FROM hourly h
JOIN (SELECT pickup_month, sum(trips) AS month_trips, max(trips) AS top FROM hourly GROUP BY pickup_month) t
  ON h.pickup_month = t.pickup_month AND h.trips = t.top
"""


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sql(spark, MONTHLY_PEAK_HOURS_SQL, standard_views(spark, tables_dir))


SQL_OVER_VIEW_SQL = f"""WITH {CURATED_CTE},
hourly AS (
  SELECT pickup_month, hour(tpep_pickup_datetime)::INTEGER AS hour, count(1)::BIGINT AS trips
  FROM cur GROUP BY 1, 2
)
SELECT h.pickup_month, h.hour AS peak_hour, h.trips AS peak_trips, t.month_trips::BIGINT AS month_trips,
       (SELECT count(1) FROM corpus_lines WHERE line LIKE '%2026%')::BIGINT AS year_lines
FROM hourly h
JOIN (SELECT pickup_month, sum(trips) AS month_trips, max(trips) AS top FROM hourly GROUP BY pickup_month) t
  ON h.pickup_month = t.pickup_month AND h.trips = t.top"""
