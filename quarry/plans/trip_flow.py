"""Reports on trips followed through time, over the staged ``trip_records`` table, with the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import demand_shifts
from quarry.operators import trip_flow as ops
from quarry.operators.trips import in_year
from quarry.plans.trips import staged


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of minutes with the same number of trips under way, per pickup zone of the year's trips."""
    return ops.trips_in_progress(in_year(staged(spark, tables_dir)))


def next_pickup_after_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the next of the year's trips starts in the zone of each drop-off."""
    return ops.next_pickup_after_dropoff(in_year(staged(spark, tables_dir)))


def trip_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the year without any trip, which tell of month files that never came."""
    return ops.coverage_gaps(staged(spark, tables_dir))


def hourly_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the demand of each pickup zone rose or fell for good, apart from its daily and weekly rhythm."""
    return demand_shifts.hourly_demand_shifts(staged(spark, tables_dir))


_KEPT = """kept AS (
  SELECT * FROM trip_records WHERE year(make_timestamp((tpep_pickup_datetime // 1000000) * 1000000)) = 2026
)"""

TRIPS_IN_PROGRESS_SQL = f"""WITH {_KEPT},
busy AS (
  SELECT PULocationID, unnest(range((tpep_pickup_datetime + 59999999) // 60000000, (tpep_dropoff_datetime + 59999999) // 60000000)) AS minute
  FROM kept WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
counted AS (SELECT PULocationID, minute, count(*) AS trips FROM busy GROUP BY ALL),
grouped AS (
  SELECT *, minute - row_number() OVER (PARTITION BY PULocationID, trips ORDER BY minute) AS run FROM counted
)
SELECT PULocationID, make_timestamp(min(minute) * 60000000) AS first_minute, count(*)::BIGINT AS minutes, trips::BIGINT AS trips
FROM grouped GROUP BY PULocationID, trips, run"""

NEXT_PICKUP_AFTER_DROPOFF_SQL = f"""WITH {_KEPT},
drops AS (SELECT * FROM kept WHERE DOLocationID IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime)
SELECT d.DOLocationID, d.tpep_dropoff_datetime, p.tpep_pickup_datetime AS next_pickup_datetime,
       (p.tpep_pickup_datetime - d.tpep_dropoff_datetime) / 1000000.0::DOUBLE AS wait_s
FROM drops d ASOF LEFT JOIN kept p ON d.DOLocationID = p.PULocationID AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime"""


TRIP_COVERAGE_GAPS_SQL = f"""WITH {_KEPT},
empty_hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-31 23:00', INTERVAL 1 HOUR)) AS hour
  EXCEPT SELECT date_trunc('hour', make_timestamp(tpep_pickup_datetime)) FROM kept
),
grouped AS (SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run FROM empty_hours)
SELECT min(hour) AS gap_start, count(*)::BIGINT AS hours FROM grouped GROUP BY run"""
