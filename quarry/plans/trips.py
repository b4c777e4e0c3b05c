"""Trip reports over the staged ``trip_records`` table.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; reports over "curated trips" apply the ETL's
conversion and year rule on the fly.  The ``*_SQL`` constants state the same
results in SQL over the raw table (DuckDB dialect) and are compared with the
DataFrames by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import trips as ops
from quarry.sources.trips import read_staged_trips

YEAR = 2026


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips read under the declared 20-column staging schema."""
    return read_staged_trips(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")


def curated(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return ops.curate(staged(spark, tables_dir), year)


def scan_staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)


def trip_pickup_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pickup_conversion(staged(spark, tables_dir))


def trips_in_year(spark: SparkSession, tables_dir: str, year: int = YEAR) -> DataFrame:
    return ops.trips_in_year(staged(spark, tables_dir), year)


def trips_in_month(spark: SparkSession, tables_dir: str, month: int = 1) -> DataFrame:
    return ops.trips_in_month(curated(spark, tables_dir), month)


def metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metrics_summary(curated(spark, tables_dir))


def traffic_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.traffic_hours(curated(spark, tables_dir))


def payment_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payment_methods(curated(spark, tables_dir))


def january_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_metrics(curated(spark, tables_dir), 1)


def february_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_metrics(curated(spark, tables_dir), 2)


def expensive_trips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.expensive_trips(curated(spark, tables_dir), k)


def monthly_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_hourly_metrics(curated(spark, tables_dir))


def trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trips_per_month(curated(spark, tables_dir))


def hourly_traffic_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_traffic_by_month(curated(spark, tables_dir))


def payment_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payment_share_by_month(curated(spark, tables_dir))


def top_expensive_trips_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.top_expensive_trips_per_month(curated(spark, tables_dir), k)


def trips_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trips_by_pickup_zone(ops.in_year(staged(spark, tables_dir), YEAR))


def zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_hour_demand(ops.in_year(staged(spark, tables_dir), YEAR))


def fare_component_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fare_component_reconciliation(staged(spark, tables_dir))


def trip_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trip_duration_by_hour(ops.in_year(staged(spark, tables_dir), YEAR))


def trip_total_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.total_linear_fit(curated(spark, tables_dir))


def approx_distance_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distance_quantiles_by_hour(curated(spark, tables_dir))


def staged_trip_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quality_profile(staged(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_trip_rows(staged(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_pair_flows(ops.in_year(staged(spark, tables_dir), YEAR))


def monthly_fare_component_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_fare_component_drift(ops.in_year(staged(spark, tables_dir), YEAR))


# --- The same results in SQL over the raw table --------------------------------------------
_STAGED = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  Airport_fee, cbd_congestion_fee"""
_CONVERTED = "make_timestamp((tpep_pickup_datetime // 1000000) * 1000000)"
CURATED_CTE = f"""conv AS (
  SELECT {_CONVERTED} AS tpep_pickup_datetime, trip_distance, payment_type, total_amount
  FROM trip_records
),
cur AS (
  SELECT *, month(tpep_pickup_datetime)::INTEGER AS pickup_month FROM conv
  WHERE year(tpep_pickup_datetime) = 2026
)"""
_KEPT_CTE = f"""kept AS (
  SELECT *, {_CONVERTED} AS ts FROM trip_records WHERE year({_CONVERTED}) = 2026
)"""

SCAN_STAGED_TRIPS_SQL = f"SELECT {_STAGED} FROM trip_records"

TRIP_PICKUP_CONVERSION_SQL = f"WITH {CURATED_CTE} SELECT * FROM conv"

TRIPS_IN_YEAR_SQL = f"""WITH {CURATED_CTE}
SELECT tpep_pickup_datetime, trip_distance, payment_type, total_amount FROM cur"""

TRIPS_IN_MONTH_SQL = f"WITH {CURATED_CTE} SELECT * FROM cur WHERE pickup_month = 1"

CURATED_TABLE_SQL = f"WITH {CURATED_CTE} SELECT * FROM cur"

METRICS_SUMMARY_SQL = f"""WITH {CURATED_CTE}
SELECT count(*)::BIGINT AS total_trips, avg(trip_distance) AS avg_distance FROM cur"""

TRAFFIC_HOURS_SQL = f"""WITH {CURATED_CTE},
h AS (SELECT hour(tpep_pickup_datetime)::INTEGER AS traffic_hour, count(*)::BIGINT AS total_trips
      FROM cur GROUP BY 1)
SELECT traffic_hour, total_trips,
       (row_number() OVER (ORDER BY total_trips DESC, traffic_hour))::INTEGER AS rank FROM h"""

PAYMENT_METHODS_SQL = f"""WITH {CURATED_CTE}
SELECT payment_type, count(*)::BIGINT AS usage_count FROM cur GROUP BY payment_type"""

_MONTH_METRICS = """WITH {cte}
SELECT hour(tpep_pickup_datetime)::INTEGER AS hour, avg(total_amount) AS avg_cost,
       avg(trip_distance) AS avg_distance
FROM cur WHERE pickup_month = {month} GROUP BY 1"""
JANUARY_METRICS_SQL = _MONTH_METRICS.format(cte=CURATED_CTE, month=1)
FEBRUARY_METRICS_SQL = _MONTH_METRICS.format(cte=CURATED_CTE, month=2)

EXPENSIVE_TRIPS_SQL = f"""WITH {CURATED_CTE},
r AS (SELECT tpep_pickup_datetime, trip_distance, total_amount,
             (row_number() OVER (ORDER BY total_amount DESC NULLS LAST,
                                 tpep_pickup_datetime ASC NULLS LAST,
                                 trip_distance ASC NULLS LAST))::INTEGER AS rank
      FROM cur)
SELECT * FROM r WHERE rank <= 10"""

MONTHLY_HOURLY_METRICS_SQL = f"""WITH {CURATED_CTE}
SELECT pickup_month, hour(tpep_pickup_datetime)::INTEGER AS hour, count(*)::BIGINT AS trips,
       avg(total_amount) AS avg_cost, avg(trip_distance) AS avg_distance
FROM cur GROUP BY 1, 2"""

TRIPS_PER_MONTH_SQL = f"""WITH {CURATED_CTE}
SELECT pickup_month, count(*)::BIGINT AS trips,
       round(sum(total_amount)::DECIMAL(38, 10), 2)::DOUBLE AS total_amount_sum
FROM cur GROUP BY 1"""

HOURLY_TRAFFIC_BY_MONTH_SQL = f"""WITH {CURATED_CTE},
h AS (SELECT pickup_month, hour(tpep_pickup_datetime)::INTEGER AS hour, count(*)::BIGINT AS total_trips
      FROM cur GROUP BY 1, 2)
SELECT pickup_month, hour, total_trips,
       (row_number() OVER (PARTITION BY pickup_month ORDER BY total_trips DESC, hour))::INTEGER AS rank
FROM h"""

PAYMENT_SHARE_BY_MONTH_SQL = f"""WITH {CURATED_CTE},
p AS (SELECT pickup_month, payment_type, count(*)::BIGINT AS usage_count FROM cur GROUP BY 1, 2)
SELECT pickup_month, payment_type, usage_count,
       usage_count / sum(usage_count) OVER (PARTITION BY pickup_month) AS share
FROM p"""

TOP_EXPENSIVE_TRIPS_PER_MONTH_SQL = f"""WITH {CURATED_CTE},
r AS (SELECT pickup_month,
             (row_number() OVER (PARTITION BY pickup_month
                                 ORDER BY total_amount DESC NULLS LAST,
                                          tpep_pickup_datetime ASC NULLS LAST,
                                          trip_distance ASC NULLS LAST))::INTEGER AS rank,
             tpep_pickup_datetime, trip_distance, total_amount
      FROM cur)
SELECT * FROM r WHERE rank <= 10"""

TRIPS_BY_PICKUP_ZONE_SQL = f"""WITH {_KEPT_CTE}
SELECT PULocationID, count(*)::BIGINT AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance, count(*) / (SELECT count(*) FROM kept) AS share
FROM kept GROUP BY PULocationID"""

ZONE_HOUR_DEMAND_SQL = f"""WITH {_KEPT_CTE},
z AS (SELECT PULocationID, hour(ts)::INTEGER AS hour, count(*)::BIGINT AS trips FROM kept GROUP BY 1, 2)
SELECT PULocationID, hour, trips,
       (row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour))::INTEGER AS rank
FROM z"""

FARE_COMPONENT_RECONCILIATION_SQL = """WITH s AS (
  SELECT tpep_pickup_datetime, PULocationID, payment_type, total_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0)
         + coalesce(cbd_congestion_fee, 0) AS raw_sum
  FROM trip_records
), r AS (
  SELECT *, round(raw_sum::DECIMAL(38, 10), 2)::DOUBLE AS component_sum FROM s
  WHERE total_amount IS NOT NULL AND abs(total_amount - raw_sum) > 0.005
)
SELECT tpep_pickup_datetime, PULocationID, payment_type, total_amount, component_sum,
       round((total_amount - component_sum)::DECIMAL(38, 10), 2)::DOUBLE AS difference
FROM r"""

TRIP_DURATION_BY_HOUR_SQL = f"""WITH {_KEPT_CTE},
d AS (SELECT hour(ts)::INTEGER AS hour,
             (tpep_dropoff_datetime - tpep_pickup_datetime)::DOUBLE / 1000000.0 AS d FROM kept)
SELECT hour, count(*)::BIGINT AS trips, count(CASE WHEN d < 0 THEN 1 END)::BIGINT AS negative_durations,
       avg(CASE WHEN d >= 0 THEN d END) AS avg_duration_s
FROM d GROUP BY hour"""

TRIP_TOTAL_LINEAR_FIT_SQL = f"""WITH {CURATED_CTE}
SELECT regr_count(total_amount, trip_distance)::BIGINT AS rows_used,
       regr_slope(total_amount, trip_distance) AS slope,
       regr_intercept(total_amount, trip_distance) AS intercept,
       regr_r2(total_amount, trip_distance) AS r2
FROM cur"""

DUPLICATE_TRIP_ROWS_SQL = f"""SELECT {_STAGED}, count(*)::BIGINT AS copies
FROM trip_records GROUP BY ALL HAVING count(*) >= 2"""

TRIP_YEAR_QUARANTINE_SQL = f"""SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
                   ELSE 'outside_year' END AS reason, {_STAGED}
FROM trip_records
WHERE tpep_pickup_datetime IS NULL OR year({_CONVERTED}) <> 2026"""


def _profile_select(column: str, numeric: bool) -> str:
    neg = f"count(*) FILTER (WHERE {column} < 0)" if numeric else "0"
    zero = f"count(*) FILTER (WHERE {column} = 0)" if numeric else "0"
    return (
        f"SELECT '{column}' AS column, count(*)::BIGINT AS rows, (count(*) - count({column}))::BIGINT AS nulls, "
        f"({neg})::BIGINT AS negatives, ({zero})::BIGINT AS zeros, "
        f"count(DISTINCT {column})::BIGINT AS distinct_values FROM trip_records"
    )


STAGED_TRIP_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(c.strip(), c.strip() != "store_and_fwd_flag") for c in _STAGED.split(",")
)

ZONE_PAIR_FLOWS_SQL = f"""WITH {_KEPT_CTE}
SELECT PULocationID, DOLocationID, count(*)::BIGINT AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance, count(*) / (SELECT count(*) FROM kept) AS share
FROM kept GROUP BY PULocationID, DOLocationID"""

_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]
_GAP = "total_amount - (" + " + ".join(f"coalesce({c}, 0)" for c in _COMPONENTS) + ")"
MONTHLY_FARE_COMPONENT_DRIFT_SQL = f"""WITH {_KEPT_CTE}
SELECT month(ts)::INTEGER AS pickup_month, count(*)::BIGINT AS trips,
       {", ".join(f"avg({c}) AS mean_{c.lower()}" for c in _COMPONENTS)},
       avg(total_amount) AS mean_total_amount, avg({_GAP}) AS mean_difference,
       count(*) FILTER (WHERE abs({_GAP}) > 0.005)::BIGINT AS mismatched_rows
FROM kept GROUP BY 1"""
