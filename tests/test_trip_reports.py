"""Trip reports agree with their SQL statement of the same result."""

from __future__ import annotations

import pytest

from quarry.operators import trips as ops
from quarry.plans import trips as plans
from tests.conftest import assert_same_rows

CASES = [
    ("scan_staged_trips", plans.SCAN_STAGED_TRIPS_SQL),
    ("trip_pickup_conversion", plans.TRIP_PICKUP_CONVERSION_SQL),
    ("trips_in_year", plans.TRIPS_IN_YEAR_SQL),
    ("trips_in_month", plans.TRIPS_IN_MONTH_SQL),
    ("metrics_summary", plans.METRICS_SUMMARY_SQL),
    ("traffic_hours", plans.TRAFFIC_HOURS_SQL),
    ("payment_methods", plans.PAYMENT_METHODS_SQL),
    ("january_metrics", plans.JANUARY_METRICS_SQL),
    ("february_metrics", plans.FEBRUARY_METRICS_SQL),
    ("expensive_trips", plans.EXPENSIVE_TRIPS_SQL),
    ("monthly_hourly_metrics", plans.MONTHLY_HOURLY_METRICS_SQL),
    ("trips_per_month", plans.TRIPS_PER_MONTH_SQL),
    ("hourly_traffic_by_month", plans.HOURLY_TRAFFIC_BY_MONTH_SQL),
    ("payment_share_by_month", plans.PAYMENT_SHARE_BY_MONTH_SQL),
    ("top_expensive_trips_per_month", plans.TOP_EXPENSIVE_TRIPS_PER_MONTH_SQL),
    ("trips_by_pickup_zone", plans.TRIPS_BY_PICKUP_ZONE_SQL),
    ("zone_hour_demand", plans.ZONE_HOUR_DEMAND_SQL),
    ("fare_component_reconciliation", plans.FARE_COMPONENT_RECONCILIATION_SQL),
    ("trip_duration_by_hour", plans.TRIP_DURATION_BY_HOUR_SQL),
    ("trip_total_linear_fit", plans.TRIP_TOTAL_LINEAR_FIT_SQL),
    ("duplicate_trip_rows", plans.DUPLICATE_TRIP_ROWS_SQL),
    ("zone_pair_flows", plans.ZONE_PAIR_FLOWS_SQL),
    ("monthly_fare_component_drift", plans.MONTHLY_FARE_COMPONENT_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same_rows(getattr(plans, name)(spark, odd), sql, odd)


def test_quality_profile_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(plans.staged_trip_quality_profile(spark, d), plans.STAGED_TRIP_QUALITY_PROFILE_SQL, d)


def test_quality_profile_counts_without_copying_whole_rows(spark, sf001):
    profile = plans.staged_trip_quality_profile(spark, sf001)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    empty = ops.quality_profile(plans.staged(spark, sf001).where("false")).collect()
    assert len(empty) == 20 and all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in empty)
