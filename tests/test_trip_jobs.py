"""Trip jobs: written tables and files, overwrite behaviour, and agreement with SQL."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import trips as ops
from quarry.plans import sql as sql_plans
from quarry.plans import trip_jobs as jobs
from quarry.plans import trips as plans
from quarry.sinks.files import delimited_lines, write_partitioned
from quarry.sources.trips import read_curated
from tests.conftest import assert_same_rows, duck


def _tmp(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"quarry-{prefix}-")


def test_trip_etl_job_matches_sql(spark, sf001):
    assert_same_rows(jobs.trip_etl_job(spark, sf001), jobs.TRIP_ETL_JOB_SQL, sf001)


def test_etl_partitions_hold_only_their_month_and_rerun_is_stable(spark, sf001):
    target = _tmp("etl") + "/t"
    jobs.run_trip_etl(plans.staged(spark, sf001), target)
    first = sorted(read_curated(spark, target).collect())
    jobs.run_trip_etl(plans.staged(spark, sf001), target)
    again = read_curated(spark, target)
    assert sorted(again.collect()) == first
    assert again.where(F.month("tpep_pickup_datetime") != F.col("pickup_month")).count() == 0


def test_scan_curated_prunes_partitions(spark, sf001):
    target = _tmp("prune") + "/t"
    jobs.run_trip_etl(plans.staged(spark, sf001), target)
    plan = read_curated(spark, target).where("pickup_month = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "(pickup_month#" in plan


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = plans.curated(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime," in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:bigint,trip_distance:double,payment_type:bigint,total_amount:double>" in plan


def _month_rows(spark, months):
    rows = [(f"2026-{m:02d}-01 00:00:00", float(m), 1, 1.0, m) for m in months]
    return spark.createDataFrame(rows, "t string, trip_distance double, payment_type bigint, total_amount double, pickup_month int").select(
        F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"), "trip_distance", "payment_type", "total_amount", "pickup_month"
    )


def test_static_replace_removes_unwritten_months(spark):
    target = _tmp("k1") + "/t"
    write_partitioned(_month_rows(spark, [1, 2]), target, replace="all")
    write_partitioned(_month_rows(spark, [2]), target, replace="all")
    assert sorted(r.pickup_month for r in read_curated(spark, target).collect()) == [2]


def test_orc_load_overwrites_only_present_months(spark):
    target = _tmp("k2") + "/t"
    jobs.load_curated_orc(_month_rows(spark, [1, 2]), target)
    jobs.load_curated_orc(_month_rows(spark, [2, 2]), target)
    got = sorted(r.pickup_month for r in read_curated(spark, target, "orc").collect())
    assert got == [1, 2, 2]


def test_orc_timestamps_survive_session_time_zone(spark, sf001):
    target = _tmp("orc-tz") + "/t"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        jobs.load_curated_orc(ops.curate(plans.staged(spark, sf001)), target)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        back = read_curated(spark, target, "orc")
        assert dict(back.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
        assert_same_rows(back, jobs.SCAN_CURATED_ORC_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_report_results_independent_of_time_zone(spark, sf001):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert_same_rows(plans.traffic_hours(spark, sf001), plans.TRAFFIC_HOURS_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_trip_reports_job(spark, sf001):
    assert_same_rows(jobs.trip_reports_job(spark, sf001), jobs.TRIP_REPORTS_JOB_SQL, sf001)


def _rows(df, digits=9):
    return sorted(
        (tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=repr,
    )


def test_reports_from_cube_equal_direct_reports(spark, sf001, odd):
    hand = spark.createDataFrame(
        [
            ("2026-01-01 00:10:00", None, 1, None),
            ("2026-01-01 00:20:00", 2.0, None, 5.0),
            ("2026-02-03 23:00:00", None, 2, None),
        ],
        "t string, trip_distance double, payment_type bigint, total_amount double",
    ).select(
        F.to_timestamp_ntz("t").alias("tpep_pickup_datetime"),
        "trip_distance",
        "payment_type",
        "total_amount",
        F.month(F.to_timestamp_ntz("t")).alias("pickup_month"),
    )
    empty = hand.where(F.lit(False))
    for curated in (ops.curate(plans.staged(spark, sf001)), ops.curate(plans.staged(spark, odd)), hand, empty):
        cube = ops.report_cube(curated)
        assert _rows(ops.summary_from_cube(cube)) == _rows(ops.metrics_summary(curated))
        assert _rows(ops.traffic_hours_from_cube(cube)) == _rows(ops.traffic_hours(curated))
        assert _rows(ops.payment_methods_from_cube(cube)) == _rows(ops.payment_methods(curated))
        for m in (1, 2):
            assert _rows(ops.monthly_metrics_from_cube(cube, m)) == _rows(ops.monthly_metrics(curated, m))


def test_reports_are_single_headed_csv_files_in_order(spark, sf001):
    base = _tmp("reports")
    curated = ops.curate(plans.staged(spark, sf001))
    jobs.run_trip_reports(curated, base)
    jobs.run_trip_reports(curated, base)
    for name in jobs.REPORT_NAMES:
        files = [f for f in os.listdir(f"{base}/{name}") if f.startswith("part-")]
        assert len(files) == 1, name
    path = f"{base}/traffic_hours/" + [f for f in os.listdir(f"{base}/traffic_hours") if f.startswith("part-")][0]
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == "traffic_hour,total_trips"
    counts = [int(x.split(",")[1]) for x in lines[1:]]
    assert counts == sorted(counts, reverse=True)
    exp = open(f"{base}/expensive_trips/" + [f for f in os.listdir(f"{base}/expensive_trips") if f.startswith("part-")][0]).read().splitlines()
    assert exp[0] == "tpep_pickup_datetime,trip_distance,total_amount"
    assert "T" not in exp[1].split(",")[0]


def test_report_csv_export(spark, sf001):
    assert_same_rows(jobs.report_csv_export(spark, sf001), jobs.REPORT_CSV_EXPORT_SQL, sf001)


def test_hive_delimited_export(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same_rows(jobs.hive_delimited_export(spark, d), jobs.HIVE_DELIMITED_EXPORT_SQL, d)


def test_hive_null_marker(spark):
    df = spark.createDataFrame([("w", None, 3)], "a string, b string, c int")
    assert delimited_lines(df).collect()[0][0] == "w,\\N,3"
    big = spark.createDataFrame([(12345678.5, 0.0001, 2500.0)], "x double, y double, z double")
    assert delimited_lines(big).collect()[0][0] == "12345678.5,0.0001,2500.0"


def test_quarantine_matches_sql_and_accounts_for_every_row(spark, sf001, odd):
    for d in (sf001, odd):
        q = jobs.trip_year_quarantine(spark, d)
        assert_same_rows(q, plans.TRIP_YEAR_QUARANTINE_SQL, d)
        kept = plans.curated(spark, d).count()
        total = duck(d).execute("SELECT count(*) FROM trip_records").fetchall()[0][0]
        assert kept + q.count() == total


def test_report_consistency_check_is_empty(spark, sf001, odd):
    for d in (sf001, odd):
        assert jobs.report_consistency_check(spark, d).count() == 0


def test_sql_over_view(spark, sf001):
    assert_same_rows(sql_plans.sql_over_view(spark, sf001), sql_plans.SQL_OVER_VIEW_SQL, sf001)


def test_fixture_trips_hand_case(spark):
    rows = [
        (1767225599999999, 1.0, 1, 99.0),
        (1767225600000000, 2.0, 1, 10.0),
        (1767227400900000, None, 2, 30.0),
        (1769903999999999, 0.0, None, 30.0),
        (1769904000000000, 4.0, 1, -5.0),
        (1798761600000000, 1.0, 1, 99.0),
        (None, 1.0, 1, 99.0),
    ]
    staged = spark.createDataFrame(
        rows, "tpep_pickup_datetime bigint, trip_distance double, payment_type bigint, total_amount double"
    )
    cur = ops.curate(staged)
    assert [tuple(r) for r in ops.metrics_summary(cur).collect()] == [(4, 2.0)]
    assert [tuple(r) for r in ops.traffic_hours(cur).orderBy("rank").collect()] == [(0, 3, 1), (23, 1, 2)]
    pays = sorted((tuple(r) for r in ops.payment_methods(cur).collect()), key=lambda t: (t[0] is None, t[0] or 0))
    assert pays == [(1, 2), (2, 1), (None, 1)]
    jan = sorted(tuple(r) for r in ops.monthly_metrics(cur, 1).collect())
    assert jan == [(0, 20.0, 2.0), (23, 30.0, 0.0)]
    assert [tuple(r) for r in ops.monthly_metrics(cur, 2).collect()] == [(0, -5.0, 4.0)]
    top = ops.expensive_trips(cur, 1).collect()[0]
    assert str(top.tpep_pickup_datetime) == "2026-01-01 00:30:00"
    empty = ops.metrics_summary(cur.where("false")).collect()
    assert [tuple(r) for r in empty] == [(0, None)]
