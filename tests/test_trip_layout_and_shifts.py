"""The trip table laid out by zone and time, and lasting changes of demand."""

from __future__ import annotations

import itertools
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.demand_shifts import hourly_demand_shifts, stretches
from quarry.plans import trip_jobs
from quarry.plans.trips import staged
from quarry.session import fresh_dir


def test_clustered_table_keeps_rows_and_skips_files(spark, sf001, odd):
    for tables in (sf001, odd):
        target = f"{fresh_dir(spark, 'test-clustered')}/trips"
        for _ in range(2):
            trip_jobs.run_clustered_trips(staged(spark, tables), target)
        table = spark.read.parquet(target)
        curated = trip_jobs.trip_etl_job(spark, tables)
        same = table.select(curated.columns)
        assert same.exceptAll(curated).count() == curated.exceptAll(same).count() == 0
        costs = trip_jobs.lookup_costs(table).toPandas()
        assert costs.loc[costs.lookup == "day", "trips"].sum() == curated.count()
        assert not costs.duplicated(["lookup", "value"]).any() and (costs.files_read >= 1).all()
    table = trip_jobs.curated_trips_clustered(spark, sf001).toPandas()
    assert table.files.between(32, 128).all()
    assert (table.groupby("lookup").files_read.mean() <= table.files.iloc[0] / 3).all()


def test_lookup_reads_files_whose_range_holds_the_value(spark):
    target = f"{fresh_dir(spark, 'test-lookups')}/trips"
    for zones, day in (((1, 9), 1), ((4, None), 2), ((None, None), 3)):
        rows = [(zone, datetime(2026, 1, day, 12)) for zone in zones]
        made = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
        made.coalesce(1).write.mode("append").parquet(target)
    got = {(r.lookup, r.value): (r.trips, r.files_read, r.files) for r in trip_jobs.lookup_costs(spark.read.parquet(target)).collect()}
    days = {("day", f"2026-01-0{day}"): (2, 1, 3) for day in (1, 2, 3)}
    assert got == days | {("zone", "1"): (1, 1, 3), ("zone", "4"): (1, 2, 3), ("zone", "9"): (1, 1, 3)}


def test_stretches_match_enumeration():
    draw = np.random.default_rng(5)
    for case in range(60):
        n, least = int(draw.integers(1, 15)), int(draw.integers(1, 5))
        values = np.round(draw.normal(size=n) + 3 * (np.arange(n) > n // 2), 1) * (case % 10 > 0)
        cost, ways = float(draw.choice([0.0, 0.5, 2.0])), []
        for size in range(n):
            for cuts in itertools.combinations(range(1, n), size):
                parts = np.split(values, cuts)
                if not cuts or min(map(len, parts)) >= least:
                    ways.append((round(sum(((p - p.mean()) ** 2).sum() + cost for p in parts), 8), len(parts)))
        starts = stretches(values, least, cost)
        parts = np.split(values, starts[1:])
        assert starts[0] == 0
        assert (round(sum(((p - p.mean()) ** 2).sum() + cost for p in parts), 8), len(parts)) == min(ways)


def test_lasting_changes_are_told_from_the_weekly_rhythm(spark):
    hour = F.col("id")
    busy = F.when(hour % 24 < 8, 1).otherwise(4) + F.when(hour >= 5000, 3).otherwise(0)
    trips = spark.range(8760).select(F.explode(F.sequence(F.lit(1), busy)), hour)
    micros = (F.lit(1_767_225_600) + F.col("id") * 3600 + 59) * 1_000_000
    made = trips.select(F.lit(7).alias("PULocationID"), micros.alias("tpep_pickup_datetime"))
    # One trip in an unknown zone, one without a time and one of another year.
    made = made.union(spark.createDataFrame([(None, 1_767_225_600_000_000), (8, None), (8, 0)], "a int, b long"))
    got = hourly_demand_shifts(made).orderBy("PULocationID", "stretch_start").collect()
    assert [(r.PULocationID, r.hours) for r in got] == [(None, 8760), (7, 5000), (7, 3760)]
    assert got[2].stretch_start == datetime(2026, 7, 28, 8) and got[0].trips == 1
    assert got[1].trips + got[2].trips == made.filter("PULocationID = 7").count()
    assert abs(got[2].level - got[1].level - 3) < 0.1
    assert hourly_demand_shifts(made.filter("false")).count() == 0
