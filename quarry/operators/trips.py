"""Trip operators: conversion, the year rule, and the trip reports.

``staged`` DataFrames carry the 20 staging columns with raw microsecond
pickups; ``curated`` DataFrames carry the four curated columns plus
``pickup_month``.  The year rule is stated on the raw microseconds, so it
reaches the Parquet scan as a pushed range filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import hour_of, micros_to_timestamp, month_of, year_micros_filter
from quarry.operators.ordering import small_row_number
from quarry.sources.trips import CURATED_COLUMNS, STAGING_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FARE_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]


def pickup_conversion(staged: DataFrame) -> DataFrame:
    """The four curated columns, pickup converted to ``timestamp_ntz``; no row dropped."""
    return staged.select(
        micros_to_timestamp(PICKUP).alias(PICKUP), "trip_distance", "payment_type", "total_amount"
    )


def in_year(staged: DataFrame, year: int = 2026) -> DataFrame:
    """Staged rows whose converted pickup falls in ``year`` (null pickups drop)."""
    return staged.where(year_micros_filter(PICKUP, year))


def trips_in_year(staged: DataFrame, year: int = 2026) -> DataFrame:
    """The year rule, projected to the four curated columns."""
    return pickup_conversion(in_year(staged, year))


def curate(staged: DataFrame, year: int = 2026) -> DataFrame:
    """Curated trips of ``year`` with the ``pickup_month`` partition column."""
    return trips_in_year(staged, year).withColumn("pickup_month", month_of(PICKUP))


def year_quarantine(staged: DataFrame, year: int = 2026) -> DataFrame:
    """Staged rows the year rule drops, with ``reason`` first and all 20 columns as stored."""
    reason = F.when(F.col(PICKUP).isNull(), F.lit("null_pickup")).otherwise(F.lit("outside_year"))
    dropped = staged.where(F.col(PICKUP).isNull() | ~year_micros_filter(PICKUP, year))
    return dropped.select(reason.alias("reason"), *STAGING_COLUMNS)


def trips_in_month(curated: DataFrame, month: int = 1) -> DataFrame:
    """Curated rows of one pickup month (a partition filter on a stored table)."""
    return curated.where(F.col("pickup_month") == F.lit(month)).select(*CURATED_COLUMNS, "pickup_month")


def metrics_summary(curated: DataFrame) -> DataFrame:
    """Report A: ``(total_trips, avg_distance)``, always exactly one row."""
    return curated.agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("trip_distance").alias("avg_distance")
    )


def traffic_hours(curated: DataFrame) -> DataFrame:
    """Report B: ``(traffic_hour, total_trips, rank)``, busiest hour first.

    The ranking runs on the aggregated table, which holds at most 24 rows.
    """
    per_hour = curated.groupBy(hour_of(PICKUP).alias("traffic_hour")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    return small_row_number(per_hour, [F.desc("total_trips"), F.asc("traffic_hour")])


def payment_methods(curated: DataFrame) -> DataFrame:
    """Report C: ``(payment_type, usage_count)``; null is its own group."""
    return curated.groupBy("payment_type").agg(F.count(F.lit(1)).alias("usage_count"))


def monthly_metrics(curated: DataFrame, month: int) -> DataFrame:
    """Reports E and F: ``(hour, avg_cost, avg_distance)`` for one pickup month."""
    return (
        curated.where(F.col("pickup_month") == F.lit(month))
        .groupBy(hour_of(PICKUP).alias("hour"))
        .agg(F.avg("total_amount").alias("avg_cost"), F.avg("trip_distance").alias("avg_distance"))
    )


def expensive_order() -> list[Column]:
    return [
        F.desc_nulls_last("total_amount"),
        F.asc_nulls_last(PICKUP),
        F.asc_nulls_last("trip_distance"),
    ]


def expensive_trips(curated: DataFrame, k: int = 10) -> DataFrame:
    """Report D: the ``k`` highest totals with ``rank``.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps only its k best rows, so nothing is fully sorted.
    """
    head = curated.select(PICKUP, "trip_distance", "total_amount").orderBy(*expensive_order()).limit(k)
    return small_row_number(head, expensive_order())


def report_cube(curated: DataFrame) -> DataFrame:
    """Counts and sums per ``(pickup_month, hour, payment_type)``, from one scan.

    Reports A, B, C, E and F are sums over these cells, so the curated table
    is read once for all five.  The cube holds at most 12 x 24 x (payment
    codes) rows whatever the table size, and each task pre-aggregates its
    rows before the shuffle.  Averages keep their sum and non-null count
    apart so they can be re-added exactly.
    """
    return curated.groupBy("pickup_month", hour_of(PICKUP).alias("hour"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_n"),
    )


def _mean(total: str, n: str) -> Column:
    """The average of re-added cells: null when no cell had a value."""
    return F.try_divide(F.sum(total), F.sum(n))


def summary_from_cube(cube: DataFrame) -> DataFrame:
    """Report A from :func:`report_cube`."""
    return cube.agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("total_trips"),
        _mean("distance_sum", "distance_n").alias("avg_distance"),
    )


def traffic_hours_from_cube(cube: DataFrame) -> DataFrame:
    """Report B from :func:`report_cube`."""
    per_hour = cube.groupBy(F.col("hour").alias("traffic_hour")).agg(
        F.sum("trips").cast("long").alias("total_trips")
    )
    return small_row_number(per_hour, [F.desc("total_trips"), F.asc("traffic_hour")])


def payment_methods_from_cube(cube: DataFrame) -> DataFrame:
    """Report C from :func:`report_cube`."""
    return cube.groupBy("payment_type").agg(F.sum("trips").cast("long").alias("usage_count"))


def monthly_metrics_from_cube(cube: DataFrame, month: int) -> DataFrame:
    """Reports E and F from :func:`report_cube`."""
    return (
        cube.where(F.col("pickup_month") == F.lit(month))
        .groupBy("hour")
        .agg(_mean("amount_sum", "amount_n").alias("avg_cost"), _mean("distance_sum", "distance_n").alias("avg_distance"))
    )


def monthly_hourly_metrics(curated: DataFrame) -> DataFrame:
    """``(pickup_month, hour, trips, avg_cost, avg_distance)`` for all months at once."""
    return curated.groupBy("pickup_month", hour_of(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("avg_cost"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def trips_per_month(curated: DataFrame) -> DataFrame:
    """``(pickup_month, trips, total_amount_sum)``: the size of each month partition."""
    return curated.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(F.sum("total_amount"), 2).alias("total_amount_sum"),
    )


def hourly_traffic_by_month(curated: DataFrame) -> DataFrame:
    """``(pickup_month, hour, total_trips, rank)``; the window sees at most 24 rows per month."""
    per_hour = curated.groupBy("pickup_month", hour_of(PICKUP).alias("hour")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    w = Window.partitionBy("pickup_month").orderBy(F.desc("total_trips"), F.asc("hour"))
    return per_hour.withColumn("rank", F.row_number().over(w))


def payment_share_by_month(curated: DataFrame) -> DataFrame:
    """``(pickup_month, payment_type, usage_count, share)`` of each month's trips."""
    per_code = curated.groupBy("pickup_month", "payment_type").agg(F.count(F.lit(1)).alias("usage_count"))
    month_total = F.sum("usage_count").over(Window.partitionBy("pickup_month"))
    return per_code.withColumn("share", F.col("usage_count") / month_total)


def top_expensive_trips_per_month(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-total trips of every month.

    A ``row_number() <= k`` filter lets Spark insert a partial window group
    limit before the shuffle, so each task sends at most k rows per month.
    """
    w = Window.partitionBy("pickup_month").orderBy(*expensive_order())
    return (
        curated.select("pickup_month", PICKUP, "trip_distance", "total_amount")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("pickup_month", "rank", PICKUP, "trip_distance", "total_amount")
    )


def trips_by_pickup_zone(kept: DataFrame) -> DataFrame:
    """``(PULocationID, trips, revenue, avg_distance, share)`` over year-kept staged rows.

    The grand total is a window over the per-zone table, which has at most a
    few hundred rows, so the trips are scanned once.
    """
    per_zone = kept.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return per_zone.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def zone_hour_demand(kept: DataFrame) -> DataFrame:
    """``(PULocationID, hour, trips, rank)``; rank of the hour within its zone."""
    per_cell = kept.groupBy(
        "PULocationID", hour_of(micros_to_timestamp(PICKUP)).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("PULocationID").orderBy(F.desc("trips"), F.asc("hour"))
    return per_cell.withColumn("rank", F.row_number().over(w))


def fare_component_reconciliation(staged: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Staged rows whose total differs from the sum of charged components by more than ``tolerance``."""
    raw_sum = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_COMPONENTS), F.lit(0.0))
    component_sum = F.round(raw_sum, 2)
    return staged.where(
        F.col("total_amount").isNotNull() & (F.abs(F.col("total_amount") - raw_sum) > F.lit(tolerance))
    ).select(
        PICKUP,
        "PULocationID",
        "payment_type",
        "total_amount",
        component_sum.alias("component_sum"),
        F.round(F.col("total_amount") - component_sum, 2).alias("difference"),
    )


def trip_duration_by_hour(kept: DataFrame) -> DataFrame:
    """``(hour, trips, negative_durations, avg_duration_s)`` per pickup hour."""
    duration = (F.col(DROPOFF) - F.col(PICKUP)).cast("double") / F.lit(1_000_000.0)
    return (
        kept.select(hour_of(micros_to_timestamp(PICKUP)).alias("hour"), duration.alias("d"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("d") < 0, 1)).alias("negative_durations"),
            F.avg(F.when(F.col("d") >= 0, F.col("d"))).alias("avg_duration_s"),
        )
    )


def total_linear_fit(curated: DataFrame) -> DataFrame:
    """Least-squares line ``total_amount = intercept + slope * trip_distance``.

    Spark's regression aggregates keep running central moments, which stay
    accurate with the huge distance outliers a sum-of-squares formula would
    lose digits to.  One aggregation pass, partial per task.
    """
    y, x = F.col("total_amount"), F.col("trip_distance")
    return curated.agg(
        F.regr_count(y, x).alias("rows_used"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )


def distance_quantiles_by_hour(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 distance per pickup hour (rank error at most 1/accuracy)."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (
        curated.where(F.col("trip_distance").isNotNull())
        .groupBy(hour_of(PICKUP).alias("hour"))
        .agg(q.alias("q"))
        .select("hour", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def duplicate_trip_rows(staged: DataFrame) -> DataFrame:
    """Records delivered more than once, identical in all 20 columns, with ``copies``.

    Grouping on every column treats nulls as equal.  Nearly all records are
    distinct, so folding them before the shuffle saves nothing, and its table of
    wide keys would grow with what a task scans.  The records are dealt out
    first; a task then holds the distinct ones of its partition.
    """
    parts = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        staged.repartition(parts, *STAGING_COLUMNS)
        .groupBy(*STAGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def quality_profile(staged: DataFrame) -> DataFrame:
    """Per staged column: rows, nulls, negatives, zeros and distinct non-null values.

    Every row becomes one narrow row per column, holding the value under its
    type.  Equal values are folded map-side and counted per column and value,
    so a second aggregation finds each statistic without a distinct count.
    A table without rows still gives one row per column.
    """
    kinds = {f.name: f.dataType.typeName() for f in staged.schema.fields}

    def cell(name: str) -> Column:
        kind = {"string": "text", "double": "real"}.get(kinds[name], "whole")
        value = {"whole": "long", "real": "double", "text": "string"}
        typed = [(F.col(name) if k == kind else F.lit(None)).cast(t).alias(k) for k, t in value.items()]
        return F.struct(F.lit(name).alias("column"), *typed)

    cells = staged.select(F.inline(F.array(*map(cell, STAGING_COLUMNS))))
    values = cells.groupBy("column", "whole", "real", "text").agg(F.count(F.lit(1)).alias("n"))
    number = F.coalesce(F.col("whole").cast("double"), F.col("real"))
    missing = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()

    def rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    found = values.groupBy("column").agg(
        F.sum("n").alias("rows"),
        rows_where(missing, "nulls"),
        rows_where(number < 0, "negatives"),
        rows_where(number == 0, "zeros"),
        F.count(F.when(~missing, 1)).alias("distinct_values"),
    )
    names = staged.sparkSession.createDataFrame([(n,) for n in STAGING_COLUMNS], "column string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in found.columns[1:]]
    return names.join(found, "column", "left").select("column", *counts)


def zone_pair_flows(kept: DataFrame) -> DataFrame:
    """``(PULocationID, DOLocationID, trips, revenue, avg_distance, share)`` per zone pair.

    ``share`` is the pair's part of all kept trips.  A hot pickup zone
    spreads over its drop-off zones, and map-side partial aggregation folds
    each task's rows to one per pair before the shuffle, so no reducer
    receives the hot zone's raw rows.  The grand total is a window over the
    aggregated table, which the number of zones keeps small.
    """
    per_pair = kept.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    return per_pair.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def monthly_fare_component_drift(kept: DataFrame) -> DataFrame:
    """Per pickup month: rows, the mean of each charged component and of the reconciliation gap.

    A component's mean ignores its nulls; ``mean_difference`` is the mean
    of ``total_amount`` minus the sum of components (nulls counted as 0)
    over rows with a total.  One aggregation pass, partial per task.
    """
    raw_sum = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_COMPONENTS), F.lit(0.0))
    gap = F.col("total_amount") - raw_sum
    return kept.groupBy(month_of(micros_to_timestamp(PICKUP)).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.avg(c).alias(f"mean_{c.lower()}") for c in FARE_COMPONENTS],
        F.avg("total_amount").alias("mean_total_amount"),
        F.avg(gap).alias("mean_difference"),
        F.count(F.when(F.abs(gap) > F.lit(0.005), 1)).alias("mismatched_rows"),
    )
