"""Stored summaries of trips that answer questions on any months and hours without the trips themselves.

A summary covers one pickup month, zone and hour.  It holds the exact number of
trips, a quantile sketch of their distances and a sketch of their drop-off
zones, a few kilobytes whatever the number of trips.  Sketches are merged for a
range, so a question reads the summaries of that range alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import hour_of, micros_to_timestamp, month_of
from quarry.operators.trips import PICKUP, in_year
from quarry.sinks.files import write_partitioned

#: Size of the quantile sketches; ranks are off by less than 1 % of the trips with 99 % confidence.
ACCURACY = 400


def summarize(staged: DataFrame, year: int = 2026) -> DataFrame:
    """One row per pickup month, zone (null is one too) and hour with a trip in ``year``."""
    trips = in_year(staged, year).withColumn(PICKUP, micros_to_timestamp(F.col(PICKUP)))
    return trips.groupBy(month_of(PICKUP).alias("pickup_month"), "PULocationID", hour_of(PICKUP).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.kll_sketch_agg_double("trip_distance", ACCURACY).alias("distances"),
        F.hll_sketch_agg("DOLocationID").alias("dropoff_zones"),
    )


def store_summaries(staged: DataFrame, path: str, year: int = 2026) -> None:
    """Write the summaries of ``staged``, replacing those of its months and keeping all others.

    ``staged`` must therefore hold all trips of each month it touches.
    """
    write_partitioned(summarize(staged, year), path, replace="present", rebalance=True)


def estimate(summaries: DataFrame, *groups: Column | str) -> DataFrame:
    """``trips``, ``median_distance``, ``p90_distance`` and ``dropoff_zones`` per group of ``summaries``.

    ``trips`` is exact.  Filter the summaries first to ask for certain months or
    hours.  A distance is null where no trip has one.
    """
    merged = summaries.groupBy(*groups).agg(
        F.sum("trips").alias("trips"),
        F.kll_merge_agg_double("distances", ACCURACY).alias("__distances"),
        F.hll_sketch_estimate(F.hll_union_agg("dropoff_zones")).alias("dropoff_zones"),
    )

    def quantile(rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("__distances") > 0, F.kll_sketch_get_quantile_double("__distances", F.lit(rank)))

    kept = [c for c in merged.columns if c not in ("trips", "__distances", "dropoff_zones")]
    return merged.select(*kept, "trips", quantile(0.5).alias("median_distance"), quantile(0.9).alias("p90_distance"), "dropoff_zones")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
