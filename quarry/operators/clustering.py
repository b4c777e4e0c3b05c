"""A file layout in which both one pickup zone and one day lie in few files.

Zones are cut into strips of about equally many trips.  A curve runs through
the strips one after another, forward in time through the first, back through
the second, and so on.  Neighbours on it are near in zone and time, so files that
each hold a piece of the curve have narrow ranges of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import micros_to_timestamp, month_of
from quarry.operators.trips import PICKUP, in_year
from quarry.sources.trips import CURATED_COLUMNS

ZONE = "PULocationID"


def curated_with_zone(staged: DataFrame, year: int = 2026) -> DataFrame:
    """The curated columns and ``pickup_month`` of the year's trips, with the pickup zone."""
    kept = in_year(staged, year).withColumn(PICKUP, micros_to_timestamp(PICKUP))
    return kept.select(*CURATED_COLUMNS, month_of(PICKUP).alias("pickup_month"), ZONE)


def along_zone_and_time(trips: DataFrame, files: int = 64) -> DataFrame:
    """``trips`` in ``files`` partitions, each a piece of the curve.

    Partitions are near-equal in rows even if one zone holds most trips, as
    its strip is then cut more often by time.  Trips without a zone lie in the
    first strip.
    """
    strips = max(1, round(files**0.5))
    cuts = trips.approxQuantile(ZONE, [i / strips for i in range(1, strips)], 0.005) if strips > 1 else []
    strip: Column = F.lit(0)
    for border in sorted(set(cuts)):
        strip = strip + F.coalesce(F.col(ZONE) > border, F.lit(False)).cast("int")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(PICKUP))
    curve = [F.col("__strip"), F.when(F.col("__strip") % 2 == 0, second).otherwise(-second)]
    return (
        trips.withColumn("__strip", strip)
        .repartitionByRange(files, *curve)
        .sortWithinPartitions(*curve)
        .drop("__strip")
    )
