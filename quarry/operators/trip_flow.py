"""Trips followed through time: how many are under way, how soon the next one starts, and when none do.

The reports sweep over pickups and drop-offs in time order instead of comparing
trips with each other, so their cost grows with the number of trips alone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import micros_to_timestamp
from quarry.operators.trips import DROPOFF, PICKUP, in_year

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def _minute_from(micros: str) -> Column:
    """The first full minute at or after an instant, counted from 1970."""
    whole = F.call_function("div", F.col(micros), F.lit(_MINUTE))
    return whole + (F.col(micros) % _MINUTE > 0).cast("long")


def trips_in_progress(staged: DataFrame) -> DataFrame:
    """``(PULocationID, first_minute, minutes, trips)``: trips under way per pickup zone.

    A trip is under way at a full minute ``m`` if pickup <= m < drop-off; trips
    without a drop-off after their pickup never are.  Each row is a longest run
    of minutes with the same number of trips, at least 1.

    Every trip adds 1 at its first minute and takes 1 away after its last.
    These steps are summed per zone and minute before anything is shuffled, so
    the running sum of a zone has at most one row per minute of the time span,
    however many trips there are.
    """
    trips = staged.where(F.col(DROPOFF) > F.col(PICKUP))
    steps = trips.select(
        "PULocationID",
        F.explode(
            F.array(
                F.struct(_minute_from(PICKUP).alias("minute"), F.lit(1).alias("step")),
                F.struct(_minute_from(DROPOFF).alias("minute"), F.lit(-1).alias("step")),
            )
        ).alias("at"),
    )
    changes = steps.groupBy("PULocationID", "at.minute").agg(F.sum("at.step").alias("change")).where("change <> 0")
    in_order = Window.partitionBy("PULocationID").orderBy("minute")
    runs = changes.select(
        "PULocationID",
        "minute",
        (F.lead("minute").over(in_order) - F.col("minute")).alias("minutes"),
        F.sum("change").over(in_order).alias("trips"),
    )
    return runs.where("trips > 0").select(
        "PULocationID", micros_to_timestamp(F.col("minute") * _MINUTE).alias("first_minute"), "minutes", "trips"
    )


def next_pickup_after_dropoff(staged: DataFrame) -> DataFrame:
    """``(DOLocationID, tpep_dropoff_datetime, next_pickup_datetime, wait_s)`` for every drop-off with a zone.

    The next pickup is the earliest one in that zone later than the drop-off,
    null if there is none.  Drop-offs before their pickup are left out.

    Pickups and drop-offs are merged by zone and hour and read backwards, so the
    pickup seen last is the next one.  A busy zone is thereby spread over as many
    groups as it has hours.  What lies beyond the hour is carried in: each
    group also gets the first pickup of the zone's later hours, which comes
    from a table with one row per zone and hour.
    """

    def events(trips: DataFrame, zone: str, time: str, is_pickup: bool) -> DataFrame:
        hour = F.call_function("div", F.col(time), F.lit(_HOUR)).alias("hour")
        found = trips.select(F.col(zone).alias("zone"), hour, F.col(time).alias("time"), F.lit(is_pickup).alias("is_pickup"))
        return found.where("zone IS NOT NULL")

    dropoffs = events(staged.where(F.col(DROPOFF) >= F.col(PICKUP)), "DOLocationID", DROPOFF, False)
    both = dropoffs.unionByName(events(staged, "PULocationID", PICKUP, True))
    per_hour = both.groupBy("zone", "hour").agg(F.min(F.when(F.col("is_pickup"), F.col("time"))).alias("first"))
    later = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select("zone", "hour", F.min("first").over(later).alias("time"), F.lit(True).alias("is_pickup"))
    # Of equal times the drop-off comes first, as a pickup at that very moment isn't later.
    backwards = Window.partitionBy("zone", "hour").orderBy(F.desc("time"), "is_pickup").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.unionByName(carried.where("time IS NOT NULL")).withColumn(
        "next", F.min(F.when(F.col("is_pickup"), F.col("time"))).over(backwards)
    )
    return seen.where("NOT is_pickup").select(
        F.col("zone").alias("DOLocationID"),
        F.col("time").alias(DROPOFF),
        F.col("next").alias("next_pickup_datetime"),
        ((F.col("next") - F.col("time")) / 1_000_000).alias("wait_s"),
    )


def coverage_gaps(staged: DataFrame, year: int = 2026) -> DataFrame:
    """``(gap_start, hours)``: the longest runs of clock hours of ``year`` without any pickup.

    An absent month of input shows as one long gap.  Trips are folded to
    distinct hours before anything is shuffled, so the hours put in order are
    at most those of one year.
    """
    first, end = (int(datetime(y, 1, 1, tzinfo=UTC).timestamp()) // 3600 for y in (year, year + 1))
    seen = in_year(staged, year).select(F.call_function("div", F.col(PICKUP), F.lit(_HOUR)).alias("hour")).distinct()
    # The hours just outside the year close the gaps at either end.
    edges = staged.sparkSession.createDataFrame([(first - 1,), (end,)], "hour long")
    following = F.lead("hour").over(Window.orderBy("hour"))
    runs = seen.unionByName(edges).select((F.col("hour") + 1).alias("start"), (following - F.col("hour") - 1).alias("hours"))
    return runs.where("hours > 0").select(micros_to_timestamp(F.col("start") * _HOUR).alias("gap_start"), "hours")
