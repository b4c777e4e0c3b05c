"""When the demand of a pickup zone rose or fell for good.

Trips are counted per zone and clock hour first.  From there on a zone has at
most one row per hour of the year, however many trips there are, and zones are
worked through apart from each other.
"""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import micros_to_timestamp
from quarry.operators.trips import PICKUP, in_year

_HOUR = 3_600_000_000
_WEEK = 168
#: Over how many tasks the zones are spread.
ZONE_TASKS = 64


def stretches(values: np.ndarray, least: int, cost: float) -> np.ndarray:
    """Where the stretches of a series begin that differ least from their own means.

    Each stretch has ``least`` values or more (the whole series may have fewer)
    and adds ``cost`` to the squared differences.  Of equally good ways to cut,
    one with the fewest stretches is taken.
    """
    n = len(values)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    best, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    best[0] = 0.0
    per_length = 1.0 / np.arange(n, 0, -1.0)
    # So little more per stretch only decides between equally good ways.
    cost += 1e-12 * float(values @ values)
    # The squares themselves add up to the same in any way to cut, so only what the means explain is compared.
    for end in [*range(least, n - least + 1), n]:
        last = max(end - least, 0) + 1
        total = sums[:last] - sums[end]
        total *= total
        total *= per_length[n - end : n - end + last]
        np.subtract(best[:last], total, out=total)
        start = total.argmin()
        best[end], came_from[end] = total[start] + cost, start
    starts = [came_from[n]]
    while starts[-1]:
        starts.append(came_from[starts[-1]])
    return np.array(starts[::-1])


def hourly_demand_shifts(staged: DataFrame, year: int = 2026, least: int = 672, strictness: float = 3.0) -> DataFrame:
    """``(PULocationID, stretch_start, hours, trips, level)``: stretches of steady demand per pickup zone.

    Hours without trips count as 0.  From each hour the zone's mean for that
    weekday and hour of day is taken away, and the year is cut where the rest
    changes its mean (``level``).  Another stretch must explain more than
    ``strictness * ln(hours of the year)`` times the variance, and has at least
    ``least`` hours.  Null is a zone of its own; zones without trips are left out.
    """
    first = int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) // 3600
    hours = int(datetime(year + 1, 1, 1, tzinfo=UTC).timestamp()) // 3600 - first
    hour = (F.call_function("div", F.col(PICKUP), F.lit(_HOUR)) - first).cast("int").alias("hour")
    counted = in_year(staged, year).groupBy("PULocationID", hour).agg(F.count(F.lit(1)).alias("trips"))

    def cut(zone: pd.DataFrame) -> pd.DataFrame:
        trips = np.zeros(hours)
        trips[zone["hour"]] = zone["trips"]
        slot = np.arange(hours) % _WEEK
        usual = np.bincount(slot, weights=trips) / np.bincount(slot)
        rest = trips - usual[slot]
        starts = stretches(rest, least, strictness * np.log(hours) * float(np.mean(rest * rest)))
        length = np.diff(np.append(starts, hours))
        return pd.DataFrame(
            {
                "PULocationID": zone["PULocationID"].iloc[0],
                "start": starts,
                "hours": length,
                "trips": np.add.reduceat(trips, starts).astype(np.int64),
                "level": np.round(np.add.reduceat(rest, starts) / length, 6) + 0.0,
            }
        )

    # Few rows, but much work for each zone.
    counted = counted.repartition(ZONE_TASKS, "PULocationID")
    found = counted.groupBy("PULocationID").applyInPandas(cut, "PULocationID int, start long, hours long, trips long, level double")
    start = micros_to_timestamp((F.col("start") + first) * _HOUR)
    return found.select("PULocationID", start.alias("stretch_start"), "hours", "trips", "level")
