"""Time expressions for trip records.

Staged trips carry the pickup as epoch microseconds.  The curated timestamp is
``micros div 10^6`` seconds (fraction dropped toward zero) after
1970-01-01 00:00:00, as a timestamp *without* zone, so results never depend on
the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_timestamp(micros: Column | str) -> Column:
    """Epoch microseconds to ``timestamp_ntz``, truncating sub-second digits toward zero."""
    seconds = F.call_function("div", _col(micros), F.lit(MICROS_PER_SECOND))
    return F.timestamp_add(
        "SECOND",
        seconds,
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts))


def month_of(ts: Column | str) -> Column:
    return F.month(_col(ts))


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def _epoch_seconds(year: int) -> int:
    return int((_dt.datetime(year, 1, 1) - _EPOCH).total_seconds())


def year_micros_filter(micros: Column | str, year: int) -> Column:
    """Predicate on raw microseconds that holds exactly when the converted pickup falls in ``year``.

    Stated on the stored column as a half-open range, it reaches the Parquet
    reader as pushed filters and lets row groups be skipped by their
    statistics.  Truncation toward zero moves the bounds by one second below
    the epoch, which the bounds account for.
    """
    c = _col(micros)
    lo_s, hi_s = _epoch_seconds(year), _epoch_seconds(year + 1)
    # trunc(us / 1e6) >= lo_s
    lo_us = lo_s * MICROS_PER_SECOND if lo_s > 0 else (lo_s - 1) * MICROS_PER_SECOND + 1
    # trunc(us / 1e6) <= hi_s - 1
    last = hi_s - 1
    hi_us = (last + 1) * MICROS_PER_SECOND - 1 if last >= 0 else last * MICROS_PER_SECOND
    return (c >= F.lit(lo_us)) & (c <= F.lit(hi_us))
