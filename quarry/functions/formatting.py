"""Rendering values as fields of Hive-style delimited text.

Hive text output has no quoting, prints timestamps as ``yyyy-MM-dd HH:mm:ss``,
prints doubles as the shortest decimal that reads back to the same value (with
at least one digit after the point) and writes a null as ``\\N`` so that the
columns after it never shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"


def _plain_double(c: Column) -> Column:
    """The digits that Java prints, with the decimal point moved to where its E notation says."""
    text = c.cast("string")
    parts = [F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    sign, first, rest, power = parts[0], parts[1], F.regexp_replace(parts[2], r"^0\z", ""), parts[3].try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, rest)
    whole = F.concat(first, F.rpad(F.substring(rest, F.lit(1), power), power, "0"))
    part = F.substring(rest, power + 1, F.length(rest))
    large = F.concat(whole, F.lit("."), F.when(part == "", "0").otherwise(part))
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def hive_text_field(c: Column, data_type: T.DataType) -> Column:
    """One column rendered as a Hive text field, nulls as ``\\N``."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        rendered = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        rendered = _plain_double(c.cast("double"))
    else:
        rendered = c.cast("string")
    return F.coalesce(rendered, F.lit(NULL_MARKER))
