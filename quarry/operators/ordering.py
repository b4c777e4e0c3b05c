"""Ranking helpers that never pull an unbounded input into a single task.

``global_row_number`` numbers the rows of a DataFrame of any size in a total
order: Spark range-partitions and sorts the rows, each sorted partition
reports its row count (one small row per partition), a running sum over those
counts gives every partition its starting offset, and the offsets are joined
back by partition id.  The per-partition table is bounded by the number of
partitions, so broadcasting it is safe at any data size.

``small_row_number`` is for inputs already known to be tiny (one row per hour
of day, the k rows of a top-k), where a single window partition is cheaper
than the extra jobs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import shared_root

_PART = "__quarry_part"
_MID = "__quarry_mid"


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (break ties on the remaining columns)
    for the numbering to be deterministic.  The sorted, tagged rows are
    checkpointed to the shared checkpoint folder so the ids are fixed once and
    survive executor loss.
    """
    shared_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_by)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MID))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col("__offset") + F.col(_MID) - F.col("__first") + 1).cast("long")
    )
    return numbered.drop(_PART, _MID, "__first", "__offset")


def ordered_prefix_sum(df: DataFrame, order_by: list[Column], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row in ``order_by`` order.

    Same scheme as :func:`global_row_number`: a distributed sort, one weight
    total per sorted partition, a running sum over that small table, and a
    broadcast of the per-partition bases.  Inside each partition the running
    sum is continued over the Arrow batches in order, so no second shuffle
    is needed.  ``order_by`` must be a total order.  A null weight adds
    nothing, as in ``sum``.
    """
    shared_root(df.sparkSession)
    tagged = (
        df.orderBy(*order_by).select("*", F.spark_partition_id().alias(_PART)).checkpoint(eager=True)
    )
    sizes = tagged.groupBy(_PART).agg(F.sum(weight).alias("__w"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(_PART, F.coalesce(F.sum("__w").over(before), F.lit(0)).cast("long").alias("__base"))
    joined = tagged.join(F.broadcast(bases), _PART)
    out_schema = T.StructType(
        [f for f in joined.schema.fields] + [T.StructField(name, T.LongType(), False)]
    )

    def running(batches):
        done = 0
        for pdf in batches:
            w = pdf[weight].fillna(0).astype("int64")
            cum = w.cumsum()
            pdf[name] = (pdf["__base"].astype("int64") + done + cum - w).astype("int64")
            if len(pdf):
                done += int(cum.iloc[-1])
            yield pdf

    return joined.mapInPandas(running, out_schema).drop(_PART, "__base")


def small_row_number(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Row number over a DataFrame known to hold only a handful of rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
