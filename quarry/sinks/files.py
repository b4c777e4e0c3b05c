"""File sinks.

Every sink states its overwrite behaviour explicitly instead of relying on
session settings:

* ``write_partitioned`` replaces the whole dataset (``replace="all"``) or only
  the partitions present in the data (``replace="present"``);
* single-file sinks move their (small) input into one task and sort it there;
* ``write_kv_sorted`` hash-partitions by key into a fixed number of files and
  sorts each file by key, so every key lives in exactly one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import hive_text_field
from quarry.session import shared_root

TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str = "pickup_month",
    fmt: str = "parquet",
    replace: str = "all",
    rebalance: bool = False,
) -> None:
    """Write ``df`` partitioned into one folder per value of ``by``.

    ``replace="all"`` removes partitions the data does not contain;
    ``replace="present"`` overwrites only partitions present in ``df`` and
    keeps the rest.  No shuffle is added by default: each task writes one
    file per partition value it holds, which stays few when the input
    arrives roughly in partition order.  ``rebalance=True`` adds a
    rebalance on ``by`` so adaptive execution sizes the files instead.
    """
    if replace not in ("all", "present"):
        raise ValueError("replace must be 'all' or 'present'")
    if rebalance:
        df = df.hint("rebalance", by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace == "all" else "dynamic")
        .partitionBy(by)
        .format(fmt)
        .save(path)
    )


def write_single_csv(df: DataFrame, path: str, order_by: list[Column] | None = None) -> None:
    """Replace ``path`` with exactly one headed CSV file holding ``df`` in ``order_by`` order.

    Meant for reports, whose size is bounded by their grouping keys.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    _write_headed_csv(one, path)


def write_large_single_csv(df: DataFrame, path: str, order_by: list[Column]) -> None:
    """As :func:`write_single_csv`, for a table that one task can't sort in memory.

    All tasks sort a range each and keep it below the checkpoint folder.  One
    task then copies the ranges in order to the file, a row at a time.
    """
    shared_root(df.sparkSession)
    _write_headed_csv(df.orderBy(*order_by).checkpoint().coalesce(1), path)


def _write_headed_csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TEXT_TIMESTAMP_FORMAT)
        .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
        .csv(path)
    )


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """``(value)``: each row as Hive-style delimited text, unquoted, nulls as ``\\N``."""
    fields = [hive_text_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", order_by: list[Column] | None = None
) -> None:
    """Replace ``path`` with headerless delimited text.

    With ``order_by`` the rows go to one file in that order (for reports);
    without it every task writes its own part file.
    """
    if order_by:
        df = df.repartition(1).sortWithinPartitions(*order_by)
    delimited_lines(df, sep).write.mode("overwrite").text(path)


def write_kv_sorted(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    parts: int = 3,
    overwrite: bool = False,
    sep: str = "\t",
) -> None:
    """Write ``key<TAB>value`` lines into ``parts`` files, each key in one file, files sorted by key.

    Fails when ``path`` exists unless ``overwrite`` is set.
    """
    lines = (
        df.select(F.col(key).alias("k"), F.col(value).cast("string").alias("v"))
        .repartition(parts, "k")
        .sortWithinPartitions("k")
        .select(F.concat_ws(sep, "k", "v").alias("value"))
    )
    lines.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """``(file, block_start, seq, line)`` of text written by a sink, in file order.

    ``seq`` increases along each file block, and blocks are ordered by their
    start offset, so ``(file, block_start, seq)`` is the line order.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )


def part_number(file_name: Column) -> Column:
    """The task number in a Spark part-file name such as ``part-00002-<id>.txt``."""
    return F.regexp_extract(file_name, "^part-([0-9]+)", 1).cast("int")
