"""Naming existing files as catalog tables.

Tables are external: the catalog records a location and a schema, and
dropping a table never touches the files.  Every statement is
``CREATE TABLE IF NOT EXISTS``, so registering twice leaves the catalog as
the first run made it.  Partitions already on disk become visible through
``recoverPartitions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.trips import STAGING_SCHEMA


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in STAGING_SCHEMA.fields)


def register_external_tables(
    spark: SparkSession,
    staged_path: str,
    curated_path: str,
    corpus_path: str,
    database: str = "default",
    curated_format: str = "parquet",
) -> dict[str, str]:
    """Register ``staged_trips``, ``curated_trips`` and ``corpus_text`` in ``database``.

    Returns the qualified table names.  Existing tables are left untouched;
    the curated table's month folders are (re)discovered either way.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {
        "staged_trips": f"`{database}`.staged_trips",
        "curated_trips": f"`{database}`.curated_trips",
        "corpus_text": f"`{database}`.corpus_text",
    }
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {names['staged_trips']} ({_ddl_columns()}) "
        f"USING parquet LOCATION '{staged_path}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {names['curated_trips']} "
        "(tpep_pickup_datetime TIMESTAMP_NTZ, trip_distance DOUBLE, payment_type BIGINT, "
        f"total_amount DOUBLE, pickup_month INT) USING {curated_format} PARTITIONED BY (pickup_month) "
        f"LOCATION '{curated_path}'"
    )
    spark.catalog.recoverPartitions(names["curated_trips"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {names['corpus_text']} (value STRING) USING text "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{corpus_path}'"
    )
    return names


def partition_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(pickup_month, trips)`` for every partition visible through a registered curated table."""
    return spark.table(table).groupBy("pickup_month").agg(F.count(F.lit(1)).alias("trips"))
