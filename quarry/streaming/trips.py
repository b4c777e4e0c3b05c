"""Streaming trip ingestion, removal of repeated records and hourly pickup counts over arriving staged trip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.trips import curate
from quarry.sources.trips import CURATED_COLUMNS, PARTITION_COLUMN, STAGING_SCHEMA


def read_staged_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Staged trips from Parquet files landing in ``source_dir``, under the staging schema."""
    return (
        spark.readStream.schema(STAGING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_trip_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    target: str,
    year: int = 2026,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Curate arriving trips and append them to the month-partitioned curated table.

    The file sink records every committed micro-batch in its own log, so a
    restart resumes after the last committed batch and readers of ``target``
    see each input row exactly once.
    """
    curated = curate(read_staged_stream(spark, source_dir, max_files_per_trigger), year)
    writer = (
        curated.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(PARTITION_COLUMN)
        .format("parquet")
    )
    return _trigger(writer, available_now).start(target)


def read_ingested_trips(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*CURATED_COLUMNS, PARTITION_COLUMN)


def start_deduplicated_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    target: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving trips to ``target``, without records that were delivered before.

    Records are equal when all columns are, null like null and 0.0 like -0.0.
    The first copy passes unchanged.  Repeats may come months later, so no
    watermark ends the memory of a record: the state grows by one key per distinct
    record, made of two 64-bit hashes and of which columns are null, so it takes a fraction
    of the record.  Keep it in RocksDB, as :func:`quarry.session.scale_settings` sets it.
    State and progress lie in ``checkpoint``, and the file sink lists each
    batch once, so stops and restarts neither lose nor repeat a row.
    """
    trips = read_staged_stream(spark, source_dir, max_files_per_trigger)
    same = [
        F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name)) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in STAGING_SCHEMA.fields
    ]
    # A hash passes over nulls, so their places are part of the key.
    nulls = reduce(Column.__add__, (F.col(f.name).isNull().cast("long") * (1 << i) for i, f in enumerate(STAGING_SCHEMA.fields)))
    key = {"__hash1": F.xxhash64(F.lit(1), *same), "__hash2": F.xxhash64(*reversed(same), F.lit(2)), "__nulls": nulls}
    first = trips.withColumns(key).dropDuplicates([*key]).drop(*key)
    writer = first.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    return _trigger(writer, available_now).start(target)


def start_hourly_counts_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table: str,
    year: int = 2026,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Count curated pickups per clock hour, updating a window whenever late rows arrive.

    No watermark is set because rows may arrive months late and must still
    count; the state is one small row per hour of the year, so it stays
    bounded by the time span, not the data volume.  Each micro-batch writes
    the windows it changed to ``<table>/batch_id=<n>`` (a retry overwrites its
    own folder); :func:`read_hourly_counts` keeps the latest count per window.
    """
    curated = curate(read_staged_stream(spark, source_dir, max_files_per_trigger), year)
    counts = curated.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips")
    ).select(F.col("w.start").alias("window_start"), "trips")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    return _trigger(writer, available_now).start()


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(window_start, trips)``: the latest count written for every hour window."""
    return spark.read.parquet(table).groupBy("window_start").agg(
        F.max_by("trips", "batch_id").alias("trips")
    )
