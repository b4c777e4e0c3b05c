"""Streaming word totals and inverted-index postings over arriving corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import posting_list
from quarry.operators.text import token_occurrences

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_uri", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_corpus_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Corpus lines from Parquet files landing in ``source_dir``; each file is read once."""
    return (
        spark.readStream.schema(CORPUS_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def start_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running word totals of the arriving lines.

    The totals live in the stream's state store (part of the checkpoint).
    Every micro-batch writes the words it changed, with their new totals, to
    ``<table>/batch_id=<n>``; a retried batch overwrites its own folder, so
    replays never duplicate.  :func:`read_word_totals` takes the latest total
    of every word.
    """
    totals = token_occurrences(read_corpus_stream(spark, source_dir, max_files_per_trigger)).groupBy(
        "word"
    ).agg(F.count(F.lit(1)).alias("total_occurrences"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_word_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(word, total_occurrences)``: the latest total written for every word."""
    updates = spark.read.parquet(table)
    return updates.groupBy("word").agg(
        F.max_by("total_occurrences", "batch_id").alias("total_occurrences")
    )


def start_postings_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the ``(word, file_uri)`` postings of the arriving lines to ``table``.

    Every micro-batch writes its distinct postings to ``<table>/batch_id=<n>``;
    a retried batch overwrites its own folder.  Repeats are folded map-side, so
    a frequent word of a large file costs one row per task.  A posting that
    recurs in a later batch is written again, and :func:`read_stream_index`
    drops such repeats; so the stream keeps no state that grows with the index.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        postings = token_occurrences(batch).distinct()
        postings.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    lines = read_corpus_stream(spark, source_dir, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_index(spark: SparkSession, table: str) -> DataFrame:
    """``(word, file_list, file_count)`` from the postings a stream has written."""
    postings = spark.read.parquet(table).select("word", "file_uri").distinct()
    return postings.groupBy("word").agg(
        posting_list(F.collect_list("file_uri")).alias("file_list"),
        F.count(F.lit(1)).alias("file_count"),
    )
