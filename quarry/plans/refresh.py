"""Incremental loads that write only new data.

* Curated trips are loaded batch by batch into folders
  ``pickup_month=<m>/batch_id=<b>``.  A load overwrites only its own batch
  folders (dynamic partition overwrite), so existing months are never read or
  rewritten, late rows simply add a folder to their month, and a retried load
  replaces what its failed attempt left.  A ledger of loaded batches makes a
  reload a no-op.
* Per-file text stores are logs: every merge appends its per-file word
  counts under ``postings/load=<n>`` and the files it delivered under
  ``versions/load=<n>``.  The current state of a file is its rows from the
  latest load that delivered it, so a re-delivered file replaces its earlier
  counts and a file delivered empty disappears, without rewriting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import posting_list
from quarry.operators import text as text_ops
from quarry.operators import trips as trip_ops
from quarry.sources.trips import CURATED_COLUMNS, PARTITION_COLUMN

LEDGER_FOLDER = "_loaded_batches"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# --- Curated trips, one batch at a time ------------------------------------------------------


def batch_loaded(spark: SparkSession, target: str, batch_id: str) -> bool:
    ledger = f"{target.rstrip('/')}/{LEDGER_FOLDER}"
    if not _exists(spark, ledger):
        return False
    return spark.read.parquet(ledger).where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0


def load_trip_batch(staged_batch: DataFrame, target: str, batch_id: str, year: int = 2026) -> bool:
    """Add one staged batch to the month-partitioned curated table at ``target``.

    The batch's curated rows go to ``pickup_month=<m>/batch_id=<batch_id>``
    for every month they touch; rows other batches placed there stay as they
    are.  Returns False, doing nothing, when the ledger shows the batch as
    loaded.  A load that failed before recording itself is retried by simply
    loading again: it overwrites only its own folders.
    """
    spark = staged_batch.sparkSession
    if batch_loaded(spark, target, batch_id):
        return False
    fresh = trip_ops.curate(staged_batch, year).withColumn("batch_id", F.lit(batch_id))
    (
        fresh.select(*CURATED_COLUMNS, PARTITION_COLUMN, "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN, "batch_id")
        .parquet(target)
    )
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(
        f"{target.rstrip('/')}/{LEDGER_FOLDER}"
    )
    return True


def read_refreshed_trips(spark: SparkSession, target: str) -> DataFrame:
    """The curated rows of a batch-loaded table, without the load bookkeeping."""
    return spark.read.parquet(target).select(*CURATED_COLUMNS, PARTITION_COLUMN)


# --- Per-file text stores ---------------------------------------------------------------------


def _next_load(spark: SparkSession, store: str) -> int:
    versions = f"{store.rstrip('/')}/versions"
    if not _exists(spark, versions):
        return 1
    latest = spark.read.parquet(versions).agg(F.max("load")).collect()[0][0]
    return 1 if latest is None else int(latest) + 1


def merge_file_counts(
    store: str,
    new_lines: DataFrame,
    delivered_files: DataFrame | None = None,
    load: int | None = None,
) -> int:
    """Merge per-file word counts ``(file, word, count)`` of the delivered files into ``store``.

    ``delivered_files`` (column ``file_uri``) lists every file of the batch,
    including files delivered with no lines; it defaults to the files of
    ``new_lines``.  ``load`` numbers the merge and must grow from merge to
    merge; by default it is one more than the last recorded load.  Postings
    are written before versions, so a merge interrupted in between leaves
    only unreferenced rows and the store unchanged.  Returns the load number.
    """
    spark = new_lines.sparkSession
    load = _next_load(spark, store) if load is None else load
    if delivered_files is None:
        delivered_files = new_lines.select("file_uri")
    counts = text_ops.term_frequencies(new_lines).withColumn("load", F.lit(load))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(
        f"{store.rstrip('/')}/postings"
    )
    delivered = delivered_files.select(F.col("file_uri").alias("file")).distinct().withColumn("load", F.lit(load))
    delivered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(
        f"{store.rstrip('/')}/versions"
    )
    return load


def stored_file_counts(spark: SparkSession, store: str) -> DataFrame:
    """``(file, word, count)``: each file's rows from the latest load that delivered it.

    The latest-load table has one row per file; the join on ``(file, load)``
    is an ordinary shuffle join that adaptive execution may broadcast when
    that table turns out small.
    """
    latest = spark.read.parquet(f"{store.rstrip('/')}/versions").groupBy("file").agg(F.max("load").alias("load"))
    postings = spark.read.parquet(f"{store.rstrip('/')}/postings")
    return postings.join(latest, ["file", "load"], "left_semi").select("file", "word", "count")


def word_totals_from_store(spark: SparkSession, store: str) -> DataFrame:
    """``(word, total_occurrences)`` summed over the current per-file counts."""
    return text_ops.word_count_from_frequencies(stored_file_counts(spark, store))


def index_from_store(spark: SparkSession, store: str) -> DataFrame:
    """``(word, file_list)``: the inverted index of full URIs over the current postings."""
    postings = stored_file_counts(spark, store)
    return postings.groupBy("word").agg(posting_list(F.collect_list("file")).alias("file_list"))
