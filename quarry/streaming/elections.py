"""Election results kept current while records arrive and correct earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.elections import FIELDS, record_fields
from quarry.streaming.text import read_corpus_stream


def start_election_results_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    base: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep one standing record per polling table and organization, and the totals over them.

    The record with the latest update time stands; at equal times, the one whose
    fields are greatest as text.  The choice doesn't depend on the order of
    arrival, so no record is ever too late, and the state holds one record per
    polling table and organization.

    A micro-batch writes the standing records it changed to
    ``<base>/standing/batch_id=<n>`` and then the totals to
    ``<base>/totals/batch_id=<n>``; a retry overwrites both.  See
    :func:`read_election_results`.
    """
    fields = read_corpus_stream(spark, source_dir, max_files_per_trigger).select(record_fields(F.col("line")).alias("f")).filter("f IS NOT NULL")
    table, organization, updated = (F.col("f")[FIELDS.index(name)] for name in ("polling_table", "organization", "updated_at"))
    # No field holds a comma, so the joined record can be split again.
    record = F.struct(updated.alias("updated_at"), F.array_join("f", ",").alias("record"))
    standing = fields.groupBy(table.alias("polling_table"), organization.alias("organization")).agg(F.max(record).alias("standing"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/standing/batch_id={batch_id}")
        # A later record of a key is also the greater one, so batches need no order.
        known = batch.sparkSession.read.parquet(f"{base}/standing")
        latest = known.groupBy("polling_table", "organization").agg(F.max("standing").alias("standing"))
        _totals(latest).write.mode("overwrite").parquet(f"{base}/totals/batch_id={batch_id}")

    writer = standing.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _totals(standing: DataFrame) -> DataFrame:
    fields = standing.select(F.split("standing.record", ",").alias("f"))
    keys = [F.col("f")[FIELDS.index(name)].alias(name) for name in ("department", "organization", "status")]
    votes = F.col("f")[FIELDS.index("votes")].cast("int")
    return fields.groupBy(*keys).agg(F.count(F.lit(1)).alias("polling_tables"), F.sum(votes).alias("votes"))


def read_election_results(spark: SparkSession, base: str) -> DataFrame:
    """Polling tables and votes per department, organization and status after the latest micro-batch."""
    totals = spark.read.parquet(f"{base}/totals")
    latest = totals.agg(F.max("batch_id").alias("batch_id"))
    return totals.join(F.broadcast(latest), "batch_id").drop("batch_id")
