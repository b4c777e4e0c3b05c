"""Session helpers: reading named tables and finding a shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or hand files from one step to the next write
    below this folder, because every executor can reach it and it survives the
    loss of any single executor.  When the setting is absent and Spark runs in
    local mode (tests, a laptop), a private temporary folder is created and
    registered; on a cluster the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root:
            if not re.match(r"local(\[|$)", context.master):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder when running on a cluster"
                )
            root = tempfile.mkdtemp(prefix="quarry-")
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path below :func:`shared_root`; whoever writes to it creates it."""
    return f"{shared_root(spark)}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below :func:`shared_root` and return the written table.

    Later steps read the files instead of computing ``df`` again, also after
    executors were lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_MIB = 1 << 20


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark settings for running these jobs over ``input_bytes`` on ``cores`` task slots.

    * Scans: 512 MiB splits, so a 100 TB input is read by about 200 000 tasks
      rather than the 800 000 of the 128 MiB default.  Each task still
      streams its split (Parquet pages), so split size does not bound memory.
    * Shuffles: adaptive execution starts from one partition per 512 MiB of
      input (at least three per core) and then merges small
      ones up to 256 MiB.  Most jobs here aggregate map-side first, so their
      shuffles are far smaller than their input and end up coalesced.
    * Skew: adaptive skew-join splitting is on, for a key that holds a large
      share of one side of a join.
    * Broadcasts: only tables found under 64 MiB at run time are broadcast;
      everything else is a shuffle join.
    * Streams: state is kept in RocksDB, so it may outgrow the executors' memory.

    Pass the result to ``SparkSession.builder.config(map=...)`` or set each
    entry with ``spark.conf.set``.
    """
    initial = max(3 * cores, -(-input_bytes // (512 * _MIB)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * _MIB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.files.maxPartitionBytes": str(512 * _MIB),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * _MIB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * _MIB),
    }
