"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps with all their columns; the last one returns packed pieces.  ``run``
writes what each stage returns before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import mixing, packing, quality_ledger
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.plans import WORD, tokenizer_file
from quarry.llm.toxicity import toxicity_of
from quarry.session import read_table, stored

TOXIC = 0.3


def _whole(docs: DataFrame, *beside: Column) -> DataFrame:
    """Each document as one column ``doc``, so that its columns clash with no other."""
    return docs.select(F.struct("*").alias("doc"), *beside)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the ``labels`` table, is below ``TOXIC``."""
    found = toxicity_of(F.col("text"), docs, read_table(spark, tables_dir, "labels"))
    return _whole(docs, found["score"].alias("score")).filter(F.col("score") < TOXIC).select("doc.*")


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality policy keeps."""
    judged = quality_ledger.ledger(_whole(docs, F.col("text")))
    return quality_ledger.apply_policy(judged, "v1").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources of equal weight, none taken more than three times; a document has a row for each time."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    slot = mixing.slot_of(F.col("doc_id"), 7)
    sizes = docs.select("source", words.cast("long").alias("size"), slot.alias("slot"))
    rates = mixing.mixture_rates(sizes, docs.select("source").distinct().withColumn("weight", F.lit(1)))
    mixed = mixing.with_repeats(_whole(docs, F.col("source"), slot.alias("slot")), rates, "source", F.col("slot"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return mixed.select("doc", times.alias("time")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 0)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
