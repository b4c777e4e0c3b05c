"""Approximate corpus statistics with bounded memory per task.

* ``approx_vocabulary_size`` uses Spark's HyperLogLog++ aggregate, whose
  per-task state is a fixed-size register array regardless of input size.
* ``approx_top_words`` uses Spark's frequent-items sketch, which tracks a fixed
  number of words per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.text import token_occurrences


def approx_vocabulary_size(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``(approx_distinct_words)``: HyperLogLog++ estimate of the distinct tokens."""
    return token_occurrences(corpus).agg(
        F.coalesce(F.approx_count_distinct("word", rsd), F.lit(0)).cast("double").alias("approx_distinct_words")
    )


def approx_top_words(corpus: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """At most ``k`` rows ``(word, approx_count)``, the most frequent words with their estimated counts.

    Every task keeps at most ``tracked`` words; counts are exact while the
    vocabulary fits, and else off by at most ``3.5 / tracked`` of all tokens.
    """
    top = token_occurrences(corpus).agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    found = top.select(F.explode("top").alias("t"))
    return found.select(F.col("t.item").alias("word"), F.col("t.count").alias("approx_count"))
