"""Ranked search over a stored index whose blocks tell how good their files can be.

The files are numbered in URI order, and ``BLOCK_FILES`` neighbours form a block.
The index keeps one row per word and block: the files that hold the word, and the
highest weight the word has in any of them.  A query adds up these highest weights
per block.  It first scores the most promising blocks; the k-th best score found
there is a limit that the best k files reach, so blocks that can't reach it are
never scored.  The result is the same as if every file had been scored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import alnum_tokens, tokenize_query
from quarry.operators.ordering import global_row_number, small_row_number
from quarry.session import stored

BLOCK_FILES = 128
#: BM25: how soon further occurrences stop counting, and how much a file's length matters.
K1, B = 1.2, 0.75
_DIGITS = 9


def _weight(mean: float) -> Column:
    """What ``tf`` occurrences add to the score of a file of ``length`` tokens, before the word's rarity."""
    share = F.lit(1 - B) + F.lit(B) * F.col("length") / F.lit(mean)
    return F.col("tf") * (K1 + 1) / (F.col("tf") + F.lit(K1) * share)


def build_search_index(corpus: DataFrame, folder: str, block_files: int = BLOCK_FILES) -> None:
    """Write the index of ``corpus`` (``file_uri``, ``line``) to ``folder``, which must be new.

    ``postings`` is sorted by word, so that a query reads only the row groups of
    its words.  ``totals`` has the number of files, those without tokens
    included, and their mean length.
    """
    spark = corpus.sparkSession
    words = corpus.select("file_uri", F.explode_outer(alnum_tokens("line")).alias("word"))
    counts = stored(words.groupBy("file_uri", "word").agg(F.count("word").alias("tf")), "frequencies")
    files = counts.groupBy("file_uri").agg(F.sum("tf").alias("length"))
    numbered = stored(global_row_number(files, [F.asc_nulls_last("file_uri")], "number"), "files")
    totals = numbered.agg(F.count(F.lit(1)).alias("files"), F.avg("length").alias("mean"))
    totals.write.parquet(f"{folder}/totals")
    mean = spark.read.parquet(f"{folder}/totals").first()["mean"] or 1.0
    block = F.call_function("div", F.col("number") - 1, F.lit(block_files)).alias("block")
    held = counts.where("word IS NOT NULL").join(numbered, "file_uri").select("word", block, "file_uri", "tf", "length")
    postings = held.groupBy("word", "block").agg(
        F.max(_weight(mean)).alias("highest"), F.collect_list(F.struct("file_uri", "tf", "length")).alias("files")
    )
    postings.repartition("word").sortWithinPartitions("word", "block").write.parquet(f"{folder}/postings")


class SearchIndex:
    """An index that :func:`build_search_index` has written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._postings = spark.read.parquet(f"{folder}/postings")
        self._files, self._mean = spark.read.parquet(f"{folder}/totals").first()

    def _of(self, query: str) -> DataFrame:
        """The postings of the query's words, with each word's rarity."""
        words = tokenize_query(query)
        found = self._postings.where(F.col("word").isin(words))
        holding = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.sum(F.size("files")).alias("n")).collect()}
        rarity = F.lit(0.0)
        for word, n in holding.items():
            rarity = F.when(F.col("word") == word, F.lit(math.log(1 + (self._files - n + 0.5) / (n + 0.5)))).otherwise(rarity)
        return found.withColumn("rarity", rarity)

    def _scores(self, postings: DataFrame) -> DataFrame:
        per_file = postings.select("rarity", F.inline("files"))
        return per_file.groupBy("file_uri").agg(F.round(F.sum(F.col("rarity") * _weight(self._mean)), _DIGITS).alias("score"))

    def candidates(self, query: str, k: int = 10) -> DataFrame:
        """The postings of all blocks that may hold one of the best ``k`` files."""
        postings = self._of(query)
        # Rounding may lift a score by half a unit of its last digit.
        bounds = postings.groupBy("block").agg((F.sum(F.col("rarity") * F.col("highest")) + 10.0**-_DIGITS).alias("bound"))
        first = bounds.orderBy(F.desc("bound"), "block").limit(k).select("block")
        best = self._scores(postings.join(F.broadcast(first), "block", "left_semi")).orderBy(F.desc("score")).limit(k)
        n, least = best.agg(F.count(F.lit(1)), F.min("score")).first()
        if n < k:
            return postings
        return postings.join(bounds.where(F.col("bound") >= F.lit(least)), "block", "left_semi")

    def search(self, query: str, k: int = 10) -> DataFrame:
        """``(rank, file_uri, score)`` of the ``k`` files with the highest BM25 score, ties by URI.

        Case, punctuation, word order and repeats of the query don't matter.
        Files that hold none of its words are left out.
        """
        order = [F.desc("score"), F.asc("file_uri")]
        best = small_row_number(self._scores(self.candidates(query, k)).orderBy(*order).limit(k), order)
        return best.select(F.col("rank").cast("int").alias("rank"), "file_uri", "score")
