"""Pairs of vocabulary words that at most two typing errors separate.

Comparing every word with every other grows with the square of the vocabulary.
Instead, words are looked up by what they must have in common:

* Two words within two errors become equal when up to two letters are deleted
  from each.  Words of up to ``SHORT`` letters are joined on these remains.
* A longer word has too many of them.  It is cut into three parts, of which two
  errors leave one intact, at most two places further on in the other word.

Every pair found either way is confirmed by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = 2
SHORT = 20


def _deletions(words: Column) -> Column:
    """All words of an array with one letter less, and the words themselves."""

    def shorter(word: Column) -> Column:
        places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))

    return F.array_distinct(F.concat(words, F.flatten(F.transform(words, shorter))))


def _short_pairs(words: DataFrame) -> DataFrame:
    remains = words.where(F.length("word") <= SHORT).select("word", F.explode(_deletions(_deletions(F.array("word")))).alias("remains"))
    return remains.join(remains.withColumnRenamed("word", "other_word"), "remains").select("word", "other_word")


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of which at least one word has more than ``SHORT`` letters."""
    long = words.where(F.length("word") > SHORT - ERRORS)
    size = F.length("word")

    def start(part: int | Column) -> Column:
        return F.floor(size * part / (ERRORS + 1)).cast("int") + 1

    parts = F.explode(F.sequence(F.lit(0), F.lit(ERRORS))).alias("part")
    cut = long.select("word", parts).select(
        "word", "part", size.alias("size"), F.substring("word", start(F.col("part")), start(F.col("part") + 1) - start(F.col("part"))).alias("letters")
    )
    # For each length that a partner may have: where its part begins, moved by up to two places.
    partner = long.select("word", parts, F.explode(F.sequence(size - ERRORS, size + ERRORS)).alias("size"))
    moved = partner.select("*", F.explode(F.sequence(F.lit(-ERRORS), F.lit(ERRORS))).alias("by"))
    first, after = (F.floor(F.col("size") * (F.col("part") + i) / (ERRORS + 1)).cast("int") + 1 for i in (0, 1))
    places = moved.where(first + F.col("by") >= 1)
    sought = places.select(F.col("word").alias("other_word"), "part", "size", F.substring("word", first + F.col("by"), after - first).alias("letters"))
    return cut.join(sought.distinct(), ["part", "size", "letters"]).select("word", "other_word")


def similar_words(counts: DataFrame) -> DataFrame:
    """``(word, other_word, distance, occurrences, other_occurrences)`` from ``(word, total_occurrences)``.

    One row per pair of different words with an edit distance of 1 or 2, the
    smaller word first.  Words with a digit are left out: another number is no
    misspelling.
    """
    words = counts.where(~F.col("word").rlike("[0-9]")).select("word", "total_occurrences")
    found = _short_pairs(words).unionByName(_long_pairs(words))
    ordered = found.where("word <> other_word").select(F.least("word", "other_word").alias("word"), F.greatest("word", "other_word").alias("other_word"))
    distance = F.levenshtein("word", "other_word", ERRORS)
    near = ordered.distinct().withColumn("distance", distance).where("distance BETWEEN 1 AND 2")
    first = words.select("word", F.col("total_occurrences").alias("occurrences"))
    second = words.select(F.col("word").alias("other_word"), F.col("total_occurrences").alias("other_occurrences"))
    return near.join(first, "word").join(second, "other_word").select("word", "other_word", "distance", "occurrences", "other_occurrences")
