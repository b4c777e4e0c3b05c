"""Ranked and fuzzy search over the ``corpus_lines`` table, with the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.passages import longest_shared_passages
from quarry.operators.search import SearchIndex, build_search_index
from quarry.operators.spelling import similar_words
from quarry.operators.text import word_count
from quarry.plans.text import corpus
from quarry.session import fresh_dir, stored


def ranked_search(spark: SparkSession, tables_dir: str, query: str = "Juntos por la Quebrada", k: int = 10) -> DataFrame:
    """Index the corpus and return the ``k`` files most relevant to the query."""
    folder = fresh_dir(spark, "search-index")
    build_search_index(corpus(spark, tables_dir), folder)
    return SearchIndex(spark, folder).search(query, k)


def fuzzy_term_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus words that at most two typing errors separate, with their frequencies."""
    return similar_words(stored(word_count(corpus(spark, tables_dir)), "vocabulary"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest passage of each file that another file holds too, to uncover copied text."""
    return longest_shared_passages(corpus(spark, tables_dir))


_TOKENS = """tok AS (
  SELECT file_uri, unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[a-z0-9]+')) AS word FROM corpus_lines
)"""

RANKED_SEARCH_SQL = f"""WITH {_TOKENS},
files AS (
  SELECT c.file_uri, coalesce(t.len, 0) AS len
  FROM (SELECT DISTINCT file_uri FROM corpus_lines) c LEFT JOIN (SELECT file_uri, count(*) AS len FROM tok GROUP BY 1) t USING (file_uri)
),
totals AS (SELECT count(*) AS n, avg(len) AS mean FROM files),
tf AS (SELECT file_uri, word, count(*) AS tf FROM tok WHERE word IN ('juntos', 'por', 'la', 'quebrada') GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
scores AS (
  SELECT file_uri, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / mean))), 9) AS score
  FROM tf JOIN df USING (word) JOIN files USING (file_uri), totals GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY score DESC, file_uri))::INTEGER AS rank, file_uri, score FROM scores ORDER BY rank LIMIT 10"""

FUZZY_TERM_LOOKUP_SQL = f"""WITH {_TOKENS},
vocabulary AS (SELECT word, count(*) AS n FROM tok WHERE NOT regexp_matches(word, '[0-9]') GROUP BY 1)
SELECT a.word, b.word AS other_word, levenshtein(a.word, b.word)::INTEGER AS distance, a.n AS occurrences, b.n AS other_occurrences
FROM vocabulary a JOIN vocabulary b ON a.word < b.word AND abs(length(a.word) - length(b.word)) <= 2 AND levenshtein(a.word, b.word) <= 2"""
