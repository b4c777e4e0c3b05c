"""Text reports over the ``corpus_lines`` table.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the raw tables (DuckDB dialect); the test suite runs both and
compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sketches
from quarry.operators import text as ops
from quarry.session import read_table
from quarry.sources.text import parse_kv_pairs


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as lines: ``(file_uri, line_no, line)``."""
    return read_table(spark, tables_dir, "corpus_lines").select("file_uri", "line_no", "line")


def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.token_occurrences(corpus(spark, tables_dir))


def alpha_token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alpha_token_occurrences(corpus(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_frequencies(corpus(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(corpus(spark, tables_dir))


def word_count_from_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_from_frequencies(ops.term_frequencies(corpus(spark, tables_dir)))


def word_count_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_alpha(corpus(spark, tables_dir))


def distinct_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_postings(corpus(spark, tables_dir))


def inverted_index_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.inverted_index_uris(corpus(spark, tables_dir))


def inverted_index_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.inverted_index_sorted(corpus(spark, tables_dir))


def term_occurrences_by_file(spark: SparkSession, tables_dir: str, term: str = "juntos") -> DataFrame:
    return ops.term_occurrences_by_file(corpus(spark, tables_dir), term)


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.words_by_frequency(ops.word_count(corpus(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ops.top_words(ops.word_count(corpus(spark, tables_dir)), k)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_frequency(corpus(spark, tables_dir))


def file_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.file_token_totals(corpus(spark, tables_dir))


def term_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.term_tfidf(corpus(spark, tables_dir))


def index_search_all_terms(
    spark: SparkSession, tables_dir: str, query: str = "Juntos por la Quebrada"
) -> DataFrame:
    return ops.index_search_all_terms(corpus(spark, tables_dir), query)


def phrase_search(spark: SparkSession, tables_dir: str, phrase: str = "Juntos por la Quebrada") -> DataFrame:
    """Files holding the phrase as consecutive tokens on one line, with its occurrences."""
    return ops.phrase_search(corpus(spark, tables_dir), phrase)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often words stand next to each other, and how much more often than by chance."""
    return ops.word_collocations(corpus(spark, tables_dir))


def vocabulary_growth_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New words per file in URI order, and the vocabulary size after each file."""
    return ops.vocabulary_growth_by_file(corpus(spark, tables_dir))


def duplicate_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_corpus_lines(corpus(spark, tables_dir))


def line_language_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines with Spanish accents, other scripts or ``;``, and letters the tokenizers drop."""
    return ops.line_language_profile(corpus(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_vocabulary_size(corpus(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_words(corpus(spark, tables_dir), k)


def scan_kv_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ``key<TAB>value`` mapper lines of ``posting_lines`` parsed into pairs."""
    return parse_kv_pairs(read_table(spark, tables_dir, "posting_lines"), "line")


# --- The same results in SQL over the raw tables -------------------------------------------
# DuckDB lower-cases U+0130 to a plain "i"; the JVM gives "i" plus U+0307 (combining dot),
# which then separates tokens.  The SQL spells the JVM mapping out before lower().
_LOWER_LINE = "lower(replace(line, chr(304), 'i' || chr(775)))"
_TOKENS_CTE = f"""tok AS (
  SELECT file_uri, unnest(regexp_extract_all({_LOWER_LINE}, '[a-z0-9]+')) AS word
  FROM corpus_lines
)"""

TOKEN_OCCURRENCES_SQL = f"WITH {_TOKENS_CTE} SELECT file_uri, word FROM tok"

ALPHA_TOKEN_OCCURRENCES_SQL = """
SELECT file_uri, lower(unnest(regexp_extract_all(line, '[A-Za-z]+'))) AS word FROM corpus_lines
"""

TERM_FREQUENCIES_SQL = f"""
WITH {_TOKENS_CTE}
SELECT file_uri AS file, word, count(*)::BIGINT AS count FROM tok GROUP BY file_uri, word
"""

WORD_COUNT_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, count(*)::BIGINT AS total_occurrences FROM tok GROUP BY word
"""

WORD_COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT regexp_extract_all({_LOWER_LINE}, '[a-z0-9]+') AS words FROM corpus_lines),
pairs AS (SELECT words, unnest(range(1, len(words))) AS i FROM lines),
counts AS (
  SELECT words[i] AS first_word, words[i + 1] AS second_word, count(*)::BIGINT AS occurrences FROM pairs GROUP BY ALL
)
SELECT first_word, second_word, occurrences,
       occurrences * (sum(occurrences) OVER ())::DOUBLE
         / (sum(occurrences) OVER (PARTITION BY first_word) * sum(occurrences) OVER (PARTITION BY second_word))::DOUBLE AS lift
FROM counts
"""

WORD_COUNT_ALPHA_SQL = f"""
WITH t AS ({ALPHA_TOKEN_OCCURRENCES_SQL})
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""

DISTINCT_POSTINGS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT DISTINCT word, regexp_extract(file_uri, '[^/]*$') AS file FROM tok
"""

INVERTED_INDEX_URIS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, string_agg(DISTINCT file_uri, ',' ORDER BY file_uri) AS file_list FROM tok GROUP BY word
"""

INVERTED_INDEX_SORTED_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, string_agg(DISTINCT regexp_extract(file_uri, '[^/]*$'), ','
                        ORDER BY regexp_extract(file_uri, '[^/]*$')) AS file_list
FROM tok GROUP BY word
"""

TERM_OCCURRENCES_BY_FILE_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT file_uri AS file, count(*)::BIGINT AS count FROM tok WHERE word = 'juntos' GROUP BY file_uri)
SELECT file, count, (row_number() OVER (ORDER BY count DESC, file))::INTEGER AS rank FROM c
"""

WORDS_BY_FREQUENCY_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT word, count(*)::BIGINT AS total_occurrences FROM tok GROUP BY word)
SELECT word, total_occurrences,
       (row_number() OVER (ORDER BY total_occurrences DESC, word))::BIGINT AS rank
FROM c
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS_CTE},
c AS (SELECT word, count(*)::BIGINT AS total_occurrences FROM tok GROUP BY word),
r AS (SELECT word, total_occurrences,
             (row_number() OVER (ORDER BY total_occurrences DESC, word))::INTEGER AS rank FROM c)
SELECT * FROM r WHERE rank <= 20
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {_TOKENS_CTE}
SELECT word, count(DISTINCT file_uri)::BIGINT AS file_count,
       count(DISTINCT regexp_extract(file_uri, '[^/]*$'))::BIGINT AS base_name_count
FROM tok GROUP BY word
"""

FILE_TOKEN_TOTALS_SQL = f"""
WITH {_TOKENS_CTE},
l AS (
  SELECT file_uri, count(*)::BIGINT AS lines,
         sum(CASE WHEN regexp_matches(line, '^[ \\t\\r\\n]*$') THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
         sum(len(regexp_extract_all({_LOWER_LINE}, '[a-z0-9]+')))::BIGINT AS tokens,
         sum(strlen(line) + 1)::BIGINT AS utf8_bytes
  FROM corpus_lines GROUP BY file_uri
),
d AS (SELECT file_uri, count(DISTINCT word)::BIGINT AS distinct_words FROM tok GROUP BY file_uri)
SELECT l.file_uri, lines, blank_lines, tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words,
       utf8_bytes
FROM l LEFT JOIN d USING (file_uri)
"""

TERM_TFIDF_SQL = f"""
WITH {_TOKENS_CTE},
tf AS (SELECT file_uri, word, count(*)::BIGINT AS count FROM tok GROUP BY file_uri, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT file_uri) AS n FROM corpus_lines)
SELECT file_uri, word, count, count * ln(n.n::DOUBLE / df.df) AS tfidf
FROM tf JOIN df USING (word), n
"""

INDEX_SEARCH_ALL_TERMS_SQL = f"""
WITH {_TOKENS_CTE},
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('Juntos por la Quebrada'), '[a-z0-9]+')) AS word),
h AS (SELECT file_uri, word, count(*) AS n FROM tok JOIN q USING (word) GROUP BY file_uri, word)
SELECT file_uri, sum(n)::BIGINT AS hits FROM h GROUP BY file_uri
HAVING count(*) = (SELECT count(*) FROM q)
"""

PHRASE_SEARCH_SQL = f"""
WITH t AS (SELECT file_uri, regexp_extract_all({_LOWER_LINE}, '[a-z0-9]+') AS toks FROM corpus_lines),
h AS (
  SELECT file_uri,
         len(list_filter(range(1, len(toks) - 2), lambda i: toks[i:i + 3] = ['juntos', 'por', 'la', 'quebrada'])) AS n
  FROM t
)
SELECT file_uri, sum(n)::BIGINT AS hits FROM h WHERE n > 0 GROUP BY file_uri
"""

VOCABULARY_GROWTH_BY_FILE_SQL = f"""
WITH {_TOKENS_CTE},
f AS (SELECT word, min(file_uri) AS file_uri FROM tok GROUP BY word),
n AS (SELECT file_uri, count(*) AS new_words FROM f GROUP BY file_uri),
files AS (SELECT DISTINCT file_uri FROM corpus_lines),
p AS (
  SELECT files.file_uri, coalesce(n.new_words, 0)::BIGINT AS new_words
  FROM files LEFT JOIN n ON files.file_uri IS NOT DISTINCT FROM n.file_uri
)
SELECT file_uri, new_words,
       sum(new_words) OVER (ORDER BY file_uri NULLS LAST ROWS UNBOUNDED PRECEDING)::BIGINT AS vocabulary_size
FROM p
"""

DUPLICATE_CORPUS_LINES_SQL = """
SELECT line, count(*)::BIGINT AS copies, count(DISTINCT file_uri)::BIGINT AS files
FROM corpus_lines
WHERE NOT regexp_matches(line, '^[ \\t\\r\\n]*$')
GROUP BY line HAVING count(*) >= 2
"""

LINE_LANGUAGE_PROFILE_SQL = """
WITH f AS (
  SELECT file_uri, count(*)::BIGINT AS lines,
         sum(CASE WHEN regexp_matches(line, '[áéíóúüñÁÉÍÓÚÜÑ]') THEN 1 ELSE 0 END)::BIGINT AS accented_lines,
         sum(CASE WHEN regexp_matches(line, '[^\\P{L}\\p{Latin}]') THEN 1 ELSE 0 END)::BIGINT AS other_script_lines,
         sum(CASE WHEN contains(line, ';') THEN 1 ELSE 0 END)::BIGINT AS separator_lines,
         coalesce(sum(length(regexp_replace(line, '[^\\p{L}]|[A-Za-z]', '', 'g'))), 0)::BIGINT AS non_ascii_letters
  FROM corpus_lines GROUP BY file_uri
)
SELECT *, accented_lines / lines AS accented_share, other_script_lines / lines AS other_script_share,
       separator_lines / lines AS separator_share
FROM f
"""

SCAN_KV_PAIRS_SQL = """
WITH s AS (
  SELECT regexp_replace(line, '^[ \\t\\r\\n\\x0B\\f]+|[ \\t\\r\\n\\x0B\\f]+$', '', 'g') AS s
  FROM posting_lines
)
SELECT s[1:strpos(s, chr(9)) - 1] AS key, s[strpos(s, chr(9)) + 1:] AS value FROM s WHERE strpos(s, chr(9)) > 0
"""
