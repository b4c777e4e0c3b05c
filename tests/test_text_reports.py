"""Text reports agree with their SQL statement of the same result."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quarry.plans import text as plans
from tests.conftest import assert_same_rows

CASES = [
    ("token_occurrences", plans.TOKEN_OCCURRENCES_SQL),
    ("alpha_token_occurrences", plans.ALPHA_TOKEN_OCCURRENCES_SQL),
    ("term_frequencies", plans.TERM_FREQUENCIES_SQL),
    ("word_count", plans.WORD_COUNT_SQL),
    ("word_count_from_frequencies", plans.WORD_COUNT_SQL),
    ("word_count_alpha", plans.WORD_COUNT_ALPHA_SQL),
    ("word_collocations", plans.WORD_COLLOCATIONS_SQL),
    ("distinct_postings", plans.DISTINCT_POSTINGS_SQL),
    ("inverted_index_uris", plans.INVERTED_INDEX_URIS_SQL),
    ("inverted_index_sorted", plans.INVERTED_INDEX_SORTED_SQL),
    ("term_occurrences_by_file", plans.TERM_OCCURRENCES_BY_FILE_SQL),
    ("words_by_frequency", plans.WORDS_BY_FREQUENCY_SQL),
    ("top_words", plans.TOP_WORDS_SQL),
    ("document_frequency", plans.DOCUMENT_FREQUENCY_SQL),
    ("file_token_totals", plans.FILE_TOKEN_TOTALS_SQL),
    ("term_tfidf", plans.TERM_TFIDF_SQL),
    ("index_search_all_terms", plans.INDEX_SEARCH_ALL_TERMS_SQL),
    ("duplicate_corpus_lines", plans.DUPLICATE_CORPUS_LINES_SQL),
    ("line_language_profile", plans.LINE_LANGUAGE_PROFILE_SQL),
    ("phrase_search", plans.PHRASE_SEARCH_SQL),
    ("vocabulary_growth_by_file", plans.VOCABULARY_GROWTH_BY_FILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same_rows(getattr(plans, name)(spark, odd), sql, odd)


def test_line_language_profile_by_hand(spark):
    from quarry.operators.text import line_language_profile

    corpus = spark.createDataFrame(
        [
            ("a", "Año nuevo; vida nueva"),
            ("a", "Привет"),
            ("a", None),
            ("a", ""),
            ("b", "plain ascii 123"),
            (None, "ÑANDÚ 日本"),
        ],
        "file_uri string, line string",
    )
    got = {r["file_uri"]: r.asDict() for r in line_language_profile(corpus).collect()}
    assert got["a"] == {
        "file_uri": "a",
        "lines": 4,
        "accented_lines": 1,
        "other_script_lines": 1,
        "separator_lines": 1,
        "non_ascii_letters": 7,
        "accented_share": 0.25,
        "other_script_share": 0.25,
        "separator_share": 0.25,
    }
    assert (got["b"]["lines"], got["b"]["accented_lines"], got["b"]["non_ascii_letters"]) == (1, 0, 0)
    assert (got[None]["accented_lines"], got[None]["other_script_lines"], got[None]["non_ascii_letters"]) == (1, 1, 4)


def _brute_phrase_hits(rows, words):
    hits = {}
    for f, line in rows:
        toks = re.findall("[a-z0-9]+", (line or "").lower())
        n = sum(1 for i in range(len(toks) - len(words) + 1) if toks[i : i + len(words)] == words)
        if n:
            hits[f] = hits.get(f, 0) + n
    return hits


def test_phrase_search_by_hand(spark):
    from quarry.operators.text import phrase_search

    rows = [
        ("a", "Juntos por la Quebrada, juntos POR la quebrada"),
        ("a", "juntos por la\tquebrada juntos"),
        ("b", "juntos por el río; la quebrada"),
        ("c", "Juntos-por-la-Quebrada"),
        ("d", None),
        ("e", "a a a"),
        ("f", "xjuntos por la quebrada"),
    ]
    corpus = spark.createDataFrame(rows, "file_uri string, line string")
    for phrase in ("Juntos por la Quebrada", "a a", "la"):
        words = re.findall("[a-z0-9]+", phrase.lower())
        got = {r["file_uri"]: r["hits"] for r in phrase_search(corpus, phrase).collect()}
        assert got == _brute_phrase_hits(rows, words), phrase
    assert phrase_search(corpus, " ,; ").count() == 0


def test_vocabulary_growth_by_hand(spark):
    from quarry.operators.text import vocabulary_growth_by_file

    rows = [
        ("b", "beta alpha"),
        ("a", "Alpha alpha"),
        ("c", "   "),
        ("d", "beta gamma delta"),
        (None, "zeta alpha"),
        ("e", None),
    ]
    corpus = spark.createDataFrame(rows, "file_uri string, line string")
    got = [tuple(r) for r in vocabulary_growth_by_file(corpus).orderBy(F.asc_nulls_last("file_uri")).collect()]
    assert got == [("a", 1, 1), ("b", 1, 2), ("c", 0, 2), ("d", 2, 4), ("e", 0, 4), (None, 1, 5)]
