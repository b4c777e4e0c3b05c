"""Column expressions on hand-sized inputs, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import alnum_tokens, alpha_tokens, base_name, strip_whitespace, tokenize_query
from quarry.functions.time import micros_to_timestamp, year_micros_filter
from quarry.operators import text as ops

CASES = [
    ("Perú POLÍTICO, año-2026_x9!", ["per", "pol", "tico", "a", "o", "2026", "x9"], ["per", "pol", "tico", "a", "o", "x"]),
    ("Straße", ["stra", "e"], ["stra", "e"]),
    ("007 7", ["007", "7"], []),
    ("", [], []),
    ("---", [], []),
    (None, None, None),
    ("\u0130stanbul \u212aelvin", ["i", "stanbul", "kelvin"], ["stanbul", "elvin"]),
]


@pytest.mark.parametrize("line,alnum,alpha", CASES)
def test_tokenizers(spark, line, alnum, alpha):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(alnum_tokens("line").alias("a"), alpha_tokens("line").alias("b")).collect()[0]
    assert row.a == alnum
    assert row.b == alpha


def test_invalid_utf8_bytes_separate_tokens(spark):
    df = spark.createDataFrame([(bytearray(b"ab\xffcd"),)], "raw binary")
    row = df.select(alnum_tokens(F.col("raw").cast("string")).alias("t")).collect()[0]
    assert row.t == ["ab", "cd"]


def test_query_tokenizer_matches_column_tokenizer():
    assert tokenize_query("Juntos  por la QUEBRADA, juntos!") == ["juntos", "por", "la", "quebrada"]
    assert tokenize_query("---") == []


def test_base_name_and_strip(spark):
    df = spark.createDataFrame([("s3a://h/a/b/chunk_07", " \t x\ty \r\n\x0b\x0c")], "u string, s string")
    row = df.select(base_name("u").alias("b"), strip_whitespace("s").alias("s")).collect()[0]
    assert row.b == "chunk_07"
    assert row.s == "x\ty"


def test_micros_conversion_truncates_and_ignores_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(1767225599999999,), (1767225600000000,), (-1,), (None,)], "us bigint"
        )
        got = [str(r.t) for r in df.select(micros_to_timestamp("us").alias("t")).collect()]
        assert got == ["2025-12-31 23:59:59", "2026-01-01 00:00:00", "1970-01-01 00:00:00", "None"]
        kept = [r.us for r in df.where(year_micros_filter("us", 2026)).collect()]
        assert kept == [1767225600000000]
        assert [r.us for r in df.where(year_micros_filter("us", 1970)).collect()] == [-1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_counts_and_index_hand_case(spark):
    # chunk_00 holds one sentence; chunk_01 a blank line and "fox 42"; chunk_02 is empty.
    lines = spark.createDataFrame(
        [("s3a://h/c/chunk_00", 0, "Red fox, red hen."), ("s3a://h/c/chunk_01", 0, ""), ("s3a://h/c/chunk_01", 1, "fox 42")],
        "file_uri string, line_no bigint, line string",
    )
    ranked = ops.words_by_frequency(ops.word_count(lines)).orderBy("rank").collect()
    assert [(r.word, r.total_occurrences) for r in ranked] == [("fox", 2), ("red", 2), ("42", 1), ("hen", 1)]
    assert {r.word: r.file_list for r in ops.inverted_index_sorted(lines).collect()}["fox"] == "chunk_00,chunk_01"
    assert "42" not in {r.word for r in ops.word_count_alpha(lines).collect()}
    red = ops.term_occurrences_by_file(lines, "RED").collect()
    assert [tuple(r) for r in red] == [("s3a://h/c/chunk_00", 2, 1)]
    totals = {r.file_uri: (r.lines, r.blank_lines, r.tokens, r.distinct_words) for r in ops.file_token_totals(lines).collect()}
    assert totals == {"s3a://h/c/chunk_00": (1, 0, 4, 3), "s3a://h/c/chunk_01": (2, 1, 2, 2)}
    assert ops.index_search_all_terms(lines, "--").count() == 0
    hits = ops.index_search_all_terms(lines, "Fox RED").collect()
    assert [(r.file_uri, r.hits) for r in hits] == [("s3a://h/c/chunk_00", 3)]


def test_scale_settings_size_partitions_from_input():
    from quarry.session import scale_settings

    small = scale_settings(10 << 30, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_settings(100 * (1 << 40), cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "204800"
    mid = scale_settings(1 << 40, cores=800)
    assert mid["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "2400"
    assert mid["spark.sql.autoBroadcastJoinThreshold"] == str(64 << 20)


def test_scale_settings_apply_to_a_session(spark):
    from quarry.session import scale_settings

    settings = scale_settings(1 << 30, cores=spark.sparkContext.defaultParallelism)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
