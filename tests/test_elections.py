"""Election records: cleaning, tallies, contradictions and results that are corrected while they arrive."""

from __future__ import annotations

import pytest

from quarry.operators import elections as ops
from quarry.plans import elections
from quarry.session import fresh_dir
from quarry.streaming.elections import read_election_results, start_election_results_stream
from tests.conftest import assert_same_rows


def line(table: str, party: str, votes: object, cast: object = 100, voters: object = 200, status: str = "Open", at: str = "10:00", department: str = "Ñusta") -> str:
    """A made-up record."""
    return f"01,{department},P,D,{table},{party},{votes},{cast},{voters},{status},{at}"


def corpus(spark, lines):
    return spark.createDataFrame([("a/b", i, text) for i, text in enumerate(lines)], "file_uri string, line_no long, line string")


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_jobs_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(elections.election_tally_job(spark, folder), elections.ELECTION_TALLY_JOB_SQL, folder)
    assert_same_rows(elections.polling_table_contradictions(spark, folder), elections.POLLING_TABLE_CONTRADICTIONS_SQL, folder)


def test_records_are_cleaned_and_others_set_aside(spark):
    same = line("7", "Red", 5)
    lines = [same, same.upper() + "\r", " " + same.replace(",", " ;\t") + ";more", same.replace(",5,", ",1234567890,"), "head,er", " \t", "", line("7", "Red", "٣")]
    base = fresh_dir(spark, "test-elections")
    for _ in range(2):  # a repeated run changes nothing
        found = elections.run_election_tally(corpus(spark, lines), base).collect()
    assert [tuple(r) for r in found] == [("ñusta", "red", "open", 1, 5)]
    assert sorted(r.line_no for r in spark.read.parquet(f"{base}/set_aside").collect()) == [3, 4, 7]
    assert dict(spark.read.parquet(f"{base}/records").dtypes)["votes"] == "int"
    assert elections.run_election_tally(corpus(spark, lines).filter("false"), base).count() == 0


def test_contradictions(spark):
    lines = [
        line("1", "red", 50), line("1", "blue", 50), line("1", "blue", 50),  # sound
        line("2", "red", 1, "07", 200), line("2", "blue", 2, 7, "0200"),  # equal as numbers
        line("3", "red", 60), line("3", "blue", 60, 101, 201),
        line("4", "red", 1, 9, 8),
        line("04", "red", 1),
    ]
    found = ops.polling_table_contradictions(ops.election_records(corpus(spark, lines))).collect()
    faults = [("3", "cast_differs", 2), ("3", "voters_differ", 2), ("3", "votes_above_cast", 2), ("4", "cast_above_voters", 1)]
    assert sorted(map(tuple, found)) == faults


def test_corrections_replace_records_in_any_order(spark):
    old, new = line("1", "red", 5, at="10:00"), line("1", "red", 9, status="Final", at="11:00", department="Other")
    rest = [line("2", "red", 3), line("2", "red", 4), "junk"]
    for first, second in (([old, *rest], [new, old]), ([new, *rest], [old])):
        root = fresh_dir(spark, "test-results")
        for lines in (first, second):
            corpus(spark, lines).write.mode("append").parquet(f"{root}/landing")
            start_election_results_stream(spark, f"{root}/landing", f"{root}/checkpoint", root).awaitTermination()
        assert sorted(map(tuple, read_election_results(spark, root).collect())) == [("other", "red", "final", 1, 9), ("ñusta", "red", "open", 1, 4)]
