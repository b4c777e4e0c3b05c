"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations


from quarry.operators import sketches, trip_summaries
from quarry.plans import text as text_plans
from quarry.plans import trip_jobs
from quarry.plans import trips as trip_plans
from quarry.session import fresh_dir
from tests.conftest import assert_same_rows, duck


def test_vocabulary_size_within_five_percent(spark, sf01, odd):
    for d in (sf01, odd):
        est = text_plans.approx_vocabulary_size(spark, d).collect()[0][0]
        exact = duck(d).execute(f"SELECT count(*) FROM ({text_plans.WORD_COUNT_SQL})").fetchall()[0][0]
        assert abs(est - exact) <= 0.05 * exact


def test_vocabulary_size_of_empty_corpus_is_zero(spark):
    empty = spark.createDataFrame([], "file_uri string, line string")
    assert sketches.approx_vocabulary_size(empty).collect()[0][0] == 0.0


def _check_top(got, exact: dict[str, int], k: int):
    n = sum(exact.values())
    totals = sorted(exact.values(), reverse=True)
    kth = totals[k - 1] if len(totals) >= k else 0
    assert len(got) <= k
    reported = {w for w, _ in got}
    for w, c in got:
        assert abs(c - exact[w]) <= 0.001 * n
        assert exact[w] >= kth - 0.002 * n
    for w, c in exact.items():
        if c > kth + 0.002 * n:
            assert w in reported


def test_top_words_error_bounds(spark, sf01, odd):
    for d in (sf01, odd):
        got = [tuple(r) for r in text_plans.approx_top_words(spark, d).collect()]
        exact = dict(duck(d).execute(text_plans.WORD_COUNT_SQL).fetchall())
        _check_top(got, exact, 20)


def test_top_words_stay_out_of_python(spark, sf001):
    plan = text_plans.approx_top_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan


def _within(estimate: float | None, share: float, values: list[float]) -> bool:
    if not values:
        return estimate is None
    at_most, at_least = sum(v <= estimate for v in values), sum(v >= estimate for v in values)
    return at_most >= (share - 0.02) * len(values) and at_least >= (0.98 - share) * len(values)


def test_trip_summaries_answer_within_their_error(spark, sf001, sf01, odd):
    for d in (sf001, sf01, odd):
        trips = duck(d).execute(
            f"""WITH kept AS (SELECT *, make_timestamp((tpep_pickup_datetime // 1000000) * 1000000) AS t FROM trip_records)
            SELECT quarter(t), PULocationID, count(*), coalesce(list(trip_distance) FILTER (trip_distance IS NOT NULL), []), count(DISTINCT DOLocationID)
            FROM kept WHERE year(t) = 2026 GROUP BY ALL"""
        ).fetchall()
        found = {(r.quarter, r.PULocationID): r for r in trip_jobs.trip_sketch_store(spark, d).collect()}
        assert len(found) == len(trips)
        for quarter, zone, count, distances, zones in trips:
            row = found[quarter, zone]
            assert row.trips == count and abs(row.dropoff_zones - zones) <= max(2, zones / 10)
            assert _within(row.median_distance, 0.5, distances) and _within(row.p90_distance, 0.9, distances)


def test_trip_summaries_of_one_month_are_replaced_alone(spark):
    second, path = 1_000_000, f"{fresh_dir(spark, 'test-summaries')}/t"
    january, february = 1_767_225_600 * second, (1_767_225_600 + 32 * 86_400) * second

    def store(*rows: tuple) -> None:
        schema = "tpep_pickup_datetime long, PULocationID int, DOLocationID int, trip_distance double"
        trip_summaries.store_summaries(spark.createDataFrame(rows, schema), path)

    def ask(where: str) -> list[tuple]:
        return [tuple(r) for r in trip_summaries.estimate(trip_summaries.read_summaries(spark, path).where(where), "PULocationID").collect()]

    store((january, 1, 2, 1.0), (january + 3600 * second, 1, 3, 5.0), (february, 1, None, None))
    store((february, 1, 7, None), (february, 1, 7, None))
    assert ask("pickup_month = 1") == [(1, 2, 1.0, 5.0, 2)]
    assert ask("pickup_month = 1 AND pickup_hour = 1") == [(1, 1, 5.0, 5.0, 1)]
    assert ask("pickup_month = 2") == [(1, 2, None, None, 1)]
    assert ask("pickup_hour = 0") == [(1, 3, 1.0, 1.0, 2)]
