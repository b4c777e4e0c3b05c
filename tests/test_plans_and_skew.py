"""Plan shape of the text counts, and results when one file or one word holds a third of the data."""

from __future__ import annotations

import re
from collections import Counter

from quarry.operators import text as ops
from quarry.plans import text as plans
from quarry.plans import trips as trip_plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_only_the_line_and_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(plans.word_count(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    partial = plan.index("partial_count(1)")
    final = plan.index("count(1)")
    exchange = plan.index("Exchange hashpartitioning(word")
    # The executed plan prints the final aggregate above (before) the exchange and the partial below it.
    assert final < exchange < partial


def test_line_language_profile_prunes_to_two_columns(spark, sf001):
    plan = _plan(plans.line_language_profile(spark, sf001))
    assert "ReadSchema: struct<file_uri:string,line:string>" in plan
    assert "partial_sum" in plan


def _hot_corpus(spark):
    # Made up for the test: file "hot" holds a third of the lines, and "juntos" a third of the tokens.
    rows = []
    for i in range(300):
        if i % 3 == 0:
            rows.append(("s3a://b/hot", i, " ".join(["Juntos"] * 8)))
        else:
            rows.append((f"s3a://b/f{i % 17}", i, f"Año {i % 5} por la Quebrada; w{i % 11}"))
    rows += [("s3a://b/f1", 1000, None), ("s3a://b/f2", 1001, "")]
    return rows, spark.createDataFrame(rows, "file_uri string, line_no long, line string").repartition(8)


def _tokens(line):
    return re.findall("[a-z0-9]+", (line or "").lower())


def test_hot_file_and_hot_word_give_exact_counts(spark):
    rows, corpus = _hot_corpus(spark)
    want = Counter(t for _, _, line in rows for t in _tokens(line))
    got = {r["word"]: r["total_occurrences"] for r in ops.word_count(corpus).collect()}
    assert got == dict(want)
    assert got["juntos"] * 3 >= sum(want.values())

    ranked = ops.words_by_frequency(ops.word_count(corpus)).orderBy("rank").collect()
    order = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r["word"], r["total_occurrences"], r["rank"]) for r in ranked] == [
        (w, n, i + 1) for i, (w, n) in enumerate(order)
    ]

    per_file = Counter(f for f, _, line in rows for t in _tokens(line) if t == "juntos")
    by_file = {r["file"]: r["count"] for r in ops.term_occurrences_by_file(corpus, "Juntos").collect()}
    assert by_file == dict(per_file)

    files_of = {}
    for f, _, line in rows:
        for t in _tokens(line):
            files_of.setdefault(t, set()).add(f)
    index = {r["word"]: r["file_list"] for r in ops.inverted_index_uris(corpus).collect()}
    assert index == {w: ",".join(sorted(fs)) for w, fs in files_of.items()}


def test_hot_zone_pair_gives_exact_flows(spark):
    from quarry.operators.trips import zone_pair_flows

    # Made up for the test: pair (1, 2) holds at least a third of the trips; nulls in keys and measures.
    rows = []
    for i in range(600):
        if i % 3 == 0:
            rows.append((1, 2, 10.0 + i % 7, 1.5))
        else:
            rows.append((i % 9, None if i % 50 == 0 else i % 4, None if i % 11 == 0 else float(i % 13), float(i % 5)))
    kept = spark.createDataFrame(
        rows, "PULocationID long, DOLocationID long, total_amount double, trip_distance double"
    ).repartition(8)
    groups = {}
    for pu, do, amount, dist in rows:
        groups.setdefault((pu, do), []).append((amount, dist))
    want = {}
    for key, vals in groups.items():
        amounts = [a for a, _ in vals if a is not None]
        dists = [d for _, d in vals if d is not None]
        want[key] = (
            len(vals),
            sum(amounts) if amounts else None,
            sum(dists) / len(dists) if dists else None,
            len(vals) / len(rows),
        )
    got = {(r[0], r[1]): tuple(r[2:]) for r in zone_pair_flows(kept).collect()}
    assert got.keys() == want.keys()
    assert got[(1, 2)][0] * 3 >= len(rows)
    for key, (n, revenue, avg_distance, share) in want.items():
        g = got[key]
        assert g[0] == n
        assert (g[1] is None) == (revenue is None) and (revenue is None or abs(g[1] - revenue) < 1e-9)
        assert abs(g[2] - avg_distance) < 1e-12
        assert abs(g[3] - share) < 1e-15


def test_top_k_reports_keep_k_rows_per_task_instead_of_sorting_everything(spark, sf001):
    from quarry.plans import trips as trip_plans

    for df in (trip_plans.expensive_trips(spark, sf001), plans.top_words(spark, sf001)):
        plan = _plan(df)
        assert "TakeOrderedAndProject(limit=" in plan
        assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


def test_trip_records_are_dealt_out_before_they_are_folded(spark, sf001):
    plan = _plan(trip_plans.duplicate_trip_rows(spark, sf001))
    assert "Exchange hashpartitioning(VendorID" in plan and plan.count("Exchange") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange") :]
