"""Incremental loads and streams on small hand-built inputs."""

from __future__ import annotations

import os
import tempfile


from quarry.plans import refresh
from quarry.sources.trips import STAGING_SCHEMA
from quarry.streaming import text as text_stream
from quarry.streaming import trips as trip_stream

LINES = "file_uri string, line_no bigint, line string"


def _tmp(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"quarry-{prefix}-")


def test_redelivered_file_replaces_and_empty_file_disappears(spark):
    store = _tmp("store") + "/s"
    first = spark.createDataFrame([("u/a", 0, "x x y"), ("u/b", 0, "y z")], LINES)
    refresh.merge_file_counts(store, first)
    again = spark.createDataFrame([("u/a", 0, "x")], LINES)
    emptied = spark.createDataFrame([("u/b",)], "file_uri string")
    delivered = again.select("file_uri").unionByName(emptied)
    load = refresh.merge_file_counts(store, again, delivered)
    refresh.merge_file_counts(store, again, delivered, load=load)
    totals = {r.word: r.total_occurrences for r in refresh.word_totals_from_store(spark, store).collect()}
    assert totals == {"x": 1}
    index = {r.word: r.file_list for r in refresh.index_from_store(spark, store).collect()}
    assert index == {"x": "u/a"}


def _staged(spark, micros):
    return spark.createDataFrame(
        [(m, 1.0, 1, 10.0) for m in micros],
        "tpep_pickup_datetime bigint, trip_distance double, payment_type bigint, total_amount double",
    )


def test_batch_reload_is_a_no_op_and_late_rows_join_their_month(spark):
    target = _tmp("refresh") + "/t"
    jan, feb = 1767225600000000, 1769904000000000
    assert refresh.load_trip_batch(_staged(spark, [jan, jan]), target, "b1")
    assert refresh.load_trip_batch(_staged(spark, [feb, jan]), target, "b2")
    assert not refresh.load_trip_batch(_staged(spark, [feb, jan]), target, "b2")
    got = refresh.read_refreshed_trips(spark, target).groupBy("pickup_month").count()
    assert sorted(tuple(r) for r in got.collect()) == [(1, 3), (2, 1)]


def test_word_count_stream_survives_restart(spark):
    root = _tmp("stream")
    landing = f"{root}/landing"
    first = spark.createDataFrame([("u/a", 0, "red fox"), ("u/a", 1, "red")], LINES)
    second = spark.createDataFrame([("u/b", 0, "fox FOX")], LINES)
    first.write.mode("append").parquet(landing)
    text_stream.start_word_count_stream(spark, landing, f"{root}/ckpt", f"{root}/out").awaitTermination()
    second.write.mode("append").parquet(landing)
    text_stream.start_word_count_stream(spark, landing, f"{root}/ckpt", f"{root}/out").awaitTermination()
    text_stream.start_word_count_stream(spark, landing, f"{root}/ckpt", f"{root}/out").awaitTermination()
    got = {r.word: r.total_occurrences for r in text_stream.read_word_totals(spark, f"{root}/out").collect()}
    assert got == {"red": 2, "fox": 3}


def test_postings_stream_survives_restart_and_drops_repeats(spark):
    root = _tmp("postings")
    landing = f"{root}/landing"
    for rows in ([("u/b", 0, "red fox red")], [("u/b", 1, "fox"), ("u/a", 0, "fox")], []):
        if rows:
            spark.createDataFrame(rows, LINES).write.mode("append").parquet(landing)
        text_stream.start_postings_stream(spark, landing, f"{root}/ckpt", f"{root}/out").awaitTermination()
    got = {tuple(r) for r in text_stream.read_stream_index(spark, f"{root}/out").collect()}
    assert got == {("red", "u/b", 1), ("fox", "u/a,u/b", 2)}


def test_hourly_counts_stream_counts_late_rows(spark):
    root = _tmp("hourly")
    landing = f"{root}/landing"
    jan = 1767225600000000
    cols = ["VendorID", "tpep_pickup_datetime", "trip_distance", "payment_type", "total_amount"]
    early = spark.createDataFrame([(1, jan + 3_600_000_000, 1.0, 1, 5.0)], cols)
    late = spark.createDataFrame([(1, jan, 1.0, 1, 5.0), (1, jan + 10, 2.0, 2, 6.0)], cols)
    early.write.mode("append").parquet(landing)
    trip_stream.start_hourly_counts_stream(spark, landing, f"{root}/ckpt", f"{root}/out").awaitTermination()
    late.write.mode("append").parquet(landing)
    trip_stream.start_hourly_counts_stream(spark, landing, f"{root}/ckpt", f"{root}/out").awaitTermination()
    got = trip_stream.read_hourly_counts(spark, f"{root}/out").orderBy("window_start").collect()
    assert [(str(r.window_start), r.trips) for r in got] == [
        ("2026-01-01 00:00:00", 2),
        ("2026-01-01 01:00:00", 1),
    ]
    assert dict(trip_stream.read_hourly_counts(spark, f"{root}/out").dtypes)["window_start"] == "timestamp_ntz"


def test_repeated_trips_are_known_by_a_short_key(spark):
    root = _tmp("repeats")
    # Made-up trips; values that differ only in the column that holds them are different records.
    values = [{"VendorID": 1}, {"DOLocationID": 1}, {"PULocationID": 1}, {"trip_distance": 0.0}, {"trip_distance": -0.0}, {"tip_amount": 0.0}, {}]
    rows = [tuple(v.get(name) for name in STAGING_SCHEMA.names) for v in values]
    for _ in range(2):
        spark.createDataFrame(rows, STAGING_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        trip_stream.start_deduplicated_stream(spark, f"{root}/landing", f"{root}/checkpoint", f"{root}/trips").awaitTermination()
    assert spark.read.parquet(f"{root}/trips").count() == len(rows) - 1
    key = spark.read.format("statestore").load(f"{root}/checkpoint").select("key.*")
    assert [f.dataType.typeName() for f in key.schema] == ["long"] * 3
