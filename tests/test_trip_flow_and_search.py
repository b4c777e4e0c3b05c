"""Trips followed through time, ranked search and similar words: against SQL and brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.operators import search, spelling, trip_flow
from quarry.plans import text_search
from quarry.plans import trip_flow as flow_plans
from quarry.session import fresh_dir
from tests.conftest import assert_same_rows

CASES = [
    (flow_plans.trips_in_progress, flow_plans.TRIPS_IN_PROGRESS_SQL),
    (flow_plans.next_pickup_after_dropoff, flow_plans.NEXT_PICKUP_AFTER_DROPOFF_SQL),
    (text_search.ranked_search, text_search.RANKED_SEARCH_SQL),
    (text_search.fuzzy_term_lookup, text_search.FUZZY_TERM_LOOKUP_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, plan, sql):
    for tables in (sf001, odd):
        assert_same_rows(plan(spark, tables), sql, tables)


TRIPS = "PULocationID int, DOLocationID int, tpep_pickup_datetime long, tpep_dropoff_datetime long"


def test_trips_in_progress_by_the_minute(spark):
    second, draw = 1_000_000, random.Random(1)
    base = 1_767_225_600 * second
    rows = [(None, 1, base, base + 60 * second), (1, 1, base, None), (1, 1, base + 5, base + 5), (1, 1, base + 9, base + 7), (1, 1, base + 1, base + 59 * second)]
    rows += [(7, 1, s := base + draw.randrange(3600) * second + draw.randrange(2), s + draw.randrange(900) * second) for _ in range(300)]
    busy = Counter(
        (zone, minute)
        for zone, _, start, end in rows
        if end is not None
        for minute in range(-(-start // (60 * second)), -(-end // (60 * second)))
    )
    found = trip_flow.trips_in_progress(spark.createDataFrame(rows, TRIPS)).selectExpr(
        "PULocationID", "unix_micros(to_utc_timestamp(first_minute, current_timezone())) div 60000000 AS first", "minutes", "trips"
    ).collect()
    assert Counter({(r[0], r[1] + i): r.trips for r in found for i in range(r.minutes)}) == busy
    ends = {(r[0], r[1] + r.minutes, r.trips) for r in found}
    assert not any((r[0], r[1], r.trips) in ends for r in found)


def test_next_pickup_crosses_hours_and_is_never_at_the_same_moment(spark):
    hour, draw = 3_600_000_000, random.Random(2)
    rows = [(draw.choice([1, 2, None]), draw.choice([1, 2, 3, None]), s := draw.randrange(60) * hour // 4, s + draw.randrange(-1, 9) * hour // 4) for _ in range(400)]
    rows += [(1, 1, 90 * hour, None), (9, 9, 5, 5), (9, 9, 5, 200 * hour)]
    found = trip_flow.next_pickup_after_dropoff(spark.createDataFrame(rows, TRIPS)).collect()
    want = []
    for _, zone, start, end in rows:
        if zone is not None and end is not None and end >= start:
            later = min((r[2] for r in rows if r[0] == zone and r[2] > end), default=None)
            want.append((zone, end, later, None if later is None else (later - end) / 1e6))
    assert Counter(map(tuple, found)) == Counter(want)
    assert trip_flow.next_pickup_after_dropoff(spark.createDataFrame([], TRIPS)).count() == 0


def test_search_skips_blocks_and_still_finds_the_best_files(spark):
    # Made-up files: only few neighbours speak of foxes often.
    draw = random.Random(3)
    rows = [(f"f{i:04d}", " ".join(draw.choices("red hen sat by the old barn".split(), k=30)) + (" Fox" * (9 if 400 <= i < 406 else i % 50 == 0))) for i in range(900)]
    rows += [("empty", None), ("g", "fox, hen! fox"), ("g2", "hen fox fox")]
    files = spark.createDataFrame(rows, "file_uri string, line string")
    folder = fresh_dir(spark, "test-search")
    search.build_search_index(files, folder, block_files=10)
    index = search.SearchIndex(spark, folder)
    words = {uri: Counter(re.findall("[a-z0-9]+", (line or "").lower())) for uri, line in rows}
    mean = sum(sum(c.values()) for c in words.values()) / len(words)
    for query, k in (("FOX hen fox", 5), ("fox", 7), ("fox barn", 400), ("nothing", 3), ("", 3)):
        scores = Counter()
        for word in set(re.findall("[a-z0-9]+", query.lower())):
            df = sum(word in c for c in words.values())
            for uri, c in words.items():
                if c[word]:
                    scores[uri] += math.log(1 + (len(words) - df + 0.5) / (df + 0.5)) * c[word] * 2.2 / (c[word] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
        want = sorted(((round(-s, 9), uri) for uri, s in scores.items()))[:k]
        found = index.search(query, k).orderBy("rank").collect()
        assert [(r.rank, r.file_uri) for r in found] == [(i + 1, uri) for i, (_, uri) in enumerate(want)]
        assert [r.score for r in found] == pytest.approx([-s for s, _ in want], abs=2e-9)
    every = index._postings.where("word = 'fox'").select("block").distinct().count()
    assert index.candidates("fox", 5).select("block").distinct().count() < every / 3


def test_similar_words_match_brute_force(spark):
    # Made-up words around the length where the way of finding pairs changes.
    draw, words = random.Random(4), {"a", "b", "ab", "ba", "abc", "x1", "x2"}
    for length in (3, 5, 8, 17, 18, 19, 20, 21, 22, 23, 40):
        word = "".join(draw.choices("abcde", k=length))
        for _ in range(12):
            letters = list(word)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(letters))
                letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "q"])
            words.add("".join(letters))
    words.discard("")

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    plain = sorted(w for w in words if not re.search(r"\d", w))
    want = {(a, b, d) for i, a in enumerate(plain) for b in plain[i + 1 :] if (d := distance(a, b)) <= 2}
    counts = spark.createDataFrame([(w, len(w)) for w in words], "word string, total_occurrences long")
    found = spelling.similar_words(counts).collect()
    assert {tuple(r)[:3] for r in found} == want and len(found) == len(want)
    assert all((r.occurrences, r.other_occurrences) == (len(r.word), len(r.other_word)) for r in found)
