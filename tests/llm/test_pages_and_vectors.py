"""Address rules and near-duplicate vectors on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import url_rules, vector_duplicates
from quarry.llm.components import connected_components
from quarry.llm.vector_duplicates import near_vectors
from quarry.session import stored

LISTED = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_longest_rule_wins_and_mined_rules_fill_in(spark):
    bad = [(f"http://shop.pills.test/buy/{i}", True) for i in range(40)]
    good = [(f"http://news.daily.test/read/{i}", False) for i in range(80)]
    labelled = spark.createDataFrame(bad + good, "url string, bad boolean")
    urls = [
        "HTTP://A.Example.NET/en/1?x#y", "http://example.net/de/1", "http://planet/en/", "x://a.org/fr/", "http://a.net",
        "http://new.pills.test/buy/x", "http://news.daily.test/", None, "no address", "a://b://c/d",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_rules.judge(pages, LISTED, labelled).collect()}
    assert [got[i].rule for i in range(5)] == ["example.net/en/", "net/", None, "org/fr/", None]
    assert [got[i].verdict for i in range(10)] == ["allow", "block", "allow", "allow", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (got[0].host, got[0].path) == ("a.example.net", "/en/1") and (got[7].host, got[7].path) == ("", "")
    assert (got[9].host, got[9].path) == ("b:", "//c/d")
    assert url_rules.judge(pages, LISTED, labelled.filter("false")).filter("verdict = 'block'").count() == 1


def test_twenty_bad_pages_suffice_in_a_large_table(spark):
    # 20 / 33275 * 33275 is slightly more than 20.
    url = F.when(F.col("id") < 20, "http://pills.test/buy/").otherwise("http://daily.test/read/")
    labelled = spark.range(33275).select(F.concat(url, "id").alias("url"), (F.col("id") < 20).alias("bad"))
    pages = spark.createDataFrame([(1, "http://pills.test/"), (2, "http://daily.test/")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge(pages, {"net/": "block"}, labelled).collect()}
    assert got == {1: "block", 2: "allow"}
    few = url_rules.judge(pages, {"net/": "block"}, labelled.filter("bad").limit(19))
    assert few.filter("verdict = 'block'").count() == 0


def test_parts_that_begin_with_a_digit_can_be_in_a_rule(spark):
    hosts = ["123films.test", "daily.test/18plus", "daily.test", "10.0.0.7"]
    known = [(f"http://{host}/{i}.html", host != "daily.test") for host in hosts for i in range(90 if host == "daily.test" else 30)]
    pages = spark.createDataFrame([(i, f"http://{host}/99") for i, host in enumerate(hosts)], "page_id long, url string")
    judged = url_rules.judge(pages, {"net/": "block"}, spark.createDataFrame(known, "url string, bad boolean"))
    assert {r.page_id: r.verdict for r in judged.collect()} == {0: "block", 1: "block", 2: "allow", 3: "block"}
    split = pages.select(url_rules.tokens_of(F.lit("1x.test"), F.lit("//12/12.html/2024-05/1")).alias("t")).first().t
    assert split == ["host=1x", "host=test", "path=2024-05"]


def test_mined_rules_match_enumeration(spark):
    draw = random.Random(3)
    rows = [([t for t in "abcdefg" if draw.random() < 0.45], draw.random() < 0.5) for _ in range(150)]
    # x, y and z always occur together, and with a more often than not.
    rows = [(sorted(t + ["x", "y", "z"]) if draw.random() < (0.6 if "a" in t else 0.2) else t, bad) for t, bad in rows]
    rows += [([], True), (["a", "b"], True), (["a", "b"], True)] + [(["q"], True)] * 9
    rules = {}
    for size in range(1, 8):
        for wanted in map(frozenset, itertools.combinations("abcdefgqxyz", size)):
            labels = [bad for tokens, bad in rows if wanted <= set(tokens)]
            if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.6:
                rules[wanted] = (sum(labels), sum(labels) / len(labels))
    best = {w: r for w, r in rules.items() if not any(rules.get(w - {t}, (0, 0))[1] >= r[1] for t in w)}
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"), rows=5).collect()
    got = {frozenset(tokens): (r.support, r.confidence) for r in mined for tokens in itertools.product(*r.antecedent)}
    assert got == best and len(best) > 20 and any(len(w) > 2 and "x" in w for w in best)


def test_long_shared_path_is_mined_as_one_item(spark):
    path = "/".join(f"part{i}" for i in range(40))
    known = [(f"http://pills.test/{path}/{i}", True) for i in range(40)] + [(f"http://daily.test/read/{i}", False) for i in range(40)]
    pages = spark.createDataFrame([(1, "http://new.test/part7"), (2, "http://new.test/part")], "page_id long, url string")
    judged = url_rules.judge(pages, {"net/": "block"}, spark.createDataFrame(known, "url string, bad boolean"))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow"}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 300)] + [(7, 7), (None, 5), (400, 401), (401, 400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 300)}, 400: 400, 401: 400}


def test_vectors_match_brute_force(spark):
    draw, rows = np.random.default_rng(4), []
    for group in range(60):
        base = draw.normal(size=16)
        for copy in range(12):
            near = base + draw.normal(size=16) * 0.05 * (copy // 3)
            rows.append((near.tolist(), group % 3 if group < 58 else None))
    rows += [(rows[0][0], 0), ([2 * x for x in rows[0][0]], 0), (None, 0), ([], 0), ([0.0] * 16, 0), ([float("nan")] * 16, 0), ([1.0, None], 0), ([1.0, 2.0], 0), ([2.0, 4.0], 0)]
    df = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    usable = [label is not None and bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) for v, label in rows]
    near = np.zeros((len(rows), len(rows)), dtype=bool)
    for i, (v, label) in enumerate(rows):
        for j in range(i):
            w, other = rows[j]
            if usable[i] and usable[j] and label == other and len(v) == len(w):
                near[i, j] = near[j, i] = np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(near, root[None], len(rows)).min(axis=1))
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == root.tolist()
    assert near_vectors(df.filter(F.lit(False))).count() == 0


def test_vectors_of_small_labels_are_not_copied_and_cells_change_no_link(spark, monkeypatch):
    # Made-up vectors in groups of three near ones; the last rows repeat an id, a vector with -0.0 for 0.0, and a whole row.
    draw, rows = np.random.default_rng(5), []
    for i in range(3000):
        base = draw.normal(size=8) if i % 3 == 0 else base
        rows.append((i, (base + draw.normal(size=8) * 0.04).tolist(), i // 3 % 8))
    rows += [(7, rows[30][1], rows[30][2]), (4000, [0.0] * 7 + [1.0], 0), (4001, [-0.0] * 7 + [1.0], 0), rows[5]]
    rows += [(5000, draw.normal(size=8).tolist(), 9) for _ in range(100)]  # one id for many vectors leaves other blocks empty
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    placed = []

    def counted(table, purpose):
        table = stored(table, purpose)
        placed.extend([table.count()] if purpose == "vector-cells" else [])
        return table

    monkeypatch.setattr(vector_duplicates, "stored", counted)
    found = sorted(near_vectors(df).collect())
    assert placed == [len(rows) - 3]
    assert [(r.n_links > 0, r.component_id) for r in found if r.vec_id in (4000, 4001)] == [(True, 4000)] * 2
    monkeypatch.setattr(vector_duplicates, "BLOCK", 40)
    assert sorted(near_vectors(df).collect()) == found and placed[1] > len(rows)
