"""Longest shared passages against a search through all passages of growing length."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from quarry.operators import passages
from quarry.operators.passages import longest_shared_passages
from quarry.session import read_table, stored


def brute_force(rows):
    files = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.file_uri, r.line_no)):
        files[r.file_uri] += re.findall("[a-z0-9]+", r.line.lower())
    best, length = {}, 1
    while True:
        holders = defaultdict(set)
        for uri, words in files.items():
            for at in range(len(words) - length + 1):
                holders[tuple(words[at : at + length])].add(uri)
        shared = {" ".join(p): uris for p, uris in holders.items() if len(uris) > 1}
        if not shared:
            return {(uri, *found) for uri, found in best.items()}
        for uri in set().union(*shared.values()):
            passage = min(p for p, uris in shared.items() if uri in uris)
            best[uri] = (passage, length, len(shared[passage]))
        length += 1


def test_passages_of_the_corpus(spark, sf001):
    corpus = read_table(spark, sf001, "corpus_lines")
    assert {tuple(r) for r in longest_shared_passages(corpus).collect()} == brute_force(corpus.collect())


def test_passages_across_lines_and_of_any_length(spark):
    # Made-up words; the copies are 1, 7, 13 and 40 words long.
    long = " ".join(f"w{i}" for i in range(40))
    texts = {
        "a": ["x1 x2", long.split(" w20 ")[0], "w20 " + long.split(" w20 ")[1], "y"], "b": ["z " + long.upper().replace(" ", ", ")], "c": ["q q q q q q q q q"],
        "d": ["q q q", "", "q-q q q r"], "e": [" ".join(long.split()[3:16]), "s"], "f": ["alone"], "g": ["R"], "h": [" ,"],
    }
    rows = [(uri, i, line) for uri, lines in texts.items() for i, line in enumerate(lines)]
    corpus = spark.createDataFrame(rows, "file_uri string, line_no long, line string")
    found = {tuple(r) for r in longest_shared_passages(corpus).collect()}
    assert found == brute_force(corpus.collect()) and {r[2] for r in found} == {1, 7, 13, 40}
    assert longest_shared_passages(corpus.filter("false")).count() == 0


def test_short_passages_that_all_files_share_are_not_listed(spark, monkeypatch):
    # Made-up words, so few that every two or three of them stand together in all files.
    words = random.Random(3).choices([f"w{i}" for i in range(12)], k=8000)
    rows = [(f"file{i % 4}", i // 4, " ".join(words[10 * i : 10 * i + 10])) for i in range(800)]
    corpus = spark.createDataFrame(rows, "file_uri string, line_no long, line string")
    listed = []

    def counted(df, purpose):
        table = stored(df, purpose)
        listed.append(table.count() if purpose == "passages" else 0)
        return table

    monkeypatch.setattr(passages, "stored", counted)
    assert {tuple(r) for r in longest_shared_passages(corpus).collect()} == brute_force(corpus.collect())
    assert sum(listed) < len(words) / 10


def test_few_lengths_are_compared_over_the_whole_corpus(spark, monkeypatch):
    # Made-up words; a and b share 9 words, c and d 12, e and f 20, in which 8 words come again and again.
    copies = {"ab": [f"s{i}" for i in range(9)], "cd": [f"t{i}" for i in range(12)], "ef": ["r"] * 17 + ["u0", "u1", "u2"]}
    rows = [(name, i, line) for pair, words in copies.items() for name in pair for i, line in enumerate([f"{name}0 {name}1", " ".join(words), f"{name}2"])]
    corpus = spark.createDataFrame([*rows, (None, 0, "s0 s1"), ("g", 0, None), ("h", 0, "")], "file_uri string, line_no long, line string")
    compared, shared_by = [], passages._shared_by
    monkeypatch.setattr(passages, "_shared_by", lambda blocks, length, groups: compared.append(length) or shared_by(blocks, length, groups))
    found = {tuple(r) for r in longest_shared_passages(corpus).collect()}
    assert found == {(name, " ".join(words), len(words), 2) for pair, words in copies.items() for name in pair}
    assert len(compared) == 1


def test_passages_in_files_of_many_blocks(spark):
    # Made-up words; one file is a single line, and copies stand where its blocks of 65,536 words meet.
    short, long = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("s", 12), ("l", 70)))
    whole = " ".join([*(f"a{i}" for i in range(65_530)), short, *(f"b{i}" for i in range(65_480)), long, "c"])
    rows = [("whole", 0, whole), ("short", 0, short), ("long", 0, "d " + long[:90]), ("long", 9000, long[90:] + " e")]
    corpus = spark.createDataFrame(rows, "file_uri string, line_no long, line string")
    found = {tuple(r) for r in longest_shared_passages(corpus).collect()}
    assert found == {("whole", long, 70, 2), ("long", long, 70, 2), ("short", short, 12, 2)}
