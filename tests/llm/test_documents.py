"""Operators on document texts, against brute force and exact round trips on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from quarry.llm import language_model, mixing, packing, quality_ledger, shards
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.plans import shards_of_equal_bytes
from quarry.llm.token_files import decode_ranks, encode_ranks, read_tokens, write_tokens
from quarry.llm.tokens import PieceEncoder
from quarry.llm.toxicity import toxicity_of
from quarry.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: empty, white space only, odd spacing, marks that tokenizers treat specially.
ODD = [None, "", " ", "\n", "a", "a  b", " a b ", "a\n b", "don 't", "x <|endoftext|> y", "e \u0301x", "日本 語", "A\tB", "a\x1c b"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("w" + str(n) for n in draw.integers(0, 5000, words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *(prose(i, 30 + 40 * i) for i in range(12)), prose(3, 150), prose(99, 6000)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    whole, texts = Tokenizer.from_file(tokenizer(name)), [t or "" for t in ODD] + [prose(1, 300)] * 2
    for capacity in (10, 10_000):
        ids, counts = PieceEncoder(tokenizer(name), capacity).encode_all(texts)
        want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_ranks_round_trip():
    for ranks in ([], [0], [255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], list(range(0, 70000, 7))):
        control, data = encode_ranks(np.array(ranks, dtype=np.uint32))
        assert decode_ranks(control, data, len(ranks)).tolist() == ranks


def test_token_files_round_trip(spark, docs, empty):
    whole, folder = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), fresh_dir(spark, "test-tokens")
    write_tokens(docs, tokenizer("word_bpe_49k.json"), 1, folder)
    got, start = {r.doc_id: r for r in read_tokens(spark, folder).collect()}, 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids and got[doc_id].start == start
        start += len(ids)
    # A null id beside one that a double can't hold.
    rows = [(None, "a"), ((1 << 53) + 1, "b"), (2, None)]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer("word_bpe_49k.json"), 1, f"{folder}/large-ids")
    assert sorted((r.start, r.doc_id) for r in read_tokens(spark, f"{folder}/large-ids").collect()) == [(0, None), (2, 2), (3, (1 << 53) + 1)]
    write_tokens(empty, tokenizer("word_bpe_49k.json"), 1, f"{folder}/none")
    assert read_tokens(spark, f"{folder}/none").count() == 0


def test_packing_keeps_every_id_once(docs, empty):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack(docs, tokenizer("byte_bpe_50k.json"), 0, 256, 2).collect()
    for r in docs.collect():
        pieces = sorted((p.start, p.ids) for p in rows if p.doc_id == r.doc_id)
        ids = np.frombuffer(b"".join(i for _, i in pieces), "<u4").tolist()
        assert ids == [*whole.encode(r.text or "", add_special_tokens=False).ids, 0]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += len(r.ids) // 4
        assert end <= 256
    assert packing.pack(empty, tokenizer("byte_bpe_50k.json"), 0).count() == 0


def test_shards_have_near_equal_bytes(spark):
    # Half of the rows share their first key, and some keys repeat altogether.
    rows = [(7 if i % 2 else i * 7919 % 10007, i // 3, 1 + i % 50) for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, id long, size long")
    got = shards.shard_by_bytes(df, (F.col("k"), F.col("id")), F.col("size"), 5, 3).collect()
    total = Counter()
    for r in got:
        total[r.shard] += r["size"]
    assert max(total.values()) - min(total.values()) < 0.01 * sum(total.values()) / 5
    for shard in range(5):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert shards.shard_by_bytes(df.filter("false"), (F.col("k"), F.col("id")), F.col("size"), 5).count() == 0


def test_whole_texts_move_to_their_shards_and_equal_ones_share_one(spark, tmp_path, monkeypatch):
    # Made-up texts, each several times.
    texts = [prose(i % 3000, 3 + i % 5) for i in range(6000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    moved, place = [], shards.shard_by_bytes
    monkeypatch.setattr(shards, "shard_by_bytes", lambda *args: moved.append(place(*args)) or moved[-1])
    rows = {r.doc_id: r for r in shards_of_equal_bytes(spark, str(tmp_path)).collect()}
    assert {r.doc_id: (r.text, r.shard, r.slot) for r in moved[0].collect()} == {i: (t, rows[i].shard, rows[i].slot) for i, t in enumerate(texts)}
    homes = defaultdict(set)
    for i, text in enumerate(texts):
        assert rows[i].size == len(text) + 1 and rows[i].text_crc32 == zlib.crc32(text.encode())
        homes[text].add(rows[i].shard)
    assert sum(len(h) > 1 for h in homes.values()) == 0
    sizes = Counter()
    for r in rows.values():
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 8


def test_mixture_respects_weights_and_limits(spark):
    rows = [(i, s, 10 + i % 7) for i, s in enumerate(["a"] * 900 + ["b"] * 90 + [None] * 60 + ["zero"])]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("slot", mixing.slot_of(F.col("doc_id"), 1))
    weights = spark.createDataFrame([("a", 1), ("b", 8), (None, 1), ("zero", 0)], "source string, weight int")
    got = {r.source: r for r in mixing.mixture_rates(df, weights).collect()}
    total = sum(r[2] for r in rows)
    assert got["b"].target == 3 * got["b"].source_size and got["zero"].target == 0
    assert got[None].target == 3 * got[None].source_size
    assert sum(r.target for r in got.values()) == pytest.approx(total)
    taken = Counter()
    for r in mixing.with_repeats(df, mixing.mixture_rates(df, weights), "source", F.col("slot")).collect():
        assert 0 <= r.repeats <= 3
        taken[r.source] += r.repeats * r["size"]
    assert all(abs(taken[s] - r.target) <= 16 for s, r in got.items())
    assert mixing.mixture_rates(df.filter("false"), weights).count() == 0


def test_a_long_document_does_not_end_the_selection(spark):
    sizes = [("a", 20_000 if i == 2 else 400, 80 * i) for i in range(51)] + [("b", 400, 40 * i) for i in range(100)]
    df = spark.createDataFrame(sizes, "source string, size long, slot int")
    # Together 80,000, of which an eighth is for the first source.
    weights = spark.createDataFrame([("a", 1), ("b", 7)], "source string, weight int")
    mixed = mixing.with_repeats(df, mixing.mixture_rates(df, weights), "source", F.col("slot")).collect()
    assert sum(r.repeats * r["size"] for r in mixed if r.source == "a") == 10_000
    assert [r.repeats for r in sorted(mixed, key=lambda r: r.slot) if r.source == "a"] == [1, 1, 0] + [1] * 23 + [0] * 25


def test_quality_measures_match_brute_force(spark, docs, empty):
    # Made-up texts with repeated lines, windows, words and symbols.
    more = ["a b c d e f g h\n" * 3, "x " * 9, "# $ | < b", prose(5, 40) + " " + prose(5, 40), "one two three four five six seven eight nine"]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    for r in quality_ledger.ledger(df.withColumn("failures", F.lit(9))).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words)) and r.n_repeat_words == len(covered)
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_stutters == sum(a == b for a, b in zip(words, words[1:])) and (r.failures & 1) == (len(words) < 20)
    judged = quality_ledger.ledger(df)
    kept = quality_ledger.apply_policy(judged, "base").count()
    assert kept == judged.filter("n_words >= 20 AND 100 * n_repeat_words <= 30 * n_words").count() > 0
    few = quality_ledger.ablation(judged, "base").filter("rule = 'few_words'").first()
    assert few.fail == judged.filter("n_words < 20").count()
    assert quality_ledger.ledger(empty).count() == 0


def test_near_duplicates_match_brute_force(spark, empty):
    draw, texts = np.random.default_rng(3), [None, "", "one", "ONE", "two words", "two  words"]
    for group in range(12):
        base = prose(group, 120).split()
        for copy in range(12):
            words = list(base)
            for place in draw.integers(0, 120, copy // 2):
                words[place] = f"edit{draw.integers(1 << 30)}"
            texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))})
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = {r.doc_id: r for r in near_duplicates(df, 3, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_duplicates(empty).count() == 0


def test_a_document_delivered_twice_stays_once(spark):
    rows = [("x", 1, prose(1, 50)), ("x", 1, prose(1, 50)), ("x", 2, prose(1, 50)), ("y", 3, prose(2, 50)), ("y", 4, None), ("y", 4, None)]
    df = spark.createDataFrame(rows, "source string, doc_id long, text string").repartition(3)
    assert sorted(drop_near_duplicates(spark, df, "").collect(), key=lambda r: r.doc_id) == [rows[0], rows[3], rows[4]]


def test_languages_are_told_apart(spark, empty):
    # Two made-up languages with syllables of their own.
    draw = np.random.default_rng(8)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ei", "ber"]}

    def speak(lang: str) -> str:
        return " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(20))

    rows = [(i, speak(lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    rows += [(100, None, "xx"), (101, "123 !", "yy"), (102, speak("xx"), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_model.train(df.filter("doc_id < 40 OR doc_id = 100"))
    got = {r.doc_id: r.lang_pred for r in language_model.identify(df, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows[40:80]) and got[102] == "xx"
    assert got[100] == got[101] == "und"
    assert language_model.identify(df, language_model.train(empty.withColumn("lang", F.lit("xx")))).filter("lang_pred <> 'und'").count() == 0


def test_languages_in_a_rare_script_are_told_apart(spark):
    # Three made-up languages: most texts are in Latin letters, few in two that share the Cyrillic ones.
    draw = np.random.default_rng(9)
    letters = {"xx": "abcdefghijklmnopqrstuvwxyz0123456789", "yy": "абвгдежз", "zz": "ийклмноп"}

    def speak(lang: str) -> str:
        return " ".join("".join(draw.choice(list(letters[lang]), 6)) for _ in range(30))

    langs = ["xx"] * 200 + ["yy", "zz"] * 10
    df = spark.createDataFrame([(i, speak(lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = language_model.train(df.filter("doc_id % 4 < 2"))
    got = {r.doc_id: r.lang_pred for r in language_model.identify(df, model).collect()}
    assert [got[i] for i in range(len(langs))] == langs


def test_ids_stay_exact_next_to_nulls(spark):
    # A null id beside one that a double can't hold.
    large = (1 << 53) + 1
    df = spark.createDataFrame([(None, "ab cd", "xx"), (large, "ef gh", "xx"), (2, "ab", "xx")], "doc_id long, text string, lang string").coalesce(1)
    packed = packing.pack(df, tokenizer("byte_bpe_50k.json"), 0)
    for found in (packed, near_duplicates(df), language_model.identify(df, language_model.train(df))):
        assert {r.doc_id for r in found.select("doc_id").collect()} == {None, 2, large}


def test_code_lengths_equal_a_sum_over_single_bytes(monkeypatch):
    texts = ["abcab", "x", "é abc " * 9]
    trees = [language_model.grow(*np.unique(language_model._contexts(language_model._bytes([t])[0]), return_counts=True)) for t in texts]
    monkeypatch.setattr(language_model, "_AT_ONCE", 7)  # texts are cut anywhere
    total, size = language_model._text_bits(texts, trees)
    for i, text in enumerate(texts):
        raw = b"   " + text.encode()
        codes = np.array([int.from_bytes(raw[at : at + 4], "big") for at in range(len(raw) - 3)], dtype=np.uint32)
        assert size[i] == len(codes)
        assert total[i] == pytest.approx([language_model.code_lengths(tree, codes).sum() for tree in trees])


def test_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(i, prose(i, 50), "xx" if i % 10 else "yy") for i in range(2000)] + [(None, None, "xx"), (5000, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    size = {r.lang: r.n for r in language_model.sample(df, 100_000).groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    assert 80_000 < size["xx"] < 120_000 and size["yy"] == sum(len(t) for _, t, lang in rows if lang == "yy" and t)


def test_byte_probabilities_add_up_to_one():
    tree = language_model.grow(np.array([0x20206162, 0x206162D0, 0x20206163], dtype=np.uint32), np.array([3, 1, 2]))
    for context in (0x202061, 0x002061, 0x7A7A7A):
        bits = language_model.code_lengths(tree, np.arange(256, dtype=np.uint32) + np.uint32(context << 8))
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_toxic_spans_are_found_in_unseen_texts(spark, docs):
    # Made-up words stand in for insults.
    def letters(seed: int, words: int) -> str:
        return prose(seed, words).translate(str.maketrans("0123456789", "abcdefghij"))

    rows = [(i, letters(i, 80) + (f" Grobian {letters(i + 500, 5)} flegel!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "Né wab wba. Ein grobian wcc"), (2, "wa wb wc"), (3, None), (4, "")], "id long, text string")
    found = new.select("id", "text", toxicity_of(F.col("text"), known.select("doc_id", "text"), known).alias("t")).collect()
    by_id = {r.id: r for r in found}
    assert [by_id[1].text[s.start : s.end] for s in by_id[1].t.spans] == ["grobian"] and by_id[1].t.score > 0.5
    assert all(by_id[i].t.score < 0.3 and not by_id[i].t.spans for i in (2, 3, 4))
    nothing = docs.select(toxicity_of(F.col("text"), docs, known.filter("false")).alias("t")).agg(F.max("t.score")).first()[0]
    assert nothing < 0.3
