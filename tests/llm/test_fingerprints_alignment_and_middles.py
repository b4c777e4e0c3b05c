"""Phrase fingerprints, token alignment and fill-in-the-middle, against brute force on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import alignment, fill_in_middle, phrase_fingerprints
from quarry.llm.plans import compression_fingerprints, fill_in_middle_examples, tokenizer_agreement
from quarry.llm.tokens import PieceEncoder
from quarry.session import stored

BIG = (1 << 53) + 1
# Made-up texts: empty, odd white space, marks that tokenizers or the rearrangement treat specially, other scripts.
ODD = [
    None, "", " ", "  ", "\n", "a", "a  b", " a b ", "e ́x", "日本 語 x", "A\tB c", "a\x1c b", "▁a b", "<s>a</s> <0x41> x", "\0 a b",
    "x <|endoftext|> y", "a <P> b", "<M>", "é" * 40, "ab" * 4000, "a" * 9000, "don't stop-it 12 345",
]
FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def prose(seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(("river", "Stone", "über", "walking", "x1", "of", "the")[n % 7] + "abcdefgh"[: n % 5] for n in draw.integers(0, 900, words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *(prose(i, 20 + 150 * i) for i in range(9)), prose(3, 470), prose(3, 470)]
    rows = [(None, prose(77, 9)), (BIG, prose(78, 9)), *((i, t) for i, t in enumerate(texts))]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).repartition(3)


def phrases(text: str) -> set[str]:
    known, phrase = set(), ""
    for letter in text:
        phrase += letter
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def test_phrases_are_those_of_a_plain_parse(monkeypatch):
    for text in ("", "a", "aaaaaaa", prose(1, 400), "日本語" * 30):
        for cut in (0, len(text) // 2, len(text)):
            start = phrase_fingerprints.Phrases(text[:cut])
            before = start.minima().tolist()
            joined = start.followed_by(text[cut:]).minima().tolist()
            assert joined == phrase_fingerprints.Phrases(text).minima().tolist()
            assert start.minima().tolist() == before
        assert len(joined) == min(phrase_fingerprints.SIZE, len(phrases(text)))
    # A full dictionary starts afresh, and nothing of the text is left out.
    monkeypatch.setattr(phrase_fingerprints, "DICTIONARY", 50)
    monkeypatch.setattr(phrase_fingerprints, "_STEP", 40)
    assert len(phrase_fingerprints.Phrases(prose(1, 400)).minima()) == phrase_fingerprints.SIZE


def test_likeness_estimates_the_share_of_common_phrases():
    def minima(text: str) -> np.ndarray:
        return phrase_fingerprints.Phrases(text).minima()

    for a, b in (("ab" * 9, "abc" * 9), ("", ""), ("", "x"), (prose(1, 900), prose(1, 600)), (prose(1, 900), prose(2, 900))):
        left, right = phrases(a), phrases(b)
        exact = len(left & right) / len(left | right) if left | right else 1.0
        found = phrase_fingerprints.likeness(minima(a), minima(b))
        assert found == pytest.approx(exact, abs=0.15 if len(left | right) > phrase_fingerprints.SIZE else 1e-12)
    assert phrase_fingerprints.from_string(phrase_fingerprints.to_string(minima("abc"))).tolist() == minima("abc").tolist()


def test_every_document_is_compared_with_the_next_one(spark, docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    rows.sort(key=lambda r: (r[0] is None, -(r[0] or 0)))
    following = {a[0]: (a[1], b[1]) for a, b in zip(rows, rows[1:] + rows[:1])}
    got = phrase_fingerprints.compare_with_next(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    plain = {r.doc_id: r.fingerprint for r in phrase_fingerprints.fingerprints(docs).collect()}
    minima = phrase_fingerprints.from_string
    for r in got:
        text, after = following[r.doc_id]
        cut = len(text) - len(text) // 3
        assert r.edited == text[:cut] + after[: len(text) - cut] and r.n_chars == len(text)
        assert r.fingerprint == plain[r.doc_id]
        assert r.edited_fingerprint == phrase_fingerprints.to_string(phrase_fingerprints.Phrases(r.edited).minima())
        assert r.near_edited == phrase_fingerprints.likeness(minima(r.fingerprint), minima(r.edited_fingerprint))
        assert r.near_next == phrase_fingerprints.likeness(minima(r.fingerprint), phrase_fingerprints.Phrases(after).minima())
    assert phrase_fingerprints.compare_with_next(docs.filter("false")).count() == 0
    one = phrase_fingerprints.compare_with_next(docs.filter("doc_id = 5")).collect()
    assert [(r.edited, r.near_next) for r in one] == [("a", 1.0)]
    same = spark.createDataFrame([(1, "abcabc"), (1, "abcabc"), (1, None)], "doc_id long, text string")
    assert sorted(r.edited for r in phrase_fingerprints.compare_with_next(same).collect()) == ["", "abca", "abcaab"]


def test_plain_pieces_encode_like_whole_texts():
    texts = [" " + (t or "") for t in ODD] + [" " + prose(1, 300)] * 2
    whole = Tokenizer.from_file(FILES[0])
    whole.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    for capacity in (10, 10_000):
        ids, counts = PieceEncoder(FILES[0], capacity, plain=True).encode_all(texts)
        assert ids.tolist() == sum((whole.encode(t, add_special_tokens=False).ids for t in texts), [])
        ids, counts = alignment.SentencePieces(FILES[1], capacity).encode_all(texts)
        want = [model.encode(t[1:]) for t in texts]
        assert counts.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def slow_alignment(text: str, whole: Tokenizer, model) -> tuple[list, list, str, list]:
    """Tokens of both kinds as (id, start, end), the written groups, and all overlapping pairs."""
    if not text:
        return [], [], "", []
    ends, tokens = [], []
    for ids, read in (
        (whole.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(alignment._BYTE_OF[c] for c in whole.id_to_token(i))),
        (model.encode(text), lambda i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()),
    ):
        at, own, joined = 0, [], b""
        for i in ids:
            own.append((i, at, at + len(read(i))))
            at, joined = own[-1][2], joined + read(i)
        if joined != (" " + text).encode():
            return [], [], "", []
        tokens.append(own)
        ends.append({t[2] for t in own})
    groups, before = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(i) for i, s, e in own if before <= s and e <= end) for own in tokens))
        before = end
    pairs = [(a, b) for a, s, e in tokens[0] for b, t, f in tokens[1] if s < f and t < e]
    return *tokens, ";".join(groups), pairs


def test_alignment_matches_brute_force(docs, monkeypatch):
    whole, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    whole.encode_special_tokens = True
    some = docs.filter("text IS NULL OR length(text) < 5000")
    want = {r.doc_id: slow_alignment(r.text or "", whole, model) for r in some.collect()}
    assert {r.doc_id: r.groups for r in alignment.token_groups(some, *FILES).collect()} == {i: w[2] for i, w in want.items()}
    total, best = Counter(p for w in want.values() for p in w[3]), defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    got = alignment.link_strength(some, *FILES).collect()
    assert len(got) == len(want)
    for r in got:
        a, b, groups, pairs = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links) == (len(a), len(b), len(pairs))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.n_best == sum(total[p] == best[p[1]] for p in pairs) and r.count_sum == sum(total[p] for p in pairs)
        assert r.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
    assert any(w[2] == "" for w in want.values()) and any(re.search(r"\d,\d+\|\d+,", w[2]) for w in want.values())
    assert alignment.link_strength(docs.filter("false"), *FILES).count() == 0
    assert alignment.link_strength(docs.filter("text IS NULL"), *FILES).first().n_links == 0


def test_no_row_between_steps_holds_many_documents(spark, docs, monkeypatch):
    tables = []
    monkeypatch.setattr(alignment, "stored", lambda df, purpose: tables.append(stored(df, purpose)) or tables[-1])
    some = docs.coalesce(1)
    found = {r.doc_id: r.n_links for r in alignment.link_strength(some, *FILES).collect()}
    (table,) = tables
    assert not [f.name for f in table.schema if f.dataType.typeName() in ("array", "map", "struct")]
    assert {r.doc_id: r.n for r in table.filter("links IS NOT NULL").select("doc_id", (F.octet_length("links") / 4).alias("n")).collect()} == found


def test_pointers_reach_the_end_of_long_groups():
    # Tokens that overlap one after the other, with the only common end at the very end.
    a, b = np.arange(2, 4002, 2), np.append(np.arange(1, 4000, 2), 4000)
    last_a, last_b = alignment.group_ends(a, b)
    assert set(last_a) == set(last_b) == {len(b) - 1}


def test_fill_in_middle_matches_brute_force(docs):
    made = fill_in_middle.fill_in_middle(docs)
    rows = made.withColumn("restored", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        drawn = sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted(h % (len(tokens) + 1) for h in (h1, h2))
        p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want = ("plain", text, None, None)
        elif h4 % 100 < 20:
            want = ("spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m))
        else:
            want = ("psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m))
        assert (r.form, r.output, r.prefix_chars, r.middle_chars) == want
        assert r.n == len(tokens) and r.restored == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.filter("false")).count() == 0


def test_chunks_follow_the_content_and_their_counts_add_up():
    text = prose(5, 3000).encode()
    ends = fill_in_middle.chunk_ends(text)
    assert ends[-1] == len(text) and len(ends) > 10
    moved = fill_in_middle.chunk_ends(b"some other beginning " + text)
    assert {e + 21 for e in ends} <= set(moved)
    for capacity in (1 << 20, 1000):
        counts = fill_in_middle.ChunkCounts(capacity)
        for data in (text, text, b"word" + text, b"a" * 5000 + text):
            places, starts = fill_in_middle.TokenPlaces(data, counts), [m.start() for m in fill_in_middle._TOKEN.finditer(data)]
            assert places.count == len(starts) and places.start(len(starts)) == len(data)
            assert all(places.start(i) == starts[i] for i in range(0, len(starts), 97))


def test_queries_return_a_row_for_each_document(spark, sf001):
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    columns = {
        compression_fingerprints: "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next",
        tokenizer_agreement: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
        fill_in_middle_examples: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    }
    for query, names in columns.items():
        found = query(spark, sf001)
        assert found.columns == names.split() and found.select("doc_id").distinct().count() == found.count() == n
