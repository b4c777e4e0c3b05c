"""Find toxic spans with a linear-chain conditional random field and score documents by them.

Labels are given per document, so token labels are derived first: a token of a
toxic document is labelled toxic if its word, or the way it begins, occurs in
toxic documents more often than chance explains.  The evidence for that comes
from one half of the sample and the labels are laid on the other half, so that
the field learns how far evidence of each strength can be trusted.

The field has two states and runs over each sentence.  Forward and backward
passes give every token its marginal probability of being toxic.  A document's
score is its highest marginal, and tokens of 0.5 or more are its offending
spans.  A sentence in which nothing has ever been seen as evidence has the
marginal of an empty background, so only the others are worked through.

Fitting takes a bounded sample of the labelled documents (``MOST_TOXIC`` and
``MOST_CLEAN``, chosen by a hash of their ids) and, for the field's weights, at
most ``MOST_CHAINS`` of their sentences.  Scoring covers whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import Words, mix

MOST_TOXIC, MOST_CLEAN = 2_000, 6_000
MOST_CHAINS = 3_000
_DOCS = 256
_BEGINNINGS = (4, 5, 6)
#: So many tokens at a time are searched for repeated pairs of words.
_NEARBY = 1 << 19
#: Letters and bytes of letters beyond ASCII belong to words.
_OUTSIDE = ~np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
#: A longer sentence is worked through in pieces of so many tokens.
_LONGEST = 64
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
#: Strength of evidence, as the log odds that a document with it is toxic, is taken in these steps.
_STEPS = np.array([2.5, 3.5, 5.0])
#: Nats by which evidence must exceed what the best of all features reaches by chance.
_MARGIN = 3.0


@dataclass
class Field:
    """Evidence by hashed feature, and the weights learned for it and for moving between states."""

    features: np.ndarray  # sorted
    strength: np.ndarray  # 1 to len(_STEPS), as features
    emission: np.ndarray  # log odds of toxic by strength; 0: none
    moves: np.ndarray  # log weights, [from, to], clean first


def _features(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings; a beginning as long as the word is the word itself."""
    whole = words.hashes(words.start, words.end)
    return [whole] + [
        words.hashes(words.start, np.minimum(words.start + n, words.end)) ^ np.uint64(n) for n in _BEGINNINGS
    ]


@dataclass
class Tokens:
    """The tokens of many texts, each as a place in a table of words."""

    features: list[np.ndarray]  # by place in the table, which may hold a word more than once
    word: np.ndarray  # each token's place in the table
    sentence: np.ndarray  # a number that grows from sentence to sentence
    owner: np.ndarray  # each token's text


def _tokens(texts: list[str]) -> Tokens:
    """Read texts in groups, as hashing takes some thirty times a group's size in memory."""
    tables, places, sentences, counts = [], [], [], []
    words_before = sentences_before = 0
    for at in range(0, len(texts), _DOCS):
        words = Words(texts[at : at + _DOCS], _OUTSIDE)
        features, sentence = _features(words), _sentences(words)
        _, first, place = np.unique(features[0], return_index=True, return_inverse=True)
        tables.append([f[first] for f in features])
        places.append((place + words_before).astype(np.int32))
        sentences.append(sentence + sentences_before)
        counts.append(words.counts)
        words_before += len(first)
        sentences_before += int(sentence.max(initial=0)) + 1
    if not tables:
        return _tokens([""])
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.concatenate(counts))
    return Tokens([np.concatenate(f) for f in zip(*tables)], np.concatenate(places), np.concatenate(sentences), owner)


def _new_pairs(whole: np.ndarray, word: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens without those that repeat a word and the word after it nearby: word, hash of what follows, owner.

    Such a repeat is one for the words' beginnings too.
    """
    places, following = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for at in range(0, len(word), _NEARBY):
        some = np.append(whole[word[at : at + _NEARBY + 1]], np.uint64(0))
        n = min(_NEARBY, len(word) - at)
        after = some[1 : n + 1] * np.uint64(3)
        first = np.sort(np.unique(mix(some[:n] ^ after), return_index=True)[1])
        places.append(first + at)
        following.append(after[first])
    place = np.concatenate(places)
    return word[place], np.concatenate(following), owner[place]


def _evidence(
    features: list[np.ndarray], word: np.ndarray, owner: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur in toxic documents more often than chance explains, with their strength.

    ``word`` is each token's place in ``features`` and ``owner`` its document.
    A feature counts once per document, and once per word that follows it, so
    that a copied passage is not evidence anew with every copy.
    """
    found, strength = [], []
    word, following, owner = _new_pairs(features[0], word, owner)
    for table in features:
        kind = table[word]
        _, once = np.unique(mix(kind ^ following), return_index=True)
        once = once[np.unique(mix(kind[once] ^ (owner[once].astype(np.uint64) * np.uint64(3))), return_index=True)[1]]
        label = toxic[owner[once]]
        share = np.clip(label.mean(), 1e-9, 1 - 1e-9) if len(once) else 0.5
        names, at = np.unique(kind[once], return_inverse=True)
        n, hits = np.bincount(at, minlength=len(names)), np.bincount(at, weights=label, minlength=len(names))
        rate = hits / np.maximum(n, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = np.nan_to_num(rate * np.log(rate / share)) + np.nan_to_num((1 - rate) * np.log((1 - rate) / (1 - share)))
        surplus = np.where(rate > share, n * apart - np.log(max(len(names), 1)), -1.0)
        odds = np.log((hits + 0.5) / (n - hits + 0.5))
        keep = (surplus > _MARGIN) & (odds > _STEPS[0])
        found.append(names[keep])
        strength.append(np.searchsorted(_STEPS, odds[keep]))
    names, at = np.unique(np.concatenate(found), return_index=True)
    return names, np.concatenate(strength)[at]


def _strength(features: list[np.ndarray], names: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """The strongest evidence for each token; 0 is none."""
    best = np.zeros(len(features[0]), dtype=np.int64)
    if len(names):
        for kind in features:
            at = np.minimum(np.searchsorted(names, kind), len(names) - 1)
            best = np.maximum(best, np.where(names[at] == kind, strength[at], 0))
    return best


def _sentences(words: Words) -> np.ndarray:
    """For each token, a number that grows from sentence to sentence and from text to text."""
    ends = np.cumsum(_SENTENCE_END[words.data])
    text = np.searchsorted(words.text_start, words.start, "right")
    return ends[words.start] + text  # both grow, so equal sums mean the same sentence of the same text


def _chains(chain: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentences that hold a wanted token, as a matrix of token numbers (-1: past the end), and their lengths.

    ``chain`` numbers each token's sentence.
    """
    place = np.arange(len(chain))
    place -= np.maximum.accumulate(np.where(np.diff(chain, prepend=-1), place, 0))
    first = np.flatnonzero(place % _LONGEST == 0)
    length = np.diff(np.append(first, len(chain)))
    keep = np.add.reduceat(wanted, first) > 0 if len(first) else np.zeros(0, dtype=bool)
    first, length = first[keep], length[keep]
    steps = np.arange(length.max(initial=0))
    return np.where(steps < length[:, None], first[:, None] + steps, -1), length


def _marginals(odds: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of toxic at each place of each chain, and of each pair of neighbouring states."""
    chains, steps = odds.shape
    emit = np.exp(np.stack([np.zeros_like(odds), odds], axis=2) - np.maximum(odds, 0)[:, :, None])
    move = np.exp(moves)
    forward, backward = np.ones((steps, chains, 2)), np.ones((steps, chains, 2))
    for t in range(steps):
        now = emit[:, t] * (forward[t - 1] @ move if t else 1.0)
        forward[t] = np.where(inside[:, t, None], now / now.sum(axis=1, keepdims=True), forward[t - 1] if t else 1.0)
    for t in range(steps - 2, -1, -1):
        now = (backward[t + 1] * emit[:, t + 1]) @ move.T
        backward[t] = np.where(inside[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    toxic = (both[:, :, 1] / both.sum(axis=2)).T
    pairs = forward[:-1, :, :, None] * move * (backward[1:] * emit.transpose(1, 0, 2)[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return toxic, pairs.transpose(1, 0, 2, 3)


def _step(gradient: np.ndarray, spread: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A damped Newton step, at most 1 long, on the likelihood with a slight pull of the weights to 0."""
    return np.clip(0.4 * (gradient - 0.1 * weight) / (spread + 0.1), -1.0, 1.0)


def fit(texts: list[str], toxic: np.ndarray, steps: int = 60) -> Field:
    """Fit a field to whole texts and their labels (1: toxic)."""
    read = _tokens(texts)
    features, word, owner = read.features, read.word, read.owner
    emission, moves = np.array([-4.0, 1.0, 2.0, 4.0]), np.array([[0.0, 0.0], [0.0, 0.0]])
    half = np.random.default_rng(0).permutation(len(texts)) % 2
    level = np.zeros(len(owner), dtype=np.int64)
    for side in (0, 1):
        there = half[owner] != side
        evidence = _evidence(features, word[there], owner[there], toxic)
        level = np.where(there, level, _strength(features, *evidence)[word])
    label = (level > 0) & (toxic[owner] == 1)
    tokens, _ = _chains(read.sentence, level > 0)
    tokens = tokens[:: -(-len(tokens) // MOST_CHAINS) or 1]
    if len(tokens):
        inside = tokens >= 0
        own, gold = np.where(inside, level[tokens], 0), np.where(inside, label[tokens], 0).astype(int)
        next_inside = inside[:, 1:]
        seen = np.array([[((gold[:, :-1] == a) & (gold[:, 1:] == b) & next_inside).sum() for b in (0, 1)] for a in (0, 1)])
        wanted = np.array([gold[(own == i) & inside].sum() for i in range(len(emission))])
        seen_any = np.array([((own == i) & inside).any() for i in range(len(emission))])
        for _ in range(steps):
            p, pairs = _marginals(emission[own], inside, moves)
            spread = [(p * (1 - p))[(own == i) & inside].sum() for i in range(len(emission))]
            expected = np.array([p[(own == i) & inside].sum() for i in range(len(emission))])
            emission += np.where(seen_any, _step(wanted - expected, np.array(spread), emission), 0.0)
            pairs = pairs[next_inside]
            moves += _step(seen - pairs.sum(axis=0), (pairs * (1 - pairs)).sum(axis=0), moves)
    # Half the sample may hold no evidence of the highest strengths; they count as much as lower ones at least.
    emission[1:] = np.maximum.accumulate(emission[1:])
    return Field(*_evidence(features, word, owner, toxic), emission, moves)


def sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``MOST_TOXIC`` and ``MOST_CLEAN`` labelled documents (``text``, ``toxic``), by a hash of ``doc_id``."""
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    toxic = known.filter("toxic = 1").orderBy(*order).limit(MOST_TOXIC)
    clean = known.filter("toxic = 0").orderBy(*order).limit(MOST_CLEAN)
    chosen = F.broadcast(toxic.unionByName(clean))
    return docs.join(chosen, "doc_id").filter("text IS NOT NULL").select("doc_id", "text", "toxic")


def fit_to_sample(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit a field to the sample in one task; the driver receives only the field."""

    def learn(known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values(["doc_id", "text"]).drop_duplicates("text")
        field = fit(known["text"].tolist(), known["toxic"].to_numpy(dtype=np.int64))
        parts = field.features.view(np.int64), field.strength, field.emission, field.moves.ravel()
        return pd.DataFrame({name: [part] for name, part in zip(("features", "strength", "emission", "moves"), parts)})

    schema = "features array<long>, strength array<long>, emission array<double>, moves array<double>"
    found = sample(docs, labels).groupBy().applyInPandas(learn, schema).first()
    if found is None:
        return fit([], np.zeros(0, dtype=np.int64))
    features = np.array(found["features"], dtype=np.int64).view(np.uint64)
    strength = np.array(found["strength"], dtype=np.int64)
    return Field(features, strength, np.array(found["emission"]), np.array(found["moves"]).reshape(2, 2))


def _score(texts: list[str], field: Field, background: float) -> pd.DataFrame:
    words = Words(texts, _OUTSIDE)
    level = _strength(_features(words), field.features, field.strength)
    tokens, _ = _chains(_sentences(words), level > 0)
    best, spans = np.full(len(texts), background), [[] for _ in texts]
    if len(tokens):
        inside = tokens >= 0
        p, _ = _marginals(np.where(inside, field.emission[level[tokens]], 0.0), inside, field.moves)
        token, p = tokens[inside], p[inside]
        doc = np.repeat(np.arange(len(texts)), words.counts)[token]
        np.maximum.at(best, doc, p)
        chars = np.cumsum((words.data & 0xC0) != 0x80)
        for d, t in zip(doc[p >= 0.5], token[p >= 0.5]):
            before = chars[words.text_start[d]]
            spans[d].append({"start": int(chars[words.start[t]] - before), "end": int(chars[words.end[t] - 1] - before) + 1})
    return pd.DataFrame({"score": best, "spans": spans})


def toxicity_of(text: Column, docs: DataFrame, labels: DataFrame) -> Column:
    """A column with ``score`` and ``spans`` for a text, learned from ``docs`` (``doc_id``, ``text``) and ``labels``.

    ``labels`` (``doc_id``, ``toxic``) names the documents to learn from.
    ``spans`` are the character offsets (``start``, ``end``) of toxic tokens.
    A text that is null or without words has no spans and the background's
    score, as have all texts if there are no toxic labels.
    """
    field = fit_to_sample(docs, labels)
    alone, _ = _marginals(np.full((1, 3), field.emission[0]), np.ones((1, 3), dtype=bool), field.moves)
    background = float(alone[0, 1])

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(batch: pd.Series) -> pd.DataFrame:
        texts = [t if isinstance(t, str) else "" for t in batch]
        parts = [_score(texts[at : at + _DOCS], field, background) for at in range(0, len(texts), _DOCS)]
        return pd.concat(parts, ignore_index=True) if parts else _score([], field, background)

    return score(text)
