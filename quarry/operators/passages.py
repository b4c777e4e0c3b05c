"""Longest passages that files of the text corpus share.

Every word of a file has a place.  Passages of up to 8 words are compared by
hashes, which blocks of a file's words give without a join.  The search begins
with 8 words and goes down; a file leaves it at the first length that it shares
with another file, so the many short passages that files share are never listed.
Each length compares all words of the corpus, so there are few of them.

Only places whose passage of 8 words also stands in another file go on to longer
ones.  A passage of twice a known length is named by the names of its halves, and a
passage of any other length is covered by two overlapping ones of the greatest such
length that fits.  The exact length for each file is then found by halving:
each step tests one length per file, for all files together.

No step needs a whole file in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import alnum_tokens
from quarry.operators.ordering import global_row_number
from quarry.session import stored

_BLOCK = 4096
_WORDS = 1 << 16  # words of a file that are hashed together
_PART = 64  # words of a file that are looked up together
_GROUP = 1 << 19  # passages that are compared in one group
_STEPS = 3
_SPAN = 1 << _STEPS  # words of the longest passages that are hashed at once
_NAME = ["name1", "name2"]
_FACTORS = np.random.default_rng(16).integers(1 << 62, size=(2, _SPAN), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RUN = np.dtype([("name1", "<i8"), ("name2", "<i4"), ("at", "<i4")])


def _placed_lines(corpus: DataFrame, files: DataFrame) -> DataFrame:
    """``file``, ``start`` and ``words`` for every line of ``corpus`` (``file_uri``, ``line_no``, ``line``) with a word.

    ``start`` is the place of the line's first word.  Places count a file's words
    from 0, its lines in the order of ``line_no``.  Words are counted within blocks of
    lines first, so a long file is never in one task.
    """
    lines = corpus.join(files, "file_uri").select("file", "line_no", alnum_tokens("line").alias("words")).withColumn("count", F.size("words"))
    lines = lines.filter("count > 0").withColumn("block", F.floor(F.col("line_no") / _BLOCK))

    def earlier(count: str, within: list[str], order: str) -> Column:
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(window), F.lit(0))

    lines = stored(lines.select("file", "block", earlier("count", ["file", "block"], "line_no").alias("before"), "count", "words"), "passage-lines")
    blocks = lines.groupBy("file", "block").agg(F.sum("count").alias("n")).select("file", "block", earlier("n", ["file"], "block").alias("first"))
    blocks = stored(blocks, "passage-offsets")  # of known size, so Spark needn't shuffle the lines if it is small
    return lines.join(blocks, ["file", "block"]).select("file", (F.col("first") + F.col("before")).alias("start"), "words")


def _word_blocks(lines: DataFrame) -> DataFrame:
    """``file``, ``start`` and hashed ``words`` of blocks of ``_WORDS`` words, each with the words that its last passages need."""
    size, beyond = F.lit(_WORDS), _SPAN - 1
    touched = F.sequence(F.floor(F.greatest(F.col("start") - beyond, F.lit(0)) / size), F.floor((F.col("start") + F.size("words") - 1) / size))
    pieces = lines.select("file", "start", F.transform("words", lambda word: F.xxhash64(word)).alias("words"), F.explode(touched).alias("block"))
    pieces = pieces.withColumn("at", F.greatest("start", F.col("block") * size))
    piece = F.slice("words", (F.col("at") - F.col("start") + 1).cast("int"), ((F.col("block") + 1) * size + beyond - F.col("at")).cast("int"))
    blocks = pieces.groupBy("file", "block").agg(F.sort_array(F.collect_list(F.struct("at", piece.alias("words")))).alias("pieces"))
    return blocks.select("file", (F.col("block") * size).alias("start"), F.flatten("pieces.words").alias("words"))


def _hashed(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and a 32-bit hash of the passage of ``length`` words at each of the first ``_WORDS`` places."""
    count = max(0, min(_WORDS, len(words) - length + 1))
    words = words.view(np.uint64)
    first, second = (sum((words[i : i + count] * row[i] for i in range(length)), np.zeros(count, np.uint64)) for row in _FACTORS)
    return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        words = batch.column("words")
        rest = batch.select([name for name in batch.schema.names if name != "words"]).to_pylist()
        for i, row in enumerate(rest):
            yield row, words[i].values.to_numpy()


def _all_places(blocks: DataFrame, length: int, shared: DataFrame) -> DataFrame:
    """``file``, ``place`` and names wherever a passage of ``shared`` stands, which :func:`_shared_by` gives once for each block."""

    def repeated(batches):
        for row, words in _block_rows(batches):
            first, second = _hashed(words, length)
            again = np.delete(np.arange(len(first)), np.unique(first, return_index=True)[1])
            yield pa.RecordBatch.from_pydict({
                "file": pa.array(np.full(len(again), row["file"])), "start": pa.array(np.full(len(again), row["start"])),
                "place": pa.array(again + row["start"]), "name1": pa.array(first[again]), "name2": pa.array(second[again].astype(np.int64)),
            })

    others = blocks.mapInArrow(repeated, "file long, start long, place long, name1 long, name2 long")
    others = others.join(shared.select("file", "start", *_NAME), ["file", "start", *_NAME], "left_semi")
    return shared.select("file", "place", *_NAME).unionByName(others.select("file", "place", *_NAME))


def _shared_by(blocks: DataFrame, length: int, groups: int) -> DataFrame:
    """Passages of ``length`` words that a file marked ``open`` shares with any other file.

    One row per passage and block of such a file: ``file``, ``start`` of the block, the
    first ``place`` in it, names and ``files``, the number of files that hold the passage.
    Each block sends a passage once, so a frequent one never fills a group.
    """
    edges = np.array([(i << 64) // groups - (1 << 63) for i in range(groups)], np.int64)

    def dealt(batches):
        for row, words in _block_rows(batches):
            first, second = _hashed(words, length)
            names, at = np.unique(first, return_index=True)
            runs = np.empty(len(names), _RUN)
            runs["name1"], runs["name2"], runs["at"] = names, second[at], at
            cuts = np.append(np.searchsorted(names, edges), len(names))
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "group": pa.array(used, pa.int64()), "file": pa.array(np.full(len(used), row["file"])), "start": pa.array(np.full(len(used), row["start"])),
                "open": pa.array(np.full(len(used), row["open"])), "runs": pa.array([runs[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary()),
            })

    def compared(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(run, _RUN) for run in table["runs"].to_pylist()]
        runs, sent = np.concatenate(packed), np.repeat(np.arange(len(packed)), [len(run) for run in packed])
        file, start, is_open = (table[name].to_numpy() for name in ("file", "start", "open"))
        order = np.argsort(runs["name1"])
        names = runs["name1"][order]
        # Most passages stand in one block only; the others are sorted by file.
        twin = names[1:] == names[:-1]
        order = order[np.append(twin, False) | np.insert(twin, 0, False)]
        runs, sent = runs[order], sent[order]
        order = np.lexsort((file[sent], runs["name2"], runs["name1"]))
        runs, sent = runs[order], sent[order]
        held = file[sent]
        new = np.ones(len(runs), bool)
        new[1:] = (runs["name1"][1:] != runs["name1"][:-1]) | (runs["name2"][1:] != runs["name2"][:-1])
        new_file = new.copy()
        new_file[1:] |= held[1:] != held[:-1]
        passage = np.cumsum(new) - 1
        files = np.bincount(passage[new_file], minlength=1)[passage] if len(runs) else passage
        kept = (files > 1) & is_open[sent].astype(bool)
        return pa.table({
            "file": held[kept], "start": start[sent[kept]], "place": start[sent[kept]] + runs["at"][kept], "name1": runs["name1"][kept],
            "name2": runs["name2"][kept].astype(np.int64), "files": files[kept].astype(np.int64),
        })

    sent = blocks.mapInArrow(dealt, "group long, file long, start long, open boolean, runs binary")
    return sent.groupBy("group").applyInArrow(compared, "file long, start long, place long, name1 long, name2 long, files long")


def _names(*parts: tuple[Column, Column]) -> list[Column]:
    """Two independent 64-bit hashes of the passages that ``parts`` name."""
    return [F.xxhash64(F.lit(i), *(part[i] for part in parts)).alias(name) for i, name in enumerate(_NAME)]


def _shared(passages: DataFrame, *beside: str) -> DataFrame:
    """The passages that stand in two files or more."""
    files = passages.groupBy(*beside, *_NAME).agg(F.min("file").alias("least"), F.max("file").alias("most"))
    return passages.join(files.filter("least < most").drop("least", "most"), [*beside, *_NAME], "left_semi")


def _of_length(levels: DataFrame, lengths: DataFrame) -> DataFrame:
    """Shared passages (``length``, ``file``, ``place``, names) of the given ``lengths`` (``span``, ``length``)."""
    first = levels.join(lengths.distinct(), "span").withColumn("end", F.col("place") + F.col("length") - F.col("span"))
    last = levels.select("span", "file", F.col("place").alias("end"), *(F.col(name).alias(f"end_{name}") for name in _NAME))
    both = first.join(last, ["span", "file", "end"])
    named = both.select("length", "file", "place", *_names((F.col("name1"), F.col("name2")), (F.col("end_name1"), F.col("end_name2"))))
    return _shared(named, "length")


def _long_passages(now: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The longest shared passages, given all places (``file``, ``place``, names) of the shared ones of ``_SPAN`` words.

    Returns the passages of each file (``file``, ``length``, names), and one place of each passage with its number of ``files``.
    """
    span, found = _SPAN, []
    while not found or not now.isEmpty():
        after = now.select("file", (F.col("place") - span).alias("place"), *(F.col(name).alias(f"next_{name}") for name in _NAME))
        doubled = now.join(after, ["file", "place"]).select(
            "file", "place", *_names((F.col("name1"), F.col("name2")), (F.col("next_name1"), F.col("next_name2")))
        )
        longer = stored(_shared(doubled), "passages")
        # Files that share longer passages need these only where another file shares no longer ones.
        last = now.join(longer.select("file").distinct(), "file", "left_anti").select(*_NAME).distinct()
        found.append(stored(now.join(last, _NAME, "left_semi").withColumn("span", F.lit(span).cast("long")), "passages"))
        now, span = longer, 2 * span
    levels = reduce(DataFrame.unionByName, found)

    best = stored(levels.groupBy("file").agg(F.max("span").alias("span")).withColumn("length", F.col("span")), "passage-lengths")
    for more in (1 << step for step in reversed(range(_STEPS + len(found) - 1))):
        tried = best.filter(F.col("span") > more).withColumn("length", F.col("length") + more)
        longer = _of_length(levels, tried.select("span", "length")).select("file", "length").distinct()
        reached = tried.join(longer, ["file", "length"], "left_semi").select("file", F.col("length").alias("longer"))
        best = stored(best.join(reached, "file", "left").select("file", "span", F.coalesce("longer", "length").alias("length")), "passage-lengths")

    passages = stored(_of_length(levels, best.select("span", "length")), "longest-passages")
    wanted = passages.join(best, ["file", "length"]).select("file", "length", *_NAME).distinct()
    once = passages.groupBy("length", *_NAME).agg(F.min(F.struct("file", "place")).alias("at"), F.count_distinct("file").alias("files"))
    return wanted, once.join(wanted.select("length", *_NAME).distinct(), ["length", *_NAME], "left_semi")


def _listed(shared: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The same two tables as :func:`_long_passages`, for passages of one ``length`` as :func:`_shared_by` gives them."""
    shared = shared.withColumn("length", F.lit(length).cast("long"))
    once = shared.groupBy("length", *_NAME).agg(F.min(F.struct("file", "place")).alias("at"), F.max("files").alias("files"))
    return shared.select("file", "length", *_NAME), once


def _spelled(once: DataFrame, lines: DataFrame) -> DataFrame:
    """``length``, names, ``files`` and text (``passage``) of passages, read at the place ``at``."""

    def parts(start: Column, count: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / _PART), F.floor((start + count - 1) / _PART))).alias("part")

    asked = once.select("length", *_NAME, "files", "at.file", "at.place", parts(F.col("at.place"), F.col("length")))
    held = lines.select("file", "start", "words", parts(F.col("start"), F.size("words")))
    both = held.join(asked, ["file", "part"])
    both = both.withColumn("from", F.greatest("start", "place", F.col("part") * _PART)).withColumn(
        "to", F.least(F.col("start") + F.size("words"), F.col("place") + F.col("length"), (F.col("part") + 1) * _PART)
    )
    piece = F.slice("words", (F.col("from") - F.col("start") + 1).cast("int"), (F.col("to") - F.col("from")).cast("int"))
    pieces = both.filter(F.col("from") < F.col("to")).select("length", *_NAME, "files", F.struct("from", piece.alias("words")).alias("piece"))
    texts = pieces.groupBy("length", *_NAME, "files").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return texts.select("length", *_NAME, "files", F.array_join(F.flatten("pieces.words"), " ").alias("passage"))


def longest_shared_passages(corpus: DataFrame) -> DataFrame:
    """``file_uri``, ``passage``, ``tokens`` and ``files`` for each file that shares a word with another.

    ``passage`` is the longest run of words of the file that another file holds
    too, the smallest as text if there are several.  ``files`` counts the files
    that hold it.  Letter case, punctuation and line breaks don't matter.
    """
    uris = stored(global_row_number(corpus.select("file_uri").distinct(), [F.col("file_uri")], "file"), "passage-files")
    lines = _placed_lines(corpus, uris)
    blocks = stored(_word_blocks(lines), "passage-blocks")
    groups = 1 + (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // _GROUP

    shared = stored(_shared_by(blocks.withColumn("open", F.lit(True)), _SPAN, groups), "passages")
    if shared.isEmpty():
        found = [_listed(shared, _SPAN)]
    else:
        found = [_long_passages(stored(_all_places(blocks, _SPAN, shared), "passages"))]
    left = stored(blocks.select("file").distinct().join(shared, "file", "left_anti"), "passage-files")
    for length in reversed(range(1, _SPAN)):
        if left.isEmpty():
            break
        marked = blocks.join(left.withColumn("open", F.lit(True)), "file", "left").withColumn("open", F.coalesce("open", F.lit(False)))
        shared = stored(_shared_by(marked, length, groups), "passages")
        found.append(_listed(shared, length))
        left = stored(left.join(shared, "file", "left_anti"), "passage-files")
    wanted, once = (reduce(DataFrame.unionByName, part) for part in zip(*found))

    # Each passage is spelled out once, from one of the places where it stands.
    texts = _spelled(stored(once, "passages-to-spell"), lines).select("length", *_NAME, F.struct("passage", "files").alias("found"))
    chosen = wanted.join(texts, ["length", *_NAME]).groupBy("file", "length").agg(F.min("found").alias("found"))
    return chosen.join(uris, "file").select("file_uri", "found.passage", F.col("length").alias("tokens"), "found.files")
