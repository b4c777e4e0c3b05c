"""Mix document sources to target weights, repeating none of them too often.

Each source has a size (for example its words) and a weight.  Together the
sources are to yield as much as they hold now, shared out by weight, but no
source is repeated more than ``max_epochs`` times.  Sources whose share would
exceed that are clamped there, and what they leave is shared among the others
by weight, until no source is above its limit (capped water-filling).

A source's target divided by its size is how often its documents are taken:
every document as many whole times as fit, and a seeded selection of whole
documents once more for the fraction.  The selection hashes each document's id
into one of ``SLOTS`` slots and goes through the slots of the source in order,
taking each one that still fits into the target.  The smallest slot left out is
added if that comes closer to the target.  The selection is the same on every
run and moves no text.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

SLOTS = 4096


def slot_of(key: Column, seed: int) -> Column:
    """The seeded slot, 0 to ``SLOTS`` - 1, of a document id."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SLOTS)).cast("int")


def water_level(sources: DataFrame, max_epochs: float) -> float | None:
    """The target per unit of weight at which the unclamped sources take what the clamped ones leave.

    ``sources`` has ``source_size`` and ``weight``.  Each step is one
    aggregation to a single row: sources that the present level would push
    above ``max_epochs`` times their size are clamped, which raises the level
    for the rest.  None means that every source is clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > cap
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, cap)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count_if(full).alias("clamped"),
        ).first()
        if not row.open:
            return None
        if row.clamped == clamped:
            return level
        clamped, level = row.clamped, (row.total - (row.taken or 0.0)) / row.open


def mixture_rates(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """How often each source's documents are to be taken.

    ``sizes``: one row per document with ``source``, ``size`` and ``slot`` (see
    :func:`slot_of`).  ``weights``: one row per source with ``source`` and
    ``weight``.  Returns per source ``source_size``, ``target``, ``whole``
    (repetitions of every document) and ``more`` (a bit for each slot, 64 to a
    number, that is set if its documents are taken once more).

    A null source is a source like any other.  A source without a weight, or
    with one of 0 or less, gets the target 0, as does one of size 0.
    """
    by_slot = stored(
        sizes.groupBy("source", "slot").agg(F.sum(F.coalesce("size", F.lit(0))).alias("size")), "mix-slots"
    )
    per_source = by_slot.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = stored(
        per_source.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
            "s.source", "source_size", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight")
        ),
        "mix-sources",
    )
    level = water_level(sources, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    share = cap if level is None else F.least(cap, F.col("weight") * F.lit(level))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = sources.select(
        "source", "source_size", F.when(F.col("weight") > 0, share).otherwise(0.0).alias("target")
    ).withColumn("whole", F.floor(rate).cast("int"))

    part = F.col("target") - F.col("whole") * F.col("source_size")
    slots = by_slot.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("slot", "size"))).alias("slots"))
    chosen = (
        slots.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "source_size", "target", "whole", _selection(F.col("slots"), part).alias("found"))
    )
    closer = F.col("found.least.size") < 2 * F.col("found.rest")
    taken = F.when(closer, F.array_append("found.taken", F.col("found.least.slot"))).otherwise(F.col("found.taken"))
    return stored(chosen.select("source", "source_size", "target", "whole", _bits(taken).alias("more")), "mix-rates")


def _selection(slots: Column, part: Column) -> Column:
    """The slots ``taken`` in order as long as each fits into ``part``, the ``rest`` of it, and the ``least`` slot left out."""

    def take(state: Column, slot: Column) -> Column:
        fits = (state["rest"] > 0) & (slot["size"] <= state["rest"])
        least = F.least(state["least"], F.struct(slot["size"].alias("size"), slot["slot"].alias("slot")))
        return F.struct(
            F.when(fits, state["rest"] - slot["size"]).otherwise(state["rest"]).alias("rest"),
            F.when(fits, F.array_append(state["taken"], slot["slot"])).otherwise(state["taken"]).alias("taken"),
            F.when(fits, state["least"]).otherwise(least).alias("least"),
        )

    none = F.lit(None).cast("struct<size:bigint,slot:int>")
    return F.aggregate(slots, F.struct(part.alias("rest"), F.array().cast("array<int>").alias("taken"), none.alias("least")), take)


def _bits(slots: Column) -> Column:
    """A bit for each slot, 64 to a number."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def number(place: Column) -> Column:
        own = F.filter(slots, lambda s: F.floor(s / 64) == place)
        return F.aggregate(own, zero, lambda bits, s: bits.bitwiseOR(F.call_function("shiftleft", one, s % 64)))

    return F.transform(F.sequence(F.lit(0), F.lit(SLOTS // 64 - 1)), number)


def with_repeats(docs: DataFrame, rates: DataFrame, source: str, slot: Column) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, the times the mix takes each document (0: not at all)."""
    own = rates.select(F.col("source").alias("__mix_source"), "source_size", "target", "whole", "more")
    repeats = F.col("whole") + F.getbit(F.get("more", F.floor(slot / 64).cast("int")), slot % 64).cast("int")
    return (
        docs.join(own, docs[source].eqNullSafe(own["__mix_source"]))
        .withColumn("repeats", repeats)
        .drop("__mix_source", "whole", "more")
    )
