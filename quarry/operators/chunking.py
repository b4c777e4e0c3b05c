"""Cutting an ordered text into ``n`` chunks of near-equal bytes, never inside a line.

Only weights are sorted and summed up: first per block of lines, then line by
line in the few blocks where one chunk ends and the next begins.  That gives
the first line of every chunk, and each line finds its chunk by comparing its
place with those.  The text itself isn't moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quarry.functions.text import utf8_weight
from quarry.operators.ordering import ordered_prefix_sum
from quarry.session import stored

#: A block has two to this power successive line numbers of a file.
BLOCK_BITS = 12


def _first_lines(lines: DataFrame, n: int) -> list[Row]:
    """``number``, ``file_uri`` and ``line_no`` of where each chunk begins, in order; at most ``n`` rows."""
    weight = F.coalesce(utf8_weight("line"), F.lit(1).cast("long"))
    block = F.shiftright("line_no", BLOCK_BITS).alias("block")
    weighted = lines.select("file_uri", "line_no", block, weight.alias("weight"))
    blocks = weighted.groupBy("file_uri", "block").agg(F.sum("weight").alias("weight"))
    blocks = stored(ordered_prefix_sum(blocks, [F.asc("file_uri"), F.asc("block")], "weight", "before"), "text-blocks")
    size = max(1, (blocks.agg(F.sum("weight")).first()[0] or 0) // n)

    def number(offset: Column) -> Column:
        return F.least(F.lit(n - 1).cast("long"), F.call_function("div", offset, F.lit(size)))

    before, last_byte = F.col("before"), F.col("before") + F.col("weight") - 1
    whole = blocks.select(number(before).alias("number"), "file_uri", F.shiftleft("block", BLOCK_BITS).alias("line_no"))
    # A chunk begins in each of these blocks, so there are fewer than n.
    cut = blocks.filter(number(before) < number(last_byte)).select(F.col("file_uri").alias("file"), F.col("block").alias("part"), "before")
    inside = weighted.join(F.broadcast(cut), F.col("file_uri").eqNullSafe(F.col("file")) & F.col("block").eqNullSafe(F.col("part")))
    inside = inside.groupBy("file_uri", "block", "line_no", "before").agg(F.sum("weight").alias("weight"))
    earlier = Window.partitionBy("file_uri", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = before + F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    starts = whole.unionByName(inside.select(number(offset).alias("number"), "file_uri", "line_no"))
    first = starts.groupBy("number").agg(F.min(F.struct("file_uri", "line_no")).alias("first"))
    return first.select("number", "first.*").orderBy("number").collect()


def chunk_assignment(lines: DataFrame, n: int = 60) -> DataFrame:
    """Add ``chunk`` (``chunk_00`` ...) to every line of a text ordered by ``file_uri`` and ``line_no``.

    A line weighs its UTF-8 bytes plus its newline.  With ``offset`` the
    weight of all lines before it and ``size = max(1, total div n)``, the line
    goes to chunk ``min(n - 1, offset div size)``, which is how a byte-count
    split of the concatenated file assigns whole lines.  A null line weighs
    one byte, as an empty line does.  Null files and line numbers come first,
    and rows with one place stay together.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    starts = _first_lines(lines, n)
    place = F.struct("file_uri", "line_no")

    def among(low: int, high: int) -> Column:
        if high - low <= 1:
            return F.lit(f"chunk_{starts[low].number if starts else 0:02d}")
        middle = (low + high) // 2
        start = F.struct(
            F.lit(starts[middle].file_uri).cast("string").alias("file_uri"), F.lit(starts[middle].line_no).cast("long").alias("line_no")
        )
        return F.when(place < start, among(low, middle)).otherwise(among(middle, high))

    return lines.withColumn("chunk", among(0, len(starts)))
