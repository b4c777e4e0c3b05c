"""Election records read from the lines of the text corpus.

A record line holds eleven fields or more, separated by commas, or by semicolons
where the line has no comma.  Fields are compared without outer white space and
in lower case.  Equal records count once, because lines are delivered repeatedly,
also in different files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import LINE_WHITESPACE, is_blank, strip_whitespace

FIELDS = (
    "district_code", "department", "province", "district", "polling_table", "organization",
    "votes", "votes_cast", "registered_voters", "status", "updated_at",
)
NUMBERS = ("votes", "votes_cast", "registered_voters")


def record_fields(line: Column) -> Column:
    """The cleaned fields of a record line as an array; null for any other line."""
    found = F.slice(F.split(line, F.when(F.contains(line, F.lit(",")), F.lit(",")).otherwise(F.lit(";"))), 1, len(FIELDS))
    found = F.transform(found, lambda field: F.lower(strip_whitespace(field, LINE_WHITESPACE)))
    numbers = [F.get(found, F.lit(FIELDS.index(name))).rlike(r"\A[0-9]{1,9}\z") for name in NUMBERS]
    return F.when((F.size(found) == len(FIELDS)) & numbers[0] & numbers[1] & numbers[2], found)


def election_records(corpus: DataFrame) -> DataFrame:
    """The distinct records of ``corpus`` (``line``), one column per field, the three counts as integers.

    Records that differ only in leading zeros of a count are different ones.
    """
    fields = corpus.select(record_fields(F.col("line")).alias("f")).filter("f IS NOT NULL").distinct()
    return fields.select(*(F.col("f")[i].cast("int" if name in NUMBERS else "string").alias(name) for i, name in enumerate(FIELDS)))


def lines_set_aside(corpus: DataFrame) -> DataFrame:
    """``file_uri``, ``line_no`` and ``line`` of the lines that are neither blank nor a record, such as headers."""
    return corpus.filter(record_fields(F.col("line")).isNull() & ~is_blank("line")).select("file_uri", "line_no", "line")


def vote_tally(records: DataFrame) -> DataFrame:
    """Number of records and sum of their votes per department, organization and status."""
    return records.groupBy("department", "organization", "status").agg(
        F.count(F.lit(1)).alias("records"), F.sum("votes").alias("votes")
    )


def polling_table_contradictions(records: DataFrame) -> DataFrame:
    """``polling_table``, ``fault`` and ``records`` for each rule that the records of a polling table break together.

    ``voters_differ`` and ``cast_differs``: records disagree on the registered
    voters or the votes cast.  ``cast_above_voters``: a record has more votes
    cast than voters.  ``votes_above_cast``: the organizations' votes add up to
    more than the largest number of votes cast.
    """
    per_table = records.groupBy("polling_table").agg(
        F.count(F.lit(1)).alias("records"),
        (F.min("registered_voters") < F.max("registered_voters")).alias("voters_differ"),
        (F.min("votes_cast") < F.max("votes_cast")).alias("cast_differs"),
        F.bool_or(F.col("votes_cast") > F.col("registered_voters")).alias("cast_above_voters"),
        (F.sum("votes") > F.max("votes_cast")).alias("votes_above_cast"),
    )
    faults = [F.when(F.col(name), F.lit(name)) for name in ("voters_differ", "cast_differs", "cast_above_voters", "votes_above_cast")]
    return per_table.select("polling_table", F.explode(F.array_compact(F.array(*faults))).alias("fault"), "records")
