"""Jobs on the election records of the ``corpus_lines`` table, with the same results in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import elections as ops
from quarry.session import fresh_dir, read_table


def run_election_tally(corpus: DataFrame, base: str) -> DataFrame:
    """Write the distinct records to ``<base>/records`` and all other lines to ``<base>/set_aside``; returns the tally.

    The tally is taken from the written records.  A repeated run replaces both tables.
    """
    ops.election_records(corpus).write.mode("overwrite").parquet(f"{base}/records")
    ops.lines_set_aside(corpus).write.mode("overwrite").parquet(f"{base}/set_aside")
    return ops.vote_tally(corpus.sparkSession.read.parquet(f"{base}/records"))


def election_tally_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per department, organization and record status."""
    return run_election_tally(read_table(spark, tables_dir, "corpus_lines"), fresh_dir(spark, "elections"))


def polling_table_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polling tables whose records can't all be true, to look into before relying on the totals."""
    return ops.polling_table_contradictions(ops.election_records(read_table(spark, tables_dir, "corpus_lines")))


RECORDS_CTE = """fields AS (
  SELECT list_transform(string_split(line, CASE WHEN contains(line, ',') THEN ',' ELSE ';' END),
    lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))) AS f FROM corpus_lines
), records AS (
  SELECT DISTINCT f[1:11] AS f FROM fields
  WHERE len(f) >= 11 AND regexp_full_match(f[7] || ',' || f[8] || ',' || f[9], '[0-9]{1,9},[0-9]{1,9},[0-9]{1,9}')
)"""

ELECTION_TALLY_JOB_SQL = f"""WITH {RECORDS_CTE}
SELECT f[2] AS department, f[6] AS organization, f[10] AS status, count(*) AS records, sum(f[7]::BIGINT)::BIGINT AS votes
FROM records GROUP BY ALL"""

POLLING_TABLE_CONTRADICTIONS_SQL = f"""WITH {RECORDS_CTE}, per_table AS (
  SELECT f[5] AS polling_table, count(*) AS records, count(DISTINCT f[9]::BIGINT) > 1 AS voters_differ,
    count(DISTINCT f[8]::BIGINT) > 1 AS cast_differs, bool_or(f[8]::BIGINT > f[9]::BIGINT) AS cast_above_voters,
    sum(f[7]::BIGINT) > max(f[8]::BIGINT) AS votes_above_cast
  FROM records GROUP BY 1
)
SELECT polling_table, 'voters_differ' AS fault, records FROM per_table WHERE voters_differ
UNION ALL SELECT polling_table, 'cast_differs', records FROM per_table WHERE cast_differs
UNION ALL SELECT polling_table, 'cast_above_voters', records FROM per_table WHERE cast_above_voters
UNION ALL SELECT polling_table, 'votes_above_cast', records FROM per_table WHERE votes_above_cast"""
