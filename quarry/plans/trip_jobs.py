"""Trip jobs: ETL into the month-partitioned curated table, the six reports, exports and checks.

``run_*`` functions take DataFrames or paths and write; the functions named
after a job take a SparkSession and the tables folder, write below the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import clustering, trip_summaries
from quarry.operators import trips as ops
from quarry.operators.ordering import small_row_number
from quarry.plans.trips import CURATED_CTE, CURATED_TABLE_SQL, YEAR, staged
from quarry.session import fresh_dir, shared_root
from quarry.sinks.files import read_lines_in_order, write_delimited, write_partitioned, write_single_csv
from quarry.sources.ingest import ingest_monthly_files
from quarry.sources.trips import CURATED_COLUMNS, PARTITION_COLUMN, read_curated, read_staged_trips


def run_trip_etl(
    staged_df: DataFrame, target: str, year: int = YEAR, fmt: str = "parquet", replace: str = "all"
) -> None:
    """Convert, filter to ``year`` and write the curated table partitioned by ``pickup_month``.

    ``replace="all"`` replaces the whole target (months not written vanish);
    a rerun after a failed run rewrites the same table.  The year rule is a
    range on the raw microseconds, pushed into the Parquet scan, and only the
    four curated columns are read.
    """
    write_partitioned(ops.curate(staged_df, year), target, PARTITION_COLUMN, fmt, replace, rebalance=True)


def trip_etl_from_files(spark: SparkSession, staging_path: str, target: str, year: int = YEAR) -> None:
    """The ETL over staged Parquet files read under the staging schema."""
    run_trip_etl(read_staged_trips(spark, staging_path), target, year)


def trip_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{fresh_dir(spark, 'curated')}/trips"
    run_trip_etl(staged(spark, tables_dir), target)
    return read_curated(spark, target)


def run_clustered_trips(staged_df: DataFrame, target: str, files: int = 64, year: int = YEAR) -> None:
    """Write the year's curated trips with their zone so that one zone or one day lies in few of ``files`` files.

    Readers skip the other files by the least and greatest values that Parquet
    keeps.  The whole target is replaced.
    """
    trips = clustering.curated_with_zone(staged_df, year)
    clustering.along_zone_and_time(trips, files).write.mode("overwrite").parquet(target)


def lookup_costs(table: DataFrame) -> DataFrame:
    """``(lookup, value, trips, files_read, files)``: files that finding one zone or one day in ``table`` must read.

    ``table`` is read from files.  There is a row for each zone and each day with trips.
    """
    day = F.to_date("tpep_pickup_datetime")
    keys = table.select(F.col("PULocationID").alias("zone"), day.alias("day"), F.col("_metadata.file_path").alias("file"))
    spans = keys.groupBy("file").agg(*[f(c).alias(f"{c}_{n}") for c in ("zone", "day") for n, f in (("low", F.min), ("high", F.max))])
    # One entry per file, whose number the writer sets.
    ranges = spans.agg(F.collect_list(F.struct(*spans.columns))).scalar()

    def files_with(lookup: str) -> Column:
        return F.size(F.filter("ranges", lambda r: F.col(lookup).between(r[f"{lookup}_low"], r[f"{lookup}_high"])))

    costs = []
    for lookup in ("zone", "day"):
        found = keys.filter(F.col(lookup).isNotNull()).groupBy(lookup).agg(F.count(F.lit(1)).alias("trips"))
        costs.append(
            found.withColumn("ranges", ranges).select(
                F.lit(lookup).alias("lookup"),
                F.col(lookup).cast("string").alias("value"),
                "trips",
                files_with(lookup).cast("long").alias("files_read"),
                F.size("ranges").cast("long").alias("files"),
            )
        )
    return costs[0].unionByName(costs[1])


def curated_trips_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year's trips laid out by zone and time, and how many files each lookup reads."""
    target = f"{fresh_dir(spark, 'clustered')}/trips"
    run_clustered_trips(staged(spark, tables_dir), target)
    return lookup_costs(spark.read.parquet(target))


def scan_curated_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{fresh_dir(spark, 'curated')}/trips"
    run_trip_etl(staged(spark, tables_dir), target)
    return read_curated(spark, target, "parquet")


def load_curated_orc(curated: DataFrame, target: str, table: str | None = None) -> None:
    """Load curated rows into an ORC table, overwriting only the months present in ``curated``.

    Months absent from the load keep the files an earlier load wrote.  With
    ``table`` the location is also registered in the catalog if absent and
    its partitions are made visible.
    """
    write_partitioned(curated.select(*CURATED_COLUMNS, PARTITION_COLUMN), target, PARTITION_COLUMN, "orc", "present", rebalance=True)
    if table:
        spark = curated.sparkSession
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} "
            "(tpep_pickup_datetime TIMESTAMP_NTZ, trip_distance DOUBLE, payment_type BIGINT, "
            "total_amount DOUBLE, pickup_month INT) USING orc PARTITIONED BY (pickup_month) "
            f"LOCATION '{target}'"
        )
        spark.catalog.recoverPartitions(table)


def scan_curated_orc(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{fresh_dir(spark, 'curated-orc')}/trips"
    load_curated_orc(ops.curate(staged(spark, tables_dir)), target)
    return read_curated(spark, target, "orc")


# The six named reports, in the order they are written.
REPORT_NAMES = (
    "metrics_summary",
    "traffic_hours",
    "payment_methods",
    "expensive_trips",
    "january_metrics",
    "february_metrics",
)


def report_frames(curated: DataFrame, cube: DataFrame) -> dict[str, tuple[DataFrame, list[Column]]]:
    """Each named report built from the small ``cube`` (or, for the top-k, from ``curated``)."""
    return {
        "metrics_summary": (ops.summary_from_cube(cube), []),
        "traffic_hours": (
            ops.traffic_hours_from_cube(cube).drop("rank"),
            [F.desc("total_trips"), F.asc("traffic_hour")],
        ),
        "payment_methods": (ops.payment_methods_from_cube(cube), [F.asc_nulls_last("payment_type")]),
        "expensive_trips": (ops.expensive_trips(curated, 10).drop("rank"), ops.expensive_order()),
        "january_metrics": (ops.monthly_metrics_from_cube(cube, 1), [F.asc("hour")]),
        "february_metrics": (ops.monthly_metrics_from_cube(cube, 2), [F.asc("hour")]),
    }


def run_trip_reports(curated: DataFrame, base: str, hive_text: bool = False) -> None:
    """Write every report to ``<base>/<name>/`` as one headed CSV file, replacing earlier output.

    With ``hive_text`` the files have no header and no quotes, and nulls are ``\\N``.

    The curated table is scanned twice, not six times: once into the
    month x hour x payment cube, checkpointed to the shared folder because
    five reports read it, and once for the top-k of report D.
    """
    shared_root(curated.sparkSession)
    cube = ops.report_cube(curated).checkpoint(eager=True)
    for name, (frame, order) in report_frames(curated, cube).items():
        if hive_text:
            write_delimited(frame, f"{base}/{name}", ",", order)
        else:
            write_single_csv(frame, f"{base}/{name}", order)


def run_trip_warehouse(spark: SparkSession, source_dir: str, base: str, year: int = YEAR, prefix: str = "trips_") -> None:
    """A year from monthly trip files to reports, every step replacing its earlier output.

    ``<base>/staging`` gathers the files, ``<base>/curated`` is the ORC table by
    pickup month, and ``<base>/reports/<name>/`` holds the six reports as
    Hive-style text, computed from that table.
    """
    run_trip_etl(ingest_monthly_files(spark, source_dir, f"{base}/staging", year, prefix), f"{base}/curated", year, "orc")
    run_trip_reports(read_curated(spark, f"{base}/curated", "orc"), f"{base}/reports", hive_text=True)


def read_report_fields(spark: SparkSession, base: str) -> DataFrame:
    """``(report, field_1, field_2, field_3)`` of every line of the Hive-style reports below ``base``."""
    fields = F.split("value", ",")
    return spark.read.text([f"{base}/{name}" for name in REPORT_NAMES]).select(
        F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/[^/]+$", 1).alias("report"),
        F.get(fields, 0).alias("field_1"),
        F.get(fields, 1).try_cast("double").alias("field_2"),
        F.get(fields, 2).try_cast("double").alias("field_3"),
    )


def trip_sketch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store summaries of the year's trips and estimate distances and destinations per quarter and zone from them."""
    path = f"{fresh_dir(spark, 'summaries')}/trips"
    trip_summaries.store_summaries(staged(spark, tables_dir), path)
    quarter = F.ceil(F.col("pickup_month") / 3).cast("int").alias("quarter")
    return trip_summaries.estimate(trip_summaries.read_summaries(spark, path), quarter, "PULocationID")


def read_report_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(report, row_count)``: data rows in each written report file.

    All report folders are read in one text scan; each file's first line is
    its header, so a report's data rows are its lines minus one per file.
    """
    paths = [f"{base.rstrip('/')}/{name}" for name in REPORT_NAMES]
    lines = spark.read.text(paths).select(
        F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/[^/]+$", 1).alias("report"),
        F.col("_metadata.file_path").alias("file"),
    )
    totals = lines.groupBy("report").agg(
        (F.count(F.lit(1)) - F.count_distinct("file")).alias("row_count")
    )
    names = spark.createDataFrame([(n,) for n in REPORT_NAMES], "report string")
    return names.join(totals, "report", "left").select(
        "report", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def trip_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "reports")
    run_trip_etl(staged(spark, tables_dir), f"{root}/curated")
    run_trip_reports(read_curated(spark, f"{root}/curated"), f"{root}/reports")
    return read_report_row_counts(spark, f"{root}/reports")


def run_trip_year_quarantine(staged_df: DataFrame, curated_target: str, quarantine_target: str, year: int = YEAR) -> None:
    """Write the curated table as the ETL does and the rows it drops, with a reason, beside it."""
    run_trip_etl(staged_df, curated_target, year)
    ops.year_quarantine(staged_df, year).write.mode("overwrite").parquet(quarantine_target)


def trip_year_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "quarantine")
    run_trip_year_quarantine(staged(spark, tables_dir), f"{root}/curated", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a single small text file written by a report sink."""
    lines = read_lines_in_order(spark, path)
    numbered = small_row_number(lines, [F.asc("file"), F.asc("block_start"), F.asc("seq")], "n")
    return numbered.select((F.col("n") - 1).cast("int").alias("line_no"), "line")


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{fresh_dir(spark, 'csv-export')}/traffic_hours"
    hours = ops.traffic_hours(ops.curate(staged(spark, tables_dir))).drop("rank")
    write_single_csv(hours, target, [F.desc("total_trips"), F.asc("traffic_hour")])
    return _numbered_lines(spark, target)


def hive_delimited_export(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    target = f"{fresh_dir(spark, 'hive-export')}/expensive_trips"
    top = ops.expensive_trips(ops.curate(staged(spark, tables_dir)), k)
    write_delimited(top.drop("rank"), target, ",", ops.expensive_order())
    lines = _numbered_lines(spark, target)
    return lines.select((F.col("line_no") + 1).cast("int").alias("rank"), "line")


def report_consistency(curated: DataFrame, k: int = 10) -> DataFrame:
    """``(check, detail)`` for every violated law between the six reports; empty when they agree.

    * ``hours_sum``: traffic_hours counts sum to metrics_summary's total_trips;
    * ``payments_sum``: payment_methods counts sum to the same total;
    * ``top_k_order``: expensive_trips amounts never increase, and none is
      below a non-null total left outside the top k;
    * ``monthly_hours``: each monthly report's hours lie in 0..23 and had trips that month.

    Sums over the reports are scalar subqueries; the top-k check looks at the
    first k + 1 rows only, which is all it needs.
    """
    hours_sum = ops.traffic_hours(curated).select(F.sum("total_trips")).scalar()
    pays_sum = ops.payment_methods(curated).select(F.sum("usage_count")).scalar()
    summary = ops.metrics_summary(curated)
    sums = summary.select(
        "total_trips",
        F.coalesce(hours_sum, F.lit(0)).alias("hours"),
        F.coalesce(pays_sum, F.lit(0)).alias("pays"),
    )
    checks = [
        sums.where(F.col("hours") != F.col("total_trips")).select(
            F.lit("hours_sum").alias("check"),
            F.format_string("hours sum to %d, total is %d", "hours", "total_trips").alias("detail"),
        ),
        sums.where(F.col("pays") != F.col("total_trips")).select(
            F.lit("payments_sum").alias("check"),
            F.format_string("payments sum to %d, total is %d", "pays", "total_trips").alias("detail"),
        ),
    ]

    head = ops.expensive_trips(curated, k + 1)
    top = head.where(F.col("rank") <= k)
    step = F.lag("total_amount").over(Window.orderBy("rank"))
    checks.append(
        top.select("rank", "total_amount", step.alias("prev"))
        .where(F.col("prev").isNotNull() & (F.col("total_amount") > F.col("prev")))
        .select(F.lit("top_k_order").alias("check"), F.format_string("rank %d exceeds the rank before it", "rank").alias("detail"))
    )
    best_outside = head.where(F.col("rank") == k + 1).select("total_amount").scalar()
    checks.append(
        top.where(
            best_outside.isNotNull()
            & (F.col("total_amount").isNull() | (F.col("total_amount") < best_outside))
        ).select(
            F.lit("top_k_order").alias("check"),
            F.format_string("rank %d is below a total outside the top k", "rank").alias("detail"),
        )
    )

    for month, name in ((1, "january_metrics"), (2, "february_metrics")):
        reported = ops.monthly_metrics(curated, month).select("hour")
        seen = (
            curated.where(F.col("pickup_month") == F.lit(month))
            .select(F.hour("tpep_pickup_datetime").alias("hour"))
            .distinct()
        )
        bad = reported.join(seen, "hour", "left_anti").unionByName(
            reported.where((F.col("hour") < 0) | (F.col("hour") > 23))
        )
        checks.append(
            bad.select(F.lit("monthly_hours").alias("check"), F.format_string(f"{name} hour %d", "hour").alias("detail"))
        )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def report_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_consistency(ops.curate(staged(spark, tables_dir)))


# --- The same results in SQL over the raw table --------------------------------------------

TRIP_ETL_JOB_SQL = CURATED_TABLE_SQL
SCAN_CURATED_PARQUET_SQL = CURATED_TABLE_SQL
SCAN_CURATED_ORC_SQL = CURATED_TABLE_SQL

TRIP_REPORTS_JOB_SQL = f"""WITH {CURATED_CTE}
SELECT 'metrics_summary' AS report, 1::BIGINT AS row_count
UNION ALL SELECT 'traffic_hours', count(DISTINCT hour(tpep_pickup_datetime))::BIGINT FROM cur
UNION ALL SELECT 'payment_methods', count(DISTINCT coalesce(payment_type::VARCHAR, 'null'))::BIGINT FROM cur
UNION ALL SELECT 'expensive_trips', least(10, count(*))::BIGINT FROM cur
UNION ALL SELECT 'january_metrics', count(DISTINCT hour(tpep_pickup_datetime))::BIGINT FROM cur WHERE pickup_month = 1
UNION ALL SELECT 'february_metrics', count(DISTINCT hour(tpep_pickup_datetime))::BIGINT FROM cur WHERE pickup_month = 2"""

REPORT_CSV_EXPORT_SQL = f"""WITH {CURATED_CTE},
h AS (SELECT hour(tpep_pickup_datetime) AS traffic_hour, count(*) AS total_trips FROM cur GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY total_trips DESC, traffic_hour) AS n,
             traffic_hour::VARCHAR || ',' || total_trips::VARCHAR AS line FROM h)
SELECT 0::INTEGER AS line_no, 'traffic_hour,total_trips' AS line
UNION ALL SELECT n::INTEGER, line FROM r"""

HIVE_DELIMITED_EXPORT_SQL = f"""WITH {CURATED_CTE},
r AS (SELECT tpep_pickup_datetime, trip_distance, total_amount,
             row_number() OVER (ORDER BY total_amount DESC NULLS LAST, tpep_pickup_datetime ASC NULLS LAST,
                                trip_distance ASC NULLS LAST) AS rank
      FROM cur)
SELECT rank::INTEGER AS rank,
       coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '\\N') || ',' ||
       coalesce(trip_distance::VARCHAR, '\\N') || ',' || coalesce(total_amount::VARCHAR, '\\N') AS line
FROM r WHERE rank <= 10"""

REPORT_CONSISTENCY_CHECK_SQL = "SELECT NULL::VARCHAR AS check, NULL::VARCHAR AS detail WHERE false"
