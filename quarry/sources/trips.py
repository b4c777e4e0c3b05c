"""Trip-record sources: the 20-column staging schema and the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Staging schema of the monthly trip files, in file order.  Pickup and drop-off
# stay raw epoch microseconds here; conversion is part of the ETL.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.LongType()),
        T.StructField("tpep_dropoff_datetime", T.LongType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# The curated table: four trip columns plus the month partition column.
CURATED_COLUMNS = ["tpep_pickup_datetime", "trip_distance", "payment_type", "total_amount"]
PARTITION_COLUMN = "pickup_month"


def read_staged_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read staged trip Parquet under the declared staging schema.

    The schema is applied on read, so no footer inference runs and a column
    missing from a file reads as null.
    """
    return spark.read.schema(STAGING_SCHEMA).parquet(path)


def read_curated(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a month-partitioned curated table (Parquet or ORC).

    The schema comes from the files and the ``pickup_month=N`` folders, so a
    filter on ``pickup_month`` prunes whole folders before any file is opened.
    """
    reader = spark.read.format(fmt)
    return reader.load(path).select(*CURATED_COLUMNS, PARTITION_COLUMN)
