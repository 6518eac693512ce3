"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripyard.schemas import FACT_COLUMNS, FACT_SCHEMA, SEED_TABLES, STAGED_COLUMNS, STAGED_SCHEMA, seed_schema

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
PAGE_REQUESTS_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in
       ["vendor_id", "payment_type_id", "pickup_date_from", "pickup_date_to", "page_limit", "page_offset"]]
)
# Declared schemas of the known tables; reading with them skips schema inference.
KNOWN_SCHEMAS = {
    "yellow_trips": STAGED_SCHEMA,
    "fact_trips_prior": FACT_SCHEMA,
    "trip_lines": LINES_SCHEMA,
    "page_requests": PAGE_REQUESTS_SCHEMA,
    **{name: seed_schema(name) for name in SEED_TABLES},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staging table, 19 columns in raw order."""
    return read_table(spark, folder, "yellow_trips").select(*STAGED_COLUMNS)


def prior_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact as left by an earlier build."""
    return read_table(spark, folder, "fact_trips_prior").select(*FACT_COLUMNS)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing file text, one row per physical line: line_id, file_name, line_no, line."""
    return read_table(spark, folder, "trip_lines").select("line_id", "file_name", "line_no", "line")


def code_list(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)
