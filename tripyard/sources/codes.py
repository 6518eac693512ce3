"""Code lists from CSV files: a header line, then one code and its name per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import SEED_TABLES, seed_schema


class InvalidCodes(ValueError):
    """Raised for a code list with missing or repeated codes."""


def read_code_list(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The code list ``name`` from a UTF-8 CSV file, its names exactly as written.

    Quoted values may hold commas, doubled quotes and line breaks.  An empty name
    is empty text.  A header with other columns or a code that is not a whole
    number fails the read.
    """
    key, label = SEED_TABLES[name]
    rows = (
        spark.read.schema(seed_schema(name))
        .options(header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', mode="FAILFAST")
        .csv(path)
    )
    return rows.select(key, F.coalesce(label, F.lit("")).alias(label))


def checked_codes(codes: DataFrame) -> DataFrame:
    """The list itself when each code is there and occurs once; else it raises, naming some of the bad codes."""
    key = codes.columns[0]
    bad = codes.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).orderBy(key).limit(10).collect()
    if bad:
        raise InvalidCodes(f"{key} has missing or repeated codes: {[r[0] for r in bad]}")
    return codes
