"""Landing CSV: strict and auditing reads of the raw trip files.

Raw files have a header line and 19 comma-separated fields per line.  Fields
bind by position, never by header name, so a header spelling ``RateCodeID``
instead of ``RatecodeID`` changes nothing.  All fields are read as strings;
typing happens in :mod:`tripyard.functions.casts` so every lost value can be
counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schemas import RAW_COLUMNS, RAW_SCHEMA

CORRUPT = "_corrupt_record"
RAW_DDL = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)


def _csv_reader(spark: SparkSession, schema: T.StructType, mode: str):
    # Column pruning would let the parser skip the field-count check when only
    # some columns are asked for; it is turned off so a ragged line is always seen.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", mode)
        .option("columnPruning", False)
        .option("multiLine", False)
    )


def read_strict(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read landing files as 19 strings; any line with another field count fails the read.

    The first line of each file is its header and is skipped; blank lines are
    skipped.  An empty field is NULL and a quoted field loses its quotes.
    """
    return _csv_reader(spark, RAW_SCHEMA, "FAILFAST").csv(paths)


def audit_schema() -> T.StructType:
    return T.StructType(RAW_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def read_auditing(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read landing files keeping ragged lines, flagged, with the file each came from.

    Columns: the 19 raw strings, ``file_name`` and ``ragged`` (the line had
    other than 19 fields).  Used where one bad file must not stop the others.
    """
    df = _csv_reader(spark, audit_schema(), "PERMISSIVE").option(
        "columnNameOfCorruptRecord", CORRUPT
    ).csv(paths)
    return with_audit_columns(df)


def with_audit_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *RAW_COLUMNS,
        F.col("_metadata.file_name").alias("file_name"),
        F.col(CORRUPT).isNotNull().alias("ragged"),
    )


def field_count(line: Column) -> Column:
    """Number of CSV fields on a line; commas inside double quotes do not split."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of landing text other than each file's header (line 1) and blank lines."""
    return lines.where((F.col("line_no") != 1) & (F.trim(F.col("line")) != ""))


def raw_rows_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split landing text lines into raw rows of 19 strings.

    Takes a frame of ``line_id, file_name, line_no, line``.  Headers and blank
    lines are skipped, and lines with other than 19 fields are left out.  The
    columns named in ``keep`` are carried in front of the 19 raw strings.
    """
    keep = keep if keep is not None else ["line_id", "file_name"]
    data = data_lines(lines).where(field_count(F.col("line")) == len(RAW_COLUMNS))
    parsed = data.select(*keep, F.from_csv(F.col("line"), RAW_DDL, {"mode": "PERMISSIVE"}).alias("r"))
    return parsed.select(*keep, *[F.col(f"r.`{c}`").alias(c) for c in RAW_COLUMNS])


def file_month(file_name: Column) -> Column:
    """The yyyy-MM a landing file belongs to, taken from its name."""
    return F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2})", 1)


class MalformedLanding(ValueError):
    """Raised when a landing line has other than 19 fields."""


def validate_strict(spark: SparkSession, paths: list[str] | str) -> int:
    """Parse every line of the landing files once; returns the data row count.

    Raises :class:`MalformedLanding` when any non-blank data line has other
    than 19 fields, so callers can refuse the whole read before using it.
    """
    try:
        return read_strict(spark, paths).count()
    except Exception as e:  # Spark wraps the parser's error in its own job failure
        if "MALFORMED" in str(e).upper():
            raise MalformedLanding(f"malformed landing line in {paths}") from e
        raise
