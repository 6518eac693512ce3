"""Cast audit: lost values, checksums, the load gate and file profiles.

The audit is one aggregate over the typed raw rows: a loss count per cast
column, the row count and three exact sums.  The gate refuses a load when
any loss count is positive, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.casts import filled, lost_columns, typed_trips, typed_value
from tripyard.schemas import CAST_COLUMNS, RAW_COLUMNS, STAGED_FIELDS, SUM_MONEY
from tripyard.sources.landing import file_month, raw_rows_from_lines

CHECKSUM_COLUMNS = ["total_amount", "trip_distance", "fare_amount"]


def cast_loss_flags(raw: DataFrame, key: str = "line_id") -> DataFrame:
    """Per raw row: its key and a 0/1 ``lost_<column>`` flag per cast column."""
    return typed_trips(raw, keep=[key], with_lost=True).select(key, *lost_columns())


def audit_checksum(raw: DataFrame) -> DataFrame:
    """One row: per-column loss counts, the row count and three exact sums, in one pass.

    A column's losses are its texts less its typed values, so two plain counts
    tell them.  Empty input has zero loss counts and NULL sums.
    """
    fields = {staged: (F.col(name), typed_value(F.col(name), kind)) for name, (staged, kind) in zip(RAW_COLUMNS, STAGED_FIELDS)}
    return raw.agg(
        *[(F.count(filled(fields[c][0])) - F.count(fields[c][1])).alias(f"lost_{c}") for c in CAST_COLUMNS],
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(fields[c][1]).cast(SUM_MONEY).alias(f"sum_{c}") for c in CHECKSUM_COLUMNS],
    )


def fact_checksum(fact: DataFrame) -> DataFrame:
    """One row: the number of trips and three exact sums, to compare a fact before and after a change."""
    return fact.agg(F.count("*").alias("trips"), *[F.sum(c).cast(SUM_MONEY).alias(f"sum_{c}") for c in CHECKSUM_COLUMNS])


def losses(audit_row) -> list[tuple[str, int]]:
    """(staged column, loss count) for every column of an audit row with losses."""
    return [(c, int(audit_row[f"lost_{c}"])) for c in CAST_COLUMNS if audit_row[f"lost_{c}"]]


class CastGateFailed(ValueError):
    """Raised when typing lost data; nothing has been written."""

    def __init__(self, lost: list[tuple[str, int]]):
        self.lost = lost
        super().__init__("casts lost data: " + ", ".join(f"{c}={n}" for c, n in lost))


def gate(audit_row) -> None:
    """Refuse the load when any cast lost data.  Empty input passes."""
    lost = losses(audit_row)
    if lost:
        raise CastGateFailed(lost)


def late_file_rows(raw: DataFrame) -> DataFrame:
    """Trips found in a landing file of another month than their pickup month.

    ``raw`` carries ``file_name`` next to the 19 raw strings.
    """
    typed = typed_trips(raw, keep=["file_name"])
    pm = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM")
    fm = file_month(F.col("file_name"))
    return (
        typed.select(fm.alias("file_month"), pm.alias("pickup_month"))
        .where(F.col("pickup_month").isNotNull() & (F.col("file_month") != F.col("pickup_month")))
        .groupBy("file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def csv_profile(lines: DataFrame) -> DataFrame:
    """Per landing file: physical line count, header fields as written, and data rows."""
    is_data = (F.col("line_no") != 1) & (F.trim(F.col("line")) != "")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.split(F.max(F.when(F.col("line_no") == 1, F.col("line"))), ",", -1).alias("header"),
        F.count_if(is_data).alias("data_rows"),
    )


def file_audit(audit_rows: DataFrame) -> DataFrame:
    """Per landing file: data rows, ragged rows, lost cells, total amount and whether it may load.

    ``audit_rows`` holds the 19 raw strings, ``file_name`` and ``ragged``.
    """
    whole = ~F.col("ragged")
    fields = {staged: (F.col(name), typed_value(F.col(name), kind)) for name, (staged, kind) in zip(RAW_COLUMNS, STAGED_FIELDS)}
    lost_cells = sum(
        (F.count(F.when(whole, filled(raw))) - F.count(F.when(whole, typed)) for raw, typed in (fields[c] for c in CAST_COLUMNS)), F.lit(0)
    )
    per = audit_rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(~whole).alias("ragged_rows"),
        lost_cells.cast(T.LongType()).alias("lost_cells"),
        F.sum(F.when(whole, fields["total_amount"][1])).cast(SUM_MONEY).alias("sum_total_amount"),
    )
    return per.withColumn("passed", (F.col("ragged_rows") == 0) & (F.col("lost_cells") == 0))


def duplicate_trips(staged: DataFrame) -> DataFrame:
    """Distinct staged rows that occur more than once, with their number of copies.

    Grouping treats NULL as equal to NULL.  The aggregate is partial on the
    map side, so a heavily repeated row costs one row per task in the shuffle.
    """
    cols = staged.columns
    return staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of landing text lines, keyed by line_id; no row is dropped."""
    return typed_trips(raw_rows_from_lines(lines, keep=["line_id"]), keep=["line_id"])
