"""Typing and loading jobs: landing CSV -> typed Parquet -> staging.

The typing job reads the landing files twice and caches nothing: once for
the audit (one aggregate) and once for the write, after the gate has
passed.  At scale that costs a second scan but never holds a month of trips
in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.casts import typed_trips
from tripyard.operators import audit
from tripyard.plans.warehouse import (
    BuildResult,
    Layout,
    StagingNotDeclared,
    STAGING_TABLE,
    build_warehouse,
    declare_staging,
    reload_staging,
    staged_span,
    staging,
)
from tripyard.schemas import SUM_MONEY
from tripyard.sources import catalog, landing
from tripyard.sources.parquet import NoParquetFiles, parquet_files, read_typed, write_typed


def existing_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The given paths that exist, in the given order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            out.append(p)
    return out


def type_landing_files(spark: SparkSession, paths: list[str], out_dir: str, max_files: int | None = None):
    """Strict-read landing files, audit the casts in one pass, gate, then write typed Parquet.

    A ragged line fails the read; any lost cast raises
    :class:`~tripyard.operators.audit.CastGateFailed` before anything is
    written.  Returns the audit row (loss counts, row count, three sums).
    """
    return write_gated(landing.read_strict(spark, paths), out_dir, max_files)


def write_gated(raw: DataFrame, out_dir: str, max_files: int | None = None):
    """Write raw rows as typed Parquet only when no cast lost data; returns the audit row."""
    row = audit.audit_checksum(raw).first()
    audit.gate(row)
    write_typed(typed_trips(raw), out_dir, max_files)
    return row


def typed_from_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    return typed_trips(landing.read_strict(spark, paths))


@dataclass
class AppendOutcome:
    loaded: list[str]
    failed: str | None
    reason: str | None


def append_landing_files(spark: SparkSession, paths: list[str], target_dir: str) -> AppendOutcome:
    """Append landing files one by one, in name order, to typed staging Parquet.

    Missing files are skipped.  All files are audited together in one pass
    (ragged lines and lost casts per file); then each good file is appended
    by itself until the first bad one, which loads nothing and stops the run.
    A rerun appends the same rows again, like the loader it replaces.
    """
    files = sorted(existing_files(spark, paths))
    if not files:
        return AppendOutcome([], None, None)
    status = {r["file_name"]: r for r in audit.file_audit(landing.read_auditing(spark, files)).collect()}
    loaded = []
    for path in files:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        st = status.get(name)
        if st is not None and not st["passed"]:
            reason = f"{st['ragged_rows']} ragged rows, {st['lost_cells']} lost casts"
            return AppendOutcome(loaded, path, reason)
        typed_from_csv(spark, [path]).write.mode("append").parquet(target_dir)
        loaded.append(path)
    return AppendOutcome(loaded, None, None)


def parquet_to_staging(spark: SparkSession, folder: str, layout: Layout) -> tuple[int, int]:
    """Replace staging with every typed Parquet file of a folder; returns (sent, in_target).

    Fails before touching staging when staging is not declared or the folder
    has no Parquet file.  A count mismatch after the load is only warned about.
    """
    if not catalog.table_exists(spark, STAGING_TABLE):
        raise StagingNotDeclared(f"{STAGING_TABLE} is not declared")
    if not parquet_files(spark, folder):
        raise NoParquetFiles(f"no .parquet file in {folder}")
    sent = reload_staging(spark, read_typed(spark, folder), layout)
    in_target = staging(spark).count()
    if sent != in_target:
        import warnings

        warnings.warn(f"staging holds {in_target} rows but {sent} were sent")
    return sent, in_target


def load_reconcile(spark: SparkSession, typed: DataFrame, layout: Layout) -> DataFrame:
    """Load into emptied staging and compare the rows sent with a recount of the target."""
    sent = reload_staging(spark, typed, layout)
    got = staging(spark).count()
    return spark.createDataFrame(
        [(sent, got, sent == got)], "rows_sent bigint, rows_in_target bigint, matches boolean"
    )


def checksums(typed: DataFrame) -> DataFrame:
    """One row: row count and the three checksum sums of typed trips."""
    return typed.agg(
        F.count(F.lit(1)).cast(SUM_MONEY).alias("row_count"),
        *[F.sum(c).cast(SUM_MONEY).alias(f"sum_{c}") for c in audit.CHECKSUM_COLUMNS],
    )


def checksum_reconcile(path_a: DataFrame, path_b: DataFrame) -> DataFrame:
    """Compare row count and three sums of two loads of the same files, measure by measure."""
    return compare_checksums(checksums(path_a), checksums(path_b))


def compare_checksums(sums_a: DataFrame, sums_b: DataFrame) -> DataFrame:
    """Compare two one-row :func:`checksums` frames; NULLs count as equal."""
    measures = ["row_count"] + [f"sum_{c}" for c in audit.CHECKSUM_COLUMNS]
    a = sums_a.unpivot([], measures, "measure", "path_a")
    b = sums_b.unpivot([], measures, "measure", "path_b")
    j = a.join(b, "measure")
    return j.select(
        "measure",
        F.col("path_a").cast(SUM_MONEY).alias("path_a"),
        F.col("path_b").cast(SUM_MONEY).alias("path_b"),
        F.col("path_a").eqNullSafe(F.col("path_b")).alias("equal"),
    )


def end_to_end_refresh(spark: SparkSession, paths: list[str], seeds: dict[str, DataFrame], layout: Layout,
                       fail_on_checks: bool = True) -> BuildResult:
    """One scheduled run for a month's landing files.

    Type and audit (a ragged line or lost cast stops the run before staging
    changes), replace staging, rebuild dim_date to cover staging and the
    existing fact, rebuild dim_time, append the fact past the high-water mark
    and run the 30 checks.  A failed step stops every later one, and a failed
    check fails the run after the report, unless ``fail_on_checks`` is off.
    """
    typed_dir = f"{layout.root}/typed/{layout.new_staging_version().rsplit('/', 1)[-1]}"
    type_landing_files(spark, paths, typed_dir)
    declare_staging(spark, layout)
    reload_staging(spark, read_typed(spark, typed_dir), layout)
    result = build_warehouse(spark, staging(spark), seeds, layout, cover_existing_fact=True, span=staged_span(spark))
    if fail_on_checks:
        result.raise_for_checks()
    return result

