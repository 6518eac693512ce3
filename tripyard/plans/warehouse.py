"""Warehouse builds: code lists, generated dimensions, the fact, and checks.

Layout under one root folder (all Parquet)::

    staging/yellow_trips/v-<id>    typed staging, one folder per load
    dwh/<dimension>/v-<id>         code lists, dim_date and dim_time, one folder per build
    dwh/fact_trips, dwh_loads      the trip fact (see :mod:`tripyard.plans.fact_loads`)
    dwh/rejected_trips             quarantine, partitioned by pickup_date_id

Every table is written to a new folder before its name points there, so readers
never meet a half-written table, and a table may be built from itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.keys import date_id_sql, duration_minutes_sql, on_days, time_id_sql
from tripyard.operators import cleaning, dimensions, incremental, quality, reports
from tripyard.plans.fact_loads import TripFact
from tripyard.schemas import SEED_TABLES, STAGED_COLUMNS, STAGED_SCHEMA, seed_schema
from tripyard.sources import catalog, codes


@dataclass(frozen=True)
class Layout:
    root: str

    def dwh(self, name: str) -> str:
        return f"{self.root}/dwh/{name}"

    @property
    def staging_base(self) -> str:
        return f"{self.root}/staging/yellow_trips"

    def new_staging_version(self) -> str:
        return f"{self.staging_base}/v-{uuid.uuid4().hex[:12]}"

    def trip_fact(self, spark: SparkSession) -> TripFact:
        return TripFact(spark, self.root)


def write_rejected(rejected: DataFrame, folder: str) -> None:
    """Quarantine rejected staged trips with their reasons."""
    rejected.write.mode("overwrite").parquet(folder)


def _publish(spark: SparkSession, rows: DataFrame, layout: Layout, name: str) -> DataFrame:
    """Replace a small table of ``dwh``; returns it read by name."""
    catalog.ensure_namespace(spark, "dwh", f"{layout.root}/dwh")
    folder = f"{layout.dwh(name)}/v-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    catalog.publish_table(spark, "dwh", name, folder)
    return spark.table(f"dwh.{name}")


def publish_seeds(spark: SparkSession, seeds: dict[str, DataFrame], layout: Layout) -> dict[str, DataFrame]:
    """Publish the three code lists with their declared types in ``dwh``."""
    typed = lambda name: seeds[name].select(*[F.col(f.name).cast(f.dataType) for f in seed_schema(name).fields])
    return {name: _publish(spark, typed(name).coalesce(1), layout, name) for name in SEED_TABLES}


def publish_code_files(spark: SparkSession, paths: dict[str, str], layout: Layout) -> dict[str, DataFrame]:
    """Replace the published code lists by those in CSV files; bad codes in any list leave all as they are."""
    lists = {name: codes.checked_codes(codes.read_code_list(spark, paths[name], name)) for name in SEED_TABLES}
    return publish_seeds(spark, lists, layout)


def publish_dimensions(spark: SparkSession, dim_date: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """Replace dim_date and dim_time in ``dwh``."""
    return {
        "dim_date": _publish(spark, dim_date, layout, "dim_date"),
        "dim_time": _publish(spark, dimensions.dim_time(spark), layout, "dim_time"),
    }


def cover_fact_days(spark: SparkSession, layout: Layout) -> None:
    """Publish a dim_date that has every day named by a key of the fact; the days come from stored counts."""
    _publish(spark, dimensions.dim_date_between(spark, *layout.trip_fact(spark).date_span()), layout, "dim_date")


@dataclass
class BuildResult:
    fact: DataFrame
    checks: DataFrame
    mark: int
    skipped: int

    def raise_for_checks(self) -> list:
        """Collect the check report and fail when any check failed (after the write)."""
        return quality.enforce(self.checks)


def append_fact(spark: SparkSession, staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame,
                layout: Layout) -> tuple[int, int]:
    """Append valid staged trips past the high-water mark; returns (mark, valid rows skipped).

    The mark is read before anything is written.  No merge, no deduplication:
    a rerun adds nothing unless a row lies past the new mark.
    """
    fact = layout.trip_fact(spark)
    mark = fact.mark()
    skipped = incremental.skipped_by_day(staged, rate_codes, payment_types, mark).agg(
        F.coalesce(F.sum("skipped"), F.lit(0)).alias("n")
    ).first()["n"]
    fact.add(incremental.new_fact_rows(staged, rate_codes, payment_types, mark), f"after-{mark}")
    return mark, int(skipped)


def backfill_fact(spark: SparkSession, staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame,
                  layout: Layout) -> None:
    """Append the valid staged trips that the fact lacks, whatever their day.

    Repairs what the high-water mark skipped.  Trips already loaded are not
    doubled, repeats in staging stay repeats, and a second run adds nothing.
    """
    fact = layout.trip_fact(spark)
    valid = cleaning.fact_trips(staged, rate_codes, payment_types)
    missing = incremental.missing_trips(fact.rows(), valid, incremental.pickup_days(staged))
    fact.add(missing, f"backfill-{uuid.uuid4().hex[:12]}")


def reissue_days(spark: SparkSession, staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame,
                 layout: Layout, first: int, last: int) -> None:
    """Replace the fact's trips of a span of pickup days, both included, by the valid staged ones.

    Only the pickup day decides.  Other days stay as they are, and a day without
    valid staged trips is empty afterwards.
    """
    days = staged.where(on_days(cleaning.PICKUP, first, last))
    layout.trip_fact(spark).replace(cleaning.fact_trips(days, rate_codes, payment_types), "reissue", (first, last))


class Published:
    """The tables of a built warehouse by name, to report from without going back to staging."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.trip_fact = layout.trip_fact(spark)
        self.fact = self.trip_fact.rows()
        self.vendors, self.payment_types, self.rate_codes, self.dim_date, self.dim_time = (
            spark.table(f"dwh.{name}") for name in ("dim_vendor", "dim_payment_type", "dim_rate_code", "dim_date", "dim_time")
        )

    def reports(self) -> dict[str, DataFrame]:
        """The five reports, made from stored totals; no trip is read."""
        return reports.reports_from_totals(self.trip_fact.totals(), self.dim_time, self.payment_types, self.vendors)


def published_codes(spark: SparkSession) -> DataFrame:
    """The published code lists as one table: seed, code and name."""
    parts = [
        spark.table(f"dwh.{name}").select(F.lit(name).alias("seed"), F.col(key).alias("code"), F.col(label).alias("name"))
        for name, (key, label) in SEED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_checks(spark: SparkSession, layout: Layout, dims: dict[str, DataFrame]) -> DataFrame:
    """The 30 checks of the written warehouse, from counts kept with each load; no trip is read again."""
    return quality.report_from_counts(layout.trip_fact(spark).key_counts(), dims)


def build_warehouse(spark: SparkSession, staged: DataFrame, seeds: dict[str, DataFrame], layout: Layout,
                    cover_existing_fact: bool = False, span: tuple | None = None) -> BuildResult:
    """Seeds, dimensions, an incremental fact append, then all checks.

    dim_date covers all staged timestamps; ``span``, their first and last day, saves
    looking for them.  With ``cover_existing_fact`` it also covers the days already
    in the fact, so staging one new month never orphans older keys.
    """
    lists = publish_seeds(spark, seeds, layout)
    span = span or dimensions.collect_bounds(dimensions.date_bounds(staged))
    if cover_existing_fact:
        span = dimensions.widen(span, layout.trip_fact(spark).date_span())
    dims = publish_dimensions(spark, dimensions.dim_date_between(spark, *span), layout)
    mark, skipped = append_fact(spark, staged, lists["dim_rate_code"], lists["dim_payment_type"], layout)
    return BuildResult(layout.trip_fact(spark).rows(), run_checks(spark, layout, dims | lists), mark, skipped)


def full_refresh(spark: SparkSession, staged: DataFrame, seeds: dict[str, DataFrame], layout: Layout) -> BuildResult:
    """Rebuild dim_date, dim_time and the whole fact from staging, discarding the earlier fact."""
    lists = publish_seeds(spark, seeds, layout)
    dims = publish_dimensions(spark, dimensions.dim_date(spark, staged), layout)
    fact = layout.trip_fact(spark)
    fact.replace(cleaning.fact_trips(staged, lists["dim_rate_code"], lists["dim_payment_type"]), "refresh")
    return BuildResult(fact.rows(), run_checks(spark, layout, dims | lists), 0, 0)


def table_row_counts(staged: DataFrame, fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """One labelled row count per table, all computed in one job."""
    parts = [
        ("staging.yellow_trips", staged),
        ("dwh.fact_trips", fact),
        ("dwh.dim_date", dim_date),
        ("dwh.dim_time", dim_time),
    ]
    out = None
    for label, df in parts:
        one = df.agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


# Staging --------------------------------------------------------------------

STAGING_TABLE = "staging.yellow_trips"
# Kept with the staging table: the first and last day among its timestamps.
DAY_PROPERTIES = ["min_date", "max_date"]


def declare_staging(spark: SparkSession, layout: Layout) -> str:
    """Create the staging namespace and an empty typed staging table if missing."""
    catalog.ensure_namespace(spark, "staging", f"{layout.root}/staging")
    if not catalog.table_exists(spark, STAGING_TABLE):
        first = layout.new_staging_version()
        spark.createDataFrame([], STAGED_SCHEMA).write.mode("overwrite").parquet(first)
        catalog.publish_table(spark, "staging", "yellow_trips", first)
    return STAGING_TABLE


class StagingNotDeclared(RuntimeError):
    """Raised when a loader finds no staging table to load into."""


def reload_staging(spark: SparkSession, typed: DataFrame, layout: Layout) -> int:
    """Replace staging's content with ``typed``; returns the rows sent.

    The new rows are written to a fresh version folder and the table is then
    repointed at it, so a failed read or write leaves the old content in
    place, and a rerun gives the same table.  The first and last day among the
    timestamps are observed on the way and kept with the table.
    """
    if not catalog.table_exists(spark, STAGING_TABLE):
        raise StagingNotDeclared(f"{STAGING_TABLE} is not declared")
    missing = [c for c in STAGED_COLUMNS if c not in typed.columns]
    if missing:
        raise ValueError(f"source lacks staged columns: {missing}")
    target = layout.new_staging_version()
    obs = Observation("staging_load")
    out = typed.select(*[F.col(f.name).cast(f.dataType) for f in STAGED_SCHEMA.fields]).observe(
        obs, F.count(F.lit(1)).alias("rows"), *dimensions.bounds_of_dates()
    )
    out.write.mode("errorifexists").parquet(target)
    seen = obs.get
    days = {name: str(seen[name] or "") for name in DAY_PROPERTIES}
    catalog.publish_table(spark, "staging", "yellow_trips", target, days)
    return int(seen["rows"])


def staged_span(spark: SparkSession) -> tuple[dt.date | None, dt.date | None] | None:
    """The first and last day in staging, as observed when it was loaded; None if it never was."""
    days = [catalog.table_property(spark, STAGING_TABLE, name) for name in DAY_PROPERTIES]
    return None if None in days else tuple(dt.date.fromisoformat(d) if d else None for d in days)


def staging(spark: SparkSession) -> DataFrame:
    return spark.table(STAGING_TABLE).select(*STAGED_COLUMNS)


# Published layers -----------------------------------------------------------


def _stg_sql() -> str:
    cols = [c if c != "payment_type" else "payment_type AS payment_type_id" for c in STAGED_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {STAGING_TABLE}"


def _keyed_sql() -> str:
    p, d = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    staged = [c if c != "payment_type" else "payment_type_id" for c in STAGED_COLUMNS if c != "store_and_fwd_flag"]
    keys = [
        f"{date_id_sql(p)} AS pickup_date_id",
        f"{time_id_sql(p)} AS pickup_time_id",
        f"{date_id_sql(d)} AS dropoff_date_id",
        f"{time_id_sql(d)} AS dropoff_time_id",
        f"{duration_minutes_sql(p, d)} AS trip_duration_min",
    ]
    return f"SELECT {', '.join(staged + keys)} FROM staging_dbt.stg_yellow_trips"


def materialize_layers(spark: SparkSession, staged: DataFrame, seeds: dict[str, DataFrame], layout: Layout) -> DataFrame:
    """Publish every model layer in its namespace; returns (namespace, name, kind) per relation.

    staging_dbt.stg_yellow_trips and intermediate.int_yellow_trips_keyed are
    views (they follow staging at query time); the dimensions, code lists and
    fact are tables in dwh.
    """
    declare_staging(spark, layout)
    reload_staging(spark, staged, layout)
    catalog.ensure_namespace(spark, "staging_dbt", f"{layout.root}/staging_dbt")
    catalog.ensure_namespace(spark, "intermediate", f"{layout.root}/intermediate")
    catalog.publish_view(spark, "staging_dbt", "stg_yellow_trips", _stg_sql())
    catalog.publish_view(spark, "intermediate", "int_yellow_trips_keyed", _keyed_sql())
    build_warehouse(spark, staging(spark), seeds, layout, span=staged_span(spark))
    rows = []
    for ns in ("staging_dbt", "intermediate", "dwh"):
        for t in spark.catalog.listTables(ns):
            if not t.isTemporary:  # a session's own views are listed in every namespace
                rows.append((ns, t.name, "view" if t.tableType == "VIEW" else "table"))
    schema = "namespace string, name string, kind string"
    return spark.createDataFrame(sorted(rows), schema)
