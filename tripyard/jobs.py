"""Ready-to-run jobs over a folder of warehouse tables.

Each function takes a SparkSession and the folder holding the tables
(``yellow_trips``, ``trip_lines``, ``fact_trips_prior``, the three code lists
and ``page_requests``, one Parquet file or folder each) and returns the
job's result as a DataFrame.  They are thin: all the work is in
``tripyard.operators``, ``tripyard.plans`` and ``tripyard.streaming``.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.keys import on_days
from tripyard.operators import (
    analytics, audit, cleaning, dimensions, forecast, incremental, inference, joins, listing, quality, reports,
)
from tripyard.plans import fact_loads, ingest, warehouse
from tripyard.session import work_dir
from tripyard.sources import jdbc, landing, parquet, tables


class Warehouse:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def staged(self) -> DataFrame:
        return tables.staged_trips(self.spark, self.folder)

    @cached_property
    def prior_fact(self) -> DataFrame:
        return tables.prior_fact(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.landing_lines(self.spark, self.folder)

    @cached_property
    def rate_codes(self) -> DataFrame:
        return tables.code_list(self.spark, self.folder, "dim_rate_code")

    @cached_property
    def payment_types(self) -> DataFrame:
        return tables.code_list(self.spark, self.folder, "dim_payment_type")

    @cached_property
    def vendors(self) -> DataFrame:
        return tables.code_list(self.spark, self.folder, "dim_vendor")

    @cached_property
    def page_requests(self) -> DataFrame:
        return tables.read_table(self.spark, self.folder, "page_requests")

    @cached_property
    def fact(self) -> DataFrame:
        """The trip fact of a full build from staging."""
        return cleaning.fact_trips(self.staged, self.rate_codes, self.payment_types)

    def fact_of_days(self, first: int | None, last: int | None) -> DataFrame:
        """The fact's trips of some pickup days, reading only these days' part of staging."""
        days = self.staged.where(on_days(cleaning.PICKUP, first, last))
        return cleaning.fact_trips(days, self.rate_codes, self.payment_types)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.spark)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.staged)


# Reports ------------------------------------------------------------------


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.revenue_by_hour(w.fact, w.dim_time)


def trend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.trend_by_weekday(w.fact)


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.payment_distribution(w.fact, w.payment_types)


def tip_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.tip_by_vendor(w.fact, w.vendors)


def rush_hour_impact(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.rush_hour_impact(w.fact, w.dim_time)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.share_of_total(Warehouse(spark, folder).fact)


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_day(Warehouse(spark, folder).fact)


def revenue_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_week(Warehouse(spark, folder).fact)


def warehouse_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """All five reports over the fact of an earlier build, as it stands."""
    w = Warehouse(spark, folder)
    return reports.dashboard(reports.all_reports(w.prior_fact, w.dim_time, w.payment_types, w.vendors))


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.report_order(
        {
            "revenue_by_hour": (reports.revenue_by_hour(w.fact, w.dim_time), "hour", [F.col("hour")]),
            "trend_by_weekday": (
                reports.trend_by_weekday(w.fact),
                "day_of_week",
                [F.col("day_of_week")],
            ),
            "payment_distribution": (
                reports.payment_distribution(w.fact, w.payment_types),
                "payment_name",
                [F.col("trips").desc(), F.col("payment_name")],
            ),
            "tip_by_vendor": (
                reports.tip_by_vendor(w.fact, w.vendors),
                "vendor_name",
                [F.col("avg_tip").desc_nulls_first(), F.col("vendor_name")],
            ),
            "rush_hour_impact": (
                reports.rush_hour_impact(w.fact, w.dim_time),
                "is_rush_hour",
                [F.col("is_rush_hour").desc()],
            ),
        }
    )


# Joins --------------------------------------------------------------------


def join_time(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return joins.join_time(w.fact, w.dim_time)


def join_date(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return joins.join_date(w.fact, w.dim_date)


def join_payment(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return joins.join_payment(w.fact, w.payment_types)


def join_vendor(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return joins.join_vendor(w.fact, w.vendors)


def join_role_playing(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return joins.join_role_playing(w.fact, w.dim_date, w.dim_time)


# Staging models and keys ----------------------------------------------------


def staging_rename(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.staging_rename(Warehouse(spark, folder).staged)


def date_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    k = cleaning.keyed(Warehouse(spark, folder).staged)
    return k.select(
        cleaning.PICKUP, cleaning.DROPOFF, "pickup_date_id", "pickup_time_id", "dropoff_date_id", "dropoff_time_id"
    )


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    k = cleaning.keyed(Warehouse(spark, folder).staged)
    return k.select(cleaning.PICKUP, cleaning.DROPOFF, "trip_duration_min")


def fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fact_projection(Warehouse(spark, folder).staged)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dim_date


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_time(spark)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.date_bounds(Warehouse(spark, folder).staged)


def dim_date_cover(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return dimensions.dim_date_cover(spark, w.staged, w.prior_fact)


def duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_trips(Warehouse(spark, folder).staged)


# Filters and the fact -------------------------------------------------------


def _staged_where(spark: SparkSession, folder: str, rule) -> DataFrame:
    return Warehouse(spark, folder).staged.where(rule())


def filter_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_where(spark, folder, cleaning.distance_ok)


def filter_fare(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_where(spark, folder, cleaning.fare_ok)


def filter_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_where(spark, folder, cleaning.passengers_ok)


def filter_bbox(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_where(spark, folder, cleaning.bbox_ok)


def filter_chronology(spark: SparkSession, folder: str) -> DataFrame:
    return _staged_where(spark, folder, cleaning.chronology_ok)


def filter_duration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.short_trips(Warehouse(spark, folder).fact)


def semi_known_codes(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return cleaning.known_codes(w.staged, w.rate_codes, w.payment_types)


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact, write it partitioned by pickup day to a fresh work folder, read it back."""
    w = Warehouse(spark, folder)
    out = work_dir(spark, "fact_trips")
    fact_loads.write_days(w.fact, out)
    return fact_loads.read_days(spark, out)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected staged trips to a fresh work folder and read them back."""
    w = Warehouse(spark, folder)
    out = work_dir(spark, "rejected_trips")
    warehouse.write_rejected(cleaning.rejected_trips(w.staged, w.rate_codes, w.payment_types), out)
    return spark.read.parquet(out)


def rule_break_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return cleaning.rule_break_counts(w.staged, w.rate_codes, w.payment_types)


# Quality checks -------------------------------------------------------------


def _dims(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "dim_date": w.dim_date,
        "dim_time": w.dim_time,
        "dim_vendor": w.vendors,
        "dim_payment_type": w.payment_types,
        "dim_rate_code": w.rate_codes,
    }


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return quality.check_not_null(w.fact, _dims(w))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_dims(Warehouse(spark, folder)))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return quality.check_relationships(w.fact, _dims(w))


def _rule_check(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return quality.failing_rows(cleaning.fact_projection(Warehouse(spark, folder).staged), name)


def check_distance(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_check(spark, folder, "distance")


def check_fare(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_check(spark, folder, "fare")


def check_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_check(spark, folder, "passengers")


def check_bbox(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_check(spark, folder, "bbox")


def check_duration(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_check(spark, folder, "duration")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 30 checks after a full build written to a fresh work folder.

    The run fails when a check does; the report is returned either way.
    """
    w = Warehouse(spark, folder)
    layout = warehouse.Layout(work_dir(spark, "quality_report"))
    result = warehouse.full_refresh(spark, w.staged, _seeds(w), layout)
    try:
        rows = result.raise_for_checks()
    except quality.QualityCheckFailed as failed:
        logging.getLogger(__name__).warning("%s", failed)
        rows = failed.rows
    return spark.createDataFrame(rows, result.checks.schema)


# Listings -------------------------------------------------------------------

# The sample listing request: vendor 2, card payments, April 2021.
SAMPLE_FILTER = {"vendor_id": 2, "payment_type_id": 1, "pickup_date_from": 20210401, "pickup_date_to": 20210430}
# The sample page: vendor 2 on 2021-04-17, the busiest day, page of 500 after 1000 rows.
SAMPLE_PAGE = {"vendor_id": 2, "pickup_date_from": 20210417, "pickup_date_to": 20210417, "limit": 500, "offset": 1000}


def trips_filter(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of_days(SAMPLE_FILTER["pickup_date_from"], SAMPLE_FILTER["pickup_date_to"])
    return listing.trips_filter(fact, **SAMPLE_FILTER)


def trips_page(spark: SparkSession, folder: str) -> DataFrame:
    fact = Warehouse(spark, folder).fact_of_days(SAMPLE_PAGE["pickup_date_from"], SAMPLE_PAGE["pickup_date_to"])
    return listing.trips_page(fact, **SAMPLE_PAGE)


def trips_page_batch(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return listing.pages(w.fact, w.page_requests)


def trips_page_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return listing.rejection(Warehouse(spark, folder).page_requests)


# Analytics ------------------------------------------------------------------


def pickup_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pickup_grid_counts(Warehouse(spark, folder).fact)


def trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return analytics.trip_duration_quantiles(w.fact, w.dim_time)


def fare_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fare_rate_fit(Warehouse(spark, folder).fact)


def pickup_zone_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pickup_zone_clusters(Warehouse(spark, folder).fact)


# The first day of the week that is forecast.
FORECAST_FROM = dt.date(2021, 5, 25)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(Warehouse(spark, folder).fact, FORECAST_FROM)


# Landing text audit ----------------------------------------------------------


def typed_cast(spark: SparkSession, folder: str) -> DataFrame:
    return audit.typed_lines(Warehouse(spark, folder).lines)


def cast_loss_flags(spark: SparkSession, folder: str) -> DataFrame:
    raw = landing.raw_rows_from_lines(Warehouse(spark, folder).lines, keep=["line_id"])
    return audit.cast_loss_flags(raw)


def audit_checksum(spark: SparkSession, folder: str) -> DataFrame:
    raw = landing.raw_rows_from_lines(Warehouse(spark, folder).lines, keep=[])
    return audit.audit_checksum(raw)


def cast_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Try to write the typed landing lines; what the casts lost when the gate refuses, else no row."""
    raw = landing.raw_rows_from_lines(Warehouse(spark, folder).lines, keep=[])
    lost: list[tuple[str, int]] = []
    try:
        ingest.write_gated(raw, work_dir(spark, "gated"))
    except audit.CastGateFailed as refused:
        lost = refused.lost
    return spark.createDataFrame(lost, "column string, lost bigint")


def late_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = landing.raw_rows_from_lines(Warehouse(spark, folder).lines, keep=["file_name"])
    return audit.late_file_rows(raw)


def csv_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.csv_profile(Warehouse(spark, folder).lines)


def landing_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return inference.column_types(Warehouse(spark, folder).lines)


# Incremental builds ---------------------------------------------------------


def filter_high_water(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return incremental.filter_high_water(w.staged, incremental.high_water_mark(w.prior_fact))


def high_water_skipped(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    mark = incremental.high_water_mark(w.prior_fact)
    return incremental.skipped_by_day(w.staged, w.rate_codes, w.payment_types, mark)


def _seeds(w: Warehouse) -> dict[str, DataFrame]:
    return {"dim_vendor": w.vendors, "dim_payment_type": w.payment_types, "dim_rate_code": w.rate_codes}


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    layout = warehouse.Layout(work_dir(spark, "full_refresh"))
    return warehouse.full_refresh(spark, w.staged, _seeds(w), layout).fact


def seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three code lists in dwh; one row per (seed, code, name)."""
    w = Warehouse(spark, folder)
    layout = warehouse.Layout(work_dir(spark, "seeds"))
    warehouse.publish_seeds(spark, _seeds(w), layout)
    return warehouse.published_codes(spark)


def layer_materialize(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    layout = warehouse.Layout(work_dir(spark, "layers"))
    return warehouse.materialize_layers(spark, w.staged, _seeds(w), layout)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return warehouse.table_row_counts(w.staged, w.fact, w.dim_date, w.dim_time)


# Staging loads ----------------------------------------------------------------


def staging_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload staging from typed trips twice; staging holds the rows once."""
    w = Warehouse(spark, folder)
    layout = warehouse.Layout(work_dir(spark, "staging_reload"))
    warehouse.declare_staging(spark, layout)
    warehouse.reload_staging(spark, w.staged, layout)
    warehouse.reload_staging(spark, w.staged, layout)
    return warehouse.staging(spark)


def load_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    layout = warehouse.Layout(work_dir(spark, "load_reconcile"))
    warehouse.declare_staging(spark, layout)
    return ingest.load_reconcile(spark, w.staged, layout)


def parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed trips twice to one folder in at most 8 files; read the folder back."""
    w = Warehouse(spark, folder)
    out = work_dir(spark, "typed")
    parquet.write_typed(w.staged, out, 8)
    parquet.write_typed(w.staged, out, 8)
    return parquet.read_typed(spark, out)


def jdbc_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed trips into an embedded, in-process Derby table in batches; read it back."""
    w = Warehouse(spark, folder)
    db = work_dir(spark, "derby").replace("file:", "")
    url = f"jdbc:derby:{db};create=true"
    jdbc.bulk_load(w.staged, url, "yellow_trips")
    jdbc.bulk_load(w.staged, url, "yellow_trips")
    return jdbc.read_back(spark, url, "yellow_trips")
