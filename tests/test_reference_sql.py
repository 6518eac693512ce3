"""Each warehouse query against its reference SQL, run by DuckDB on the same tables."""

import pytest

from tests.conftest import assert_same_rows, duck
from tripyard import jobs
from tripyard.operators import reference_sql as ref

CASES = [
    (jobs.revenue_by_hour, ref.REVENUE_BY_HOUR),
    (jobs.trend_by_weekday, ref.TREND_BY_WEEKDAY),
    (jobs.payment_distribution, ref.PAYMENT_DISTRIBUTION),
    (jobs.share_of_total, ref.SHARE_OF_TOTAL),
    (jobs.tip_by_vendor, ref.TIP_BY_VENDOR),
    (jobs.rush_hour_impact, ref.RUSH_HOUR_IMPACT),
    (jobs.revenue_by_day, ref.REVENUE_BY_DAY),
    (jobs.pickup_grid_counts, ref.PICKUP_GRID_COUNTS),
    (jobs.high_water_skipped, ref.HIGH_WATER_SKIPPED),
    (jobs.date_bounds, ref.DATE_BOUNDS),
    (jobs.duplicate_trips, ref.DUPLICATE_TRIPS),
    (jobs.filter_distance, ref.FILTER_DISTANCE),
    (jobs.filter_fare, ref.FILTER_FARE),
    (jobs.filter_passengers, ref.FILTER_PASSENGERS),
    (jobs.filter_bbox, ref.FILTER_BBOX),
    (jobs.filter_chronology, ref.FILTER_CHRONOLOGY),
    (jobs.semi_known_codes, ref.SEMI_KNOWN_CODES),
    (jobs.table_row_counts, ref.TABLE_ROW_COUNTS),
    (jobs.fact_trips, ref.FACT_TRIPS),
    (jobs.warehouse_full_refresh, ref.FACT_TRIPS),
    (jobs.dim_date, ref.DIM_DATE),
    (jobs.dim_date_cover, ref.DIM_DATE_COVER),
    (jobs.join_time, ref.JOIN_TIME),
    (jobs.join_date, ref.JOIN_DATE),
    (jobs.join_payment, ref.JOIN_PAYMENT),
    (jobs.join_vendor, ref.JOIN_VENDOR),
    (jobs.join_role_playing, ref.JOIN_ROLE_PLAYING),
    (jobs.staging_rename, ref.STAGING_RENAME),
    (jobs.report_order, ref.REPORT_ORDER),
    (jobs.check_not_null, ref.CHECK_NOT_NULL),
    (jobs.check_unique, ref.CHECK_UNIQUE),
    (jobs.check_relationships, ref.CHECK_RELATIONSHIPS),
    (jobs.csv_profile, ref.CSV_PROFILE),
    (jobs.late_file_rows, ref.LATE_FILE_ROWS),
    (jobs.load_reconcile, ref.LOAD_RECONCILE),
    (jobs.staging_reload, ref.STAGED),
    (jobs.parquet_overwrite, ref.STAGED),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want)


def test_fact_row_count(spark, sf001):
    want = duck(sf001).execute(ref.FACT_ROW_COUNT).fetchone()[0]
    assert jobs.Warehouse(spark, sf001).fact.count() == want
