"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs on rows."""

import pytest

from tripyard import jobs


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.revenue_by_hour, jobs.tip_by_vendor, jobs.rush_hour_impact, jobs.join_role_playing])
def test_report_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    assert "GreaterThan(trip_distance,0.00)" in plan and "LessThan(trip_distance,100.00)" in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.revenue_by_hour(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "trip_distance" in line]
    assert scans and all("store_and_fwd_flag" not in s and "tip_amount" not in s for s in scans)


def test_page_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.trips_page(spark, sf001))
    scans = [s for s in plan.split("\n\n") if "Scan parquet" in s and "trip_distance" in s]
    assert 1 <= len(scans) <= 2
    for scan in scans:
        assert "EqualTo(vendor_id,2)" in scan and "GreaterThanOrEqual(tpep_pickup_datetime,2021-04-17T00:00" in scan
