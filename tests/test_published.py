"""Repairs of the fact, lasting trip keys, code lists from files, and reports from a built warehouse."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import codes
from tripyard import jobs
from tripyard.operators import incremental, reports
from tripyard.plans import warehouse
from tripyard.session import work_dir
from tripyard.sources.codes import InvalidCodes


@pytest.fixture(scope="module")
def built(spark, sf001):
    """A fact with an earlier build's trips and those appended past its mark."""
    w = jobs.Warehouse(spark, sf001)
    layout = warehouse.Layout(work_dir(spark, "published-test"))
    layout.trip_fact(spark).replace(w.prior_fact, "earlier")
    warehouse.append_fact(spark, w.staged, w.rate_codes, w.payment_types, layout)
    return w, layout


def test_trip_ids_are_unique_and_outlast_an_append(spark, built):
    w, layout = built
    grown = incremental.with_trip_ids(layout.trip_fact(spark).rows())
    before = incremental.with_trip_ids(w.prior_fact.repartition(5, "total_amount"))
    ids = grown.agg(F.count("*"), F.count("trip_id"), F.countDistinct("trip_id"), F.min("trip_id")).first()
    assert ids[0] == ids[1] == ids[2] and ids[3] > 0
    assert Counter(before.collect()) == Counter(grown.where("pickup_date_id <= 20210320").collect())


def test_backfill_adds_what_the_mark_skipped_once(spark, built):
    w, layout = built
    want = Counter(w.prior_fact.collect()) | Counter(w.fact.collect())  # the larger count of each row
    for _ in range(2):
        warehouse.backfill_fact(spark, w.staged, w.rate_codes, w.payment_types, layout)
        assert Counter(layout.trip_fact(spark).rows().collect()) == want


def test_reports_from_a_built_warehouse_equal_those_from_staging(spark, sf001):
    w = jobs.Warehouse(spark, sf001)
    layout = warehouse.Layout(work_dir(spark, "report-test"))
    seeds = {"dim_vendor": w.vendors, "dim_payment_type": w.payment_types, "dim_rate_code": w.rate_codes}
    warehouse.full_refresh(spark, w.staged, seeds, layout)
    built = warehouse.Published(spark, layout)
    rows = reports.dashboard(built.reports())
    assert not [f for f in rows.inputFiles() if "yellow_trips" in f]
    found = {(r.report, r.grp, r.measure): r.value for r in rows.collect()}
    assert found == {(r.report, r.grp, r.measure): r.value for r in reports.dashboard(reports.all_reports(w.fact, w.dim_time, w.payment_types, w.vendors)).collect()}
    for r in jobs.tip_by_vendor(spark, sf001).collect():
        assert found["tip_by_vendor", r.vendor_name, "avg_tip"] == Decimal(str(r.avg_tip))
    assert {g for report, g, _ in found if report == "rush_hour_impact"} == {"true", "false"}


def test_weeks_add_up_their_days(spark, sf001):
    want = {}
    for r in jobs.revenue_by_day(spark, sf001).collect():
        day = dt.datetime.strptime(str(r.pickup_date_id), "%Y%m%d").date()
        trips, revenue = want.get(day - dt.timedelta(days=day.weekday()), (0, None))
        total = revenue if r.revenue is None else r.revenue + (revenue or 0)
        want[day - dt.timedelta(days=day.weekday())] = (trips + r.trips, total)
    assert {r.week_start: (r.trips, r.revenue) for r in jobs.revenue_by_week(spark, sf001).collect()} == want


def _write(folder, name, text):
    (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder / f"{name}.csv")


def test_code_files_keep_names_and_refuse_bad_codes(spark, tmp_path):
    # Names made up for the test.
    names = {1: " Two,  parts ", 2: 'A "quoted"\r\nname', 3: "", 4: "Café", 5: "Café"}
    quoted = "".join(f'{k},"{v.replace(chr(34), chr(34) * 2)}"\n' for k, v in names.items())
    paths = {
        "dim_vendor": _write(tmp_path, "dim_vendor", "vendor_id,vendor_name\n" + quoted),
        "dim_payment_type": _write(tmp_path, "dim_payment_type", "payment_type_id,payment_name\n1,Card\n2,\n"),
        "dim_rate_code": _write(tmp_path, "dim_rate_code", "rate_code_id,rate_name\n1,Standard\n"),
    }
    layout = warehouse.Layout(work_dir(spark, "codes-test"))
    for _ in range(2):
        warehouse.publish_code_files(spark, paths, layout)
        found = {(r.seed, r.code): r["name"] for r in warehouse.published_codes(spark).collect()}
        assert {k[1]: v for k, v in found.items() if k[0] == "dim_vendor"} == names
        assert found["dim_payment_type", 2] == "" and len(found) == 8
    for bad in ("1,a\n1,b\n", ",a\n"):
        with pytest.raises(InvalidCodes):
            warehouse.publish_code_files(spark, paths | {"dim_rate_code": _write(tmp_path, "bad", "rate_code_id,rate_name\n" + bad)}, layout)
    assert warehouse.published_codes(spark).count() == 8
