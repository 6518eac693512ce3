"""Landing CSV reads, the typing gate and the streaming ingest, on small files the tests write."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripyard.operators import audit
from tripyard.plans import ingest, warehouse
from tripyard.sources import landing
from tests.rows import codes

# Made-up landing lines for the tests: a header, a good trip, and variants.
HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
          "pickup_latitude,RatecodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,"
          "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount")
GOOD = "1,2016-01-15 08:30:00,2016-01-15 08:45:30,1,2.50,-73.9850000,40.7580000,1,N,-73.9680000,40.7850000,1,12.00,0.50,0.50,2.00,0.00,0.30,15.30"
QUOTED = GOOD.replace(",N,", ',"N",')
LOSSY = GOOD.replace(",1,2.50,", ",1e2,2.50,")
SHORT = ",".join(GOOD.split(",")[:18])


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def test_strict_read_binds_by_position(spark, folder):
    p1 = _write(folder, "a.csv", [HEADER, GOOD, "", QUOTED, GOOD])
    p2 = _write(folder, "b.csv", [HEADER.replace("RatecodeID", "RateCodeID"), GOOD])
    rows = landing.read_strict(spark, [p1, p2]).collect()
    assert len(rows) == 4
    assert {r.store_and_fwd_flag for r in rows} == {"N"}
    assert {r.RatecodeID for r in rows} == {"1"}


def test_strict_read_fails_on_ragged_line_even_for_one_column(spark, folder):
    p = _write(folder, "a.csv", [HEADER, GOOD, SHORT])
    with pytest.raises(landing.MalformedLanding):
        landing.validate_strict(spark, [p])
    with pytest.raises(Exception):
        landing.read_strict(spark, [p]).select("VendorID").collect()


def test_gate_refuses_lossy_file_and_writes_nothing(spark, folder):
    p = _write(folder, "a.csv", [HEADER, GOOD, LOSSY])
    out = os.path.join(folder, "typed")
    with pytest.raises(audit.CastGateFailed) as err:
        ingest.type_landing_files(spark, [p], out)
    assert err.value.lost == [("passenger_count", 1)]
    assert not os.path.exists(out)


def test_typing_job_writes_at_most_eight_files(spark, folder):
    p = _write(folder, "a.csv", [HEADER] + [GOOD] * 50)
    out = os.path.join(folder, "typed")
    row = ingest.type_landing_files(spark, [p], out, max_files=8)
    assert row.row_count == 50
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) <= 8


def test_append_stops_at_first_bad_file(spark, folder):
    a = _write(folder, "m1.csv", [HEADER, GOOD, GOOD])
    b = _write(folder, "m2.csv", [HEADER, LOSSY])
    c = _write(folder, "m3.csv", [HEADER, GOOD])
    target = os.path.join(folder, "staging")
    outcome = ingest.append_landing_files(spark, [c, b, a, os.path.join(folder, "missing.csv")], target)
    assert outcome.loaded == [a] and outcome.failed == b
    assert spark.read.parquet(target).count() == 2


def test_monthly_refresh_loads_checks_and_appends(spark, folder):
    rates, pays, vendors = codes(spark)
    seeds = {"dim_vendor": vendors, "dim_payment_type": pays, "dim_rate_code": rates}
    layout = warehouse.Layout(os.path.join(folder, "refresh"))
    late = GOOD.replace("2016-01-15", "2016-01-14")
    first, second = (_write(folder, name, [HEADER, *lines]) for name, lines in (("m1.csv", [GOOD, GOOD]), ("m2.csv", [GOOD.replace("2016-01-15", "2016-02-03"), late])))
    result = ingest.end_to_end_refresh(spark, [first], seeds, layout)
    assert result.fact.count() == 2 and result.mark == 0 and all(r.passed for r in result.checks.collect())
    result = ingest.end_to_end_refresh(spark, [second], seeds, layout)
    assert sorted(r.pickup_date_id for r in result.fact.collect()) == [20160115, 20160115, 20160203] and result.skipped == 1
    assert all(r.passed for r in result.checks.collect()) and warehouse.staging(spark).count() == 2
    assert spark.table("dwh.dim_date").agg(F.min("date_id"), F.max("date_id")).first() == (20160114, 20160203)
    bad = _write(folder, "m3.csv", [HEADER, SHORT])
    with pytest.raises(Exception):
        ingest.end_to_end_refresh(spark, [bad], seeds, layout)
    assert warehouse.staging(spark).count() == 2 and spark.table("dwh.fact_trips").count() == 3


def test_lines_split_like_the_csv_reader(spark):
    lines = spark.createDataFrame(
        [(1, "f.csv", 1, HEADER), (2, "f.csv", 2, QUOTED), (3, "f.csv", 3, "  "), (4, "f.csv", 4, SHORT), (5, "f.csv", 5, GOOD + ",x")],
        "line_id bigint, file_name string, line_no bigint, line string",
    )
    raw = landing.raw_rows_from_lines(lines).collect()
    assert [r.line_id for r in raw] == [2]
    assert raw[0].store_and_fwd_flag == "N"
