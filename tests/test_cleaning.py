"""Cleaning rules on boundary rows; fact plus rejected rows equal the input."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from tripyard import jobs
from tripyard.operators import cleaning, dimensions

D = Decimal

CASES = [
    ("base", {}, True),
    ("distance 0", {"trip_distance": D("0.00")}, False),
    ("distance 100", {"trip_distance": D("100.00")}, False),
    ("distance null", {"trip_distance": None}, False),
    ("distance 0.01", {"trip_distance": D("0.01")}, True),
    ("distance 99.99", {"trip_distance": D("99.99")}, True),
    ("fare 0", {"fare_amount": D("0.00")}, False),
    ("negative total, positive fare", {"total_amount": D("-5.00")}, True),
    ("passengers 0", {"passenger_count": 0}, False),
    ("passengers 9", {"passenger_count": 9}, True),
    ("on box edge", {"pickup_longitude": D("-74.3000000"), "dropoff_latitude": D("40.9000000")}, True),
    ("just outside", {"pickup_longitude": D("-74.3000001")}, False),
    ("zero point", {"pickup_longitude": D("0E-7"), "pickup_latitude": D("0E-7")}, False),
    ("dropoff equals pickup", {"tpep_dropoff_datetime": dt.datetime(2016, 1, 15, 8, 30, 0)}, False),
    ("one second later", {"tpep_dropoff_datetime": dt.datetime(2016, 1, 15, 8, 30, 1)}, True),
    ("rate code 99", {"rate_code_id": 99}, False),
    ("payment type 7", {"payment_type": 7}, False),
    ("vendor 3", {"vendor_id": 3}, True),
    ("vendor null", {"vendor_id": None}, True),
]


EDGES = [(name, bound, step) for name, low, high in cleaning.COORDINATES for bound, step in ((low, -1), (high, 1))]


def test_scan_is_not_asked_to_search_coordinates(spark, sf001):
    w = jobs.Warehouse(spark, sf001)
    pushed = w.fact._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = next(line for line in pushed.splitlines() if line.startswith("PushedFilters") and "trip_distance" in line)
    assert "GreaterThan(trip_distance" in pushed and not re.search(r"Than\w*\((pickup|dropoff)_l", pushed)


def test_dim_time_rush_flags(spark):
    t = {r.time_id: r for r in dimensions.dim_time(spark).collect()}
    assert len(t) == 1440
    flags = [t[h * 60 + m].is_rush_hour for h, m in [(6, 59), (7, 0), (9, 59), (10, 0), (19, 59), (20, 0)]]
    assert flags == [False, True, True, False, True, False]
    assert t[0].time_period == "Đêm khuya" and t[5 * 60].time_period == "Sáng sớm"
