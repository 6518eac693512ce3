"""Column types and first values of landing files against a plain reading of the lines, and the demand forecast."""

import csv
import datetime as dt
import re

import pytest

from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.operators import forecast, inference
from tripyard.sources import tables

SCHEMA = "file_name string, line_no long, line string"


def is_timestamp(text):
    try:
        return len(text) == 19 and bool(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return False


def narrowest(values):
    texts = [v.strip(" ") for v in values if v.strip(" ")]
    fits = {
        "int": lambda t: re.fullmatch(r"[+-]?[0-9]+", t) and -(1 << 63) <= int(t) < 1 << 63,
        "decimal": lambda t: re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t),
        "timestamp": is_timestamp,
    }
    return next((kind for kind, fit in fits.items() if texts and all(map(fit, texts))), "string")


def expected(lines):
    files = {}
    for name, number, line in sorted(lines):
        files.setdefault(name, []).append((number, line))
    for name, numbered in files.items():
        header = next(csv.reader([numbered[0][1]]))
        rows = [next(csv.reader([line])) for number, line in numbered if number != 1 and line.strip(" ")]
        for i, column in enumerate(header):
            values = [r[i] if i < len(r) else "" for r in rows]
            yield name, i + 1, column, narrowest(values), tuple(v or None for v in values[:5])


def found(df):
    return sorted((*r[:4], tuple(r.first_values)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_types_equal_a_plain_reading(spark, data_root, folder):
    lines = tables.landing_lines(spark, f"{data_root}/{folder}").select("file_name", "line_no", "line")
    assert found(inference.column_types(lines)) == sorted(expected([tuple(r) for r in lines.distinct().collect()]))


def test_types_widen_and_headers_decide_the_columns(spark):
    # Made-up lines: blank ones first, a short one, one that is too long, and values at the edge of each type.
    text = ["a,b,c,d,e,f", "", "  ", "1, 2 ,2021-01-31 10:00:00,,x,9223372036854775807", '"1,5",1e2,2021-01-31 10:00:00', "3,.5,,,,1,extra"]
    more = ["a,B", "1,2021-02-30 10:00:00", "9223372036854775808,2021-02-28 10:00:00"]
    lines = [("f.csv", i + 1, line) for i, line in enumerate(text)] + [("g.csv", i + 1, line) for i, line in enumerate(more)] + [("h.csv", 1, "only")]
    got = found(inference.column_types(spark.createDataFrame(lines, SCHEMA)))
    assert got == sorted(expected(lines))
    assert [r[3] for r in got] == ["string", "decimal", "timestamp", "string", "string", "int", "decimal", "string", "string"]


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf001):
    fact = jobs.Warehouse(spark, sf001).fact.select("pickup_date_id", "pickup_time_id").cache()
    start = dt.date(2021, 5, 25)
    got = {r.pickup_hour: r for r in forecast.demand_forecast(fact, start).collect()}
    trips = {r.pickup_hour: r.trips for r in forecast.hourly_trips(fact).collect()}
    hours = [dt.datetime(2021, 5, 25) + dt.timedelta(hours=i) for i in range(168)]
    assert sorted(got) == hours and all(got[h].actual_trips == trips.get(h, 0) for h in hours)
    missed = lambda guess: sum(abs(guess(h) - trips.get(h, 0)) for h in hours)
    assert missed(lambda h: got[h].expected_trips) < missed(lambda h: trips.get(h - dt.timedelta(days=7), 0))
    past = forecast.demand_forecast(fact.where("pickup_date_id < 20210525").repartition(7), start).collect()
    assert {r.pickup_hour: r.expected_trips for r in past} == {h: got[h].expected_trips for h in hours}
    assert all(r.actual_trips == 0 for r in past)
    fact.unpersist()


def test_forecast_without_a_past_is_zero(spark):
    none = spark.range(0).select(F.lit(1).alias("pickup_date_id"), F.lit(1).alias("pickup_time_id"))
    assert {(r.expected_trips, r.actual_trips) for r in forecast.demand_forecast(none, dt.date(2021, 1, 1)).collect()} == {(0.0, 0)}
