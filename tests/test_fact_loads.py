"""The published trip fact: read by name after every change, each load once, and totals and checks that stay current."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tripyard import jobs
from tripyard.operators import  reports
from tripyard.plans import fact_loads
from tripyard.plans.fact_loads import TripFact
from tripyard.session import work_dir

D = Decimal


@pytest.fixture()
def fact(spark):
    return TripFact(spark, work_dir(spark, "fact-test"))


def test_totals_and_reports_need_no_trips(spark, odd, fact):
    w = jobs.Warehouse(spark, odd)
    first, rest = w.fact.where("pickup_time_id < 700"), w.fact.where("pickup_time_id >= 700")
    fact.add(first, "morning")
    fact.add(rest, "evening")
    assert Counter(fact.totals().collect()) == Counter(reports.trip_totals(w.fact).collect())
    dims = (w.dim_time, w.payment_types, w.vendors)
    made = reports.reports_from_totals(fact.totals(), *dims)
    assert not [f for f in made["tip_by_vendor"].inputFiles() if "fact_trips" in f]
    want = reports.all_reports(w.fact, *dims)
    assert {n: r.collect() for n, r in made.items()} == {n: r.collect() for n, r in want.items()}


def test_files_are_clustered_on_several_keys(spark, data_root):
    """Few row groups can hold the trips of one vendor in one hour, in a file of a busy day."""
    busy = jobs.Warehouse(spark, f"{data_root}/sf0.1").fact_of_days(20210417, 20210417)
    folder = work_dir(spark, "clustered")
    spark.conf.set("parquet.block.size", 32 << 10)
    spark.sparkContext._jsc.hadoopConfiguration().setInt("parquet.block.size", 32 << 10)
    spark.sparkContext._jsc.hadoopConfiguration().setInt("parquet.page.size.row.check.min", 10)
    try:
        fact_loads.write_days(busy, folder)
    finally:
        spark.conf.unset("parquet.block.size")
        for name in ("parquet.block.size", "parquet.page.size.row.check.min"):
            spark.sparkContext._jsc.hadoopConfiguration().unset(name)
    groups = matching = 0
    for name in fact_loads.read_days(spark, folder).inputFiles():
        meta = pq.ParquetFile(name.removeprefix("file://")).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            span = {c.path_in_schema: (c.statistics.min, c.statistics.max) for c in map(group.column, range(group.num_columns))}
            inside = lambda column, low, high: span[column][0] <= high and low <= span[column][1]
            groups += 1
            matching += inside("pickup_time_id", 1080, 1139) and inside("vendor_id", 2, 2)
    assert groups >= 16 and matching <= groups / 4
    assert fact_loads.read_days(spark, folder).count() == busy.count()
