"""Forecast of the trips per hour of a coming week, from the fact's own past.

A week repeats itself, so an hour is forecast from the same hour of earlier weeks.
How many weeks to average is a matter of how noisy and how steady the trips are: it
is chosen by forecasting the latest known week in the same way and comparing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.keys import date_from_id

# Numbers of past weeks that may be averaged; one is the plain guess that last week comes again.
WEEKS = [1, 4, 8]


def hourly_trips(fact: DataFrame) -> DataFrame:
    """Trips per pickup hour; hours without trips are absent."""
    hour = F.timestamp_add("HOUR", F.floor(F.col("pickup_time_id") / 60).cast("int"), date_from_id(F.col("pickup_date_id")).cast("timestamp_ntz"))
    return fact.groupBy(hour.alias("pickup_hour")).agg(F.count("*").alias("trips"))


def _averages(hours: DataFrame, known: DataFrame) -> DataFrame:
    """For each hour the average trips of the same hour in so many earlier weeks, one column for each number of weeks.

    From four weeks on, the highest and the lowest count are left out, so that one
    unusual day does not come back as a forecast.
    """
    earlier = hours.select("pickup_hour", F.explode(F.sequence(F.lit(1), F.lit(max(WEEKS)))).alias("back"))
    past = earlier.withColumn("past", F.timestamp_add("DAY", F.col("back") * -7, F.col("pickup_hour")))
    seen = past.join(known.select(F.col("pickup_hour").alias("past"), "trips"), "past", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    out = []
    for weeks in WEEKS:
        of = F.when(F.col("back") <= weeks, F.col("trips"))
        total = F.sum(of) if weeks < 4 else F.sum(of) - F.max(of) - F.min(of)
        out.append((total / F.lit(weeks if weeks < 4 else weeks - 2)).alias(f"weeks_{weeks}"))
    return seen.groupBy("pickup_hour").agg(*out)


def _week(trips: DataFrame, start: dt.datetime) -> DataFrame:
    hour = F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(start).cast("timestamp_ntz"))
    return trips.sparkSession.range(0, 168, numPartitions=1).select(hour.alias("pickup_hour"))


def demand_forecast(fact: DataFrame, first_day: dt.date) -> DataFrame:
    """The 168 hours from ``first_day``: pickup_hour, expected_trips and actual_trips.

    Only trips picked up before ``first_day`` are learned from.  Hours without trips
    count as 0, also those before the first trip of all.
    """
    start = dt.datetime.combine(first_day, dt.time())
    begin = F.lit(start).cast("timestamp_ntz")
    weeks = F.timestamp_add("DAY", F.lit(-7 * (max(WEEKS) + 1)), begin)
    trips = hourly_trips(fact).where((F.col("pickup_hour") >= weeks) & (F.col("pickup_hour") < F.timestamp_add("DAY", F.lit(7), begin)))
    known = trips.where(F.col("pickup_hour") < begin)

    last = _week(fact, start - dt.timedelta(days=7))
    tried = _averages(last, known).join(known, "pickup_hour", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    missed = tried.agg(*[F.sum(F.abs(F.col(f"weeks_{n}") - F.col("trips"))).alias(str(n)) for n in WEEKS]).first().asDict()
    chosen = min(reversed(WEEKS), key=lambda n: missed[str(n)])
    coming = _averages(_week(fact, start), known)
    return coming.join(trips.withColumnRenamed("trips", "actual"), "pickup_hour", "left").select(
        "pickup_hour", F.col(f"weeks_{chosen}").cast("double").alias("expected_trips"), F.coalesce("actual", F.lit(0)).alias("actual_trips")
    )
