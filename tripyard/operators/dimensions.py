"""Generated dimensions: calendar days and minutes of the day.

The date dimension covers every day between the earliest and the latest
trip date, taken from *unfiltered* staging, so rejected rows and stray
timestamps widen it too.  Its size depends on the date span, never on the
number of trips: the bounds are one aggregated row, and the days are then
generated in parallel with ``spark.range``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.keys import date_from_id
from tripyard.operators.cleaning import DROPOFF, PICKUP

DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType(), True),
        T.StructField("full_date", T.DateType(), True),
        T.StructField("day", T.ShortType(), True),
        T.StructField("month", T.ShortType(), True),
        T.StructField("quarter", T.ShortType(), True),
        T.StructField("year", T.ShortType(), True),
        T.StructField("day_of_week", T.ShortType(), True),
        T.StructField("day_name", T.StringType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)

# Rush hours of the day (pickup hour).
RUSH_HOURS = [7, 8, 9, 16, 17, 18, 19]
# Day-period labels by hour of day, kept as the warehouse's own data values:
# 5-8 early morning, 9-11 morning, 12-13 noon, 14-17 afternoon, 18-21 evening, else late night.
TIME_PERIODS = [
    (5, 8, "Sáng sớm"),
    (9, 11, "Sáng"),
    (12, 13, "Trưa"),
    (14, 17, "Chiều"),
    (18, 21, "Tối"),
]
LATE_NIGHT = "Đêm khuya"


def bounds_of_dates() -> list[Column]:
    """Aggregates of staged trips: the least and greatest calendar date over pickup and dropoff."""
    p, d = F.to_date(F.col(PICKUP)), F.to_date(F.col(DROPOFF))
    return [F.least(F.min(p), F.min(d)).alias("min_date"), F.greatest(F.max(p), F.max(d)).alias("max_date")]


def date_bounds(staged: DataFrame) -> DataFrame:
    """One row: the least and greatest calendar date over pickup and dropoff."""
    return staged.agg(*bounds_of_dates())


def date_id_bounds(fact: DataFrame) -> DataFrame:
    """One row: the least and greatest date named by a fact's pickup and dropoff keys."""
    return fact.agg(
        F.least(F.min("pickup_date_id"), F.min("dropoff_date_id")).alias("lo"),
        F.greatest(F.max("pickup_date_id"), F.max("dropoff_date_id")).alias("hi"),
    ).select(date_from_id(F.col("lo")).alias("min_date"), date_from_id(F.col("hi")).alias("max_date"))


def collect_bounds(bounds: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = bounds.first()
    return (row["min_date"], row["max_date"]) if row else (None, None)


def widen(*spans: tuple[dt.date | None, dt.date | None]) -> tuple[dt.date | None, dt.date | None]:
    los = [s[0] for s in spans if s[0] is not None]
    his = [s[1] for s in spans if s[1] is not None]
    return (min(los) if los else None, max(his) if his else None)


def dim_date_between(spark: SparkSession, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """One row per day from lo to hi inclusive; no rows when either is missing."""
    if lo is None or hi is None or hi < lo:
        return spark.createDataFrame([], DATE_SCHEMA)
    days = (hi - lo).days + 1
    d = F.date_add(F.lit(lo), F.col("id").cast("int"))
    return calendar(spark.range(0, days, numPartitions=max(1, min(days // 4096 + 1, 64))).select(d.alias("full_date")))


def weekday(day: Column) -> dict[str, Column]:
    """ISO weekday, name padded to 9 characters and weekend flag of a date."""
    number = (F.weekday(day) + 1).cast(T.ShortType())
    return {"day_of_week": number, "day_name": F.rpad(F.date_format(day, "EEEE"), 9, " "), "is_weekend": number.isin(6, 7)}


def calendar(dates: DataFrame) -> DataFrame:
    """The date dimension's columns for each ``full_date``."""
    return dates.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
        .cast(T.IntegerType())
        .alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").cast(T.ShortType()).alias("day"),
        F.month("full_date").cast(T.ShortType()).alias("month"),
        F.quarter("full_date").cast(T.ShortType()).alias("quarter"),
        F.year("full_date").cast(T.ShortType()).alias("year"),
        *[value.alias(name) for name, value in weekday(F.col("full_date")).items()],
    )


def dim_date(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """The date dimension over all staged pickup and dropoff timestamps."""
    return dim_date_between(spark, *collect_bounds(date_bounds(staged)))


def dim_date_cover(spark: SparkSession, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """The date dimension covering both newly staged trips and an existing fact."""
    span = widen(collect_bounds(date_bounds(staged)), collect_bounds(date_id_bounds(fact)))
    return dim_date_between(spark, *span)


def dim_time(spark: SparkSession) -> DataFrame:
    """1,440 minutes of the day with hour, minute, day period and rush flag."""
    m = F.col("id")
    hour = F.floor(m / 60)
    period = F.lit(LATE_NIGHT)
    for lo, hi, label in reversed(TIME_PERIODS):
        period = F.when(hour.between(lo, hi), F.lit(label)).otherwise(period)
    return spark.range(0, 1440, numPartitions=1).select(
        m.cast(T.IntegerType()).alias("time_id"),
        hour.cast(T.ShortType()).alias("hour"),
        (m % 60).cast(T.ShortType()).alias("minute"),
        period.alias("time_period"),
        hour.isin(*RUSH_HOURS).alias("is_rush_hour"),
    )
