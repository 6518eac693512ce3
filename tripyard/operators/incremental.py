"""The fact's high-water mark and what it lets through.

An incremental build appends only valid staged trips dated strictly after
the latest pickup day already in the fact (0 when the fact is empty).  The
mark is read before anything is written.  Valid trips on or before the mark
day are skipped silently by that rule; :func:`skipped_by_day` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.keys import date_from_id, date_id, on_days
from tripyard.operators.cleaning import PICKUP, fact_projection, valid_trips
from tripyard.schemas import FACT_COLUMNS, STAGED_COLUMNS


def high_water_mark(fact: DataFrame) -> int:
    """The highest pickup_date_id in a fact, or 0 when it is empty (one-row aggregate)."""
    return int(fact.agg(F.coalesce(F.max("pickup_date_id"), F.lit(0)).alias("m")).first()["m"])


def filter_high_water(staged: DataFrame, mark: int) -> DataFrame:
    """Staged trips past the mark, valid or not, with their pickup_date_id."""
    return staged.where(on_days(PICKUP, first=mark + 1)).select(
        *STAGED_COLUMNS, date_id(PICKUP).alias("pickup_date_id")
    )


def new_fact_rows(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame, mark: int) -> DataFrame:
    """Valid staged trips past the mark, in the 21 fact columns."""
    return fact_projection(valid_trips(staged.where(on_days(PICKUP, first=mark + 1)), rate_codes, payment_types))


def skipped_by_day(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame, mark: int) -> DataFrame:
    """Per pickup day at or below the mark: the valid staged trips the mark skips."""
    valid = valid_trips(staged.where(on_days(PICKUP, last=mark)), rate_codes, payment_types)
    return (
        valid.groupBy(date_id(PICKUP).alias("pickup_date_id"))
        .agg(F.count(F.lit(1)).alias("skipped"))
        .orderBy("pickup_date_id")
    )


def pickup_days(staged: DataFrame) -> DataFrame:
    """The pickup days of staged trips, valid or not; only the pickup time is read."""
    return staged.where(F.col(PICKUP).isNotNull()).select(date_id(PICKUP).alias("pickup_date_id")).distinct()


def missing_trips(fact: DataFrame, valid: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Valid trips that the fact holds fewer times than they occur, as often as they are missing.

    Trips are the same when all 21 columns are equal, NULL matching NULL.  Only
    the fact's partitions of days with valid trips are read; their number is
    bounded by the calendar.  ``days``, which must hold each of these days and may
    hold more, saves working out the valid trips once more to find them.
    """
    days = valid.select("pickup_date_id").distinct() if days is None else days
    seen = F.col("pickup_date_id").isin([r["pickup_date_id"] for r in days.collect()])
    return valid.select(*FACT_COLUMNS).exceptAll(fact.where(seen).select(*FACT_COLUMNS))


# A trip id holds the day, one of these parts of the day's trips, and a number within the part.
# With 22 bits for the days up to the year 9999 that makes 63.
ID_PARTS, ID_NUMBER_BITS = 4096, 29


def with_trip_ids(fact: DataFrame) -> DataFrame:
    """Add ``trip_id``, a lasting key: it depends only on the trips of the same pickup day.

    An append past the high-water mark brings new days only, so it moves no id.
    The trips of a day are dealt by a hash of all columns, so that a busy day is
    numbered by many tasks; rows equal in all columns get numbers of their own.
    """
    part = F.pmod(F.xxhash64(*FACT_COLUMNS), F.lit(ID_PARTS))
    day = F.coalesce(F.datediff(date_from_id(F.col("pickup_date_id")), F.lit("0001-01-01").cast("date")) + 1, F.lit(0))
    within = Window.partitionBy("_day", "_part").orderBy(*[F.col(c).asc_nulls_first() for c in FACT_COLUMNS])
    trip_id = (F.col("_day") * ID_PARTS + F.col("_part")) * F.lit(1 << ID_NUMBER_BITS) + F.row_number().over(within)
    return fact.withColumns({"_day": day.cast("long"), "_part": part}).select(trip_id.alias("trip_id"), *FACT_COLUMNS)
