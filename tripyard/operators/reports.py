"""The five warehouse reports and the daily revenue series.

Each report first aggregates the fact on its own key (pickup minute, pickup
day, payment type or vendor).  That aggregate is partial on the map side,
so a hot key costs one row per task, and it has at most a few thousand
rows, so the dimension join afterwards is tiny.  Averages and ratios are
rounded once, half away from zero, from exact sums and counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.keys import date_from_id
from tripyard.functions.rounding import as_double, avg_round, div_round
from tripyard.operators.dimensions import weekday
from tripyard.session import small


def _sums(*cols: str) -> list:
    out = [F.count(F.lit(1)).alias("trips")]
    for c in cols:
        out += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    return out


def _resum(*cols: str) -> list:
    out = [F.sum("trips").alias("trips")]
    for c in cols:
        out += [F.sum(f"s_{c}").alias(f"s_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    return out


def _avg2(c: str, scale: int = 2):
    return as_double(avg_round(F.col(f"s_{c}"), F.col(f"n_{c}"), scale, 2))


def revenue_by_hour(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Trips, average and total revenue by pickup hour; hour ascending."""
    per_minute = fact.groupBy("pickup_time_id").agg(*_sums("total_amount"))
    t = small(dim_time.select("time_id", "hour"))
    j = per_minute.join(t, per_minute["pickup_time_id"] == t["time_id"], "inner")
    return _hours(j)


def _hours(sums: DataFrame) -> DataFrame:
    return sums.groupBy("hour").agg(*_resum("total_amount")).select(
        F.col("hour").cast(T.IntegerType()).alias("hour"),
        F.col("trips").cast(T.LongType()).alias("trips"),
        _avg2("total_amount").alias("avg_revenue"),
        as_double(F.round(F.col("s_total_amount"), 0)).alias("total_revenue"),
    ).orderBy("hour")


def trend_by_weekday(fact: DataFrame) -> DataFrame:
    """Trips, average revenue and tip by ISO pickup weekday; weekday ascending.

    The weekday follows from the day's key; a key that names no day is left out.
    """
    return _weekdays(fact.groupBy("pickup_date_id").agg(*_sums("total_amount", "tip_amount")))


def _weekdays(sums: DataFrame) -> DataFrame:
    days = sums.withColumn("day", date_from_id(F.col("pickup_date_id"))).where("day is not null").withColumns(weekday(F.col("day")))
    g = days.groupBy(
        F.col("day_of_week").cast(T.IntegerType()).alias("day_of_week"),
        F.trim(F.col("day_name")).alias("day_name"),
        "is_weekend",
    ).agg(*_resum("total_amount", "tip_amount"))
    return g.select(
        "day_of_week",
        "day_name",
        "is_weekend",
        F.col("trips").cast(T.LongType()).alias("trips"),
        _avg2("total_amount").alias("avg_revenue"),
        _avg2("tip_amount").alias("avg_tip"),
    ).orderBy("day_of_week")


def _pct_of_total(trips_col: str = "trips"):
    total = F.sum(trips_col).over(Window.partitionBy())
    return as_double(div_round(F.col(trips_col) * F.lit(100), total, 2))


def payment_distribution(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Trips, share of trips, average revenue and tip per payment name; most trips first."""
    return _payments(fact.groupBy("payment_type_id").agg(*_sums("total_amount", "tip_amount")), dim_payment_type)


def _payments(sums: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    p = small(dim_payment_type.select("payment_type_id", "payment_name"))
    g = sums.join(p, "payment_type_id", "inner").groupBy("payment_name").agg(
        *_resum("total_amount", "tip_amount")
    )
    # The window runs over at most one row per payment name.
    return g.select(
        "payment_name",
        F.col("trips").cast(T.LongType()).alias("trips"),
        _pct_of_total().alias("trip_pct"),
        _avg2("total_amount").alias("avg_revenue"),
        _avg2("tip_amount").alias("avg_tip"),
    ).orderBy(F.col("trips").desc(), "payment_name")


def tip_by_vendor(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Per known vendor: trips, average tip, distance, revenue and tip share of revenue."""
    return _vendors(fact.groupBy("vendor_id").agg(*_sums("tip_amount", "trip_distance", "total_amount")), dim_vendor)


def _vendors(sums: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    v = small(dim_vendor.select("vendor_id", "vendor_name"))
    g = sums.join(v, "vendor_id", "inner").groupBy("vendor_name").agg(
        *_resum("tip_amount", "trip_distance", "total_amount")
    )
    # 100 * mean(tip) / mean(total) = 100 * s_tip * n_total / (s_total * n_tip), from unrounded sums.
    tip_pct = div_round(
        F.col("s_tip_amount") * F.lit(100) * F.lit(100) * F.col("n_total_amount"),
        F.col("s_total_amount") * F.lit(100) * F.col("n_tip_amount"),
        2,
    )
    return g.select(
        "vendor_name",
        F.col("trips").cast(T.LongType()).alias("trips"),
        _avg2("tip_amount").alias("avg_tip"),
        _avg2("trip_distance").alias("avg_distance"),
        _avg2("total_amount").alias("avg_revenue"),
        as_double(tip_pct).alias("tip_pct"),
    ).orderBy(F.col("avg_tip").desc_nulls_first(), "vendor_name")


def short_trips(fact: DataFrame) -> DataFrame:
    """Fact trips lasting more than 0 and less than 180 minutes."""
    m = F.col("trip_duration_min")
    return fact.where((m > 0) & (m < 180))


def rush_hour_impact(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Rush-hour against other trips: count, distance, minutes, speed and revenue."""
    # Durations are whole seconds over 60, stored to 10 places; the seconds are recovered exactly.
    secs = F.round(F.col("trip_duration_min") * 60, 0).cast(T.DecimalType(20, 0))
    per_minute = (
        short_trips(fact)
        .withColumn("seconds", secs)
        .groupBy("pickup_time_id")
        .agg(*_sums("trip_distance", "seconds", "total_amount"))
    )
    t = small(dim_time.select("time_id", "is_rush_hour"))
    j = per_minute.join(t, per_minute["pickup_time_id"] == t["time_id"], "inner")
    return _rush(j)


def _rush(sums: DataFrame) -> DataFrame:
    g = sums.groupBy("is_rush_hour").agg(*_resum("trip_distance", "seconds", "total_amount"))
    # mean distance / mean minutes = 60 * s_dist * n_sec / (n_dist * s_sec)
    speed = div_round(
        F.col("s_trip_distance") * F.lit(100) * F.lit(60) * F.col("n_seconds"),
        F.lit(100) * F.col("n_trip_distance") * F.col("s_seconds"),
        3,
    )
    return g.select(
        "is_rush_hour",
        F.col("trips").cast(T.LongType()).alias("trips"),
        _avg2("trip_distance").alias("avg_distance"),
        as_double(div_round(F.col("s_seconds"), F.col("n_seconds") * F.lit(60), 2)).alias("avg_minutes"),
        as_double(speed).alias("miles_per_minute"),
        _avg2("total_amount").alias("avg_revenue"),
    ).orderBy(F.col("is_rush_hour").desc())


def share_of_total(fact: DataFrame) -> DataFrame:
    """Each payment type's trips as a percentage of all fact trips."""
    g = fact.groupBy("payment_type_id").agg(F.count(F.lit(1)).alias("trips"))
    return g.select("payment_type_id", "trips", _pct_of_total().alias("trip_pct"))


def revenue_by_day(fact: DataFrame) -> DataFrame:
    """Trips, exact revenue and average revenue per pickup day, stray days included."""
    g = fact.groupBy("pickup_date_id").agg(*_sums("total_amount"))
    return g.select(
        "pickup_date_id",
        "trips",
        F.col("s_total_amount").cast(T.DecimalType(20, 2)).alias("revenue"),
        _avg2("total_amount").alias("avg_revenue"),
    ).orderBy("pickup_date_id")


def revenue_by_week(fact: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup week, which is named by its Monday; weeks without trips are absent."""
    per_day = fact.groupBy("pickup_date_id").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    monday = F.date_trunc("week", date_from_id(F.col("pickup_date_id"))).cast("date")
    return (
        per_day.groupBy(monday.alias("week_start"))
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").cast(T.DecimalType(20, 2)).alias("revenue"))
        .orderBy("week_start")
    )


# Stored totals: one row for each pickup day, hour, vendor and payment type that has trips.
TOTAL_KEYS = ["pickup_date_id", "pickup_hour", "vendor_id", "payment_type_id"]
TOTALS_SCHEMA = (
    "pickup_date_id int, pickup_hour int, vendor_id int, payment_type_id int, trips long, "
    "revenue decimal(20,2), revenue_trips long, tips decimal(20,2), tip_trips long, distance decimal(20,2), "
    "timed_trips long, timed_distance decimal(20,2), timed_minutes decimal(30,10), timed_revenue decimal(20,2), timed_revenue_trips long"
)


def _as_totals(grouped: DataFrame) -> DataFrame:
    """Sums in their declared types, 0 where there was nothing to add."""
    fields = T.StructType.fromDDL(TOTALS_SCHEMA).fields
    return grouped.select(*TOTAL_KEYS, *[F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in fields[len(TOTAL_KEYS):]])


def trip_totals(fact: DataFrame) -> DataFrame:
    """Sums from which all five reports can be made, in ``TOTALS_SCHEMA``.

    The ``timed_`` sums are those of trips lasting more than 0 and less than 180
    minutes.  Totals of different trips can be added up.
    """
    minutes = F.col("trip_duration_min")
    is_timed = F.coalesce((minutes > 0) & (minutes < 180), F.lit(False))
    hour = F.floor(F.col("pickup_time_id") / 60).cast("int").alias("pickup_hour")
    # Timed trips are added up apart from the others, so that each value is added only once.
    apart = fact.groupBy("pickup_date_id", hour, "vendor_id", "payment_type_id", is_timed.alias("_timed")).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("revenue_trips"),
        F.sum("tip_amount").alias("tips"),
        F.count("tip_amount").alias("tip_trips"),
        F.sum("trip_distance").alias("distance"),
        F.sum(F.when(is_timed, minutes)).alias("minutes"),
    )
    every = ["trips", "revenue", "revenue_trips", "tips", "tip_trips", "distance"]
    timed = ["trips", "distance", "minutes", "revenue", "revenue_trips"]
    return _as_totals(
        apart.groupBy(*TOTAL_KEYS).agg(
            *[F.sum(c).alias(c) for c in every], *[F.sum(F.when(F.col("_timed"), F.col(c))).alias(f"timed_{c}") for c in timed]
        )
    )


def added_totals(totals: DataFrame) -> DataFrame:
    """Add up totals that have the same keys."""
    values = [c for c in T.StructType.fromDDL(TOTALS_SCHEMA).names if c not in TOTAL_KEYS]
    return _as_totals(totals.groupBy(*TOTAL_KEYS).agg(*[F.sum(c).alias(c) for c in values]))


def _sums_from(prefix: str, **columns: tuple[str, str]) -> list[Column]:
    """Name stored totals as the reports name their sums; nothing was added up where no value was counted."""
    out = []
    for name, (total, count) in columns.items():
        n = F.col(prefix + count)
        out += [F.when(n > 0, F.col(prefix + total)).alias(f"s_{name}"), n.alias(f"n_{name}")]
    return out


def hours_from_totals(totals: DataFrame) -> DataFrame:
    """:func:`revenue_by_hour` from stored totals."""
    return _hours(totals.select(F.col("pickup_hour").alias("hour"), "trips", *_sums_from("", total_amount=("revenue", "revenue_trips"))))


def reports_from_totals(totals: DataFrame, dim_time: DataFrame, payment_types: DataFrame, vendors: DataFrame) -> dict[str, DataFrame]:
    """The five reports from stored totals alone, equal to those made from the trips."""
    every = totals.select(
        *TOTAL_KEYS,
        "trips",
        *_sums_from("", total_amount=("revenue", "revenue_trips"), tip_amount=("tips", "tip_trips"), trip_distance=("distance", "trips")),
    )
    # Each trip's minutes are rounded to ten places, far too little to move a total by half a second.
    seconds = F.round(F.col("timed_minutes") * 60, 0).cast(T.DecimalType(20, 0))
    timed = totals.where("timed_trips > 0").select(
        "pickup_hour", F.col("timed_trips").alias("trips"), seconds.alias("s_seconds"), F.col("timed_trips").alias("n_seconds"),
        *_sums_from("timed_", total_amount=("revenue", "revenue_trips"), trip_distance=("distance", "trips")),
    )
    hours = small(dim_time.select("hour", "is_rush_hour").distinct())
    in_hour = lambda rows: rows.join(hours, rows["pickup_hour"] == hours["hour"])
    return {
        "revenue_by_hour": _hours(in_hour(every)),
        "trend_by_weekday": _weekdays(every),
        "payment_distribution": _payments(every, payment_types),
        "tip_by_vendor": _vendors(every, vendors),
        "rush_hour_impact": _rush(in_hour(timed)),
    }


# The group column of each report.
REPORT_GROUPS = {
    "revenue_by_hour": "hour",
    "trend_by_weekday": "day_of_week",
    "payment_distribution": "payment_name",
    "tip_by_vendor": "vendor_name",
    "rush_hour_impact": "is_rush_hour",
}


def dashboard(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports as one table: report, grp (the group as text), measure and value."""
    parts = []
    for name, rows in reports.items():
        grp = REPORT_GROUPS[name]
        measures = [c for c in rows.columns if c not in (grp, "day_name", "is_weekend")]
        values = rows.select(F.col(grp).cast("string").alias("grp"), *[F.col(c).cast(T.DecimalType(22, 3)).alias(c) for c in measures])
        parts.append(values.unpivot("grp", measures, "measure", "value").select(F.lit(name).alias("report"), "grp", "measure", "value"))
    return reduce(DataFrame.unionByName, parts)


def all_reports(fact: DataFrame, dim_time: DataFrame, payment_types: DataFrame, vendors: DataFrame) -> dict[str, DataFrame]:
    """The five reports made from the trips."""
    return {
        "revenue_by_hour": revenue_by_hour(fact, dim_time),
        "trend_by_weekday": trend_by_weekday(fact),
        "payment_distribution": payment_distribution(fact, payment_types),
        "tip_by_vendor": tip_by_vendor(fact, vendors),
        "rush_hour_impact": rush_hour_impact(fact, dim_time),
    }


def report_order(reports: dict[str, tuple[DataFrame, str, list]]) -> DataFrame:
    """Row order of each report: report, 1-based position and the group as text.

    ``reports`` maps a report name to (report rows, group column, sort keys).
    Each report has at most a few dozen rows, so its window is tiny.
    """
    parts = []
    for name, (rows, grp, order) in reports.items():
        w = Window.orderBy(*order)
        parts.append(
            rows.select(
                F.lit(name).alias("report"),
                F.row_number().over(w).cast(T.IntegerType()).alias("position"),
                F.lower(F.col(grp).cast("string")).alias("grp") if rows.schema[grp].dataType == T.BooleanType()
                else F.col(grp).cast("string").alias("grp"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
