"""Star joins of the trip fact to its dimensions.

Every dimension is small and bounded (minutes of a day, days of a span, a
code list), so each join is a broadcast hash join after a size check: the
fact is never shuffled for a join.  Date and time are role-playing: the
same dimension serves pickup and dropoff under prefixed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import small


def join_time(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    t = small(dim_time)
    j = fact.join(t, fact["pickup_time_id"] == t["time_id"], "inner")
    return j.select("pickup_time_id", "hour", "time_period", "is_rush_hour", "total_amount")


def join_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    d = small(dim_date)
    j = fact.join(d, fact["pickup_date_id"] == d["date_id"], "inner")
    return j.select("pickup_date_id", "full_date", "day_of_week", "day_name", "is_weekend", "total_amount")


def join_payment(fact: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    p = small(dim_payment_type)
    j = fact.join(p, "payment_type_id", "inner")
    return j.select("payment_type_id", "payment_name", "total_amount", "tip_amount")


def join_vendor(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Trips of vendors missing from the code list, or with no vendor, drop out."""
    v = small(dim_vendor)
    j = fact.join(v, "vendor_id", "inner")
    return j.select("vendor_id", "vendor_name", "tip_amount", "trip_distance", "total_amount")


def _role(dim: DataFrame, role: str, key: str, cols: list[str]) -> DataFrame:
    return dim.select(F.col(key).alias(f"_{role}_{key}"), *[F.col(c).alias(f"{role}_{c}") for c in cols])


def join_role_playing(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Join date and time once for pickup and once for dropoff, with prefixed columns."""
    out = fact
    for role in ("pickup", "dropoff"):
        d = small(_role(dim_date, role, "date_id", ["full_date", "is_weekend"]))
        out = out.join(d, out[f"{role}_date_id"] == d[f"_{role}_date_id"], "inner")
        t = small(_role(dim_time, role, "time_id", ["hour"]))
        out = out.join(t, out[f"{role}_time_id"] == t[f"_{role}_time_id"], "inner")
    return out.select(
        "pickup_date_id",
        "pickup_time_id",
        "dropoff_date_id",
        "dropoff_time_id",
        "pickup_full_date",
        "dropoff_full_date",
        "pickup_hour",
        "dropoff_hour",
        "pickup_is_weekend",
        "dropoff_is_weekend",
    )
