"""Cleaning rules, the keyed staging model and the trip fact.

A staged trip is valid when it keeps every rule below; a NULL operand breaks
the rule.  Vendor is deliberately not checked: unknown vendors stay in the
fact and are reported by the relationship checks instead.

The rules are data (name, predicate) so the fact, the quarantine table and
the per-rule counts all use the same definitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.keys import date_id, duration_minutes, time_id
from tripyard.schemas import FACT_COLUMNS, STAGED_COLUMNS
from tripyard.session import small

# Service area box, degrees, both ends inside.
LON_MIN, LON_MAX = Decimal("-74.3"), Decimal("-73.7")
LAT_MIN, LAT_MAX = Decimal("40.5"), Decimal("40.9")
# Distance bounds in miles, both ends outside.
DISTANCE_MIN, DISTANCE_MAX = Decimal("0"), Decimal("100")

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
COORDINATES = [
    ("pickup_longitude", LON_MIN, LON_MAX),
    ("pickup_latitude", LAT_MIN, LAT_MAX),
    ("dropoff_longitude", LON_MIN, LON_MAX),
    ("dropoff_latitude", LAT_MIN, LAT_MAX),
]


def _lit(d: Decimal) -> Column:
    return F.lit(d)


def distance_ok(c: str = "trip_distance") -> Column:
    return (F.col(c) > _lit(DISTANCE_MIN)) & (F.col(c) < _lit(DISTANCE_MAX))


def fare_ok(c: str = "fare_amount") -> Column:
    return F.col(c) > 0


def passengers_ok(c: str = "passenger_count") -> Column:
    return F.col(c) > 0


def bbox_ok() -> Column:
    """Both ends lie in the service area, told by how far each coordinate is from the area's middle.

    Written as plain bounds, the rule would be pushed down to the Parquet scan, which
    then decodes and searches every row group's dictionary of coordinates once for each
    bound.  No row group can be skipped by that, since trips are not stored by place.
    """
    cond = None
    for name, lo, hi in COORDINATES:
        one = F.abs(F.col(name) - _lit((lo + hi) / 2)) <= _lit((hi - lo) / 2)
        cond = one if cond is None else cond & one
    return cond


def chronology_ok(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    return F.col(dropoff) > F.col(pickup)


# Row-level rules on staged columns, in reporting order.
ROW_RULES = {
    "distance": distance_ok,
    "fare": fare_ok,
    "passengers": passengers_ok,
    "bbox": bbox_ok,
    "chronology": chronology_ok,
}
# Rules that need a code list: rule -> (staged column, code list, key column).
CODE_RULES = {
    "rate_code": ("rate_code_id", "dim_rate_code", "rate_code_id"),
    "payment_type": ("payment_type", "dim_payment_type", "payment_type_id"),
}
RULE_NAMES = list(ROW_RULES) + list(CODE_RULES)


def row_rules_ok() -> Column:
    """All row-level rules at once, for use in a filter.

    A filter drops a row whose condition is NULL, so a NULL operand already
    breaks the rule; the bare comparisons are kept so Spark can push them
    down to the Parquet scan, except for the coordinates (see :func:`bbox_ok`).
    """
    cond = None
    for rule in ROW_RULES.values():
        cond = rule() if cond is None else cond & rule()
    return cond


def known_codes(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Keep trips whose rate code and payment type are in their code lists.

    Two left-semi joins against the (size-checked, broadcast) code lists: a
    trip is never multiplied, and a NULL code never matches.
    """
    rates = small(rate_codes.select(F.col("rate_code_id").alias("_rate")))
    pays = small(payment_types.select(F.col("payment_type_id").alias("_pay")))
    kept = staged.join(rates, staged["rate_code_id"] == rates["_rate"], "left_semi")
    return kept.join(pays, kept["payment_type"] == pays["_pay"], "left_semi")


def valid_trips(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Staged trips that keep every cleaning rule, in staged columns."""
    return known_codes(staged.where(row_rules_ok()), rate_codes, payment_types)


def keyed(staged: DataFrame) -> DataFrame:
    """The keyed staging model: staged columns plus date/time keys and duration.

    ``payment_type`` is exposed as ``payment_type_id``.
    """
    return staged.select(
        *[F.col(c) for c in STAGED_COLUMNS],
        date_id(PICKUP).alias("pickup_date_id"),
        time_id(PICKUP).alias("pickup_time_id"),
        date_id(DROPOFF).alias("dropoff_date_id"),
        time_id(DROPOFF).alias("dropoff_time_id"),
        duration_minutes(PICKUP, DROPOFF).alias("trip_duration_min"),
    ).withColumnRenamed("payment_type", "payment_type_id")


def fact_projection(staged: DataFrame) -> DataFrame:
    """The 21 fact columns of every staged row, unfiltered."""
    return keyed(staged).select(*FACT_COLUMNS)


def fact_trips(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """The trip fact: valid staged trips in the 21 fact columns, repeats kept."""
    return fact_projection(valid_trips(staged, rate_codes, payment_types))


def staging_rename(staged: DataFrame) -> DataFrame:
    """Staged trips under model names: only payment_type becomes payment_type_id."""
    return staged.select(*STAGED_COLUMNS).withColumnRenamed("payment_type", "payment_type_id")


def _code_flags(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Add ``_rate_ok`` and ``_pay_ok`` by broadcast left joins on distinct codes."""
    rates = small(
        rate_codes.select(F.col("rate_code_id").alias("_rate")).distinct().withColumn("_rate_ok", F.lit(True))
    )
    pays = small(
        payment_types.select(F.col("payment_type_id").alias("_pay"))
        .distinct()
        .withColumn("_pay_ok", F.lit(True))
    )
    out = staged.join(rates, staged["rate_code_id"] == rates["_rate"], "left")
    out = out.join(pays, out["payment_type"] == pays["_pay"], "left")
    return out.drop("_rate", "_pay")


def rule_flags(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Staged trips with one ``broken_<rule>`` boolean per cleaning rule."""
    flagged = _code_flags(staged, rate_codes, payment_types)
    cols = [F.col(c) for c in STAGED_COLUMNS]
    for name, rule in ROW_RULES.items():
        cols.append((~F.coalesce(rule(), F.lit(False))).alias(f"broken_{name}"))
    cols.append(F.col("_rate_ok").isNull().alias("broken_rate_code"))
    cols.append(F.col("_pay_ok").isNull().alias("broken_payment_type"))
    return flagged.select(*cols)


def rejected_trips(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Staged trips that break at least one rule, with the names of all broken rules."""
    flagged = rule_flags(staged, rate_codes, payment_types)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"broken_{r}"), F.lit(r)) for r in RULE_NAMES]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*STAGED_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def rule_break_counts(staged: DataFrame, rate_codes: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Per rule, the staged rows breaking it, plus ``kept`` and ``rejected`` totals; one pass."""
    flagged = rule_flags(staged, rate_codes, payment_types)
    any_broken = None
    for r in RULE_NAMES:
        c = F.col(f"broken_{r}")
        any_broken = c if any_broken is None else any_broken | c
    aggs = [F.count_if(F.col(f"broken_{r}")).alias(r) for r in RULE_NAMES]
    aggs += [F.count_if(~any_broken).alias("kept"), F.count_if(any_broken).alias("rejected")]
    counts = flagged.agg(*aggs)
    names = RULE_NAMES + ["kept", "rejected"]
    return counts.unpivot([], names, "rule", "rows").select("rule", F.col("rows").cast("bigint"))
