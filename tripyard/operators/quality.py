"""Data-quality checks of the built warehouse.

A check looks for offending rows and passes when it finds none.  There are
30: 13 not-null, 5 unique, 7 relationship and 5 rule checks.  They are
evaluated together: one aggregate pass over the fact (the relationship
checks join the small dimensions by broadcast) plus tiny aggregates over the
dimensions.  Checks never change a table.  Unlike the cleaning rules, a NULL
operand passes the rule checks.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.cleaning import COORDINATES, DISTANCE_MAX, DISTANCE_MIN
from tripyard.session import small

FACT_KEYS = [
    "pickup_date_id",
    "pickup_time_id",
    "dropoff_date_id",
    "dropoff_time_id",
    "vendor_id",
    "payment_type_id",
    "rate_code_id",
]
NOT_NULL_USES = [("fact_trips", c) for c in FACT_KEYS] + [
    ("dim_date", "date_id"),
    ("dim_date", "full_date"),
    ("dim_time", "time_id"),
    ("dim_vendor", "vendor_id"),
    ("dim_payment_type", "payment_type_id"),
    ("dim_rate_code", "rate_code_id"),
]
UNIQUE_USES = [
    ("dim_date", "date_id"),
    ("dim_time", "time_id"),
    ("dim_vendor", "vendor_id"),
    ("dim_payment_type", "payment_type_id"),
    ("dim_rate_code", "rate_code_id"),
]
# fact column -> (parent table, parent column)
RELATIONSHIPS = [
    ("pickup_date_id", "dim_date", "date_id"),
    ("dropoff_date_id", "dim_date", "date_id"),
    ("pickup_time_id", "dim_time", "time_id"),
    ("dropoff_time_id", "dim_time", "time_id"),
    ("vendor_id", "dim_vendor", "vendor_id"),
    ("payment_type_id", "dim_payment_type", "payment_type_id"),
    ("rate_code_id", "dim_rate_code", "rate_code_id"),
]


def _outside_box() -> Column:
    cond = None
    for name, lo, hi in COORDINATES:
        one = ~F.col(name).between(F.lit(lo), F.lit(hi))
        cond = one if cond is None else cond | one
    return cond


# Rule checks on the fact: the condition that makes a row fail.
RULE_CHECKS = {
    "distance": lambda: (F.col("trip_distance") <= F.lit(DISTANCE_MIN)) | (F.col("trip_distance") >= F.lit(DISTANCE_MAX)),
    "fare": lambda: F.col("fare_amount") <= F.lit(Decimal("0")),
    "passengers": lambda: F.col("passenger_count") <= 0,
    "bbox": _outside_box,
    "duration": lambda: F.col("trip_duration_min") <= F.lit(Decimal("0")),
}


def failing_rows(fact: DataFrame, check: str) -> DataFrame:
    """Rows of a fact that fail one rule check; NULL operands pass."""
    return fact.where(F.coalesce(RULE_CHECKS[check](), F.lit(False)))


def _with_parent_flags(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    out = fact
    for i, (col, parent, key) in enumerate(RELATIONSHIPS):
        keys = small(dims[parent].select(F.col(key).alias(f"_pk{i}")).distinct().withColumn(f"_has{i}", F.lit(True)))
        out = out.join(keys, out[col] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
    return out


def _fact_counts(fact: DataFrame, dims: dict[str, DataFrame]) -> list[tuple[str, Column]]:
    """One pass over the fact: 7 not-null, 7 relationship and 5 rule failure counts."""
    aggs = [(f"not_null:fact_trips.{c}", F.count_if(F.col(c).isNull())) for c in FACT_KEYS]
    aggs += [
        (f"relationships:fact_trips.{col}", F.count_if(F.col(col).isNotNull() & F.col(f"_has{i}").isNull()))
        for i, (col, _, _) in enumerate(RELATIONSHIPS)
    ]
    aggs += [(name, F.count_if(F.coalesce(cond(), F.lit(False)))) for name, cond in RULE_CHECKS.items()]
    return aggs


def _long_form(df: DataFrame, named: list[tuple[str, Column]]) -> DataFrame:
    """Aggregate ``df`` once and turn the (name, count) pairs into rows."""
    wide = df.agg(*[agg.alias(f"c{i}") for i, (_, agg) in enumerate(named)])
    cols = [f"c{i}" for i in range(len(named))]
    names = F.create_map(*[x for i, (n, _) in enumerate(named) for x in (F.lit(f"c{i}"), F.lit(n))])
    long = wide.unpivot([], cols, "slot", "failures")
    return long.select(names[F.col("slot")].alias("check_name"), F.col("failures").cast(T.LongType()).alias("failures"))


def _dim_counts(dims: dict[str, DataFrame]) -> list[DataFrame]:
    parts = []
    for table, col in NOT_NULL_USES:
        if table == "fact_trips":
            continue
        parts.append(_long_form(dims[table], [(f"not_null:{table}.{col}", F.count_if(F.col(col).isNull()))]))
    for table, col in UNIQUE_USES:
        repeats = dims[table].where(F.col(col).isNotNull()).groupBy(col).count()
        parts.append(_long_form(repeats, [(f"unique:{table}.{col}", F.count_if(F.col("count") > 1))]))
    return parts


def check_names() -> list[str]:
    return (
        [f"not_null:{t}.{c}" for t, c in NOT_NULL_USES]
        + [f"unique:{t}.{c}" for t, c in UNIQUE_USES]
        + [f"relationships:fact_trips.{c}" for c, _, _ in RELATIONSHIPS]
        + list(RULE_CHECKS)
    )


def quality_report(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """All 30 checks: check_name, failures and passed.

    ``dims`` maps dim_date, dim_time, dim_vendor, dim_payment_type and
    dim_rate_code to their tables.
    """
    return _passed(reduce(DataFrame.unionByName, _dim_counts(dims), _long_form(_with_parent_flags(fact, dims), _fact_counts(fact, dims))))


TIME_KEYS = ["pickup_time_id", "dropoff_time_id"]
# Key counts: ``name`` is a key column with one of its values in ``key``, or a rule with the trips that break it.
COUNTS_SCHEMA = "name string, key int, trips long"


def key_counts(fact: DataFrame) -> DataFrame:
    """For each pickup day, how many trips have each value of each key and how many break each rule.

    The counts of different trips can be added up.  Since they keep the key values,
    they also tell what breaks when a dimension changes later.
    """
    of_day = [c for c in FACT_KEYS if c not in TIME_KEYS]
    broken = {name: F.coalesce(rule(), F.lit(False)).alias(f"_{name}") for name, rule in RULE_CHECKS.items()}
    count = F.count("*").alias("trips")
    # Few trips differ in all of these, so their combinations are counted before each key is taken by itself.
    alike = fact.groupBy(*of_day, *broken.values()).agg(count)
    keys = [F.struct(F.lit(c).alias("name"), F.col(c).alias("key")) for c in of_day]
    rules = [F.when(F.col(f"_{name}"), F.struct(F.lit(name).alias("name"), F.lit(None).cast("int").alias("key"))) for name in broken]
    facts = alike.select("pickup_date_id", F.explode(F.array_compact(F.array(*keys, *rules))).alias("fact"), "trips")
    by_day = facts.groupBy("pickup_date_id", "fact.name", "fact.key").agg(F.sum("trips").alias("trips"))
    # Minutes differ in almost every trip, so both are counted in one pass of their own.
    times = fact.unpivot("pickup_date_id", TIME_KEYS, "name", "key").groupBy("pickup_date_id", "name", "key").agg(count)
    return by_day.unionByName(times)


def report_from_counts(counts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The 30 checks from stored :func:`key_counts` and the dimensions, without reading a trip."""
    each = counts.groupBy("name", "key").agg(F.sum("trips").alias("trips"))
    parents = reduce(DataFrame.unionByName, [
        dims[parent].select(F.lit(c).alias("_name"), F.col(key).cast("int").alias("_key")).distinct() for c, parent, key in RELATIONSHIPS
    ])
    known = each.join(parents, (F.col("name") == F.col("_name")) & (F.col("key") == F.col("_key")), "left")
    is_key = F.col("name").isin(FACT_KEYS)
    check = (
        F.when(~is_key, F.col("name"))
        .when(F.col("key").isNull(), F.concat(F.lit("not_null:fact_trips."), "name"))
        .when(F.col("_key").isNull(), F.concat(F.lit("relationships:fact_trips."), "name"))
    )
    found = known.groupBy(check.alias("check_name")).agg(F.sum("trips").alias("failures"))
    names = [n for n in check_names() if n in RULE_CHECKS or ":fact_trips." in n]
    every = counts.sparkSession.createDataFrame([(n,) for n in names], "check_name string")
    of_fact = every.join(found, "check_name", "left").select("check_name", F.coalesce("failures", F.lit(0)).alias("failures"))
    return _passed(reduce(DataFrame.unionByName, _dim_counts(dims), of_fact))


def _passed(counted: DataFrame) -> DataFrame:
    return counted.select("check_name", F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))


class QualityCheckFailed(RuntimeError):
    """Raised after reporting when any warehouse check finds offending rows."""

    def __init__(self, failed: list[tuple[str, int]], rows: list):
        self.failed, self.rows = failed, rows
        super().__init__("quality checks failed: " + ", ".join(f"{n}={c}" for n, c in failed))


def enforce(report: DataFrame) -> list:
    """Collect a (30-row) report and raise when any check failed; the error carries the rows."""
    rows = report.collect()
    failed = [(r["check_name"], r["failures"]) for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed(failed, rows)
    return rows


def check_not_null(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per declared not-null column: table_name, column_name and NULL count."""
    parts = [fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_KEYS]).unpivot(
        [], FACT_KEYS, "column_name", "failures").select(F.lit("fact_trips").alias("table_name"), "column_name", "failures")]
    for table, col in NOT_NULL_USES:
        if table != "fact_trips":
            parts.append(dims[table].agg(F.count_if(F.col(col).isNull()).alias("failures")).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("failures").cast(T.LongType()).alias("failures"))


def check_unique(dims: dict[str, DataFrame]) -> DataFrame:
    """Per declared unique key: the number of non-NULL values that occur more than once."""
    parts = []
    for table, col in UNIQUE_USES:
        repeats = dims[table].where(F.col(col).isNotNull()).groupBy(col).count()
        parts.append(repeats.agg(F.count_if(F.col("count") > 1).cast(T.LongType()).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: fact rows whose non-NULL key has no parent row."""
    flagged = _with_parent_flags(fact, dims)
    names = [c for c, _, _ in RELATIONSHIPS]
    wide = flagged.agg(*[
        F.count_if(F.col(col).isNotNull() & F.col(f"_has{i}").isNull()).alias(col)
        for i, (col, _, _) in enumerate(RELATIONSHIPS)
    ])
    parents = F.create_map(*[x for c, t, k in RELATIONSHIPS for x in (F.lit(c), F.lit(f"{t}.{k}"))])
    return wide.unpivot([], names, "column_name", "failures").select(
        "column_name", parents[F.col("column_name")].alias("parent"), F.col("failures").cast(T.LongType()).alias("failures"))
