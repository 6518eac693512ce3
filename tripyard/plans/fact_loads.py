"""The published trip fact: loads of files that never change, and a ledger of what counts.

Every change of the fact, be it a build, an append, a batch of landing files or a
repair, is a *load*: a folder of its own, partitioned by pickup day.  Beside it lie
the load's totals for the reports and its key counts for the checks.  A change takes
effect when a new version of the ledger, the list of (load, day) pairs that make up
the fact, is complete; the pairs are then registered as the partitions of
``dwh.fact_trips``.  So a job that stops half-way changes nothing, a load that is
tried again counts once, and replaced files stay readable for queries that still
use them.  One job at a time may change a fact.

::

    dwh/fact_trips/load_id=<load>/pickup_date_id=<day>/   the trips
    dwh_loads/totals/<load>/     sums by pickup day, hour, vendor and payment type
    dwh_loads/checks/<load>/     how often each key occurs, and each broken rule
    dwh_loads/ledger/v-<n>-<id>/ load_id, pickup_date_id and number of trips
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.keys import clustered, date_from_id
from tripyard.operators import quality, reports
from tripyard.schemas import FACT_COLUMNS, FACT_SCHEMA
from tripyard.sources import catalog
from tripyard.sources.parquet import subfolders

FACT_TABLE = "fact_trips"
LEDGER_SCHEMA = "load_id string, pickup_date_id int, trips long"
PARTITIONS = ["load_id", "pickup_date_id"]


def write_days(fact: DataFrame, folder: str, mode: str = "append") -> None:
    """Write fact rows partitioned by pickup day, each file clustered by minute, vendor and payment type.

    The REBALANCE hint groups each day's rows into few writers and lets adaptive
    execution split a hot day across several and merge small ones.  The key to sort
    by is a column of its own, since a sort works out an expression anew whenever it
    compares two rows.
    """
    rows = fact.select(*FACT_COLUMNS).hint("rebalance", "pickup_date_id")
    near = clustered({"pickup_time_id": 11, "vendor_id": 2, "payment_type_id": 3})
    near_rows = rows.withColumn("_near", near).sortWithinPartitions("pickup_date_id", "_near").select(*FACT_COLUMNS)
    near_rows.write.mode(mode).partitionBy("pickup_date_id").parquet(folder)


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows from a folder that :func:`write_days` wrote."""
    return spark.read.schema(FACT_SCHEMA).option("basePath", folder).parquet(folder).select(*FACT_COLUMNS)


class TripFact:
    """The trip fact of one warehouse, by the name ``dwh.fact_trips``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dwh = f"{root}/dwh"
        self.folder = f"{self.dwh}/{FACT_TABLE}"
        self.meta = f"{root}/dwh_loads"

    # What is in the fact ------------------------------------------------------

    def ledger(self) -> DataFrame:
        """The loads and days that make up the fact, with their numbers of trips."""
        done = subfolders(self.spark, f"{self.meta}/ledger", complete=True)
        reader = self.spark.read.schema(LEDGER_SCHEMA)
        return reader.parquet(f"{self.meta}/ledger/{max(done)}") if done else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def mark(self) -> int:
        """The latest pickup day with trips, 0 for an empty fact; read from the ledger alone."""
        return self.ledger().agg(F.coalesce(F.max("pickup_date_id"), F.lit(0))).first()[0]

    def rows(self) -> DataFrame:
        """The fact's trips in its 21 columns, read by name."""
        self.publish()
        return self.spark.table(f"dwh.{FACT_TABLE}").select(*FACT_COLUMNS)

    def _kept(self, kind: str, schema: str) -> DataFrame:
        """Totals or key counts of the days that each load still stands for."""
        ledger = self.ledger().select(*PARTITIONS)
        loads = [r[0] for r in ledger.select("load_id").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], schema)
        every = self.spark.read.schema(schema).parquet(*[f"{self.meta}/{kind}/{load}" for load in loads])
        same = every["load_id"].eqNullSafe(ledger["load_id"]) & every["pickup_date_id"].eqNullSafe(ledger["pickup_date_id"])
        return every.join(F.broadcast(ledger), same, "left_semi")  # a row for each load and day

    def totals(self) -> DataFrame:
        """Sums by pickup day, hour, vendor and payment type, from which all reports can be made."""
        return reports.added_totals(self._kept("totals", f"load_id string, {reports.TOTALS_SCHEMA}"))

    def key_counts(self) -> DataFrame:
        """How many trips have each value of each key, and how many break each rule."""
        return self._kept("checks", f"load_id string, pickup_date_id int, {quality.COUNTS_SCHEMA}").drop("load_id")

    def date_span(self) -> tuple[dt.date | None, dt.date | None]:
        """The earliest and latest day that a pickup or dropoff key names."""
        days = self.key_counts().where(F.col("name").isin("pickup_date_id", "dropoff_date_id"))
        day = date_from_id(F.col("key"))
        return tuple(days.agg(F.min(day), F.max(day)).first())

    # Changes ------------------------------------------------------------------

    def add(self, rows: DataFrame, load: str) -> None:
        """Add trips under the name of their load; a load that is in the fact already is not added again."""
        if self.ledger().where(F.col("load_id") == load).isEmpty():
            self._write(rows, load)
            self._record(self.ledger().unionByName(self._counted(load)))
        self.publish()

    def replace(self, rows: DataFrame, reason: str, days: tuple[int, int] | None = None) -> None:
        """Put trips in the place of those of a span of pickup days, both included, or of the whole fact.

        ``rows`` may come from the fact itself.  Trips outside the span are ignored,
        and a day for which there are none is empty afterwards.
        """
        self._replace(rows, reason, F.lit(True) if days is None else F.col("pickup_date_id").between(*days))

    def merge(self, most_loads: int = 8) -> None:
        """Rewrite the days that are spread over more than ``most_loads`` loads, so that they have few files again."""
        many = self.ledger().groupBy("pickup_date_id").count().where(F.col("count") > most_loads)
        days = [r[0] for r in many.select("pickup_date_id").collect()]
        if days:
            self._replace(self.rows(), "merged", F.col("pickup_date_id").isin(days))

    def _replace(self, rows: DataFrame, reason: str, inside: Column) -> None:
        load = f"{reason}-{uuid.uuid4().hex[:12]}"
        self._write(rows.where(inside), load)
        self._record(self.ledger().where(~F.coalesce(inside, F.lit(False))).unionByName(self._counted(load)))
        self.publish()

    def _write(self, rows: DataFrame, load: str) -> None:
        """Write a load and what is summed up from it; what an earlier attempt left of it is replaced."""
        write_days(rows, f"{self.folder}/load_id={load}", "overwrite")
        written = read_days(self.spark, f"{self.folder}/load_id={load}")
        for kind, summed in (("totals", reports.trip_totals(written)), ("checks", quality.key_counts(written))):
            summed.select(F.lit(load).alias("load_id"), "*").write.mode("overwrite").parquet(f"{self.meta}/{kind}/{load}")

    def _counted(self, load: str) -> DataFrame:
        totals = self.spark.read.schema(f"load_id string, {reports.TOTALS_SCHEMA}").parquet(f"{self.meta}/totals/{load}")
        return totals.groupBy(*PARTITIONS).agg(F.sum("trips").alias("trips"))

    def _record(self, ledger: DataFrame) -> None:
        """Write the next version of the ledger; from then on it is the fact's content."""
        versions = subfolders(self.spark, f"{self.meta}/ledger")
        number = int(max(versions).split("-")[1]) + 1 if versions else 1
        ledger.coalesce(1).write.parquet(f"{self.meta}/ledger/v-{number:08d}-{uuid.uuid4().hex[:12]}")

    def publish(self) -> None:
        """Make ``dwh.fact_trips`` hold exactly the days that the ledger lists.

        The list is as long as the calendar times the loads that share a day.
        """
        catalog.ensure_namespace(self.spark, "dwh", self.dwh)
        columns = [f for f in FACT_SCHEMA.fields if f.name != "pickup_date_id"]
        wanted = [(r[0], r[1]) for r in self.ledger().select(*PARTITIONS).collect()]
        catalog.publish_partitions(
            self.spark, "dwh", FACT_TABLE, self.folder, columns, {"load_id": "string", "pickup_date_id": "int"}, wanted
        )
