"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Point a node's larger neighbours, or its smaller ones, at the smallest of all."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has two columns of node numbers, in any direction; repeated links,
    links of a node with itself and links to null change nothing.  Nodes without
    links are not in the result.  Each pass contracts the table to shallower
    stars and is written to the shared work folder; the passes needed grow with
    the logarithm of the longest chain, not with the number of nodes.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    now, before = stored(now.distinct(), "links"), None
    state = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    while (seen := now.agg(*state).first()) != before:
        before = seen
        now = stored(_towards_smallest(_towards_smallest(now, larger=True), larger=False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
