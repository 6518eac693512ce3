"""Mix sources of text to target weights, in repeatable shards.

Each document has a fixed random point, which places it in one of its source's
blocks.  A source takes part in whole passes over all of its blocks and one more
pass over the first of them, up to the point where its target is met.  A tree of
multivariate hypergeometric draws splits these block quotas between the two
halves of the shards, then between the halves of each half, so that every shard
gets its exact share of the blocks and no block twice.  Documents are shuffled
within their shard only.

Sources may be as many as web domains: their sizes, targets, cuts and quotas are
tables.  The tree is first drawn for groups of sources, and each task then draws it
for the sources of one group, within the shares that the group was given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import stored
from tripyard.session import small

# Bits of a document's point, and of each step in finding a source's cut.
POINT_BITS, STEP_BITS = 30, 10
# No source may be repeated more often than this.
MOST_PASSES = 3
# Sources whose quotas one task splits, and blocks of all sources together, about.
GROUP_SOURCES, MOST_BLOCKS = 2_000, 1 << 29
# A shard holds about this many words, some 800 MB of text, but there are never fewer than SHARDS.
SHARD_WORDS, SHARDS = 1 << 27, 64


def word_count(text: str = "text") -> Column:
    """Runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def point(text: str = "text") -> Column:
    return F.pmod(F.xxhash64("doc_id", "source", text), F.lit(1 << POINT_BITS))


def _of_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add a source table's columns to the rows of its sources; null is a source too."""
    named = small(table.withColumnRenamed("source", "_source"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Each source's size, number of documents and target: its share of the total size by weight.

    Weights go to the sources in the order of their code points, null last, and
    repeat.  A target stops at ``MOST_PASSES`` times the source's size, and what is
    left goes to the others by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    in_order = F.asc_nulls_last("source")
    ranged = stored(totals.repartitionByRange(in_order).withColumn("_part", F.spark_partition_id()), "sources")
    before, parts = 0, []
    for part, count in sorted(map(tuple, ranged.groupBy("_part").count().collect())):
        parts.append((part, before))
        before += count
    offsets = F.broadcast(sized.sparkSession.createDataFrame(parts, "_part int, _before long"))  # one row for each partition
    place = F.row_number().over(Window.partitionBy("_part").orderBy(in_order)) - 1 + F.col("_before")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("number", F.lit(len(weights))) + 1).cast("int"))
    numbered = ranged.join(offsets, "_part").withColumn("number", place).withColumn("weight", weight).drop("_part", "_before")
    numbered = stored(numbered, "source-weights")

    most = F.col("source_size") * MOST_PASSES
    each = 0.0  # what one unit of weight gets; it grows as more sources reach their most
    while True:
        full = F.col("weight") * F.lit(each) > most
        size, taken, free = numbered.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        now = (size - taken) / free if free else each
        if now == each:
            break
        each = now
    return numbered.withColumn("target", F.when(full, most.cast("double")).otherwise(F.col("weight") * F.lit(each))).drop("weight")


def _cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's whole passes and the point up to which it is taken once more.

    The point is narrowed down a thousandfold in each step, from running sums over
    at most 1,024 stretches of a source.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    found = sources.withColumn("passes", passes)
    found = found.withColumns({"rest": F.col("target") - F.col("passes") * F.col("source_size"), "cut": F.lit(0).cast("long")})
    for low in range(POINT_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = _of_source(sized, found.select("source", "rest", "cut")).where(F.shiftright("point", low + STEP_BITS) == F.col("cut"))
        sums = inside.groupBy("source", "rest", F.shiftright("point", low).alias("at")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("at")) - F.col("size")
        # The last stretch is a document, or some that share a point: it is taken when that brings the sum closer.
        reach = F.col("size") if low else F.col("size") / 2
        stops = F.when(F.col("rest") - F.col("before") < reach, F.struct("at", "before"))
        hits = sums.withColumn("before", before).groupBy("source").agg(F.min(stops).alias("hit"), F.max("at").alias("end"))
        narrowed = {
            "cut": F.coalesce("hit.at", F.col("end") + (0 if low else 1)),
            "rest": F.col("rest") - F.coalesce("hit.before", F.lit(0)),
        }
        found = stored(_of_source(found, hits).withColumns(narrowed).drop("hit", "end"), "source-cuts")
    return found.drop("rest")


def split_quotas(quotas: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Split block quotas between shards that get ``shares`` blocks each.

    Yields the quotas' numbers, the blocks drawn from each, and the shard.
    """
    ends = np.concatenate([[0], np.cumsum(shares, dtype=np.int64)])
    stack = [(0, len(shares), np.flatnonzero(quotas), quotas[quotas > 0])]
    while stack:
        first, end, at, quota = stack.pop()
        if end - first == 1:
            yield at, quota, first
            continue
        middle = (first + end) // 2
        part = int(ends[middle] - ends[first])
        left = rng.multivariate_hypergeometric(quota, part, method="marginals") if part else np.zeros_like(quota)
        for a, b, half in ((middle, end, quota - left), (first, middle, left)):
            if (some := half > 0).any():
                stack.append((a, b, at[some], half[some]))


def _dealt(seed: int):
    """The shard of every block of each source in a group."""

    def run(sources: pa.Table, shares: pa.Table) -> pa.Table:
        sources = sources.sort_by("number")
        quotas, group = sources.column("quota").to_numpy(), shares.column("group")[0].as_py()
        drawn = split_quotas(quotas, shares.column("shares")[0].values.to_numpy(), np.random.default_rng([seed, 1 + group]))
        at, blocks, shard = map(np.concatenate, zip(*((a, n, np.full(len(a), s, np.int32)) for a, n, s in drawn)))
        order = np.argsort(at, kind="stable")
        ends = pa.array(np.concatenate([[0], np.cumsum(quotas)]), pa.int32())
        shards = pa.ListArray.from_arrays(ends, pa.array(np.repeat(shard[order], blocks[order])))
        return pa.table({"number": sources.column("number"), "_shards": shards})

    return run


def _blocks(cut: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add to each source the bits of its block numbers and the shard of each block it takes part with."""
    many = cut.count()
    most = min(STEP_BITS, max(0, (MOST_BLOCKS // (max(many, 1) * (MOST_PASSES + 1))).bit_length() - 1))
    bits = F.least(F.ceil(F.log2(F.greatest("docs", F.lit(1)))), F.lit(most)).cast("int")
    block = F.call_function("shiftright", "cut", F.lit(POINT_BITS) - F.col("_bits"))
    quota = F.call_function("shiftleft", F.col("passes").cast("long"), "_bits") + block + 1
    groups = -(-many // GROUP_SOURCES) or 1
    group = F.pmod("number", F.lit(groups)).cast("int")
    sources = stored(cut.withColumn("_bits", bits).withColumn("quota", quota).withColumn("group", group), "source-quotas")

    quotas = np.zeros(groups, np.int64)
    for number, total in sources.groupBy("group").agg(F.sum("quota")).collect():
        quotas[number] = total
    shares = np.zeros((groups, shards), np.int32)
    equal = np.diff(np.arange(shards + 1) * int(quotas.sum()) // shards)
    for at, blocks, shard in split_quotas(quotas, equal, np.random.default_rng([seed, 0])):
        shares[at, shard] = blocks
    ends = pa.array(np.arange(groups + 1) * shards, pa.int32())
    given = cut.sparkSession.createDataFrame(
        pa.table({"group": pa.array(range(groups), pa.int32()), "shares": pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))})
    )
    needed = sources.select("group", "number", "quota").groupBy("group")
    dealt = needed.cogroup(given.where(F.lit(many > 0)).groupBy("group")).applyInArrow(_dealt(seed), "number long, _shards array<int>")
    return sources.join(dealt, "number").drop("number", "docs", "quota", "group")


def plan_mix(docs: DataFrame, shards: int | None = None, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add to each document its size in words, its source's size and target, and where the mix puts it.

    ``shards`` lists the shard of each copy, so its length, 0 to 3, is how often
    the mix takes the document.  The number of shards follows the total size unless
    it is given.  The same rows give the same mix.  A null source is a source of its
    own; null and blank texts have size 0.  A source misses its target by half its
    longest document at most.
    """
    sized = stored(docs.select("source", word_count().alias("size"), point().alias("point")), "sizes")
    targets = source_targets(sized, weights)
    table = stored(_blocks(_cuts(sized, targets), shards or shard_count(sized), seed), "source-shards")
    block = F.call_function("shiftright", "_point", F.lit(POINT_BITS) - F.col("_bits"))
    copies = F.col("_passes") + (F.col("_point") < F.col("_cut")).cast("int")
    numbers = F.filter(F.array(*[F.lit(k).cast("long") for k in range(MOST_PASSES + 1)]), lambda k: k < copies)
    shard = lambda k: F.get("_shards", (F.call_function("shiftleft", k, F.col("_bits")) + block).cast("int"))
    placed = _of_source(docs.withColumns({"size": word_count(), "_point": point()}), table.withColumnsRenamed({"passes": "_passes", "cut": "_cut"}))
    return placed.withColumn("shards", F.transform(numbers, shard)).drop("_passes", "_cut", "_bits", "_shards", "_point")


def shard_count(sized: DataFrame) -> int:
    """How many shards a mix of these sizes has."""
    return max(SHARDS, (sized.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS)


def mix(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mixed documents, repeated as often as the mix takes them, one shard after the other."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    shards = shards or shard_count(docs.select(word_count().alias("size")))
    placed = plan_mix(rows, shards, seed).select("_row", "doc_id", F.explode("shards").alias("_shard"))
    order = F.xxhash64("doc_id", "_shard", F.lit(seed))
    return (
        placed.withColumn("_order", order).repartition(shards, "_shard").sortWithinPartitions("_shard", "_order").select("_row.*")
    )
