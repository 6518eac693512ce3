"""Exact search for the vectors with the highest inner product.

Every vector is filed under its nearest pivot, in a ring of similar distances
from it.  A query first meets the ring it lies in, which gives a score that its
results must reach.  By the triangle inequality the distance from a pivot bounds
how close, and so how high in score, a ring's vectors can be; only rings that
can reach the score are searched, and all of these are searched in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import stored
from tripyard.llm.vectors import chunked, is_finite, matrix

PIVOTS, RINGS = 24, 32
# Candidates and queries that meet in one task, about.
TILE, QUERIES = 4000, 2000


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _top(most: int):
    """The best candidates of each query among those that meet it, but not itself."""

    def top(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        ids = candidates.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, theirs = ids[order], matrix(candidates.column("vector"))[order]
        asked, least, mine = queries.column("query_id").to_numpy(), queries.column("least").to_numpy(), matrix(queries.column("vector"))
        keep = min(most, len(ids))
        out = []
        for at in range(0, len(asked), 256):
            some = slice(at, at + 256)
            score = (mine[some] @ theirs.T).astype(np.int64)
            # One number orders by score and then by the smaller id; a query's own row comes last.
            rank = score * len(ids) + np.arange(len(ids))[::-1]
            rank[asked[some, None] == ids] = np.iinfo(np.int64).min
            best = np.argpartition(-rank, keep - 1, axis=1)[:, :keep] if keep < len(ids) else np.tile(np.arange(keep), (len(rank), 1))
            row = np.repeat(np.arange(len(rank)), keep)
            best = best.ravel()
            good = (rank[row, best] != np.iinfo(np.int64).min) & (score[row, best] >= least[some][row])
            out.append((asked[some][row[good]], ids[best[good]], score[row[good], best[good]]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return top


def _meet(queries: DataFrame, tiles: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Let queries (with ``ring`` and ``least``) meet all chunks of their ring."""
    groups, many = chunked(queries, ["ring"], QUERIES, "query_id", "group")
    chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    asked = groups.join(sizes, "ring").select("ring", "group", chunk, "query_id", "least", "vector")
    group = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")
    offered = tiles.join(many, "ring").select("ring", group, "chunk", "vec_id", "vector")
    keys = ["ring", "group", "chunk"]
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(_top(most), "query_id long, vec_id long, score long")


def top_inner_products(table: DataFrame, is_query: Column, most: int = 20, scale: int = 64) -> DataFrame:
    """The ``most`` rows with the highest inner product for each query, all rows being candidates.

    ``table`` has ``vec_id`` and ``embedding``; components count as whole numbers,
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  A row never finds its own
    number.  Rows without a number and vectors that are null, empty or not finite
    take no part; a number that is repeated with an equal vector counts once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = table.where(is_finite("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).dropDuplicates(["vec_id", "vector"])
    pivots = matrix(rows.orderBy(F.xxhash64("vec_id", "vector")).limit(PIVOTS).select("vector").toArrow().column("vector"))

    def file_rows(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            if not len(vectors):
                continue
            apart = _distances(vectors, pivots)
            pivot = apart.argmin(1)
            apart = apart[np.arange(len(pivot)), pivot]
            new = [pa.array(pivot.astype(np.int32)), pa.array(apart), pa.array((vectors**2).sum(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "pivot", "apart", "square"])

    filed = stored(rows.mapInArrow(file_rows, "vec_id long, vector array<double>, asks boolean, pivot int, apart double, square double"), "filed")
    # Rings are equally wide between the extremes of all distances, so their number is fixed.
    low, high = filed.agg(F.min("apart"), F.max("apart")).first()
    low, width = low or 0.0, max(((high or 0.0) - (low or 0.0)) / RINGS, 1e-9)
    step = F.least(F.floor((F.col("apart") - low) / width), F.lit(RINGS - 1)).cast("int")
    filed = filed.withColumn("ring", F.col("pivot") * RINGS + step)
    rings = filed.groupBy("ring").agg(F.min("apart").alias("near"), F.max("apart").alias("far"), F.max("square").alias("square")).toArrow()
    ring, near, far, square = (rings.column(c).to_numpy() for c in ("ring", "near", "far", "square"))
    tiles, sizes = chunked(filed.select("ring", "vec_id", "vector"), ["ring"], TILE, "vec_id", "chunk")

    floor = -(1 << 62)
    queries = stored(
        filed.where("asks").select("ring", F.col("vec_id").alias("query_id"), F.lit(floor).cast("long").alias("least"), "vector"), "queries"
    )
    home = stored(_meet(queries, tiles, sizes, most), "home-scores")
    reached = home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst"), F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    reached = reached.select("query_id", F.when(F.col("n") >= most, F.get("scores", F.lit(most - 1))).otherwise(F.lit(floor)).alias("least"))

    def choose(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            if not len(vectors):
                continue
            apart = _distances(vectors, pivots)[:, ring // RINGS]
            gap = np.maximum(np.maximum(apart - far, near - apart) - 1e-6, 0)
            most_score = ((vectors**2).sum(1)[:, None] + square - gap**2) / 2
            can = (most_score + 1e-6 >= batch.column("least").to_numpy()[:, None]) & (ring != batch.column("ring").to_numpy()[:, None])
            row, at = np.nonzero(can)
            taken = batch.select(["query_id", "least", "vector"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(ring[at].astype(np.int32)), *taken.columns], names=["ring", "query_id", "least", "vector"])

    again = queries.drop("least").join(reached, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(floor).cast("long")))
    wider = again.select("ring", "query_id", "least", "vector").mapInArrow(choose, "ring int, query_id long, least long, vector array<double>")
    every = home.unionByName(_meet(stored(wider, "ring-queries"), tiles, sizes, most)).dropDuplicates(["query_id", "vec_id", "score"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
