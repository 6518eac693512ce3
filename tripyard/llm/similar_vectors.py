"""Near-duplicate vectors by a join in subspaces.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  After a rotation, the vector
is cut into parts, and the squared distances of the parts add up to the whole,
so in at least one part two similar vectors are within an even share of the
budget.  Each part is joined by range: vectors meet when their first coordinate
falls into the same or a neighbouring cell, as wide as the share allows, and the
part's distance decides who is a candidate.  Candidates of all parts are then
compared exactly, and a pair found in several parts counts in the first only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.tables import stored
from tripyard.llm.vectors import chunked, is_finite, matrix

PART = 16
# Vectors of one cell on either side of a comparison task, about.
TILE = 1500


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads what vectors differ in over all parts."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def parts_of(size: int) -> list[slice]:
    return [slice(a, min(a + PART, size)) for a in range(0, size, PART)]


def _unit(column) -> np.ndarray:
    rows = matrix(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(cosine: float):
    """One row for each vector and part, with the cell of the part's first coordinate."""

    def cells(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _unit(batch.column("vector"))
            turned = vectors @ rotation(vectors.shape[1])
            parts = parts_of(vectors.shape[1])
            width = np.sqrt((2 - 2 * cosine) / len(parts)) * (1 + 1e-6) + 1e-9
            for k, part in enumerate(parts):
                cell = np.floor(turned[:, part.start] / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(batch.num_rows, k, np.int32)), pa.array(cell)], names=[*batch.schema.names, "part", "cell"]
                )

    return cells


def _compare(cosine: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, copies = table.column("class").to_numpy(), table.column("copies").to_numpy()
        second = table.column("second").to_numpy(zero_copy_only=False).astype(bool)
        vectors = _unit(table.column("vector"))
        turned, parts = vectors @ rotation(vectors.shape[1]), parts_of(vectors.shape[1])
        mine, share = key[2].as_py(), (2 - 2 * cosine) / len(parts) * (1 + 1e-9) + 1e-12
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        one = not len(right) and key[3].as_py() == key[5].as_py() and key[4].as_py() == key[6].as_py()
        right = left if one else right
        pairs = [np.zeros((0, 2), np.int64)]
        block = turned[:, parts[mine]]
        square = (block**2).sum(1)
        for at in range(0, len(left), 512):
            some = left[at : at + 512]
            apart = square[some, None] + square[right] - 2 * block[some] @ block[right].T
            a, b = np.nonzero(apart <= share + 1e-9)
            a, b = some[a], right[b]
            if one:
                a, b = a[a < b], b[a < b]
            for cut in range(0, len(a), 100_000):
                i, j = a[cut : cut + 100_000], b[cut : cut + 100_000]
                alike = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
                i, j = i[alike], j[alike]
                within = np.column_stack([((turned[i, p] - turned[j, p]) ** 2).sum(1) <= share for p in parts])
                first = np.where(within.any(1), within.argmax(1), 0) == mine
                pairs.append(np.column_stack([i[first], j[first]]))
        a, b = np.concatenate(pairs).T
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        while True:  # the smallest row that each row reaches
            least = root.copy()
            np.minimum.at(least, a, root[b])
            np.minimum.at(least, b, root[a])
            least = least[least]
            if (least == root).all():
                break
            root = least
        found = links > 0
        return pa.table({"class": ids[found], "links": links[found].astype(np.int64), "other": ids[root[found]]})

    return compare


def similar_vectors(table: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``table`` has ``vec_id``, ``embedding`` and ``label``; all vectors have the
    same length.  Returns one row per input row: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest number reachable) and
    ``kept`` (whether that is its own).  Rows without a number or label, and
    vectors that are null, empty, all zero or not finite, link with nothing.
    Equal vectors are compared once, however many there are.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    key = ["label", "print1", "print2"]
    prints = {"print1": F.xxhash64("vector"), "print2": F.xxhash64(F.lit(1), "vector")}
    classes = stored(
        rows.where(usable).withColumns(prints).groupBy(*key).agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    plain = classes.select("label", "class", "copies", "vector")
    schema = "label string, class long, copies long, vector array<double>, part int, cell int"
    cells = plain.select(F.col("label").cast("string"), "class", "copies", F.col("vector").cast("array<double>")).mapInArrow(_cells(cosine), schema)
    place = ["label", "part", "cell"]
    tiles, sizes = chunked(cells, place, TILE, "class", "chunk")
    # A tile meets the later chunks of its own cell and all chunks of the next one.
    after = sizes.select("label", "part", F.col("cell").alias("other_cell"), F.posexplode(F.sequence(F.lit(1), "chunks")).alias("other", "_")).drop("_")
    own = sizes.select(*place, F.posexplode(F.sequence(F.lit(1), "chunks")).alias("chunk", "_")).drop("_")
    meet = own.withColumn("other_cell", F.explode(F.array("cell", F.col("cell") + 1))).join(after, ["label", "part", "other_cell"])
    meet = meet.where("other_cell > cell or other >= chunk")
    both = meet.select("*", F.col("cell").alias("at"), F.col("chunk").alias("in"), F.lit(False).alias("second")).unionByName(
        meet.where("other_cell > cell or other > chunk").select("*", F.col("other_cell").alias("at"), F.col("other").alias("in"), F.lit(True).alias("second"))
    )
    dealt = tiles.withColumnsRenamed({"cell": "at", "chunk": "in"}).join(both, ["label", "part", "at", "in"])
    task = ["task", "label", "part", "cell", "chunk", "other_cell", "other"]
    found = stored(
        dealt.withColumn("task", F.lit(0)).select(*task, "class", "copies", "second", "vector")
        .groupBy(*task).applyInArrow(_compare(cosine), "class long, links long, other long"),
        "vector-links",
    )
    joined = components(found.select("class", "other")).withColumnRenamed("node", "class")
    counted = found.groupBy("class").agg(F.sum("links").alias("links")).join(joined, "class", "left")
    labelled = classes.drop("vector").join(counted, "class", "left").select(
        *key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component")
    )
    marked = rows.withColumns(prints).select("vec_id", *[F.when(usable, F.col(k)).alias(k) for k in key])
    component = F.coalesce("component", "vec_id")
    return marked.join(labelled, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
