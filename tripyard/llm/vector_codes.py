"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The rows are kept in blocks, with a metric tree over each part of a block's
vectors (see :mod:`tripyard.llm.balls`).  The trees are grown once and serve all
rounds of learning and the final coding.  Between rounds only the sums and counts
of the codebook entries leave the tasks, whose number depends on neither rows nor
tasks once they are added up.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.llm.balls import assign, grow
from tripyard.llm.tables import add_columns, stored
from tripyard.llm.vectors import is_finite, matrix

# Vectors in a block, at most.
BLOCK = 4096


def _blocks(parts: int):
    """Turn rows with a whole-numbered ``_whole`` vector into blocks with their trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                cut = np.split(matrix(some.column("_whole")).astype(np.int64), parts, axis=1)
                carried = some.select([c for c in some.schema.names if c != "_whole"]).to_struct_array()
                rows = pa.ListArray.from_arrays(pa.array([0, len(carried)], pa.int32()), carried)
                yield pa.RecordBatch.from_arrays([rows, pa.array([pickle.dumps([grow(x) for x in cut])])], names=["rows", "trees"])

    return run


def _totals(books: list[np.ndarray]):
    """Add up, for each component of each codebook entry, the vectors that are nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros(b.shape, np.int64) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    _, more, count = assign(tree, books[part])
                    sums[part] += more
                    counts[part] += count
        width = books[0].shape[1]
        total = np.concatenate([s.ravel() for s in sums])
        count = np.repeat(np.concatenate(counts), width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(count)], names=["at", "total", "n"])

    return run


def _coded(books: list[np.ndarray], names: list[str]):
    """Turn blocks back into rows with their codes and squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), batch.column("trees")):
                codes = np.empty((len(rows), len(books)), np.uint8)
                error = np.zeros(len(rows), np.int64)
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    owner, _, _ = assign(tree, books[part])
                    codes[tree.order, part] = owner
                    error[tree.order] += ((tree.points - books[part][owner]) ** 2).sum(1)
                carried = rows.values.flatten()
                yield pa.RecordBatch.from_arrays([*carried, pa.array([c.tobytes() for c in codes]), pa.array(error)], names=names)

    return run


def compress(
    table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, vector: str = "embedding", key: str = "vec_id"
) -> tuple[DataFrame, list[np.ndarray]]:
    """Code all vectors of a table with codebooks learned from all of them.

    Components count as whole numbers, ``floor(scale * x)``, and vectors are cut
    into ``parts`` of equal length.  A part's codebook starts with that part of the
    ``entries`` (256 at most) vectors of the smallest ``key``.  Each round moves
    every entry to the floored mean of the parts that are nearest to it; ties go to
    the first entry, and one without parts stays.

    Returns the rows without their vector but with ``code``, one byte for each part,
    and ``error``, the squared distance of the vector from what the code stands for;
    and the codebooks.  Columns of these names are replaced.  Vectors that are null,
    empty or not finite are left out, repeated rows are coded each, and rows without
    a key come last when codebooks start.  An empty table gives no rows and empty
    codebooks.  All vectors must have the same length, a multiple of ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    carried = [c for c in table.columns if c.lower() not in (vector.lower(), "code", "error")]
    rows = table.where(is_finite(vector)).select(*[F.col(f"`{c}`") for c in carried], whole.alias("_whole"))
    first = matrix(rows.orderBy(F.asc_nulls_last(key), "_whole").limit(entries).select("_whole").toArrow().column("_whole"))
    books = np.split(first.astype(np.int64), parts, axis=1)

    kept = T.StructType([f for f in rows.schema.fields if f.name != "_whole"])
    blocks = stored(rows.mapInArrow(_blocks(parts), T.StructType().add("rows", T.ArrayType(kept)).add("trees", T.BinaryType())), "vector-blocks")
    for _ in range(rounds if len(first) else 0):
        moved = blocks.select("trees").mapInArrow(_totals(books), "at long, total long, n long")
        sums = moved.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").toArrow()
        total, n = (sums.column(c).to_numpy().reshape(parts, len(first), -1) for c in ("total", "n"))
        books = [np.where(n[i] > 0, total[i] // np.maximum(n[i], 1), books[i]) for i in range(parts)]
    schema = T.StructType([*kept.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(_coded(books, schema.names), schema), books


def restore(coded: DataFrame, books: list[np.ndarray], scale: int = 256, vector: str = "embedding") -> DataFrame:
    """Add the vectors that the codes stand for, taken at the middle of each whole number's range; null codes give null."""

    def run(codes: pa.Array) -> list[pa.Array]:
        each = (None if c is None else np.concatenate([b[i] for b, i in zip(books, c)]) for c in codes.to_pylist())
        return [pa.array([None if v is None else (v + 0.5) / scale for v in each], pa.list_(pa.float64()))]

    return add_columns(coded, "code", f"`{vector}` array<double>", run)
