"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there, has components, and none of them is null, NaN or infinite."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, good) & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def chunked(df: DataFrame, keys: list[str], most: int, by: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group so that about ``most`` share a chunk.

    Returns the rows with their chunk and the chunks per group.  Only counts are
    gathered by group, so a group of any size stays spread out.
    """
    sizes = df.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias(f"{name}s"))
    return df.join(sizes, keys).withColumn(name, F.pmod(F.xxhash64(by), f"{name}s").cast("int")).drop(f"{name}s"), sizes
