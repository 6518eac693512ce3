"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs write intermediate tables and stream checkpoints only here, so that
    a lost executor never takes data with it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tripyard/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a fresh work folder and read it back, so that later steps share it and never recompute it."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a frame; exact for generated ranges,
    file-size based for scans, very large when unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is known to be small.

    The check reads the optimizer's statistics, so it costs no job.  A side
    over the bound, or of unknown size, is returned unhinted: Spark then
    plans a shuffle join, which adaptive execution may still turn into a
    broadcast from the measured size at run time.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
