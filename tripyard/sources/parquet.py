"""Typed trips as Parquet: a strict folder scan and a bounded-file overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import STAGED_COLUMNS, STAGED_SCHEMA


class NoParquetFiles(FileNotFoundError):
    """Raised when a folder that should hold typed trips holds no Parquet file."""


def parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.parquet`` files directly in a folder (any file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/*.parquet")
    statuses = path.getFileSystem(conf).globStatus(path)
    if statuses is None:
        return []
    return [s.getPath().toString() for s in statuses if s.isFile()]


def subfolders(spark: SparkSession, folder: str, complete: bool = False) -> list[str]:
    """Names of the folders directly in a folder, none if it is missing; with ``complete`` only those whose write finished."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + ("/*/_SUCCESS" if complete else "/*"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [(s.getPath().getParent() if complete else s.getPath()).getName() for s in found if complete or s.isDirectory()]


def read_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the 19 staged columns, by name and in staged order, from every Parquet file.

    Files of other kinds are ignored.  Fails when the folder holds no Parquet file.
    """
    if not parquet_files(spark, folder):
        raise NoParquetFiles(f"no .parquet file in {folder}")
    return (
        spark.read.schema(STAGED_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
        .select(*STAGED_COLUMNS)
    )


def write_typed(df: DataFrame, folder: str, max_files: int | None = None) -> None:
    """Replace a folder's content with typed trips, in at most ``max_files`` files when given.

    The upstream stage keeps its own parallelism; only the final write is
    narrowed, by a shuffle, to the requested number of files.
    """
    out = df.select(*STAGED_COLUMNS)
    if max_files:
        out = out.repartition(max_files)
    out.write.mode("overwrite").parquet(folder)
