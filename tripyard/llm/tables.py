"""Work tables and Arrow maps shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.session import stored

__all__ = ["add_columns", "labelled_sample", "possibly_in", "stored"]
PART_BYTES = 4 << 20


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``PART_BYTES``, so that results never pile up for a whole batch."""
    rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def add_columns(df: DataFrame, source: str, new: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add columns that ``compute`` derives from one column, an Arrow batch at a time.

    ``new`` declares the columns as in ``"score double, words long"``.  They come
    after the others and replace any that has the same name in any case.
    """
    added = T.StructType.fromDDL(new)
    taken = {name.lower() for name in added.names}
    passed = [i for i, name in enumerate(df.columns) if name.lower() not in taken]
    at = df.columns.index(source)
    schema = T.StructType([df.schema[i] for i in passed] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_parts, batches)):
            old = [batch.column(i) for i in passed]
            yield pa.RecordBatch.from_arrays(old + compute(batch.column(at)), names=schema.names)

    return df.mapInArrow(run, schema)


def possibly_in(df: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """Drop most rows whose number is not in ``listed``, a frame of one column, before a join.

    The numbers become a bitmap of at most 4 MB, whatever their count, which is
    sent to all executors.  No listed row is lost; some others pass.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << 25))
    part, bit = F.bitmap_bucket_number(place(F.col(key))), F.bitmap_bit_position(place(F.col(key)))
    spot = place(F.col(f"`{listed.columns[0]}`"))
    bitmap = listed.groupBy(F.bitmap_bucket_number(spot).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("_bits")
    )
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(bitmap), part == F.col("_part"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_part", "_bits")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_value: int) -> pa.Table:
    """Texts with a 0/1 label, at most ``per_value`` of each value, chosen by a hash of their number.

    ``held_out`` marks the document numbers that must not be learned from.  Only
    this bounded sample comes to the driver.
    """
    known = labels.where(~held_out).where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    some = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value) for v in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").toArrow()
