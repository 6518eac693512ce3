"""Prepare a corpus for language-model training, from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a frame that is written
as Parquet and read again as the next stage's ``docs``.  ``folder`` holds the
tables that a stage learns from.  All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import byte_pairs, jobs, mixing, secrets, toxicity
from tripyard.llm.near_duplicates import near_duplicates
from tripyard.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents with a toxic passage."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, folder), score_col="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, and all without a copy."""
    kept = near_duplicates(docs, width=5, percent=80).groupBy("doc_id").agg(F.max("kept").alias("_kept"))
    rest = docs.join(kept, "doc_id", "left").where(F.coalesce("_kept", F.lit(True)))
    return rest.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for, shuffled in shards."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the same bytes."""
    decoded = byte_pairs.encode_and_decode(docs, byte_pairs.load_vocabulary(spark), bytes_col="_decoded")
    intact = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("intact", intact).drop("_decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("byte pairs", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
