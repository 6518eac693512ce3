"""Ready-to-run text jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import byte_pairs, languages, mixing, quality, secrets, toxicity
from tripyard.llm import near_duplicates as near
from tripyard.llm.chats import chat_digests, format_chats
from tripyard.llm.hard_negatives import hard_negatives
from tripyard.llm.licences import find_licences
from tripyard.llm.nearest_vectors import top_inner_products
from tripyard.llm.similar_vectors import similar_vectors
from tripyard.llm.tables import labelled_sample, stored
from tripyard.llm.vector_codes import compress
from tripyard.session import small
from tripyard.sources.tables import read_table


# Most labelled texts that a classifier learns from, for each value of the label or language.
LEARNED_PER_VALUE = 3000
LEARNED_PER_LANGUAGE = 500


def _held_out(parts: int, part: int):
    """Whether a document is kept from learning, by a checksum of its number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 % alike."""
    return near.near_duplicates(documents(spark, folder), width=3, percent=85)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of the spans that are certain."""
    found = secrets.find_secrets(documents(spark, folder).select("doc_id", "text"))
    digest = F.sha2("certain_spans", 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_linked")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    texts = documents(spark, folder).select("doc_id", "text")
    decoded = byte_pairs.encode_and_decode(texts, byte_pairs.load_vocabulary(spark))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from all labelled ones that are not held out."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    held_out = _held_out(5, 0)
    model = quality.learn(docs.where(~held_out), labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    sample = labelled_sample(docs, labels, "toxic", _held_out(5, 0), LEARNED_PER_VALUE)
    return toxicity.fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    scored = toxicity.score_toxicity(documents(spark, folder).select("doc_id", "text"), toxicity_model(spark, folder))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    planned = mixing.plan_mix(documents(spark, folder).select("doc_id", "source", "text"))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, "source", "shards")


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those with a known one that are not held out."""
    docs, held_out = documents(spark, folder), _held_out(3, 1)
    sample = languages.language_sample(docs, held_out, LEARNED_PER_LANGUAGE)
    model = languages.fit(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if len(sample) else None
    found = languages.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of the same label whose cosine is at least 0.93."""
    return similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, most=20, scale=64)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, by family."""
    return find_licences(documents(spark, folder))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, what it loses, and the loss of its label in all."""
    coded, books = compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded, "vector-codes")
    losses = small(stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(losses.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the result says when it is read back."""
    vocabulary = byte_pairs.load_vocabulary(turns.sparkSession)
    return chat_digests(format_chats(turns, vocabulary), vocabulary)


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five best matches of every hundredth embedding."""
    return hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
