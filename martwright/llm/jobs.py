"""Named jobs over a folder of corpus tables: each takes (spark, source_dir) and returns its whole result.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import attention, bloom_dedup, byte_bpe, collision_search, language_id, order_minhash, packing, \
    quality, token_store, toxicity
from martwright.session import new_run_dir

#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.7, 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 2048 tokens."""
    pieces = packing.pack_documents(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under the attention model and under word counts alone."""
    docs = table(spark, source_dir, "documents")
    return attention.score_documents(docs, in_fold(7, 2), tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return order_minhash.near_duplicate_classes(table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out third."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~in_fold(3, 1)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fifth."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = quality.fit_quality(docs, labels.filter(~in_fold(5, 0)))
    return quality.score_quality(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, source_dir, "embeddings")
    return collision_search.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the bytes decoded from them."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, source_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to a token store and report each one as read back from it."""
    path = new_run_dir(spark, "token-store")
    token_store.write_store(table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which row with its text stays."""
    return bloom_dedup.exact_groups(table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out third."""
    docs = table(spark, source_dir, "documents")
    model = language_id.fit_languages(docs.filter(~in_fold(3, 1)))
    return language_id.identify_languages(docs, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "known")
