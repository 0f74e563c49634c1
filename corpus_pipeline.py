"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes what its predecessor kept, written as a table and read again, so a lost executor costs at
most one stage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import bloom_dedup, order_minhash, packing, quality, toxicity
from martwright.llm.jobs import GOOD, TOXIC, in_fold, table, tokenizer_file
from martwright.llm.tables import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove toxic documents, as learnt from the labels outside the held-out third."""
    model = toxicity.fit_toxicity(docs, table(spark, source_dir, "labels").filter(~in_fold(3, 1)))
    return toxicity.drop_toxic(docs, model, TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents of poor quality, as learnt from the labels outside the held-out fifth."""
    model = quality.fit_quality(docs, table(spark, source_dir, "labels").filter(~in_fold(5, 0)))
    return quality.drop_poor(docs, model, GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents with equal text, keep one."""
    return bloom_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies, keep one."""
    return order_minhash.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the rest into training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
