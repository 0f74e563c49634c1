"""Exact deduplication in which only possibly repeated texts are shuffled.

The first pass counts short fingerprints of all texts and sets the bits of those seen twice in a Bloom
filter of bounded size. The second pass tests every row against the broadcast filter. A row that misses it
is certainly unique and stays where it is; the rest are grouped by the SHA-256 of their text. A full filter
only lets more unique rows through to the grouping, so the result is exact whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import staged

#: 64-bit words of the filter, and so the most rows that are broadcast: about 16 MB.
FILTER_WORDS = 1 << 20


def _word(fingerprint: Column) -> Column:
    return F.pmod(fingerprint, F.lit(FILTER_WORDS)).cast("int")


def _bits(fingerprint: Column) -> Column:
    """Three bits of the word, each from six further bits of the fingerprint."""
    one = [F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit(63)).cast("int"))
           for at in (24, 36, 48)]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2])


def repeated_filter(fingerprints: DataFrame) -> DataFrame:
    """The filter's words with the bits of all fingerprints that occur twice or more: ``__word``, ``__set``."""
    f = F.col("__fingerprint")
    seen = fingerprints.select(_word(f).alias("__word"), _bits(f).alias("__bits")).groupBy("__word", "__bits") \
        .agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return seen.groupBy("__word").agg(F.bit_or("__bits").alias("__set"))


def flag_repeated(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` with ``__maybe``: false only where the row's ``__fingerprint`` occurs once."""
    f = F.col("__fingerprint")
    marked = rows.withColumn("__word", _word(f)).join(F.broadcast(words), "__word", "left")
    hit = F.coalesce(F.col("__set").bitwiseAND(_bits(f)) == _bits(f), F.lit(False))
    return marked.withColumn("__maybe", hit).drop("__word", "__set")


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; a null text is empty. Of equal texts the largest ``doc_id`` stays; a null
    id stays only when its whole group has none. Rows that repeat id and text each count and share their fate.
    Other columns play no part. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                              F.xxhash64(text).alias("__fingerprint")), "text-digests")
    marked = flag_repeated(rows, repeated_filter(rows)).drop("__fingerprint")
    once = marked.filter(~F.col("__maybe")).select("doc_id", F.col("doc_id").alias("keep_id"),
                                                   F.lit(1).cast("long").alias("group_size"), "text_sha256")
    again = marked.filter("__maybe").select("doc_id", "text_sha256")
    groups = again.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size"))
    grouped = again.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return once.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one of the largest ``doc_id``; columns are as they were.

    Rows equal in id and text count as copies too. Rows whose text is unique are not shuffled.
    """
    columns = docs.columns
    text = F.coalesce(F.col("text"), F.lit(""))
    words = repeated_filter(docs.select(F.xxhash64(text).alias("__fingerprint")))
    marked = flag_repeated(docs.withColumn("__fingerprint", F.xxhash64(text)), words).drop("__fingerprint")
    once = marked.filter(~F.col("__maybe")).select(*columns)
    order = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    kept = marked.filter("__maybe").groupBy(F.sha2(text.cast("binary"), 256).alias("__text")) \
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("__row"))
    return once.unionByName(kept.select("__row.*"))
