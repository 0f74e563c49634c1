"""Small steps that the operations share: staged tables and bounded labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import text_bytes
from martwright.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared work folder once and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, letters: int) -> list[tuple[str, int]]:
    """Texts with their label, at most ``rows`` of them, picked by a hash of their ids.

    Rows without an id or label and texts of more than ``letters`` characters are left out of the pick; a
    null text is empty. The ids are picked first, so only the picked texts leave their files.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).dropna() \
        .groupBy("labelled_id").agg(F.max("label").alias("label"))
    sized = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("letters"))
    picked = sized.filter(F.col("letters") <= letters).join(known, F.col("doc_id") == F.col("labelled_id")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label").collect()
    by_id = {r[0]: r[1] for r in picked}
    found = docs.filter(F.col("doc_id").isin(list(by_id)) & (F.coalesce(F.length("text"), F.lit(0)) <= letters)) \
        .select("doc_id", F.coalesce("text", F.lit(""))).collect() if by_id else []
    return [(text, by_id[i]) for i, text in sorted(found)]


def text_sample(docs: DataFrame, rows: int, letters: int) -> list[str]:
    """At most ``rows`` texts of at most ``letters`` characters, picked by a hash of their ids."""
    short = docs.filter(F.col("doc_id").isNotNull() & (F.length("text") <= letters))
    picked = short.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()
    found = short.filter(F.col("doc_id").isin([r[0] for r in picked])).select("doc_id", "text").collect() if picked else []
    return [text for _, text in sorted(found)]


def slices(batch: pa.RecordBatch, at: int, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of up to ``most`` bytes of text in column ``at``, one row at least."""
    _, bounds = text_bytes(batch.column(at))
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


#: Bytes of text that are judged together, which bounds the memory of a task.
JUDGED_BYTES = 500_000


def keep_texts(docs: DataFrame, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``judge`` accepts, in place and with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, at, JUDGED_BYTES):
                yield some.filter(pa.array(judge(some.column(at)), pa.bool_()))

    at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)


#: 64-bit words of an id filter, and so the most rows that are broadcast: about 16 MB.
FILTER_WORDS = 1 << 20


def flag_ids(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` with the column ``name``: false only where ``ids`` (one column) lacks the row's ``doc_id``.

    The test is a broadcast filter of bounded size, so rows can be set apart before a join shuffles the rest.
    """
    def word(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_WORDS))

    def bit(c: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"),
                               F.shiftrightunsigned(F.xxhash64(c), 40).bitwiseAND(F.lit(63)).cast("int"))

    own = ids.columns[0]
    words = ids.groupBy(word(own).alias("__word")).agg(F.bit_or(bit(own)).alias("__set"))
    hit = F.coalesce(F.col("__set").bitwiseAND(bit("doc_id")) != 0, F.lit(False))
    return docs.withColumn("__at", word("doc_id")).join(F.broadcast(words), F.col("__at") == F.col("__word"), "left") \
        .withColumn(name, hit).drop("__at", "__word", "__set")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids``; rows that are surely kept are not shuffled."""
    gone = ids.select(F.col(ids.columns[0]).alias("__gone")).distinct()
    marked = flag_ids(docs, gone, "__maybe")
    rest = marked.filter("__maybe").join(gone, F.col("doc_id") == F.col("__gone"), "left").filter("__gone is null")
    return marked.filter("not __maybe").select(*docs.columns).unionByName(rest.select(*docs.columns))
