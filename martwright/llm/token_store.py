"""Token ids on disk: every document compressed by itself with one shared zstandard dictionary.

Short documents compress poorly alone, so a dictionary is trained on the serialized ids of a bounded sample
and kept beside the data. A store is a folder with two tables, written and committed by Spark:

``dictionary``  one row: the dictionary's SHA-256 and bytes.
``blocks``      one row for some hundred documents in ascending id order: the hash of the dictionary they need,
                their ids, and for each document the end of its frame in ``frames`` and the end of its tokens
                in the block. A single document is read by slicing one frame out of one row.

Serialized ids are little-endian unsigned 32-bit integers, stored as all first bytes, then all second bytes
and so on, which suits the compressor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.subwords import word_encoder
from martwright.llm.tables import text_sample

DICTIONARY_BYTES = 65_536
#: Documents that the dictionary is trained on at most, and the longest of them in characters.
SAMPLE_ROWS, SAMPLE_LETTERS = 1000, 20_000
BLOCK_DOCUMENTS = 500
BLOCKS = ("part int, block int, dictionary string, doc_ids array<{id}>, first_id {id}, last_id {id}, "
          "frame_ends array<bigint>, token_ends array<bigint>, n_tokens bigint, frames binary")


def serialized(ids: np.ndarray) -> bytes:
    return np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def restored(raw: bytes) -> bytes:
    """Ids as little-endian unsigned 32-bit integers, one after another."""
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(4, -1).T).tobytes()


def encoded(column: pa.Array, tokenizer_path: str, end_id: int) -> list[np.ndarray]:
    """Ids of each text of the column, with the end id after each."""
    ids, bounds = word_encoder(tokenizer_path).encode(column)
    return [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int) -> bytes:
    """A dictionary from at most ``SAMPLE_ROWS`` documents picked by a hash of their ids; empty if too few."""
    texts = pa.array(text_sample(docs, SAMPLE_ROWS, SAMPLE_LETTERS), pa.large_string())
    samples = [serialized(x) for x in encoded(texts, tokenizer_path, end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to choose from
        return b""


def _tool(kind, dictionary: bytes, **options):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary), **options) if dictionary else kind(**options)


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every row's whole text and write the store, in ascending ``doc_id`` order.

    A null text is empty: its document holds the end id alone. Null ids come first and equal ids are
    ordered by text. Other columns are not read. No rows give a store without blocks.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary string, content binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part, block = _tool(zstandard.ZstdCompressor, shared.value, level=3), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), BLOCK_DOCUMENTS):
                some = batch.slice(i, BLOCK_DOCUMENTS)
                ids = encoded(some.column(1), tokenizer_path, end_id)
                frames, names = [tool.compress(serialized(x)) for x in ids], some.column(0).to_pylist()
                ends = np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "dictionary": digest, "doc_ids": names, "first_id": names[0],
                    "last_id": names[-1], "frame_ends": np.cumsum([len(f) for f in frames]), "token_ends": ends,
                    "n_tokens": int(ends[-1]), "frames": b"".join(frames)}], schema=schema)
                block += 1

    item = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()),
                        ("doc_ids", pa.list_(item)), ("first_id", item), ("last_id", item),
                        ("frame_ends", pa.list_(pa.int64())), ("token_ends", pa.list_(pa.int64())),
                        ("n_tokens", pa.int64()), ("frames", pa.binary())])
    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(run, BLOCKS.format(id=kind)).write.parquet(f"{path}/blocks")


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r[0]: bytes(r[1]) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as bytes."""
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # one row for each task that wrote, so the running sum over all of them is small
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    own = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", "n_tokens").withColumn("own", own).join(before, "part") \
        .select("part", "block", (F.col("own") + F.col("before")).alias("start"))
    shared = spark.sparkContext.broadcast(_dictionaries(spark, path))
    kind = blocks.schema["first_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = {k: _tool(zstandard.ZstdDecompressor, d) for k, d in shared.value.items()}
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                names = row.column(1).flatten()
                ends, tokens = (row.column(i).flatten().to_numpy().tolist() for i in (2, 3))
                frames, tool, start = row.column(4)[0].as_py(), tools[row.column(0)[0].as_py()], row.column(5)[0].as_py()
                ids = [restored(tool.decompress(frames[a:b])) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array([start + t for t in [0, *tokens[:-1]]], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]) \
        .select("dictionary", "doc_ids", "frame_ends", "token_ends", "frames", "start") \
        .mapInArrow(run, f"doc_id {kind}, start bigint, ids binary")


def read_document(spark: SparkSession, path: str, doc_id) -> list[int] | None:
    """The ids of one document, from the one frame that holds them; None if it isn't stored."""
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    end, begin = F.element_at("frame_ends", at), F.when(at > 1, F.try_element_at("frame_ends", at - 1)).otherwise(0)
    row = spark.read.parquet(f"{path}/blocks") \
        .filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id) & F.array_contains("doc_ids", doc_id)) \
        .select("dictionary", F.substring(F.col("frames"), (begin + 1).cast("int"), (end - begin).cast("int"))).first()
    if row is None:
        return None
    tool = _tool(zstandard.ZstdDecompressor, _dictionaries(spark, path)[row[0]])
    return np.frombuffer(restored(tool.decompress(bytes(row[1]))), dtype="<u4").tolist()
