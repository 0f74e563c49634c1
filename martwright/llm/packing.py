"""Best-fit packing of documents into training sequences, planned over counts of lengths.

Which documents share a sequence does not matter, only their lengths do. So the plan is made for the
histogram of lengths, whose size is bounded by the sequence length: the longest first, each into the
fullest open sequence that has room, many equal ones at a time. The plan gives each length a list of
slots; documents take them by their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.subwords import word_encoder
from martwright.llm.tables import staged

#: Parts into which the documents of one length are dealt to be ranked.
RANK_PARTS = 64
ROWS = 150


class Slots(NamedTuple):
    """Places for ``n`` pieces of one length: one in each of ``n`` sequences in a row, at the same offset."""

    length: int
    first_rank: int
    n: int
    first_sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Plan slots for pieces of the given lengths, in as few sequences as best fit by falling length finds.

    Sequences with equal room are kept as runs of consecutive numbers, so the work depends on the number of
    different lengths, not of pieces.
    """
    slots: list[Slots] = []
    runs: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    sequences = 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(room // length, left)
            used = min(n, left // each)
            for k in range(each):
                slots.append(Slots(length, rank, used, first, capacity - room + k * length))
                rank += used
            left -= each * used
            put(room - each * length, first, used)
            put(room, first + used, n - used)
    return slots


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Ids of every whole text with the end id after them, cut into pieces of ``capacity`` where longer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                ids, bounds = word_encoder(tokenizer_path).encode(some.column(1))
                sizes = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], np.uint32(end_id)).astype("<u4")
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(some)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[owner] - piece * capacity, capacity)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                raw = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int64)),
                                                                            pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                     pa.array(length, pa.int64()), raw.cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece with its ids and its place: ``sequence_id`` and ``offset``.

    Every sequence is filled from offset 0 without gaps and holds at most ``capacity`` ids. A null text is
    empty and so one end id. Rows that repeat are packed each. Other columns are not read. No rows give none.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    counted = pieces.groupBy("length", "part").count()
    by_length = Window.partitionBy("length").orderBy("part")
    # at most capacity x RANK_PARTS rows
    before = counted.select("length", "part", (F.sum("count").over(by_length) - F.col("count")).alias("before"))
    counts = {r[0]: r[1] for r in counted.groupBy("length").agg(F.sum("count")).collect()}
    plan = spark.createDataFrame(best_fit(counts, capacity), "length bigint, first_rank bigint, n bigint, "
                                                             "first_sequence bigint, offset bigint")
    slots = plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first_rank", "first_sequence", "offset"))).alias("slots"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids"))
    ranked = pieces.withColumn("own", own).join(F.broadcast(before), ["length", "part"]) \
        .withColumn("rank", F.col("own") - 1 + F.col("before")).join(F.broadcast(slots), "length")
    slot = F.element_at(F.filter("slots", lambda s: s["first_rank"] <= F.col("rank")), -1)
    return ranked.withColumn("slot", slot).select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("slot.first_sequence") + F.col("rank") - F.col("slot.first_rank")).alias("sequence_id"),
        F.col("slot.offset").alias("offset"))
