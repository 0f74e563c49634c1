"""Quality scores from compression with dictionaries of good and of bad text.

Text is cheaper to compress with a dictionary of its own kind. Each text is cut into short pages, every
page is compressed with both zstandard dictionaries, and the difference of the two sizes over their sum
tells which kind the text resembles. A logistic curve turns that into a chance.

What sets poor text apart is its form more than its words, so pages are written in a plain form first: a
run of small letters becomes ``a``, of capitals ``A``, of digits ``0``, and a word that repeats the one
before becomes ``=``. All languages share this form. Pages are short because a long one teaches the
compressor its own patterns, and then both dictionaries do equally well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from martwright.llm.tables import keep_texts, labelled_sample
from martwright.llm.toxicity import calibrated
from martwright.llm.words import Block, blocks, span_hashes, word_spans

PAGE_BYTES = 64
DICTIONARY_BYTES = 8192
#: Labelled texts that the fit reads at most, and the longest of them in characters.
FIT_ROWS, FIT_LETTERS = 4000, 30_000

FORM = np.arange(256, dtype=np.uint8)
FORM[97:123] = FORM[128:] = ord("a")
FORM[65:91] = ord("A")
FORM[48:58] = ord("0")
REPEAT = ord("=")


class QualityModel(NamedTuple):
    """The dictionaries of good and of bad text, and the slope and offset of the calibration."""

    good: bytes
    bad: bytes
    slope: float
    shift: float


def plain_form(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's bytes in plain form, and where each text begins in them."""
    starts, ends = word_spans(block)
    out, kept = FORM[block.data], np.ones(len(block.data), dtype=bool)
    if len(starts):
        hashes = span_hashes(block.data, starts, ends)
        again = np.flatnonzero((hashes[1:] == hashes[:-1])) + 1
        out[starts[again]] = REPEAT
        edge = np.zeros(len(kept) + 1, dtype=np.int8)
        edge[starts[again] + 1] += 1
        edge[ends[again]] -= 1
        kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
    kept[1:] &= out[1:] != out[:-1]
    before = np.concatenate([[0], np.cumsum(kept)])
    return out[kept], before[block.starts]


def differences(good: bytes, bad: bytes, column: pa.Array) -> np.ndarray:
    """Size with the good dictionary less size with the bad one, over their sum; 0 for a text without bytes."""
    sizes = np.zeros((len(column), 2))
    tools = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False,
                                      write_content_size=False, write_dict_id=False) for d in (good, bad)]
    for block in blocks(column):
        data, starts = plain_form(block)
        raw, bounds = data.tobytes(), [*starts.tolist(), len(data)]
        for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), block.first):
            for at in range(start, end, PAGE_BYTES):
                page = raw[at:min(at + PAGE_BYTES, end)]
                sizes[row] += [len(t.compress(page)) for t in tools]
    return (sizes[:, 0] - sizes[:, 1]) / np.maximum(sizes.sum(axis=1), 1)


def dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary of the texts in plain form, or their joined pages where there are too few."""
    pages = []
    for block in blocks(pa.array(texts, pa.large_string())):
        data, starts = plain_form(block)
        raw = data.tobytes()
        pages += [raw[i:min(i + PAGE_BYTES, e)] for s, e in zip(starts.tolist(), [*starts.tolist()[1:], len(raw)], strict=True)
                  for i in range(s, e, PAGE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pages[:: max(1, len(pages) * PAGE_BYTES // (100 * size))]).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(pages)[-size:] or b" " * 8


def fit(texts: list[str], good: np.ndarray) -> QualityModel:
    """Train on labelled texts; without both labels every text scores the share of good ones."""
    good = np.asarray(good, dtype=bool)
    if not len(good) or good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(b" " * 8, b" " * 8, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    learn = np.arange(len(good)) % 2 == 0  # the others calibrate
    learn[[good.argmax(), good.argmin()]] = True
    held = ~learn if 0 < good[~learn].sum() < (~learn).sum() else learn
    pick = lambda rows: [t for t, r in zip(texts, rows.tolist(), strict=True) if r]
    dictionaries = dictionary(pick(good & learn)), dictionary(pick(~good & learn))
    slope, shift = calibrated(10 * differences(*dictionaries, pa.array(pick(held), pa.large_string())), good[held])
    return QualityModel(*dictionaries, 10 * slope, shift)


def scores(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Chance that each text is good."""
    return 1 / (1 + np.exp(-np.clip(model.slope * differences(model.good, model.bad, column) + model.shift, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``FIT_ROWS`` labelled documents of at most ``FIT_LETTERS`` characters."""
    rows = labelled_sample(docs, labels, "quality", FIT_ROWS, FIT_LETTERS)
    return fit([r[0] for r in rows], np.array([r[1] for r in rows], dtype=bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text; null and empty texts differ in no byte."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scores(QualityModel(*shared.value), batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_poor(docs: DataFrame, model: QualityModel, limit: float) -> DataFrame:
    """The rows of ``docs`` that score at or above ``limit``; no row moves to another task."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return keep_texts(docs, lambda texts: scores(QualityModel(*shared.value), texts) >= limit)
