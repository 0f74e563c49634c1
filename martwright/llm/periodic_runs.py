"""Stretches of words that repeat with a period, found in whole texts by matching blocks within the text.

A run holds its period q at least three times, so an aligned block of 2 ** k words, the largest power up to q,
lies in it and occurs again q words on. Every aligned block therefore looks for its own occurrences in the
neighbouring window. They are the suffixes that begin with the block, a stretch of the suffix array, and a
wavelet tree over that array finds the next of them from any place. Three or more occurrences in a window are
evenly spaced; then the block itself has a shorter period, and only the distance between the stretches with that
period can be q. Each candidate is extended both ways as far as the text keeps it.

The ranks of all substrings of 2 ** k words, from which the suffix array is built, also compare any two places.
Texts are taken together, each closed by a word of its own. Memory grows with the longest text of a batch: some
4 bytes a word for each doubling up to its longest repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.tables import slices
from martwright.llm.words import Block, mixed, span_hashes, text_bytes, word_spans

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the smallest block: in the shortest run one fits before its last period, for periods up to 8.
SMALLEST = 3
#: Every run repeats a passage of at least this many words (2 ** 4) within its text.
REPEATED = 4
#: Bytes of text taken together.
SLICE_BYTES = 1_000_000


class Runs(NamedTuple):
    """Runs as arrays of equal length: first word, length and period in words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """The order of each key among the distinct keys."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.empty(len(keys), dtype=np.int32)
    out[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
    return out


def substring_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For k from 0, the ranks of the 2 ** k words from every place, up to the first k at which all differ."""
    ranks, n = [dense_ranks(words)], len(words)
    while int(ranks[-1].max()) + 1 < n:
        last, step = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(n, dtype=np.int64)
        after[:n - step] = last[step:] + 1
        ranks.append(dense_ranks(last * np.int64(n + 1) + after))
    return ranks


class WaveletTree:
    """The bits of a sequence of numbers, highest first, each level stably divided by the bits above."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max()).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def _descend(self, zeros: np.ndarray, low: np.ndarray, high: np.ndarray, one: np.ndarray):
        return tuple(np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (low, high))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest number from ``least`` on among the places low to high - 1, or ``none``."""
        below, a, b = np.zeros(len(low), dtype=np.int64), low, high
        reach = np.minimum(least, (1 << self.bits) - 1)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            one = (reach >> bit & 1).astype(bool)
            below += np.where(one, zeros[b] - zeros[a], 0)
            a, b = self._descend(zeros, a, b, one)
        found = (below < high - low) & (least == reach)
        value, a, b = np.zeros(len(low), dtype=np.int64), low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros, strict=True):
            smaller = zeros[b] - zeros[a]
            one = below >= smaller
            below = below - np.where(one, smaller, 0)
            value |= one.astype(np.int64) << bit
            a, b = self._descend(zeros, a, b, one)
        return np.where(found, value, none)


def extent(ranks: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest stretch around ``at`` and ``at + period`` with this period starts and ends."""
    n, start, end = len(ranks[0]), at.copy(), at + period
    for k in reversed(range(len(ranks))):
        i, j, step = np.minimum(end - period, n - 1), np.minimum(end, n - 1), 1 << k
        end += np.where(ranks[k][i] == ranks[k][j], step, 0)
        i, j = start - step, start + period - step
        start -= np.where((i >= 0) & (ranks[k][np.maximum(i, 0)] == ranks[k][np.maximum(j, 0)]), step, 0)
    return start, end


def find_runs(words: np.ndarray) -> Runs:
    """All runs in a sequence of word numbers that ends with a word of its own, by start and period."""
    ranks, n = substring_ranks(words), len(words)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    tree, found = WaveletTree(suffixes), [(np.zeros(0, dtype=np.int64),) * 2]
    for k in range(SMALLEST, len(ranks)):
        size = 1 << k
        at = np.arange(0, n - size + 1, size)
        ranked = ranks[k][suffixes]
        low, high = (np.searchsorted(ranked, ranks[k][at], side) for side in ("left", "right"))
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]
        if k == SMALLEST:  # periods shorter than the block: its next occurrence is one period on
            near = tree.successor(low, high, at + 1, 2 * n) - at
            found.append((at[near < size], near[near < size]))
        occurrence, last = [], at + size - 1
        for _ in range(3):
            last = tree.successor(low, high, last + 1, 2 * n)
            last = np.where(last < at + 2 * size, last, 2 * n)
            occurrence.append(last)
        first, second, third = occurrence
        spaced = third < 2 * n
        for other in (first, second):
            single = (other < 2 * n) & ~spaced
            found.append((at[single], other[single] - at[single]))
        at, first, own = at[spaced], first[spaced], (second - first)[spaced]
        for here, there in zip(extent(ranks, at, own), extent(ranks, first, own), strict=True):
            apart = there > here
            found.append((at[apart], (there - here)[apart]))
    at, period = (np.concatenate(x) for x in zip(*found, strict=True))
    inside = at + period < n
    at, period = at[inside], period[inside]
    start, end = extent(ranks, at, period)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), dtype=bool)  # a multiple of the period keeps the same stretch
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def repeats_passage(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text has some passage of 2 ** REPEATED words twice, as every text with a run has."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes = words + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(REPEATED):
        step = 1 << k
        if len(codes) <= step:
            return np.zeros(len(bounds) - 1, dtype=bool)
        codes = mixed(codes[:-step] * np.uint64(0x100000001B3) + codes[step:])
    order = np.argsort(codes)
    ranked = codes[order]
    out = np.zeros(len(bounds) - 1, dtype=bool)
    out[owner[order[1:][ranked[1:] == ranked[:-1]]]] = True
    return out


def text_runs(column: pa.Array) -> tuple[Runs, np.ndarray]:
    """The runs of all texts of a column, text by text, and each text's bounds among them."""
    data, bounds = text_bytes(column)
    block = Block(data[bounds[0]:bounds[-1]], bounds[:-1] - bounds[0], 0)
    starts, ends = word_spans(block)
    words = span_hashes(block.data, starts, ends)
    bounds = np.concatenate([np.searchsorted(starts, block.starts), [len(words)]])
    some = np.flatnonzero(repeats_passage(words, bounds))
    if not len(some):
        return Runs(*(np.zeros(0, dtype=np.int64),) * 3), np.zeros(len(column) + 1, dtype=np.int64)
    numbers = dense_ranks(words).astype(np.int64)
    parts = [x for i in some.tolist() for x in (numbers[bounds[i]:bounds[i + 1]], [len(words) + i])]
    first = np.concatenate([[0], np.cumsum(np.diff(bounds)[some] + 1)])
    runs = find_runs(np.concatenate(parts))
    text = np.searchsorted(first, runs.start, side="right") - 1
    counts = np.bincount(some[text], minlength=len(column))
    return Runs(runs.start - first[text], runs.length, runs.period), np.concatenate([[0], np.cumsum(counts)])


def collapsed(text: bytes, runs: Runs) -> bytes:
    """The text's words joined by one space, without those that some run repeats after its first period."""
    words = text.split()  # of bytes: at the six ASCII blanks only
    if len(runs.start):
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, runs.start + runs.period, 1)
        np.add.at(edge, runs.start + runs.length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words)


def strongest(runs: Runs) -> dict[str, int] | None:
    """The run with the most periods; of equal ones the first, then that of the smaller period."""
    rows = list(zip(*(x.tolist() for x in runs), strict=True))
    best = max(rows, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    return best and dict(zip(Runs._fields, best, strict=True))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its ``runs``, the ``strongest`` of them and its ``collapsed`` text.

    A run is a longest stretch of at least 24 words that equal those one period on, three periods or more, given
    by its first word (from 0), length and smallest period; runs are ordered by start, then period. Words are
    what white space (ASCII) separates, compared exactly. A null or empty text has no runs and collapses to an
    empty text. Repeated rows each give a row, other columns are not read, and no rows give no rows.
    """
    run_type = pa.struct([(name, pa.int64()) for name in Runs._fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, 1, SLICE_BYTES):
                runs, bounds = text_runs(some.column(1))
                own = [Runs(*(x[a:b] for x in runs)) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                texts = some.column(1).cast(pa.large_binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    some.column(0),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(x, pa.int64()) for x in runs], Runs._fields)),
                    pa.array([strongest(r) for r in own], run_type),
                    pa.array([collapsed(t or b"", r) for t, r in zip(texts, own, strict=True)], pa.binary()).cast(pa.string()),
                ], ["doc_id", "runs", "strongest", "collapsed"])

    kind, one = docs.schema["doc_id"].dataType.simpleString(), "struct<start: bigint, length: bigint, period: bigint>"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<{one}>, strongest {one}, collapsed string")
