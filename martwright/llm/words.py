"""Words of whole text columns as byte spans with 64-bit hashes, found for a batch of texts at once.

The functions read an Arrow text column's bytes in place, a few megabytes at a time, and cut only
between words, so a text of any length is covered whole with the same memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes looked at together; a longer word is still taken whole.
BLOCK_BYTES = 2_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xBF58476D1CE4E5B9)


class Block(NamedTuple):
    """Lower-cased bytes of some texts, and where in the block a text begins, by text number."""

    data: np.ndarray
    starts: np.ndarray
    first: int


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its texts' bounds; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)), bounds


def blocks(column: pa.Array) -> Iterator[Block]:
    """Cut the column's bytes into blocks at white space or between texts."""
    data, bounds = text_bytes(column)
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        cut = min(at + BLOCK_BYTES, end)
        while cut < end and not SPACE[data[cut]]:
            after = np.flatnonzero(SPACE[data[cut:cut + 4096]])
            border = int(bounds[np.searchsorted(bounds, cut)])
            cut = min(cut + (int(after[0]) if len(after) else 4096), border, end)
            if cut == border:
                break
        first = int(np.searchsorted(bounds, at, side="right")) - 1
        inside = bounds[first:int(np.searchsorted(bounds, cut, side="left"))]
        yield Block(LOWER[data[at:cut]], np.maximum(inside - at, 0), first)
        at = cut


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes and length, from one running sum over the block."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    own = (total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts]
    return mixed(own + (ends - starts).astype(np.uint64) * np.uint64(BASE))


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs without white space, within one text."""
    word = ~SPACE[block.data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    inner = block.starts[(block.starts > 0) & (block.starts < len(word))]
    begins[inner] = word[inner]
    stops[inner - 1] = word[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, lower-casing A-Z, and the bounds of each text in them."""
    found, counts = [], np.zeros(len(column) + 1, dtype=np.int64)
    for block in blocks(column):
        starts, ends = word_spans(block)
        found.append(span_hashes(block.data, starts, ends))
        owner = np.searchsorted(block.starts, starts, side="right") - 1 + block.first
        counts[1:] += np.bincount(owner, minlength=len(column))
    return (np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)), np.cumsum(counts)
