"""Subword ids of whole texts from a local tokenizer file, encoding each distinct word once.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``. The word tokenizers served here
join no characters across white space, nor letters with signs, so a text's ids are those of its parts in a
row. Parts repeat, hence a worker encodes each distinct one once and keeps its ids in a bounded table.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from martwright.llm.words import SPACE, Block, blocks, span_hashes, word_spans

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Distinct parts that a worker keeps, about 30 bytes each; the table starts anew when it is full.
KEPT_PARTS = 2_000_000

#: Kinds of bytes: white space, letters, signs; words with any other byte are encoded whole.
OTHER, LETTER, SIGN = 3, 1, 2
KIND = np.full(256, OTHER, dtype=np.uint8)
KIND[SPACE] = 0
KIND[97:123] = LETTER
KIND[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = SIGN


class WordEncoder:
    """Encodes text columns by a tokenizer file whose words end in tokens named ``...</w>``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.full.get_vocab()
        self.size = max(vocabulary.values(), default=0) + 1
        self.ends_word = np.zeros(self.size, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in order, and the bounds of each text in them; a null text has none."""
        return self.encode_words(column)[:2]

    def encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, with the place in the ids at which each word (a run without white space) begins."""
        found, firsts, counts, total = [], [], np.zeros(len(column) + 1, dtype=np.int64), 0
        for block in blocks(column):
            words = word_spans(block)[0]
            ids, starts, sizes = self._encode_block(block)
            found.append(ids)
            firsts.append(total + (np.cumsum(sizes) - sizes)[np.searchsorted(starts, words)])
            total += len(ids)
            owner = np.searchsorted(block.starts, starts, side="right") - 1 + block.first
            counts[1:] += np.bincount(owner, weights=sizes, minlength=len(column)).astype(np.int64)
        if not found:
            return np.zeros(0, dtype="<u4"), np.cumsum(counts), np.zeros(0, dtype=np.int64)
        return np.concatenate(found), np.cumsum(counts), np.concatenate(firsts)

    def _encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, starts, ends, letters = parts(block)
        hashes = span_hashes(data, starts, ends)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_PARTS:
            self._forget()
        new = ~self._known(keys)
        if new.any():
            some = first[new]
            self._learn(keys[new], data, starts[some], ends[some], letters[some])
        place = np.searchsorted(self.keys, keys)[inverse]
        sizes = self.sizes[place]
        ahead = np.cumsum(sizes) - sizes
        take = np.repeat(self.at[place] - ahead, sizes)
        take += np.arange(len(take))
        return self.ids[take], starts, sizes

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               letters: np.ndarray) -> None:
        """Encode new parts and merge them into the sorted table."""
        raw = data.tobytes()
        texts = [raw[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        runs, rest = np.flatnonzero(letters), np.flatnonzero(~letters)
        run_ids, run_sizes = self._encode_runs([texts[i] for i in runs])
        whole = [e.ids for e in self.full.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)]
        sizes = np.zeros(len(texts), dtype=np.int64)
        sizes[runs], sizes[rest] = run_sizes, [len(x) for x in whole]
        at = np.zeros(len(texts), dtype=np.int64)
        at[runs] = np.cumsum(run_sizes) - run_sizes
        at[rest] = len(run_ids) + np.cumsum(sizes[rest]) - sizes[rest]
        at += len(self.ids)
        self.ids = np.concatenate([self.ids, run_ids, np.array([i for x in whole for i in x], dtype="<u4")])
        where = np.searchsorted(self.keys, keys)
        self.at, self.sizes = np.insert(self.at, where, at), np.insert(self.sizes, where, sizes)
        self.keys = np.insert(self.keys, where, keys)

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of runs of letters, encoded side by side: each run ends at its word-end token."""
        if not runs:
            return np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
        lines = [" ".join(runs[k:k + 50]) for k in range(0, len(runs), 50)]
        ids = np.concatenate([np.array(e.ids, dtype="<u4") for i in range(0, len(lines), 200) for e in
                              self.letters.encode_batch_fast(lines[i:i + 200], add_special_tokens=False)])
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)


def parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block with Latin-1 letters in lower case; starts and ends of its words' parts; which are letters only.

    A word of letters and ASCII signs has a part for each run of either; any other word is one part.
    """
    data = block.data
    kind = KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    follow = data[lead + 1]
    upper = (follow >= 0x80) & (follow <= 0x9E) & (follow != 0x97)
    data[lead[upper] + 1] += 0x20
    follow = data[lead + 1]
    latin = lead[(follow >= 0x9F) & (follow <= 0xBF) & (follow != 0xB7)]
    kind[latin] = kind[latin + 1] = LETTER

    begins = kind > 0
    begins[1:] &= kind[:-1] == 0
    inner = block.starts[(block.starts > 0) & (block.starts < len(data))]
    begins[inner] = kind[inner] > 0
    words = np.flatnonzero(begins)
    mixed_words = np.zeros(len(words), dtype=bool)
    mixed_words[np.searchsorted(words, np.flatnonzero(kind == OTHER), side="right") - 1] = True
    change = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
    change = change[~mixed_words[np.searchsorted(words, change, side="right") - 1]]
    begins[change] = True
    stops = kind > 0
    stops[:-1] &= (kind[1:] == 0) | begins[1:]
    starts = np.flatnonzero(begins)
    letters = (kind[starts] == LETTER) & ~mixed_words[np.searchsorted(words, starts, side="right") - 1]
    return data, starts, np.flatnonzero(stops) + 1, letters


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)
