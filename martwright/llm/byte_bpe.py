"""Byte-level BPE ids of whole texts with the tiktoken library, and texts back from ids.

The ranks come from a local file. A long text is cut before it is encoded, only where a token must begin
anyway: at a single space between two letters or digits. No match of the split pattern spans such a place,
so the ids are those of the uncut text while the work on each piece stays small.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Split pattern of the rank files: contractions, then runs of letters, digits, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
PIECE_LETTERS = 20_000
#: White space as the split pattern knows it. A longer run than this is encoded as the one match that it is,
#: because the library's pattern search fails on very long ones.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = 10_000
#: Rows that are handed back together.
ROWS = 500


@lru_cache(maxsize=2)
def encoding(ranks_path: str):
    """The encoding of a rank file, loaded once by each Python worker."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local-ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_LETTERS) -> Iterator[str]:
    """Cut a text at the first border after every ``size`` letters."""
    start = 0
    while len(text) - start > size:
        border = BORDER.search(text, start + size)
        if not border:
            break
        yield text[start:border.start()]
        start = border.start()
    yield text[start:] if start else text


def encode_text(bpe, text: str, long_space: int = LONG_SPACE) -> bytes:
    """Ids of one text as little-endian unsigned 32-bit integers."""
    ids, start = [], 0
    for run in re.finditer(f"[{SPACES}]{{{long_space},}}", text) if len(text) > long_space else ():
        # before other signs, the last blank belongs to the next match
        end = run.end() - (run.end() < len(text))
        ids += [bpe.encode_ordinary(p) for p in pieces(text[start:run.start()])]
        ids.append(bpe._encode_single_piece(text[run.start():end]))
        start = end
    ids += [bpe.encode_ordinary(p) for p in pieces(text[start:] if start else text)]
    return b"".join(np.array(x, dtype="<u4").tobytes() for x in ids)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text; ids are little-endian unsigned 32-bit integers.

    A null text is empty and has no ids. Other columns are not read; repeated rows are encoded each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks_path)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                ids = [encode_text(bpe, t or "") for t in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the raw bytes of the ids, which need not be valid text when cut."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks_path)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                raw = [bpe.decode_bytes(np.frombuffer(x or b"", dtype="<u4").tolist()) for x in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(raw, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
