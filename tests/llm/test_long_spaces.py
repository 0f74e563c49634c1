"""Byte-level ids of texts with long white space."""

import os
import random

import numpy as np

from martwright.llm.byte_bpe import encode_text, encoding

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_runs_of_white_space_give_the_librarys_ids():
    bpe, r = encoding(RANKS), random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice(["a", "é", "1", ".", "'s", "\x1c", " " * r.randint(1, 9), "\n" * r.randint(1, 4), "　\t ", "\xa0"])
                       for _ in range(r.randint(0, 12)))
        assert np.frombuffer(encode_text(bpe, text, 2), dtype="<u4").tolist() == bpe.encode_ordinary(text)


def test_a_million_blanks_are_encoded():
    bpe = encoding(RANKS)
    for text in (" " * 1_500_000, "a" + " \n" * 700_000 + "b"):
        ids = np.frombuffer(encode_text(bpe, text), dtype="<u4").tolist()
        assert bpe.decode_bytes(ids) == text.encode()
