"""Periodic runs in small made-up texts, against a search of every period."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import periodic_runs
from martwright.llm.periodic_runs import WaveletTree, text_runs


def every_period(words):
    """Start, length and smallest period of all runs, found by comparing the words with each shift of them."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(24, 3 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def loops(r: random.Random) -> str:
    words = []
    while len(words) < r.choice([10, 60, 150]):
        unit = r.choices("abcdefghijklmnop"[:r.choice([1, 2, 3, 16])], k=r.randint(1, 20))
        if r.random() < .3:
            unit = unit * r.randint(1, 5) + [r.choice("abz")]
        words = (words + unit * r.randint(1, 9))[:-r.randint(1, 3)]
    return " ".join(words)


@pytest.mark.parametrize("seed", range(5))
def test_all_runs_of_random_loops_are_found(seed):
    r = random.Random(seed)
    texts = [loops(r) for _ in range(60)]
    runs, bounds = text_runs(pa.array(texts))
    assert [list(zip(*(x[a:b].tolist() for x in runs), strict=True)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] \
        == [every_period(t.split()) for t in texts]


def test_successor_is_the_next_number_of_a_stretch():
    r = np.random.default_rng(1)
    values = r.permutation(200)
    low, least = r.integers(0, 200, 500), r.integers(0, 300, 500)
    high = np.minimum(low + r.integers(0, 60, 500), 200)
    found = WaveletTree(values).successor(low, high, least, -1)
    assert found.tolist() == [min((v for v in values[a:b].tolist() if v >= x), default=-1)
                              for a, b, x in zip(low, high, least, strict=True)]


def test_rows_with_odd_texts(spark):
    loop = "x " * 30
    texts = [None, "", " \n", "word", loop, loop, "A a " * 12, "a\x1cb " * 24, " ".join(map(str, range(40_000))) + " é" * 24]
    rows = spark.createDataFrame([(i, t, "r", "s") for i, t in enumerate(texts)] + [(None, loop, None, None), (4, loop, None, None)],
                                 "doc_id bigint, text string, runs string, strongest string")
    found = periodic_runs.periodic_runs(rows).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = (loop if row["doc_id"] is None else texts[row["doc_id"]] or "").encode().split()
        runs = every_period(words) if len(words) < 1000 else [(40_000, 24, 1)]
        assert [tuple(r) for r in row["runs"]] == runs
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert (row["strongest"] and tuple(row["strongest"])) == best
        again = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs.periodic_runs(rows.limit(0)).count() == 0
