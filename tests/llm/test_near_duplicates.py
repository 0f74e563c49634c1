"""Near-duplicate classes of made-up texts against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from martwright.llm import order_minhash

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices(LETTERS, k=6)) for _ in range(n)]


def changed(r: random.Random, text: list[str], n: int) -> list[str]:
    out = list(text)
    for i in r.sample(range(len(out)), n):
        out[i] = words(r, 1)[0]
    return out


def linked(texts: list[list[str]]) -> tuple[list[tuple[int, int]], list[int]]:
    """All pairs with at least 0.8 of their five-word shingles in common, and the least text of each class."""
    sets = [{tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    return pairs, least


def classes(spark, texts: list[list[str]]) -> list[int]:
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(rows).collect()}
    return [found[i] for i in range(len(texts))]


def test_twins_within_a_large_template_are_found(spark):
    r = random.Random(1)
    template = words(r, 120)
    family = [changed(r, template, 3) for _ in range(150)]  # about 0.6 alike
    twins = [changed(r, t[:-1], 0) for t in family[:75]]
    texts = family + twins + [words(r, 60) for _ in range(20)]
    pairs, least = linked(texts)
    found = classes(spark, texts)
    assert np.mean([found[a] == found[b] for a, b in pairs]) >= 0.98
    assert all(least[i] == least[found[i]] for i in range(len(texts)))


@pytest.mark.parametrize("n", [8, 9, 12, 16, 30])
def test_short_texts_that_differ_at_their_end_are_found(spark, n):
    r = random.Random(n)
    texts = [x for _ in range(30) for t in [words(r, n)] for x in (t, t + words(r, 1))]
    assert classes(spark, texts) == linked(texts)[1]


def test_compared_pairs_grow_in_step_with_a_group(spark, monkeypatch):
    counts = []

    def counted(codes, pairs, real=order_minhash.aligned_pairs):
        counts[-1] += pairs.count()
        return real(codes, pairs)

    monkeypatch.setattr(order_minhash, "aligned_pairs", counted)
    for size in (400, 800):
        r = random.Random(3)
        text = words(r, 80)
        counts.append(0)
        classes(spark, [changed(r, text, 2) for _ in range(size)])
    assert counts[1] < 3 * counts[0]  # all pairs would be four times as many


def test_documents_with_nothing_left_to_compare_are_not_listed(spark):
    codes = np.arange(1, 60, dtype="<u4").tobytes()
    texts = spark.createDataFrame([(i, codes) for i in range(100)], "id int, codes binary")
    settled = spark.createDataFrame([(i, 0) for i in range(99)], "node int, component int")
    rows = [r["others"] for r in order_minhash.regrouped(texts, settled, 1, 20, 4).collect()]
    assert all(rows)
    assert 20 <= len(rows) < 20 * 100 / 2  # the last document for each sketch, and those that are compared with it
