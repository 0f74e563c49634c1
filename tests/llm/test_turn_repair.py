"""Conversation repair on small made-up conversations, against a search in order of cost and audit."""

import heapq
import random

import numpy as np
import pytest

from martwright.llm import turn_repair

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Least cost and audit for rows of (first letter of the role, whether it must go, whether it is cut short)."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        then = AFTER[last]
        heapq.heappush(heap, (cost + 5, audit + "I", i, then))
        if i == len(rows):
            continue
        role, gone, short = rows[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
        if not gone:
            heapq.heappush(heap, (cost + 1 + 5 * short, audit + "R", i + 1, then))
            if role == then or (role == "s" and not last):
                heapq.heappush(heap, (cost + 5 * short, audit + "K", i + 1, role))


@pytest.mark.parametrize("seed", range(5))
def test_cost_and_audit_are_the_least(seed):
    r = random.Random(seed)
    said = [[(r.choice("suuuaaax"), gone, not gone and r.random() < .3)
             for gone in r.choices([True, False], [1, 4], k=r.choice([1, 2, 5, 9, 40]))] for _ in range(80)]
    rows = [x for c in said for x in c]
    kind, gone, short = (np.array(x) for x in zip(*(("xsua".index(k), g, s) for k, g, s in rows), strict=True))
    cost, audits = turn_repair.least_audits(kind, gone, short, np.array([len(c) for c in said]))
    assert list(zip(cost.tolist(), [a.decode() for a in audits], strict=True)) == [cheapest(c) for c in said]


def test_a_damaged_table(spark):
    said = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Hello!"), (1, None, None, None),
        (2, 0, "assistant", "Cut off"), (2, 3, "assistant", "Done. \n"),
        (3, 0, "", "No role."), (None, 7, "user", "Who?"), (None, 8, "assistant", "You.")]
    rows = spark.createDataFrame([(*r, "x", 1) for r in said],
                                 "conv_id bigint, turn bigint, role string, text string, audit string, cost int")
    found = {r["conv_id"]: r for r in turn_repair.repair_conversations(rows).collect()}
    assert len(found) == 4
    summary = {k: tuple(r)[1:8] for k, r in found.items()}
    assert summary[1] == (2, 1, 1, 0, 3, 5, "DKKDR")
    assert [tuple(t) for t in found[1]["repaired"]] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]
    assert summary[2] == (2, 0, 0, 1, 1, 4, "DD")
    assert summary[3] == (0, 0, 0, 0, 0, 2, "D")
    assert summary[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert turn_repair.repair_conversations(rows.limit(0)).count() == 0


def test_a_conversation_longer_than_a_batch(spark):
    n = 25_000
    rows = spark.range(n).selectExpr("id div 20001 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                     "concat('Turn ', id, '.') as text").coalesce(1)
    found = {r["conv_id"]: r for r in turn_repair.repair_conversations(rows).select("conv_id", "cost", "audit").collect()}
    assert found[0]["audit"].count("K") == 20_000
    assert found[0]["cost"] == 2 and len(found[1]["audit"]) == n - 20_001
