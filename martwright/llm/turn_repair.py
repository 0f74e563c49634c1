"""Cheapest repair of damaged conversations, chosen by the least edit audit.

A repaired conversation may open with a system turn; user and assistant turns then alternate, the assistant
last. Rows are kept, given another role or deleted, and empty turns can be inserted, each at a cost. The state
after some edits is the number of rows used and the kind of the last turn, so all conversations form one graph
of such nodes. First the least cost from every node to its end is found, from the last rows to the first.

Of equally cheap repairs, the one whose audit (one letter for each edit) sorts first is taken. The arcs of least
cost are ranked by their first letter, then by their first two, four, eight, and each node keeps a pointer as many
letters on; a letter leads from a node to one other node only, so the least letter fixes the pointer. In the end
conversations of equal rank share one audit, which is read once, by halving the steps of the pointers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.periodic_runs import dense_ranks

#: Edits in the order of their letters, and what they cost; a row that stays cut short costs more.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
COSTS = np.array([2, 5, 0, 1])
CUT_SHORT = 5

#: Kinds of the last turn, by the first letter of its role; a conversation ends at its start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40

#: Rows whose conversations are repaired together.
ROWS = 50_000


def edit_costs(kind: np.ndarray, deleted: np.ndarray, short: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Cost to the end by each edit of a row from each state (rows x states x edits), given the costs after the row.

    The cost of inserting is left open, as it depends on the other costs before the row.
    """
    out = np.full((len(kind), 4, 4), NEVER, dtype=np.int64)
    out[:, :, DELETE] = COSTS[DELETE] + after
    stays = np.where(deleted, NEVER, short * CUT_SHORT)[:, None]
    out[:, :, REROLE] = COSTS[REROLE] + stays + after[:, NEXT]
    out[:, :, KEEP] = np.where(kind[:, None] == NEXT, stays + after[:, NEXT], NEVER)
    out[:, START, KEEP] = np.where(kind == SYSTEM, stays[:, 0] + after[:, SYSTEM], out[:, START, KEEP])
    return out


def with_inserts(cost: np.ndarray) -> np.ndarray:
    """Costs (rows x states) when empty turns may be inserted first; two in a row are enough."""
    once = np.minimum(cost, COSTS[INSERT] + cost[:, NEXT])
    return np.minimum(once, COSTS[INSERT] + once[:, NEXT])


def least_audits(kind: np.ndarray, deleted: np.ndarray, short: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The least cost and audit of each conversation, from its rows' kinds of role and faults."""
    first = np.cumsum(lengths) - lengths
    column = first + np.arange(len(lengths))  # a conversation of n rows has n + 1 columns of nodes
    cost = np.full((len(kind) + len(lengths), 4), NEVER, dtype=np.int64)
    cost[column + lengths] = with_inserts(np.array([[0, NEVER, NEVER, 0]]))
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    for back in range(1, int(falling[0]) + 1 if len(falling) else 0):
        own = order[:np.searchsorted(-falling, -back, side="right")]
        row, at = first[own] + lengths[own] - back, column[own] + lengths[own] - back
        cost[at] = with_inserts(edit_costs(kind[row], deleted[row], short[row], cost[at + 1]).min(axis=2))

    # the arcs that lie on cheapest repairs, and of each node the one with the least letter
    by_edit = np.full((*cost.shape, 4), NEVER, dtype=np.int64)
    row_column = np.arange(len(kind)) + np.repeat(np.arange(len(lengths)), lengths)
    by_edit[row_column] = edit_costs(kind, deleted, short, cost[row_column + 1])
    by_edit[:, :, INSERT] = COSTS[INSERT] + cost[:, NEXT]
    ended = np.zeros(cost.shape, dtype=bool)
    ended[column + lengths] = [True, False, False, True]
    edit = (by_edit == cost[:, :, None]).argmax(axis=2)
    state = np.where(edit == DELETE, np.arange(4), NEXT)
    opens = np.zeros(len(cost), dtype=bool)
    opens[row_column] = kind == SYSTEM
    state[:, START] = np.where((edit[:, START] == KEEP) & opens, SYSTEM, state[:, START])
    node = np.arange(cost.size).reshape(cost.shape)
    target = (np.arange(len(cost))[:, None] + (edit != INSERT)) * 4 + state
    pointers = [np.where(ended, node, target).ravel()]
    letters = np.where(ended, 0, LETTERS[edit]).ravel()

    ranks, roots = letters.astype(np.int64), column * 4
    while letters[pointers[-1][roots]].any():
        step = pointers[-1]
        ranks = dense_ranks(ranks * np.int64(cost.size + 256) + ranks[step]).astype(np.int64)
        pointers.append(step[step])
    _, one, which = np.unique(ranks[roots], return_index=True, return_inverse=True)
    audits, left = [b""] * len(one), np.arange(len(one))
    for k, step in enumerate(pointers):  # those that end within 2 ** k letters
        done = letters[step[roots[one[left]]]] == 0
        path = np.zeros((int(done.sum()), 1 << k), dtype=np.int64)
        path[:, 0] = roots[one[left[done]]]
        for j in reversed(range(k)):
            path[:, 1 << j::2 << j] = pointers[j][path[:, ::2 << j]]
        for i, audit in zip(left[done].tolist(), letters[path], strict=True):
            audits[i] = audit.tobytes().rstrip(b"\0")
        left = left[~done]
    return cost[column, START], [audits[i] for i in which.tolist()]


def repaired(audit: bytes, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns of a conversation after the edits of its audit."""
    rows, turns, state = iter(zip(roles, texts, strict=True)), [], START
    for edit in audit:
        role, text = ("", "") if edit == LETTERS[INSERT] else next(rows)
        if edit == LETTERS[DELETE]:
            continue
        state = SYSTEM if edit == LETTERS[KEEP] and role[:1] == "s" else int(NEXT[state])
        turns.append({"role": role if edit == LETTERS[KEEP] else ROLES[state], "text": text})
    return turns


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that divide no conversation, with the first row of each conversation."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            some = batch.slice(at, ROWS)
            keys = pa.concat_arrays([*(b.column(0).slice(len(b) - 1) for b in held[-1:]), some.column(0)])
            new = np.flatnonzero(np.diff(keys.dictionary_encode("encode").indices.to_numpy()))
            cut = int(new[-1]) + (not held) if len(new) else 0
            if cut or (held and len(new)):
                yield conversation_starts(pa.Table.from_batches([*held, some.slice(0, cut)]))
                held = []
            if cut < len(some):
                held.append(some.slice(cut))
    if held:
        yield conversation_starts(pa.Table.from_batches(held))


def conversation_starts(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    rows = rows.combine_chunks()
    keys = rows.column(0).combine_chunks().dictionary_encode("encode")
    keys = keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys
    return rows, np.concatenate([[0], np.flatnonzero(np.diff(keys.indices.to_numpy())) + 1])


def codes(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each distinct value; equal values have equal numbers."""
    return column.combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)


def repair(rows: pa.Table, first: np.ndarray) -> dict[str, object]:
    """Findings and repairs of whole conversations (``conv_id``, ``turn``, ``role``, ``text``), in their order."""
    n, lengths = len(rows), np.diff(np.append(first, len(rows)))
    role, text = rows.column("role"), rows.column("text")
    owner = np.repeat(np.arange(len(first)), lengths)
    blank = ~pc.match_substring_regex(text, r"[^\x20\x09-\x0D]").to_numpy()
    same = owner * (n + 1) * (n + 1) + codes(role) * (n + 1) + codes(text)
    repeat = np.ones(n, dtype=bool)
    repeat[np.unique(same, return_index=True)[1]] = False
    repeat &= ~blank
    short = ~(blank | repeat | pc.match_substring_regex(text, r"[.!?][\x20\x09-\x0D]*\z").to_numpy())
    initial = pc.utf8_slice_codeunits(role, 0, 1)
    kind = sum((pc.equal(initial, letter).to_numpy().astype(np.int64) * k for k, letter in enumerate("sua", SYSTEM)))
    legal = (kind[1:] == NEXT[kind[:-1]]) & (kind[:-1] != START)
    illegal = np.concatenate([[False], ~legal & (owner[1:] == owner[:-1])])
    cost, audits = least_audits(kind, blank | repeat, short, lengths)

    turn = rows.column("turn").combine_chunks()
    known = turn.is_valid().to_numpy(zero_copy_only=False)
    number = turn.fill_null(0).to_numpy()
    changed = np.ones(n, dtype=bool)
    changed[1:] = (number[1:] != number[:-1]) | ~known[:-1] | (owner[1:] != owner[:-1])
    low = np.minimum.reduceat(np.where(known, number, np.iinfo(np.int64).max), first)
    high, some = number[first + lengths - 1], known[first + lengths - 1]  # nulls come first
    total = lambda flags: np.add.reduceat(flags.astype(np.int64), first)
    gaps = np.where(some, high - np.where(some, low, 0) + 1 - total(changed & known), 0)
    roles, texts, bounds = role.to_pylist(), text.to_pylist(), [*first.tolist(), n]
    return {
        "gaps": gaps, "blank": total(blank), "duplicate": total(repeat), "truncated": total(short), "illegal": total(illegal),
        "cost": cost, "audit": [a.decode() for a in audits],
        "repaired": [repaired(a, roles[s:e], texts[s:e]) for a, s, e in zip(audits, bounds[:-1], bounds[1:], strict=True)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of the rows ``conv_id``, ``turn``, ``role``, ``text``: its faults and cheapest repair.

    Rows are taken by turn, nulls first, then role and text; a null role or text counts as one space. A row is
    ``blank``, else ``duplicate`` (its role and text were there before), else ``truncated`` (its last character but
    white space is none of ``.!?``). ``gaps`` counts missing turn numbers and ``illegal`` adjacent roles that can't follow
    each other. ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert; ``repaired`` has the turns after them.
    A null id is a conversation of its own, other columns are not read, and no rows give no rows. One task repairs a
    conversation, in memory of about its texts and a kilobyte a turn.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first in whole_conversations(b for b in batches if len(b)):
            found = repair(rows, first)
            yield pa.RecordBatch.from_arrays([
                rows.column(0).combine_chunks().take(pa.array(first)), *(pa.array(found[c], pa.int64()) for c in names),
                pa.array(found["audit"], pa.string()), pa.array(found["repaired"], turn_type)],
                ["conv_id", *names, "audit", "repaired"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text") \
        .mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in names)}, audit string, "
                         "repaired array<struct<role: string, text: string>>")
