"""Chat formatting with a template that is only ever called, never parsed.

A conversation is rendered turn by turn: the template gets the first turn, then the first two, and so on.
What one rendering adds to the one before is the new turn's span. Inside it, the text is found by rendering
the same turn once more with a single private character for its text: what stands before and after that
character frames the text. A template that changes what it wrote before (by dropping earlier turns, say)
cannot be used for a loss mask; it is detected and the conversation has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

#: Marks of the default template. They cannot occur inside roles and texts, where a backslash splits them.
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
CONTROL = re.compile("|".join(re.escape(c[0]) + r"(?=" + re.escape(c[1:]) + ")" for c in (OPEN, CLOSE, END, "<s>")))
#: Private characters, one of which a conversation lacks.
PROBES = [chr(c) for c in range(0xE000, 0xF900)]


class Span(NamedTuple):
    """Where a turn and its text lie in a rendered conversation."""

    start: int
    text_start: int
    text_end: int
    end: int


def escape(text: str) -> str:
    """Double each backslash and put one after the first character of a control string."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: list[tuple[str, str]]) -> str:
    """Each turn as its role between instruction marks, its text and an end mark."""
    return "".join(f"{OPEN}{escape(role)}{CLOSE}{escape(text)}{END}" for role, text in turns)


def locate_turns(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[Span] | None]:
    """The rendered conversation and each turn's span; no spans if the template rewrites what came before."""
    before, spans = template([]), []
    for n, (role, text) in enumerate(turns, 1):
        after = template(turns[:n])
        probe = next((p for p in PROBES if p not in after), None)
        framed = template([*turns[:n - 1], (role, probe)]) if probe else ""
        at = framed.find(probe) if probe else -1
        if not after.startswith(before) or at < len(before) or not after.startswith(framed[:at]) \
                or not after.endswith(framed[at + 1:]):
            return template(turns), None
        spans.append(Span(len(before), at, len(after) - (len(framed) - at - 1), len(after)))
        before = after
    return before, spans


def read_turns(formatted: str, spans: list[Span]) -> list[tuple[str, str]]:
    """Roles and texts read back from a conversation in the default template."""
    return [(unescape(formatted[s.start + len(OPEN):s.text_start - len(CLOSE)]),
             unescape(formatted[s.text_start:s.text_end])) for s in spans]


def format_conversations(conversations: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``rewrites`` and ``spans``.

    Each span has a turn's ``start``, ``text_start``, ``text_end`` and ``end`` in ``formatted``, and ``loss``,
    true for the assistant's turns. Turns are ordered by ``turn``, nulls first, then role and text; repeated
    rows are turns of their own. A null role or text is empty; rows without ``conv_id`` form a conversation. A
    conversation is one text and so is formatted by one task. Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"formatted": [], "rewrites": [], "spans": []}
            for turns in batch.column(1):
                said = [(t["role"], t["text"]) for t in turns.as_py()]
                formatted, spans = locate_turns(said, template)
                out["formatted"].append(formatted)
                out["rewrites"].append(spans is None)
                out["spans"].append([{**s._asdict(), "loss": role == "assistant"}
                                     for s, (role, _) in zip(spans or [], said, strict=False)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, t) for v, t in zip(out.values(), (
                pa.string(), pa.bool_(), pa.list_(span)), strict=True))], ["conv_id", *out])

    span = pa.struct([*((n, pa.int64()) for n in Span._fields), ("loss", pa.bool_())])
    kind = conversations.schema["conv_id"].dataType.simpleString()
    fields = ", ".join(f"{n}: bigint" for n in Span._fields)
    return rows.mapInArrow(run, f"conv_id {kind}, formatted string, rewrites boolean, "
                                f"spans array<struct<{fields}, loss: boolean>>")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the text under the loss mask, read back from ``formatted``."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                spans = [Span(*(s[f] for f in Span._fields)) for s in row["spans"]]
                turns = read_turns(row["formatted"], spans)
                loss = "".join(text for (_, text), s in zip(turns, row["spans"], strict=True) if s["loss"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(loss),
                             "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                             "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = {n: pa.string() if n.endswith("sha256") else pa.int64() for n in names}
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()),
                        *types.items()])
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(
        run, f"conv_id {kind}, " + ", ".join(f"{n} {'string' if t == pa.string() else 'bigint'}" for n, t in types.items()))
