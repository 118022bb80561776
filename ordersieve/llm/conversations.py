"""Repair of the structure of chat conversations by generalised LR parsing.

A sound conversation is empty, or an optional system message and then pairs of
a user's and an assistant's message. A message can be kept, given another role
or deleted, and empty messages can be inserted, each at a cost. The parser
reads a conversation from left to right and follows all repairs at once, on a
graph of parser stacks. Stacks with equal tops can go on in the same ways, so
only the cheapest is kept, of equally cheap ones that with the first record of
edits in ASCII order.

A conversation of any length is read in chunks by several tasks: each chunk is
parsed from every stack top that can enter it, and the results are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.session import materialize

#: Costs of the edits. A message that breaks off costs more unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"

#: What the parser puts in place of the end of its stack: pairs grow by a pair, the first pair opens them.
REDUCTIONS = (("Pua", "P"), ("ua", "P"))
#: Stacks that can still become a sound conversation.
OPEN_STACKS = ("", "s", "u", "su", "P", "sP", "Pu", "sPu")
SOUND_TOPS = ("", "P")
#: Rows that may follow each other, by the first letters of their roles.
LEGAL_STEPS = ("su", "ua", "au")


def _shift(stack: str, role: str) -> str | None:
    stack += role
    for handle, symbol in REDUCTIONS:
        if stack.endswith(handle):
            return stack.removesuffix(handle) + symbol
    return stack if stack in OPEN_STACKS else None


SHIFTS = {(stack, role): _shift(stack, role) for stack in OPEN_STACKS for role in "sua"}


class Head(NamedTuple):
    """The best way to a stack top."""

    cost: int
    audit: str
    stack: str


Heads = dict[str, Head]


def _offer(heads: Heads, cost: int, audit: str, stack: str | None) -> bool:
    if stack is None:
        return False
    top = stack[-1:]
    if top in heads and heads[top][:2] <= (cost, audit):
        return False
    heads[top] = Head(cost, audit, stack)
    return True


def _with_inserts(heads: Heads) -> Heads:
    heads = dict(heads)
    waiting = list(heads.values())
    while waiting:
        cost, audit, stack = waiting.pop()
        for role in ROLES:
            if _offer(heads, cost + INSERT, audit + "I", new := SHIFTS[stack, role]):
                waiting.append(heads[new[-1:]])
    return heads


def _read(heads: Heads, initial: str, fault: str) -> Heads:
    """All repairs that go on with one message."""
    after: Heads = {}
    broken = BROKEN_OFF if fault == "t" else 0
    for cost, audit, stack in _with_inserts(heads).values():
        _offer(after, cost + DELETE, audit + "D", stack)
        if fault not in "bd":
            _offer(after, cost + broken, audit + "K", SHIFTS.get((stack, initial)))
            for role in ROLES:
                _offer(after, cost + broken + REROLE, audit + "R", SHIFTS[stack, role])
    return after


def parse_chunk(marks: str, entry: str, last: bool) -> tuple[tuple[str, int, str], ...]:
    """(top, cost, audit) of the best repairs of a chunk that is entered with the given stack top.

    ``marks`` has two characters a message: the first letter of its role, or
    ``-`` for others, and its fault: ``b`` blank, ``d`` duplicate, ``t``
    truncated, ``.`` none. Inserts at the end are tried in the last chunk only,
    since the next one tries them at its start.
    """
    heads = {entry: Head(0, "", entry)}
    settled: list[str] = []
    for i in range(0, len(marks), 2):
        heads = _read(heads, marks[i], marks[i + 1])
        if i % 512 == 510:  # What all repairs begin with no longer decides between them.
            common = os.path.commonprefix([h.audit for h in heads.values()])
            settled.append(common)
            heads = {top: h._replace(audit=h.audit[len(common):]) for top, h in heads.items()}
    if last:
        heads = _with_inserts(heads)
    return tuple((top, h.cost, "".join([*settled, h.audit])) for top, h in heads.items())


#: Many conversations are short and alike.
_parse_short = lru_cache(maxsize=50_000)(parse_chunk)


def join_chunks(chunks: list[dict]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the best repair of a conversation, and each chunk's stack top at entry and audit."""
    best = {"": (0, "", ())}
    for chunk in chunks:
        after: dict[str, tuple] = {}
        for step in chunk["steps"]:
            if step["entry"] in best:
                cost, audit, parts = best[step["entry"]]
                way = cost + step["cost"], audit + step["audit"], (*parts, (step["entry"], step["audit"]))
                if step["exit"] not in after or way < after[step["exit"]]:
                    after[step["exit"]] = way
        best = after
    cost, _, parts = min(best[top] for top in SOUND_TOPS if top in best)
    return cost, list(parts)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    step = pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    for batch in batches:
        steps = [[{"entry": entry, "exit": top, "cost": cost, "audit": audit} for entry in ("", *("sPu" if not first else ""))
                  for top, cost, audit in (_parse_short if len(marks) < 100 else parse_chunk)(marks, entry, last)]
                 for marks, first, last in zip(*(batch.column(c).to_pylist() for c in ("marks", "opens", "closes")))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("start"), batch.column("marks"), pa.array(steps, pa.list_(step))],
            ["conv_id", "start", "marks", "steps"])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = pa.struct([("start", pa.int64()), ("entry", pa.string()), ("audit", pa.string())])
    for batch in batches:
        rows = []
        for chunks in batch.column("chunks").to_pylist():
            cost, parts = join_chunks(chunks)
            marks = "".join(c["marks"] for c in chunks)
            roles, faults = marks[::2], marks[1::2]
            illegal = sum(a + b not in LEGAL_STEPS for a, b in zip(roles, roles[1:]))
            rows.append((*(faults.count(f) for f in "bdt"), illegal, cost, "".join(audit for _, audit in parts),
                         [{"start": c["start"], "entry": e, "audit": a} for c, (e, a) in zip(chunks, parts)]))
        columns = list(zip(*rows)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(part)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"])


def apply_edits(entry: str, audit: str, marks: str) -> Iterator[tuple[int | None, str | None]]:
    """(index of the message, new role or null) of what a chunk holds after its repair; no index for an insert."""
    stack, at = entry, 0
    for edit in audit:
        # The grammar leaves one role for a message that is inserted or changes its role.
        role = marks[2 * at] if edit == "K" else next((r for r in ROLES if SHIFTS[stack, r] is not None), "")
        if edit != "D":
            stack = SHIFTS[stack, role]
            yield (None if edit == "I" else at), (None if edit == "K" else ROLES[role])
        at += edit != "I"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            out += [(r["conv_id"], r["start"] + place, None if at is None else r["rows"][at], role)
                    for place, (at, role) in enumerate(apply_edits(r["entry"], r["audit"], r["marks"]))]
        columns = list(zip(*out)) or [()] * 4
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["conv_id", "position", "row", "role"])


class Repaired(NamedTuple):
    """``conversations``: one row each, with faults, cost and audit. ``messages``: what they hold after the repair."""

    conversations: DataFrame
    messages: DataFrame


def repair_conversations(turns: DataFrame) -> Repaired:
    """Faults and cheapest repair of each conversation, from (conv_id, turn, role, text).

    conversations: conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate and truncated (messages by their first fault:
    nothing but white space, role and text seen earlier, no ``.``, ``!`` or
    ``?`` at the end), illegal (neighbours whose roles don't follow each
    other), cost and audit (K kept, R new role, D deleted, I inserted, in
    order). messages: conv_id, position (rises within a conversation), role
    and text.

    Blank and duplicate messages are always deleted. Messages go by turn, null
    turns first, and those of one turn by role and text. A null role or text
    counts as empty, other columns are ignored, and rows without a conv_id are
    left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = materialize(turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("row")), "turns")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    slim = rows.select(
        "conv_id", "turn", "role", F.left("text", F.lit(40)).alias("opening"), "row",
        F.unhex(F.md5(F.concat_ws("\0", "role", "text"))).alias("print"),
        F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t").alias("fault"))
    order = ["conv_id", "turn", "role", "opening", "print"]
    ordered = materialize(slim.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "row", F.left("role", F.lit(1)).alias("initial"), "print", "fault",
        F.monotonically_increasing_id().alias("at")), "ordered-turns")

    first = ordered.groupBy("conv_id", "print").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    mark = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"),
                    F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault")))
    # A conversation's rows in one partition follow each other and make a chunk.
    listed = F.array_sort(F.collect_list(F.struct("at", mark.alias("mark"), "row")))
    whole = Window.partitionBy("conv_id")
    chunks = materialize(
        ordered.join(first, "at", "left").groupBy("conv_id", F.shiftright("at", 33).alias("chunk")).agg(listed.alias("l"))
        .select("conv_id", F.col("l")[0]["at"].alias("start"), F.array_join("l.mark", "").alias("marks"),
                F.col("l.row").alias("rows"))
        .withColumns({"opens": F.col("start") == F.min("start").over(whole),
                      "closes": F.col("start") == F.max("start").over(whole)}), "conversation-chunks")

    kind = turns.schema["conv_id"].dataType.simpleString()
    parsed = chunks.drop("rows").mapInArrow(_parse, f"conv_id {kind}, start bigint, marks string, "
                                            "steps array<struct<entry string, exit string, cost bigint, audit string>>")
    joined = materialize(
        parsed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "marks", "steps"))).alias("chunks"))
        .mapInArrow(_join, f"conv_id {kind}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                    "cost bigint, audit string, parts array<struct<start bigint, entry string, audit string>>"), "repairs")
    turns_of = ordered.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))

    parts = joined.select(F.explode("parts").alias("p")).select("p.*")
    placed = materialize(chunks.select("conv_id", "start", "marks", "rows").join(parts, "start").mapInArrow(
        _apply, f"conv_id {kind}, position bigint, row bigint, role string"), "repaired-turns")
    messages = placed.where("row is not null").withColumnRenamed("role", "new_role").join(
        rows.select("row", "role", "text"), "row").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        placed.where("row is null").select("conv_id", "position", "role", F.lit("").alias("text")))
    return Repaired(joined.drop("parts").join(turns_of, "conv_id"), messages)

