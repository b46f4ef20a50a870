"""Mend the turn structure of chat conversations with the fewest edits.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with an assistant turn; it may also be empty. Blank
and repeated turns must go; others can be kept, given the role that is due, or
deleted, and empty turns can be inserted.

The cheapest edits are found by iterative-deepening A*: a depth-first search
tries the edits in the order of their letters under a cost bound that grows until
a repair fits. States that failed are remembered with the budget they had, so the
first repair found is the cheapest and, of equally cheap ones, the first in
alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
#: What each edit costs; a truncated turn that stays costs ``TRUNCATED`` on top.
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED = 3

SOUND, BLANK, DUPLICATE, CUT_SHORT = range(4)

# What has been read so far: nothing, a system turn, a user turn, an assistant turn.
_START, _SYSTEM, _ASKED, _ANSWERED = range(4)
_COMPLETE = (_START, _ANSWERED)
_DUE = {_START: "user", _SYSTEM: "user", _ASKED: "assistant", _ANSWERED: "user"}
_NEXT = {_START: _ASKED, _SYSTEM: _ASKED, _ASKED: _ANSWERED, _ANSWERED: _ASKED}
_LEGAL = {"su", "ua", "au"}


RESULT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def _after(state: int, initial: str) -> int | None:
    """The state behind a turn that keeps its role; None where the role can't stand."""
    if initial == "s":
        return _SYSTEM if state == _START else None
    return _NEXT[state] if initial == _DUE[state][0] else None


def turn_faults(turns: Sequence[tuple[str, str]]) -> list[int]:
    """The first fault of each turn: no visible character, seen before, or no end of sentence."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        text = turn[1].rstrip(" \t\n\x0b\x0c\r")
        if not text:
            faults.append(BLANK)
        elif turn in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(SOUND if text[-1] in ".!?" else CUT_SHORT)
        seen.add(turn)
    return faults


def _least_costs(initials: Sequence[str], faults: Sequence[int]) -> list[list[int]]:
    """A lower bound on the cost from each turn and state on.

    It is exact for the easier task in which a conversation may stop anywhere, so
    it falls short of the true cost by no more than an unfinished end costs.
    """
    costs = [[0] * 4]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        behind = costs[-1]
        here = []
        for state in range(4):
            best = COST[DELETE] + behind[state]
            if fault in (SOUND, CUT_SHORT):
                stays = TRUNCATED if fault == CUT_SHORT else 0
                best = min(best, COST[REROLE] + stays + behind[_NEXT[state]])
                kept = _after(state, initial)
                if kept is not None:
                    best = min(best, stays + behind[kept])
            here.append(best)
        # An inserted turn leads to another state in front of the same turn. Two in a
        # row can pay (a question and an answer), hence the second round.
        for _ in range(2):
            here = [min(here[s], COST[INSERT] + here[_NEXT[s]]) for s in range(4)]
        costs.append(here)
    return costs[::-1]


def cheapest_repair(initials: Sequence[str], faults: Sequence[int]) -> tuple[int, str]:
    """Least cost and the letters of the edits, by iterative-deepening A*."""
    least = _least_costs(initials, faults)
    failed: dict[tuple[int, int], int] = {}
    bound = least[0][_START]
    while True:
        edits = _search(initials, faults, least, failed, bound)
        if edits is not None:
            return bound, edits
        bound += 1


def _search(initials, faults, least, failed, bound) -> str | None:
    """The first repair within ``bound``, edits tried in the order of their letters."""

    def moves(at: int, state: int, budget: int) -> Iterator[tuple[str, int, int, int]]:
        if at < len(initials):
            yield DELETE, at + 1, state, budget - COST[DELETE]
        yield INSERT, at, _NEXT[state], budget - COST[INSERT]
        if at < len(initials) and faults[at] in (SOUND, CUT_SHORT):
            left = budget - (TRUNCATED if faults[at] == CUT_SHORT else 0)
            kept = _after(state, initials[at])
            if kept is not None:
                yield KEEP, at + 1, kept, left - COST[KEEP]
            yield REROLE, at + 1, _NEXT[state], left - COST[REROLE]

    # A stack of its own, because a conversation can be longer than Python's.
    path: list[str] = []
    stack = [(0, _START, bound, moves(0, _START, bound))]
    if not initials:
        return ""
    while stack:
        at, state, budget, rest = stack[-1]
        for edit, next_at, next_state, left in rest:
            if left < least[next_at][next_state] or failed.get((next_at, next_state), -1) >= left:
                continue
            path.append(edit)
            if next_at == len(initials) and next_state in _COMPLETE:
                return "".join(path)
            stack.append((next_at, next_state, left, moves(next_at, next_state, left)))
            break
        else:
            failed[at, state] = max(failed.get((at, state), -1), budget)
            stack.pop()
            if path:
                path.pop()
    return None


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The conversation after the edits."""
    rest, state, repaired = iter(turns), _START, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _after(state, role[:1])
        else:
            role, state = _DUE[state], _NEXT[state]
        repaired.append((role, text))
    return repaired


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. The
    result has ``conv_id``; ``gaps``, the turn numbers missing between the first and
    the last; the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of
    ``illegal`` neighbours; ``cost`` and ``audit``, the edits' letters; and
    ``repaired``, an array of role and text.

    Turns go by number, unnumbered ones first, equal numbers by role and text. Null
    roles and texts count as one blank. Rows without a conversation id form one
    conversation. Conversations that only ``conversations`` names (column
    ``conv_id``) come back empty, with no edits. A conversation is handled as a
    whole, in time in proportion to its length.
    """
    one = F.struct(
        "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    rows = turns.select("conv_id", one.alias("row"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["row"].dataType)))
    numbers = F.col("row.turn")
    gaps = F.max(numbers) - F.min(numbers) + 1 - F.count_distinct(numbers)
    whole = rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.sort_array(F.collect_list("row")).alias("rows")
    )
    kept = whole.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                some = batch.slice(part, 256)
                found = [_repaired([(r["role"], r["text"]) for r in rows.as_py()]) for rows in some.column(2)]
                columns = zip(*found, strict=True)
                types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
                yield pa.record_batch(
                    [some.column(0), some.column(1), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"],
                )

    return whole.mapInArrow(repair, f"conv_id {kept}, gaps long, {RESULT}")


def _repaired(turns: list[tuple[str, str]]) -> tuple:
    faults = turn_faults(turns)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False))
    cost, edits = cheapest_repair(initials, faults)
    repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
    return (*(faults.count(f) for f in (BLANK, DUPLICATE, CUT_SHORT)), illegal, cost, edits, repaired)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The figures of ``repair_conversations`` with a digest in place of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
