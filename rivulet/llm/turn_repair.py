"""Repair the order of roles in chat conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Its role initials form a string such as ``suaua``.  The turns
of a damaged conversation are aligned to every such string of a feasible length with
the Wagner-Fischer table, kept to the band of cells that the best cost so far allows
(Ukkonen).  The cheapest alignments are read off as audits, one letter per edit, and
compared.

Costs: keep a turn 0, give it another role 2, insert an empty turn 2, delete a turn 3.
A kept or renamed turn that breaks off costs 1 more.  Blank and repeated turns must go.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

RENAME, INSERT, DELETE, CUT_OFF = 2, 2, 3, 1
SPACE, ENDS = " \t\n\v\f\r", ".!?"
ROLES = {"u": "user", "a": "assistant"}
GOOD_PAIRS = {"su", "ua", "au"}
#: Turns aligned together; longer conversations are aligned block by block.
BLOCK = 16
_FAR = 1 << 60
#: What a string of role initials has reached: nothing yet, or its last initial.
_STATES = ("", "s", "u", "a")
#: How a turn without faults, one that breaks off, and one that must go are written: its initial, then this.
CLEAN, BROKEN, DOOMED = "", "~", "!"


def _targets(start: str, end: str, longest: int) -> Iterator[str]:
    """Role initials of up to ``longest`` turns that lead from state ``start`` to ``end``."""
    heads = ("", "s") if start == "" else ("",)
    if end in ("", "s"):
        yield from (head for head in heads if (start or head) == end and not (start and head))
        return
    for head in heads:
        turns = "au" if start == "u" else "ua"
        for length in range(longest - len(head) + 1):
            body = (turns * (length // 2 + 1))[:length]
            if (body or head or start)[-1:] == end:
                yield head + body


def _align(turns: Sequence[str], target: str, limit: int, final: bool) -> tuple[int, str] | None:
    """Least cost of turning ``turns`` into ``target``, and its least audit; None if above ``limit``.

    Unless ``final``, the last edit is that of the last turn, not an insertion.
    """
    rows, columns = len(turns), len(target)
    lowest, highest = -(limit // DELETE), limit // INSERT  # diagonals the cost can pay for
    table = [[_FAR] * (columns + 2) for _ in range(rows + 2)]

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """(letter, cost, next row, next column) in the order of the letters."""
        if i < rows:
            yield "D", DELETE, i + 1, j
        if j < columns and target[j] != "s" and (i < rows or final):
            yield "I", INSERT, i, j + 1
        if i < rows and j < columns and turns[i][-1:] != DOOMED:
            broken = CUT_OFF if turns[i][-1:] == BROKEN else 0
            if turns[i][:1] == target[j]:
                yield "K", broken, i + 1, j + 1
            elif target[j] != "s":
                yield "R", RENAME + broken, i + 1, j + 1

    table[rows][columns] = 0
    for i in range(rows, -1, -1):
        for j in range(min(columns, i + highest), max(0, i + lowest) - 1, -1):
            if i < rows or j < columns:
                table[i][j] = min((cost + table[a][b] for _, cost, a, b in edits(i, j)), default=_FAR)
    if table[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while i < rows or j < columns:
        letter, i, j = next((x, a, b) for x, cost, a, b in edits(i, j) if cost + table[a][b] == table[i][j])
        audit.append(letter)
    return table[0][0], "".join(audit)


@lru_cache(maxsize=200_000)
def _best(turns: tuple[str, ...], start: str, end: str, final: bool) -> tuple[int, str] | None:
    """The cheapest alignment of ``turns`` that leads from ``start`` to ``end``, the least audit among equals."""
    doomed = sum(turn[-1:] == DOOMED for turn in turns)
    staying = len(turns) - doomed
    best, limit = None, DELETE * len(turns) + INSERT * 3  # delete all and insert what leads to the end

    def least(target: str) -> int:
        extra = len(target) - staying
        return DELETE * doomed + (INSERT * extra if extra > 0 else -DELETE * extra)

    for target in sorted(_targets(start, end, staying + limit // INSERT), key=least):
        if least(target) > limit:
            break
        found = _align(turns, target, limit, final)
        if found and (best is None or found < best):
            best, limit = found, found[0]
    return best


def cheapest_repair(turns: Sequence[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; equal costs are decided by the least audit in ASCII order.

    Each turn is its role's initial and one of CLEAN, BROKEN and DOOMED.  The audits of a block all end with its
    last turn, so none begins another, and the least audit of a conversation is made of its blocks' least ones.
    """
    reached: dict[str, tuple[int, str]] = {"": (0, "")}
    blocks = [tuple(turns[k : k + BLOCK]) for k in range(0, len(turns), BLOCK)] or [()]
    for number, block in enumerate(blocks, 1):
        final, onward = number == len(blocks), {}
        for end in ("", "a") if final else _STATES:
            ways = [(cost, audit, _best(block, start, end, final)) for start, (cost, audit) in reached.items()]
            ways = [(cost + more[0], audit + more[1]) for cost, audit, more in ways if more]
            if ways:
                onward[end] = min(ways)
        reached = onward
    return min(reached.values())


def apply_audit(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that an audit leaves, renames and inserts."""
    out: list[tuple[str, str]] = []
    rest = iter(turns)
    for letter in audit:
        if letter != "I":
            role, text = next(rest)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        out.append((role, "" if letter == "I" else text))
    return out


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SCHEMA = ", ".join([*(f"{name} bigint" for name in _COUNTS), "audit string", "repaired array<struct<role: string, text: string>>"])


def _repair(numbers: Sequence[int | None], turns: Sequence[tuple[str, str]]) -> tuple:
    """The row of one conversation, whose turns are in order."""
    known = {n for n in numbers if n is not None}
    faults, signs, seen = {DOOMED: 0, BROKEN: 0}, [], set()
    blank = 0
    for turn in turns:
        role, text = turn
        full, sign = text.rstrip(SPACE), CLEAN
        if not full:
            blank, sign = blank + 1, DOOMED
        elif turn in seen:
            sign = DOOMED
        elif full[-1] not in ENDS:
            sign = BROKEN
        if sign:
            faults[sign] += 1
        seen.add(turn)
        signs.append((role[:1] or " ") + sign)
    illegal = sum(a[0][:1] + b[0][:1] not in GOOD_PAIRS for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_repair(signs)
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, blank, faults[DOOMED] - blank, faults[BROKEN], illegal, cost, audit, apply_audit(turns, audit)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest repair.

    Counted are missing turn numbers (``gaps``), turns by their first fault (``blank``,
    ``duplicate``: role and text occurred before, ``truncated``: no closing mark) and
    neighbours whose roles can't follow one another (``illegal``).  ``audit`` has a
    letter for each edit (K keep, R rename, D delete, I insert) and ``repaired`` the
    resulting turns.  Null texts count as blank and null roles as unknown; turns are
    ordered by number, nulls first, then role and text.  Other columns are ignored.

    Spark deals conversations out by id and sorts their turns; a task holds one
    conversation at a time, as its repair is one row.
    """
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, numbers, rows, out = None, [], [], []

        def made() -> pa.RecordBatch:
            ids, found = [x[0] for x in out], list(zip(*(x[1] for x in out)))
            repaired = [[{"role": r, "text": t} for r, t in turns] for turns in found[-1]]
            columns = [pa.array(ids, id_type), *(pa.array(c, pa.int64()) for c in found[:6]), pa.array(found[6], pa.string()), pa.array(repaired, pa.list_(_TURN))]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", *_COUNTS, "audit", "repaired"])

        for batch in batches:
            id_type = batch["conv_id"].type
            for conversation, number, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                if rows and conversation != held:
                    out.append((held, _repair(numbers, rows)))
                    numbers, rows = [], []
                held = conversation
                numbers.append(number)
                rows.append((role, text))
            if out:
                yield made()
                out = []
        if rows:
            out.append((held, _repair(numbers, rows)))
            yield made()

    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair, f"conv_id {kind}, {SCHEMA}")
