"""Repairs conversations so that user and assistant take turns.

A sound conversation is empty, or an optional system message followed by one
or more pairs of a user's and an assistant's message.  A generalised LR parser
reads a conversation's messages and may keep, rerole or delete each one and
insert empty ones, at a cost for each edit.  All parses go on side by side in a
graph-structured stack.  Every reduction of this grammar ends in the same
state, so two stacks with equal tops accept the same continuations, and only
the one with the lower cost, then the smaller audit, stays.

Messages are streamed in order through one pass over sorted partitions.  No
conversation's text is ever held whole: each stack carries a running hash of
the text it stands for and a link to its last edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a truncated message that stays costs one more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Parser states, named for what is on top of the stack.
START, SYSTEM, USER, PAIRS = range(4)
#: State after each role's initial; an assistant's message completes a pair.
SHIFTS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (PAIRS, "u"): USER,
    (USER, "a"): PAIRS,
}
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
RESULT = (
    "conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
    "illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


def _wanted(state: int) -> str:
    """The role that can be inserted or given in a state."""
    return "a" if state == USER else "u"


@dataclass
class Stack:
    """Top of one parse: its cost, its place among all audits of the same
    length, its last edits with a link to the ones before, and the hash so far."""

    cost: int
    place: int
    edits: tuple | None
    text: hashlib._Hash
    lines: int


def _appended(stack: Stack, lines: list[str]) -> tuple[hashlib._Hash, int]:
    if not lines:
        return stack.text, stack.lines
    text = stack.text.copy()
    text.update((("\n" if stack.lines else "") + "\n".join(lines)).encode("utf-8", "surrogatepass"))
    return text, stack.lines + len(lines)


def _inserts(state: int, most: int) -> Iterator[tuple[int, list[str]]]:
    """States reached by up to ``most`` inserts, with the inserted lines."""
    lines: list[str] = []
    yield state, lines
    for _ in range(most):
        role = _wanted(state)
        state, lines = SHIFTS[state, role], [*lines, f"{ROLES[role]}:"]
        yield state, lines


@dataclass
class Repair:
    """Everything known of a conversation after some of its messages."""

    stacks: dict[int, Stack] = field(default_factory=lambda: {START: Stack(0, 0, None, hashlib.sha256(), 0)})
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(FAULTS, 0))
    illegal: int = 0
    before: str | None = None
    first: int | None = None
    last: int | None = None
    turns: int = 0

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """Take the next message."""
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        self._parse(initial, role, text, fault)

    def _parse(self, initial: str, role: str, text: str, fault: str | None) -> None:
        ways: dict[int, tuple] = {}  # next state: (cost, place of the stack, edits, state, lines)

        def offer(state: int, *way) -> None:
            if state not in ways or way[:3] < ways[state][:3]:
                ways[state] = way

        for state, stack in self.stacks.items():
            offer(state, stack.cost + DELETE, stack.place, "D", state, [])
            if fault in ("blank", "duplicate"):
                continue
            stays = stack.cost + (TRUNCATED if fault else 0)
            for count, (at, lines) in enumerate(_inserts(state, 1)):
                cost, edits = stays + INSERT * count, "I" * count
                if (at, initial) in SHIFTS:
                    offer(SHIFTS[at, initial], cost, stack.place, edits + "K", state, [*lines, f"{role}:{text}"])
                given = _wanted(at)
                line = f"{ROLES[given]}:{text}"
                offer(SHIFTS[at, given], cost + REROLE, stack.place, edits + "R", state, [*lines, line])
        order = {way[1:3]: n for n, way in enumerate(sorted(ways.values(), key=lambda way: way[1:3]))}
        self.stacks = {
            state: Stack(cost, order[place, edits], (self.stacks[old].edits, edits), *_appended(self.stacks[old], lines))
            for state, (cost, place, edits, old, lines) in ways.items()
        }

    def result(self) -> tuple:
        """Counts, cost, audit and hash of the cheapest repair."""
        ends = []
        for state, stack in self.stacks.items():
            for count, (at, lines) in enumerate(_inserts(state, 2)):
                if at in (START, PAIRS):
                    ends.append((stack.cost + INSERT * count, stack.place, "I" * count, state, lines))
        cost, _, edits, state, lines = min(ends, key=lambda end: end[:3])
        audit, link = [edits], self.stacks[state].edits
        while link:
            link, edits = link
            audit.append(edits)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        text, _ = _appended(self.stacks[state], lines)
        return gaps, *self.faults.values(), self.illegal, cost, "".join(reversed(audit)), text.hexdigest()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation in ``turns``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Messages are taken by
    turn, null turns first; those of one turn by role, then text.  Each message
    counts for its first fault: ``blank`` (no word), ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no full stop, exclamation or question
    mark at the end).  Blank and duplicate messages are always deleted.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the three faults, ``illegal`` (neighbours whose roles cannot
    follow each other), ``cost``, ``audit`` (the edits' initials: Delete, Insert,
    Keep, Rerole; the ASCII-least of the cheapest) and ``repaired_sha256``, the
    hash of the repaired ``role:text`` lines.  Roles count by their initial.
    Null roles and texts count as empty, rows without a ``conv_id`` as one
    conversation.

    ``conversations`` may list further ``conv_id`` values; those without any
    message are reported as empty conversations.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
    if conversations is not None:  # a row without a role only announces its conversation
        absent = [F.lit(None).cast(kind).alias(name) for name, kind in [("turn", "bigint"), ("role", "string"), ("text", "string")]]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", *absent))
    # One shuffle by conversation serves the search for copies, too.
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = (
        rows.repartition("conv_id")
        .withColumn("repeated", F.row_number().over(seen) > 1)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
    )
    schema = RESULT.format(turns.schema["conv_id"].dataType.simpleString())

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, repaired, done = None, Repair(), []
        for batch in batches:
            columns = [batch[name].astype(object) for name in ("conv_id", "turn", "role", "text", "repeated")]
            for conv_id, turn, role, text, repeated in zip(*columns):
                conv_id = None if pd.isna(conv_id) else conv_id
                if now is None or now[0] != conv_id:
                    if now:
                        done.append((*now, *repaired.result()))
                    now, repaired = (conv_id,), Repair()
                if isinstance(role, str):
                    repaired.read(None if pd.isna(turn) else int(turn), role, text, repeated)
            yield pd.DataFrame(done, columns=names)
            done = []
        if now:
            yield pd.DataFrame([(*now, *repaired.result())], columns=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInPandas(repair, schema)
