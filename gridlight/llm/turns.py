"""Repair of conversations: the cheapest edits that make roles alternate and leave no faulty turn.

A conversation is in order if an optional system turn is followed by pairs of a
user and an assistant turn.  A turn may be kept, given the role user or assistant
(cost 1) or deleted (2), and an empty turn may be inserted anywhere (5).  Blank and
repeated turns must go; a truncated one costs 5 more if it stays.

The edits are found by a Viterbi search in turn order.  Each state (nothing yet,
or the role before) has one survivor, the cheapest edits that lead to it.  Survivors
are the tips of a tree with reference counts; once all of them share an
ancestor, the edits up to it are final and leave memory.  Equally cheap edits
are compared as whole strings of their initials.  Survivors that have not met are
held: a long run of turns by the same role stays in memory until it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a role's initial leads to from each state.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
# The state that a changed or inserted turn leads to from each state, and its role.
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
# Any survivor can go on as any other does for two inserts more at most, so one that
# costs more than that above the cheapest has lost.
LOST = 2 * INSERT_COST
SPACE = " \t\n\v\f\r"


class Edit:
    """A node of the tree of edits: what is done, the turn that results, and what depends on it."""

    __slots__ = ("parent", "edit", "turn", "children", "refs")

    def __init__(self, parent: Edit | None = None, edit: str = "", turn: tuple[str, str] | None = None):
        self.parent, self.edit, self.turn = parent, edit, turn
        self.children: list[Edit] = []
        self.refs = 0  # children and survivors
        if parent is not None:
            parent.children.append(self)
            parent.refs += 1


class Repair:
    """Edits of one conversation, passed to ``emit(edit, turn)`` in order as soon as they are final.

    ``turn`` is the resulting (role, text), None for a deleted one.  ``cost`` is
    set by ``finish``.
    """

    def __init__(self, emit: Callable[[str, tuple[str, str] | None], None]):
        self.emit = emit
        self.root = Edit()
        # per state: cost, rank among the strings before the last inserts, number of those, last edit
        self.survivors: dict[int, tuple[int, int, int, Edit]] = {}
        self._replace(self._with_inserts({START: (0, 0, 0, self.root)}))

    def add(self, role: str, text: str, faulty: bool, truncated: bool) -> None:
        best: dict[int, tuple] = {}
        for state, (cost, rank, inserts, tip) in self.survivors.items():
            ways = [(state, DELETE, DELETE_COST, None)]
            if not faulty:
                stay = TRUNCATED_COST if truncated else 0
                if (kept := FOLLOWS[state].get(role[:1])) is not None:
                    ways.append((kept, KEEP, stay, (role, text)))
                ways.append((NEXT[state], REROLE, stay + REROLE_COST, (ROLES[NEXT[state]], text)))
            for to, edit, more, turn in ways:
                # strings of earlier turns never begin one another, so their ranks and what follows order them
                way = (cost + more, rank, INSERT * inserts + edit)
                if to not in best or way < best[to][0]:
                    best[to] = way, tip, turn
        ranks = {key: k for k, key in enumerate(sorted(way[1:] for way, _, _ in best.values()))}
        least = min(way for way, _, _ in best.values())[0]
        self._replace(self._with_inserts({
            state: (way[0], ranks[way[1:]], 0, Edit(tip, way[2][-1], turn)) for state, (way, tip, turn) in best.items() if way[0] <= least + LOST
        }))

    def finish(self) -> None:
        """Emit what is left; the conversation ends with nothing or with an assistant turn."""
        last = min((self.survivors[s] for s in (START, ASSISTANT) if s in self.survivors), key=lambda s: s[:3])
        self.cost = last[0]
        self._replace({START: last})

    @staticmethod
    def _with_inserts(survivors: dict) -> dict:
        changed = list(survivors)
        while changed:
            state = changed.pop()
            cost, rank, inserts, tip = survivors[state]
            to, way = NEXT[state], (cost + INSERT_COST, rank, inserts + 1)
            if to not in survivors or way < survivors[to][:3]:
                if to in survivors:
                    Repair._prune(survivors[to][3])
                survivors[to] = *way, Edit(tip, INSERT, (ROLES[to], ""))
                changed.append(to)
        return survivors

    @staticmethod
    def _prune(edit: Edit) -> None:
        """Remove an edit that nothing depends on, and those before it that then are so, too."""
        while not edit.refs and edit.parent is not None:
            parent, edit.parent = edit.parent, None
            parent.children.remove(edit)
            parent.refs -= 1
            edit = parent

    def _replace(self, survivors: dict) -> None:
        for *_, tip in survivors.values():
            tip.refs += 1
        for *_, tip in self.survivors.values():
            tip.refs -= 1
            self._prune(tip)
        self.survivors = survivors
        while self.root.refs == 1 and self.root.children:
            self.root = self.root.children.pop()
            self.root.parent = None
            self.emit(self.root.edit, self.root.turn)


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, each conversation in one partition, with ``again`` for a role and text seen earlier in it.

    Turns are ordered by ``turn`` (nulls first), then role and text.  A null role
    or text counts as one space.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumn("again", F.row_number().over(seen) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(is first of its conversation, conv_id, turn, role, text, again) of every row."""
    before = object()
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            yield row[0] != before, *row
            before = row[0]


def _fault(text: str, again: bool) -> str | None:
    said = text.rstrip(SPACE)
    return "blank" if not said else "duplicate" if again else None if said[-1] in ".!?" else "truncated"


REPORT = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Report:
    """Counts of one conversation's faults, with its edits and the digest of what results."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.turns = self.illegal = 0
        self.audit, self.digest, self.lines = bytearray(), hashlib.sha256(), 0
        self.repair = Repair(self.done)

    def done(self, edit: str, turn: tuple[str, str] | None) -> None:
        self.audit += edit.encode()
        if turn:
            self.digest.update(("\n" if self.lines else "").encode() + ":".join(turn).encode())
            self.lines += 1

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        fault = _fault(text, again)
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.illegal += self.initial is not None and (self.initial, role[:1]) not in PAIRS
        self.initial = role[:1]
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        self.repair.finish()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.repair.cost, self.audit.decode(), self.digest.hexdigest()


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repair.

    ``gaps`` are numbers missing between turns, ``illegal`` neighbours whose roles
    do not follow each other.  Each turn counts for its first fault: blank,
    duplicate or truncated (its last character ends no sentence).  ``cost`` is
    that of the cheapest edits and ``audit`` their initials: K(eep), R(erole),
    D(elete) and I(nsert); of equally cheap ones the first in ASCII order.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  An
    empty table gives no rows.
    """
    schema = REPORT.format(turns.schema["conv_id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]
    kind = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for first, conv_id, *turn in _conversations(batches):
            if first:
                held += [now.row()] if now else []
                now = Report(conv_id)
                if len(held) == 1_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], kind)
                    held = []
            now.add(*turn)
        held += [now.row()] if now else []
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], kind)

    return marked_turns(turns).mapInArrow(report, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and the ``edit`` that gave the turn."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place long, role string, text string, edit string"
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        now = None

        def start(conv_id) -> Repair:
            place = iter(range(1 << 62))
            return Repair(lambda edit, turn: turn and out.append(
                {"conv_id": conv_id, "place": next(place), "role": turn[0], "text": turn[1], "edit": edit}
            ))

        for first, conv_id, _, role, text, again in _conversations(batches):
            if first:
                if now:
                    now.finish()
                now = start(conv_id)
            fault = _fault(text, again)
            now.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
            if len(out) >= 1_000:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out.clear()
        if now:
            now.finish()
        yield pa.RecordBatch.from_pylist(out, arrow)

    return marked_turns(turns).mapInArrow(repaired, schema)
