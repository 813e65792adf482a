"""Repair of chat transcripts: the cheapest edits that make the turns of a conversation alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Each
turn is kept (K), given the expected role of user or assistant (R) or deleted (D), and turns without text may be
inserted anywhere (I). Blank turns and repeats have to go; a turn that ends within a sentence may stay at a price.

The search is a Viterbi pass over the turns in order, with one survivor for each role that the repaired conversation
can end on. Survivors share a tree of edits. As soon as all of them descend from one node, the edits up to it are final
and leave memory, so a long conversation costs no more memory than its undecided end.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: What a repaired conversation ends on so far: nothing, or a turn with this initial.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: The role that an inserted or changed turn gets after each of them.
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (START, ASSISTANT)

#: Two inserted turns at most let any survivor go on like any other, so one that is dearer by more is never the best.
HOPELESS = 2 * INSERT

#: Characters that count as white space.
SPACE = " \t\n\x0b\x0c\r"


def _allowed(end: str, role: str) -> bool:
    return role == EXPECTED[end][0] or (end == START and role == SYSTEM)


@cache
def _advance(survivors: tuple[tuple[str, int], ...], role: str, fault: str | None) -> tuple[int, tuple]:
    """The cheapest ways past one turn, for survivors (end, cost) in the order of their edits so far.

    Returns what all costs have in common, and for each new survivor (end, cost, index of its parent, edits), again in
    order. Every survivor's edits end with the one of the same turn, so none begins another, and the order of two never
    changes later on: comparing parents, then the new edits, compares the whole texts of edits.
    """
    best: dict[str, tuple] = {}
    for parent, (end, cost) in enumerate(survivors):
        for inserted in range(3):
            ways = [(DELETE, "D", end)]
            if fault not in ("blank", "duplicate"):
                price = TRUNCATED if fault == "truncated" else 0
                ways.append((price + REROLE, "R", EXPECTED[end][0]))
                if _allowed(end, role):
                    ways.append((price, "K", role))
            for price, edit, after in ways:
                way = (cost + INSERT * inserted + price, parent, "I" * inserted + edit)
                best[after] = min(best.get(after, way), way)
            end = EXPECTED[end][0]
    least = min(best.values())[0]
    kept = sorted((parent, edits, end, cost - least) for end, (cost, parent, edits) in best.items() if cost - least <= HOPELESS)
    return least, tuple((end, cost, parent, edits) for parent, edits, end, cost in kept)


class _Node:
    """Edits up to and including one turn, after those of the parent. `children` counts what still refers to it."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: _Node | None, edits: str):
        self.parent, self.edits, self.children = parent, edits, []


class Repair:
    """The edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.cost = 0
        self._root = _Node(None, "")
        self._survivors = ((START, 0),)
        self._tips = [self._root]

    def add(self, role: str, fault: str | None) -> Iterator[str]:
        """Take a turn; yields the edits of each turn that thereby became final, the oldest first."""
        least, ways = _advance(self._survivors, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
        self.cost += least
        before = self._tips
        self._tips = []
        for _, _, parent, edits in ways:
            tip = _Node(before[parent], edits)
            before[parent].children.append(tip)
            self._tips.append(tip)
        self._survivors = tuple((end, cost) for end, cost, _, _ in ways)
        for node in before:
            while not node.children and node.parent is not None:
                node.parent.children.remove(node)
                node = node.parent
        while len(self._root.children) == 1:
            self._root = self._root.children[0]
            self._root.parent = None
            yield self._root.edits

    def finish(self) -> tuple[list[str], int]:
        """The edits of the turns not yet final, and the number of turns to insert after the last."""
        closing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}
        cost, tip = min((cost + INSERT * closing[end], i) for i, (end, cost) in enumerate(self._survivors))
        self.cost += cost
        node, edits = self._tips[tip], []
        while node is not self._root:
            edits.append(node.edits)
            node = node.parent
        return edits[::-1], closing[self._survivors[tip][0]]


def _trimmed(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACE))


def with_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) with the first fault of each turn: blank, duplicate, truncated or null.

    A null role or text counts as one space. Turns are ordered by turn, those without one first; equal ones by role and
    text. A duplicate repeats the role and text of an earlier turn of its conversation. Each conversation lies in one
    partition, in order; rows without a conv_id count as one conversation.
    """
    by_turn = F.col("turn").asc_nulls_first()
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    last = F.right(_trimmed(F.col("text")), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("seen"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return (rows.withColumn("seen", seen).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", by_turn, "role", "text"))


def _columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


class _Transcript:
    """One conversation on its way through the repair: hands out (turn, edit, role, text) as edits become final.

    A deleted turn keeps its own role and text; an inserted one has no turn.
    """

    def __init__(self) -> None:
        self.repair, self._waiting, self._end = Repair(), deque(), START

    def _insert(self, count: int) -> Iterator[tuple]:
        for _ in range(count):
            role = EXPECTED[self._end]
            self._end = role[0]
            yield None, "I", role, ""

    def _apply(self, edits: str) -> Iterator[tuple]:
        turn, role, text = self._waiting.popleft()
        yield from self._insert(len(edits) - 1)
        edit = edits[-1]
        if edit == "R":
            role = EXPECTED[self._end]
        if edit != "D":
            self._end = role[0]
        yield turn, edit, role, text

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self._waiting.append((turn, role, text))
        for edits in self.repair.add(role, fault):
            yield from self._apply(edits)

    def finish(self) -> Iterator[tuple]:
        rest, inserted = self.repair.finish()
        for edits in rest:
            yield from self._apply(edits)
        yield from self._insert(inserted)


def repair(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, turn, edit, role, text): the repaired turns of each conversation, counted from 0 by place, and
    the deleted ones, whose place is null. See `with_faults` for nulls and ties."""
    faulty = with_faults(conversations)
    conv, turn = (faulty.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    schema = f"conv_id {conv}, place long, turn {turn}, edit string, role string, text string"
    types = pa.schema([("conv_id", _arrow(conv)), ("place", pa.int64()), ("turn", _arrow(turn)),
                       ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, transcript, place, out = None, None, 0, []

        def take(found: Iterator[tuple]) -> None:
            nonlocal place
            for turn, edit, role, text in found:
                out.append((current, None if edit == "D" else place, turn, edit, role, text))
                place += edit != "D"

        for batch in batches:
            for conv_id, *row in _columns(batch):
                if transcript is None or conv_id != current:
                    if transcript is not None:
                        take(transcript.finish())
                    current, transcript, place = conv_id, _Transcript(), 0
                take(transcript.add(*row))
            yield _batch(out, types)
            out.clear()
        if transcript is not None:
            take(transcript.finish())
            yield _batch(out, types)

    return faulty.mapInArrow(repaired, schema)


def _arrow(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


class _Report:
    """What happened to one conversation, gathered as its turns pass."""

    def __init__(self, conv_id: int | str | None):
        self.conv_id, self.transcript = conv_id, _Transcript()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.numbered = 0
        self.first = self.last = self.role = None
        self.audit, self.digest, self.started = [], hashlib.sha256(), False

    def _take(self, found: Iterator[tuple]) -> None:
        for _, edit, role, text in found:
            self.audit.append(edit)
            if edit != "D":
                self.digest.update(f"{'\n' if self.started else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                self.started = True

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbered += 1
        self._take(self.transcript.add(turn, role, text, fault))

    def row(self) -> tuple:
        self._take(self.transcript.finish())
        gaps = self.last - self.first + 1 - self.numbered if self.numbered else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.transcript.repair.cost,
                "".join(self.audit), self.digest.hexdigest())


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: turn numbers that are missing, turns by first fault, neighbours whose roles do not
    follow one another, the cost of the repair, its edits in order, and the SHA-256 of the repaired `role:text` lines.

    The texts pass through the digest as the edits become final, so none is gathered whole.
    """
    faulty = with_faults(conversations)
    conv = faulty.schema["conv_id"].dataType.simpleString()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {conv}, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string"
    types = pa.schema([("conv_id", _arrow(conv)), *((n, pa.int64()) for n in numbers),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, done = None, []
        for batch in batches:
            for conv_id, *row in _columns(batch):
                if report is None or conv_id != report.conv_id:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(conv_id)
                report.add(*row)
            yield _batch(done, types)
            done.clear()
        if report is not None:
            yield _batch([report.row()], types)

    return faulty.mapInArrow(reports, schema)
