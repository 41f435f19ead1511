"""The cheapest repair of damaged conversations, as a list of edits.

A repaired conversation may open with a system turn; then a user's and an assistant's
turns alternate, the assistant's last.  Each turn is kept (K), given the other role (R) or
deleted (D), and empty turns may be inserted (I).  Of equally cheap repairs the one whose
letters come first in the alphabet is taken.

For each state of the conversation the search keeps its best list of edits.  These lists
share their beginnings: each is a node that points to the one before it, and to the nodes
2, 4, 8 ... before that.  With a rolling hash at each node, the place where two lists part
is found in a few jumps.  What all lists have in common is settled and leaves memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SETTLE = 1 << 16  # nodes at which common beginnings are settled


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None
    illegal: bool


class EditLists:
    """Lists of edits that share their beginnings; node 0 is the empty list."""

    def __init__(self, modulus: int = (1 << 61) - 1) -> None:
        self.modulus = modulus
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.jumps: list[list[int]] = [[]]  # the nodes 1, 2, 4 ... before

    def add(self, node: int, letter: str) -> int:
        before = [node]
        while len(self.jumps[before[-1]]) >= len(before):
            before.append(self.jumps[before[-1]][len(before) - 1])
        self.jumps.append(before)
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * 257 + ord(letter)) % self.modulus)
        return len(self.letters) - 1

    def edits(self, node: int, after: int = 0) -> str:
        """The letters of ``node`` that come after those of ``after``, its beginning."""
        found = []
        while node != after:
            found.append(self.letters[node])
            node = self.jumps[node][0]
        return "".join(reversed(found))

    def _lifted(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.jumps[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def part(self, a: int, b: int) -> tuple[int, int]:
        """Where two lists part: the first node of each that differs, or twice the shorter list."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lifted(a, depth), self._lifted(b, depth)
        if x == y:
            return x, x
        for k in range(len(self.jumps[x]) - 1, -1, -1):
            if k < len(self.jumps[x]) and self.hashes[self.jumps[x][k]] != self.hashes[self.jumps[y][k]]:
                x, y = self.jumps[x][k], self.jumps[y][k]
        # Equal hashes must be those of one node; if not, go back step by step.
        while self.jumps[x][0] != self.jumps[y][0]:
            x, y = self.jumps[x][0], self.jumps[y][0]
        return x, y

    def first(self, a: int, b: int) -> int:
        """The list that comes first in the alphabet."""
        x, y = self.part(a, b)
        if x == y:
            return a if self.depths[a] <= self.depths[b] else b
        return a if self.letters[x] < self.letters[y] else b


class Repair:
    """Takes the turns of one conversation and gives its edits as soon as they are settled."""

    def __init__(self, modulus: int = (1 << 61) - 1, settle: int = _SETTLE) -> None:
        self.lists, self._settle = EditLists(modulus), settle
        self.best = {_START: (0, 0)}
        self._insert()
        self._open: list[Turn] = []
        self._place, self._state = 0, _START

    def _offer(self, best: dict, state: int, cost: int, node: int, letter: str) -> None:
        known = best.get(state)
        if known is None or cost < known[0]:
            best[state] = (cost, self.lists.add(node, letter))
        elif cost == known[0]:
            best[state] = (cost, self.lists.first(known[1], self.lists.add(node, letter)))

    def _insert(self) -> None:
        for state in (_START, _SYSTEM, _ASSISTANT):
            if state in self.best:
                cost, node = self.best[state]
                self._offer(self.best, _USER, cost + INSERT, node, "I")
        cost, node = self.best[_USER]
        self._offer(self.best, _ASSISTANT, cost + INSERT, node, "I")

    def add(self, row: Turn) -> Iterator[tuple]:
        self._open.append(row)
        best: dict = {}
        more = UNFINISHED if row.fault == "truncated" else 0
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + DELETE, node, "D")
            if row.fault in (None, "truncated"):
                wanted = _ASSISTANT if state == _USER else _USER
                initial = row.role[:1]
                if initial == ("a" if state == _USER else "u"):
                    self._offer(best, wanted, cost + more, node, "K")
                elif initial == "s" and state == _START:
                    self._offer(best, _SYSTEM, cost + more, node, "K")
                self._offer(best, wanted, cost + REROLE + more, node, "R")
        self.best = best
        self._insert()
        # What an opening can still save is less than this, so it cannot win any more.
        user, assistant = self.best[_USER][0], self.best[_ASSISTANT][0]
        if _START in best and best[_START][0] > min(assistant + DELETE, user + INSERT + DELETE):
            del best[_START]
        if _SYSTEM in best and best[_SYSTEM][0] > min(assistant, user + INSERT):
            del best[_SYSTEM]
        if len(self.lists.letters) > self._settle:
            yield from self._settled()

    def _settled(self) -> Iterator[tuple]:
        old, heads = self.lists, [node for _, node in self.best.values()]
        common = heads[0]
        for node in heads[1:]:
            x, y = old.part(common, node)
            common = x if x == y else old.jumps[x][0]
        yield from self._done(old.edits(common))
        self.lists, known = EditLists(old.modulus), {}
        for state, (cost, node) in self.best.items():
            new = 0
            for letter in old.edits(node, common):
                if (new, letter) not in known:
                    known[new, letter] = self.lists.add(new, letter)
                new = known[new, letter]
            self.best[state] = (cost, new)
        self._settle = max(self._settle, 2 * len(self.lists.letters))

    def finish(self) -> Iterator[tuple]:
        """The rest of the edits, once all turns are in."""
        cost, node = self.best[_ASSISTANT]
        if _START in self.best:
            empty, other = self.best[_START]
            if empty < cost or (empty == cost and self.lists.first(node, other) == other):
                node = other
        yield from self._done(self.lists.edits(node))

    def _done(self, edits: str) -> Iterator[tuple]:
        """place, edit, cost, turn, role, new_role, text, fault, illegal of each edit."""
        used = 0
        for edit in edits:
            role = "assistant" if self._state == _USER else "user"
            if edit == "I":
                yield self._place, edit, INSERT, None, None, role, "", None, False
            else:
                row = self._open[used]
                used += 1
                more = UNFINISHED if row.fault == "truncated" and edit != "D" else 0
                cost = {"K": 0, "R": REROLE, "D": DELETE}[edit] + more
                new_role = {"K": row.role, "R": role, "D": None}[edit]
                yield self._place, edit, cost, row.turn, row.role, new_role, row.text, row.fault, row.illegal
            self._place += 1
            if edit == "K" and self._state == _START and row.role[:1] == "s":
                self._state = _SYSTEM
            elif edit != "D":
                self._state = _ASSISTANT if self._state == _USER else _USER
        del self._open[:used]


_EDITS = [
    ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
    ("new_role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()),
]


def fault_of(text: str, seen: bool) -> str | None:
    bare = text.rstrip(WHITE_SPACE)
    if not bare:
        return "blank"
    if seen:
        return "duplicate"
    return None if bare[-1] in ".!?" else "truncated"


def repairs(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, numbered by ``place``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A null role or text is an
    empty one.  Turns follow each other by ``turn``, a null first, then by role and text.
    Rows with a null ``conv_id`` are one conversation.

    A turn's first ``fault`` counts: ``blank``, ``duplicate`` (same role and text as an
    earlier turn) or ``truncated`` (no full stop, exclamation or question mark at its end).
    The first two must go.  ``illegal`` marks a role that cannot follow the one before.
    ``new_role`` is null for a deleted turn.  A conversation is read in order by one task,
    which holds only the turns whose edits are still open.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("seen", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        kinds: list[pa.Field] = []
        current: Any = None
        repair: Repair | None = None
        initial = ""
        for batch in batches:
            kinds = [pa.field("conv_id", batch.schema.field(0).type), *(pa.field(n, t) for n, t in _EDITS)]
            for conv_id, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != current:
                    if repair:
                        found += [(current, *e) for e in repair.finish()]
                    current, repair, initial = conv_id, Repair(), ""
                illegal = bool(initial) and initial + role[:1] not in LEGAL
                initial = role[:1] or " "
                found += [(conv_id, *e) for e in repair.add(Turn(turn, role, text, fault_of(text, seen), illegal))]
            if found:
                yield _batch(found, kinds)
        if repair:
            found += [(current, *e) for e in repair.finish()]
            yield _batch(found, kinds)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, (
        f"conv_id {kind}, place long, edit string, cost long, turn long, role string, new_role string, text string, fault string, illegal boolean"
    ))


def _batch(rows: list[tuple], fields: list[pa.Field]) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)]
    rows.clear()
    return pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))


class _Report:
    """Counts over the edits of one conversation, taken in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.edits: list[str] = []
        self.text, self.lines = sha256(), 0
        self.first = self.last = None
        self.distinct = 0

    def add(self, edit: str, cost: int, turn: int | None, new_role: str | None, text: str, fault: str | None, illegal: bool) -> None:
        self.edits.append(edit)
        self.counts["cost"] += cost
        self.counts["illegal"] += illegal
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if new_role is not None:
            self.text.update(f"{chr(10) if self.lines else ''}{new_role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.counts.values(), "".join(self.edits), self.text.hexdigest()


def reports(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the repair's cost and letters, and the digest of the repaired turns."""
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields: list[pa.Field] = []
        current: Any = None
        report: _Report | None = None
        found: list[tuple] = []
        for batch in batches:
            fields = [batch.schema.field(0), *(pa.field(n, pa.int64()) for n in names), pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())]
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != current:
                    if report:
                        found.append((current, *report.row()))
                    current, report = conv_id, _Report()
                report.add(*edit)
            if found:
                yield _batch(found, fields)
        if report:
            yield _batch([(current, *report.row())], fields)

    columns = ", ".join(f"{n} long" for n in names)
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "edit", "cost", "turn", "new_role", "text", "fault", "illegal").mapInArrow(
        run, f"conv_id {kind}, {columns}, audit string, repaired_sha256 string"
    )
