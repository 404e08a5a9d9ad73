"""Repair conversations so that their turns alternate, at the least cost of edits.

A repaired conversation is empty or holds an optional system turn and then user and assistant turns in
pairs. A Viterbi search reads a conversation's rows once, in order, and keeps one surviving edit
history for each of the four roles that the repaired part can end with. Histories share their
beginnings in a tree of steps that count what builds on them. As soon as all survivors come from
the same step, the edits up to it are certain and leave memory, so a task holds only what is still open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.llm.arrays import fields

SPACE = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# Last role of the repaired part; the role that a new turn gets there, and the part's last role then.
START, SYSTEM, USER, ASSISTANT = "", "system", "user", "assistant"
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Whatever follows these can follow an assistant turn, for so much more at most: the price of leaving
# out a system turn. A history that costs more than that above the assistant's is given up.
HEAD_START = {START: COST[DELETE], SYSTEM: 0}
# Rows that a task gathers before it returns them.
BATCH_ROWS = 5000


class Edit(NamedTuple):
    """What happens to a turn. Inserted turns have no ``turn``, ``old_role`` and ``fault``."""

    edit: str
    turn: int | None
    old_role: str | None
    fault: str | None
    role: str | None
    text: str | None


class Step:
    """An edit after ``before``. ``holders`` counts the steps and survivors that build on it."""

    __slots__ = ("before", "edit", "holders")

    def __init__(self, before: Step | None, edit: Edit | None):
        self.before, self.edit, self.holders = before, edit, 0
        if before is not None:
            before.holders += 1

    def release(self) -> None:
        step = self
        while step is not None:
            step.holders -= 1
            if step.holders:
                return
            step = step.before


def fault_of(text: str | None, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated; None if it has none."""
    shown = (text or "").rstrip(SPACE)
    if not shown:
        return "blank"
    if repeated:
        return "duplicate"
    return None if shown.endswith(ENDINGS) else "truncated"


class Repair:
    """The search over one conversation. ``survivors`` has, by last role, the cost, open letters and last step."""

    def __init__(self) -> None:
        self.settled = Step(None, None)
        self.settled.holders = 1
        self.survivors = {START: (0, "", self.settled)}

    def _choose(self, options: dict[str, list[tuple]]) -> None:
        """Keep the cheapest history for each last role; of equally cheap ones that with the least letters.

        Both have an edit for each row so far, so neither's letters begin with all of the other's, and
        what follows can't change their order.
        """
        best = {role: min(found, key=itemgetter(0, 1)) for role, found in options.items()}
        if ASSISTANT in best:
            limit = best[ASSISTANT][0]
            best = {role: b for role, b in best.items() if b[0] <= limit + HEAD_START.get(role, b[0])}
        chosen = {}
        for role, (cost, letters, step, edit) in best.items():
            step = step if edit is None else Step(step, edit)
            step.holders += 1
            chosen[role] = (cost, letters, step)
        for _, _, step in self.survivors.values():
            step.release()
        self.survivors = chosen

    def _insert(self) -> None:
        """Allow a new turn here. Two in a row never pay: leaving out the system turn before them costs less."""
        options = {role: [(*found, None)] for role, found in self.survivors.items()}
        for role, (cost, letters, step) in self.survivors.items():
            new = FOLLOWING[role]
            edit = Edit(INSERT, None, None, None, new, "")
            options.setdefault(new, []).append((cost + COST[INSERT], letters + INSERT, step, edit))
        self._choose(options)

    def add(self, turn: int | None, role: str | None, text: str | None, repeated: bool) -> list[Edit]:
        """Read the next row; returns the edits that became certain."""
        self._insert()
        fault = fault_of(text, repeated)
        own, left = (role or "")[:1], TRUNCATED_COST * (fault == "truncated")
        options: dict[str, list[tuple]] = {}

        def allow(last: str, kind: str, before: tuple, new_role: str | None) -> None:
            cost, letters, step = before
            cost += COST[kind] + (0 if kind == DELETE else left)
            edit = Edit(kind, turn, role, fault, new_role, text)
            options.setdefault(last, []).append((cost, letters + kind, step, edit))

        for last, before in self.survivors.items():
            allow(last, DELETE, before, None)
            if fault in ("blank", "duplicate"):
                continue
            new = FOLLOWING[last]
            if own == new[0]:
                allow(new, KEEP, before, role)
            else:
                allow(new, REROLE, before, new)
            if own == "s" and last == START:
                allow(SYSTEM, KEEP, before, role)
        self._choose(options)
        return self._settle()

    def _settle(self) -> list[Edit]:
        """The edits that all survivors share, taken out of the tree."""
        if self.settled.holders > 1:
            return []
        path, step = [], next(iter(self.survivors.values()))[2]
        while step is not self.settled:
            path.append(step)
            step = step.before
        edits = []
        while path and self.settled.holders == 1:
            self.settled = path.pop()
            self.settled.before = None
            edits.append(self.settled.edit)
        self.survivors = {r: (c, letters[len(edits) :], s) for r, (c, letters, s) in self.survivors.items()}
        return edits

    def finish(self) -> list[Edit]:
        """The remaining edits, once no row follows."""
        self._insert()
        ends = [(*self.survivors[role], None) for role in (START, ASSISTANT) if role in self.survivors]
        self._choose({ASSISTANT: ends})
        return self._settle()


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The edits of every conversation, one row each, in order within a partition that holds all of it.

    Columns: ``id`` and those of ``Edit``; the repaired conversation is its rows that aren't deleted
    (``edit`` is not D). Rows count by turn, null turns first, equal turns by role and text. Blank turns
    (null texts too) and repeats of an earlier turn's role and text are always deleted. A role counts by its first
    letter; with a null or unknown one, a turn gets a new role or goes. Rows with a null id are one
    conversation. Other columns are ignored, and an empty table gives no rows.

    A conversation of any length passes through one task, which never holds more than its open edits.
    """
    names = {"id": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    rows = turns.select(*[F.col(f"`{c}`").alias(n) for n, c in names.items()]).repartition("id")
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions("id", "turn", "role", "text")
    kind, number = turns.schema[id_col].dataType, turns.schema[turn_col].dataType
    schema = fields(id=kind, edit="string", turn=number, old_role="string", fault="string", role="string", text="string")

    def repaired(own: object, found: Iterator[tuple]) -> Iterator[tuple]:
        repair = Repair()
        for row in found:
            yield from ((own, *e) for e in repair.add(*row))
        yield from ((own, *e) for e in repair.finish())

    return _map_conversations(rows, repaired, schema)


def _map_conversations(rows: DataFrame, change: Callable[[object, Iterator[tuple]], Iterable[tuple]], schema: T.StructType) -> DataFrame:
    """Apply ``change`` to each id (the first column) and an iterator over its rows, which lie together."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        groups = groupby(every, itemgetter(0))
        found = chain.from_iterable(change(own, (row[1:] for row in group)) for own, group in groups)
        for some in batched(found, BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


class Summary:
    """Counts over one conversation's edits, and a running digest of its repaired text."""

    def __init__(self) -> None:
        self.turns = self.first = self.last = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.before, self.letters, self.digest, self.lines = None, [], sha256(), 0

    def add(self, edit: Edit) -> None:
        self.letters.append(edit.edit)
        self.cost += COST[edit.edit]
        if edit.edit != INSERT:
            if edit.turn is not None and edit.turn != self.last:
                self.turns, self.last = (self.turns or 0) + 1, edit.turn
                self.first = edit.turn if self.first is None else self.first
            if edit.fault:
                self.faults[edit.fault] += 1
                self.cost += TRUNCATED_COST * (edit.fault == "truncated" and edit.edit != DELETE)
            own = (edit.old_role or "")[:1]
            self.illegal += self.before is not None and self.before + own not in ("su", "ua", "au")
            self.before = own
        if edit.edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{edit.role}:{edit.text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.turns is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits as ``repair_conversations`` returns them, without a shuffle.

    ``gaps`` counts turn numbers missing between the first and the last one, ``blank``, ``duplicate`` and
    ``truncated`` first faults, and ``illegal`` neighbours whose roles don't follow one another.
    ``cost`` and ``audit`` (one letter per edit) describe the repair, ``repaired_sha256`` the result as
    lines of role, colon and text.
    """
    counts = dict.fromkeys("gaps blank duplicate truncated illegal cost".split(), "long")
    schema = fields(id=edits.schema["id"].dataType, **counts, audit="string", repaired_sha256="string")

    def summed(own: object, found: Iterator[tuple]) -> Iterator[tuple]:
        summary = Summary()
        for row in found:
            summary.add(Edit(*row))
        yield own, *summary.row()

    return _map_conversations(edits, summed, schema)
