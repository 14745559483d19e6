"""Conversations repaired at least cost into turns that a chat template accepts.

A legal conversation may begin with a system turn; then user and assistant
alternate, the user first. Each row can keep its role, take another, or be merged
into the turn before it, and an empty turn can be inserted before it. Every such
step has a cost, and dynamic programming over the legal states finds the repair
of the whole conversation with the smallest sum.

Long conversations are cut into pieces that many tasks work on. Each piece is
reduced to a small table: the least cost from every role before it to every role at
its end. The tables of a conversation, combined in order, say by which roles the best
repair enters and leaves each piece; then the pieces are repaired independently. Equal
costs are decided as if there were no cuts, so the result doesn't depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import table, work_dir

ROLES = ("system", "user", "assistant")
#: Which roles may follow a role; None is the beginning.
NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)}

MERGE, RELABEL, NAME, INSERT = 1.0, 2.5, 0.5, 2.0

#: A piece of a conversation ends after so many rows or characters.
PIECE_ROWS = 5_000
PIECE_CHARS = 4_000_000
#: Characters of a text by which rows are dealt to tasks.
PREFIX = 64

_STATES = (None, *ROLES)
_TURNS = ("conv_id long, position long, part int, role string, text string, action string, "
          "ended boolean")


def _steps() -> dict[tuple[str | None, str], list[tuple[float, str, str, str | None]]]:
    """For a state and a row's role: cost, new state, action, and the role inserted before."""
    steps = {}
    for state in NEXT:
        for given in (*ROLES, ""):
            change = {role: 0.0 if role == given else RELABEL if given else NAME for role in ROLES}
            found = [(change[role], role, "keep" if role == given else "relabel", None)
                     for role in NEXT[state]]
            if state:
                found.append((MERGE + change[state], state, "merge", None))
            found += [(INSERT + change[role], role, "keep" if role == given else "relabel", empty)
                      for empty in NEXT[state] for role in NEXT[empty]]
            steps[state, given] = found
    return steps


_STEPS = _steps()


class Repair:
    """The cheapest repairs of some rows that follow the role ``start``, one for each last role."""

    def __init__(self, start: str | None, roles: list[str]):
        self.costs: dict[str | None, float] = {start: 0.0}
        self.back: list[dict] = []
        for role in roles:
            self._add(role)

    def _add(self, role: str) -> None:
        """Take the next row; ``role`` is empty if it is none of ``ROLES``.

        Of equal costs, the first in the order of ``_STATES`` before the row stays.
        """
        costs: dict[str | None, float] = {}
        back = {}
        for state in _STATES:
            if state not in self.costs:
                continue
            cost = self.costs[state]
            for extra, new, action, inserted in _STEPS[state, role]:
                if new not in costs or cost + extra < costs[new]:
                    costs[new] = cost + extra
                    back[new] = (state, action, inserted)
        self.costs = costs
        self.back.append(back)

    def path(self, state: str | None) -> list[tuple[str, str, str | None]]:
        """Role, action and inserted role of every row, if the last has the role ``state``."""
        path = []
        for back in reversed(self.back):
            before, action, inserted = back[state]
            path.append((state, action, inserted))
            state = before
        return path[::-1]


def _cheapest(costs: dict[str | None, float]) -> str | None:
    return min(costs, key=lambda state: (costs[state], _STATES.index(state)))


def _moved(path: list[tuple[str, str, str | None]], position: int, part: int) -> tuple[int, int]:
    """Position and part of the last row of a path that follows the given ones."""
    for _, action, inserted in path:
        if action == "merge":
            part += 1
        else:
            position, part = position + 1 + bool(inserted), 0
    return position, part


def piece_table(roles: list[str]) -> list[float]:
    """Six numbers for each pair of a role before a piece and one at its end.

    They are the places of both in ``_STATES``, the least cost, the turns begun, the parts since the last of them, and a
    rank that decides between equal costs: that of the path whose roles, compared
    from the end, come first.
    """
    found = []
    for start in _STATES:
        repair = Repair(start, roles)
        for end, cost in repair.costs.items():
            path = repair.path(end)
            order = [_STATES.index(role) for role, _, _ in reversed(path)]
            found.append((_STATES.index(end), [*order, _STATES.index(start)],
                          cost, *_moved(path, 0, 0)))
    found.sort(key=lambda f: f[:2])
    return [float(x) for rank, (end, order, cost, turns, parts) in enumerate(found)
            for x in (order[-1], end, cost, turns, parts, rank)]


def _combined(tables: Iterator[list[float]]) -> list[tuple]:
    """For each piece of a conversation: roles before and at its end, position and part before it."""
    costs, steps = {0: 0.0}, []
    for numbers in tables:
        best: dict[int, tuple] = {}
        for i in range(0, len(numbers), 6):
            start, end, cost, turns, parts, rank = numbers[i:i + 6]
            if start in costs:
                step = (costs[start] + cost, rank, int(start), int(turns), int(parts))
                best[int(end)] = min(best.get(int(end), step), step)
        costs = {end: step[0] for end, step in best.items()}
        steps.append({end: step[2:] for end, step in best.items()})
    end = min(costs, key=lambda state: (costs[state], state))
    chosen = []
    for step in reversed(steps):
        chosen.append((end, *step[end]))
        end = step[end][0]
    position, part, out = -1, 0, []
    for end, start, turns, parts in reversed(chosen):
        out.append((_STATES[start], _STATES[end], position, part))
        position, part = position + turns, parts if turns else part + parts
    return out


def _turns(conv: int | None, texts: list[str], path: list[tuple[str, str, str | None]],
           position: int, part: int, ends: bool) -> Iterator[tuple]:
    """Rows of ``_TURNS`` for repaired rows that follow the given position and part."""
    for i, (text, (role, action, inserted)) in enumerate(zip(texts, path)):
        if inserted:
            position += 1
            yield conv, position, 0, inserted, "", "insert", False
        position, part = (position, part + 1) if action == "merge" else (position + 1, 0)
        yield conv, position, part, role, text, action, ends and i == len(path) - 1


def _first_pass(rows: Iterator[tuple], piece: int) -> Iterator[tuple]:
    """Sorted rows (conv_id, role, text) of one task: repaired, or cut into pieces from ``piece`` on.

    Conversations that may go on in another task, or are longer than a piece, stay as they
    are, with the number of the piece and their place in it; a last row has its table.
    """
    roles: list[str] = []
    texts: list[str] = []
    size, current, whole = 0, None, False

    def given(ends: bool) -> Iterator[tuple]:
        if whole and ends:
            repair = Repair(None, roles)
            for row in _turns(current[0], texts, repair.path(_cheapest(repair.costs)), -1, 0, True):
                yield *row, -1, 0, None
        elif roles:
            for i, (role, text) in enumerate(zip(roles, texts)):
                yield current[0], 0, 0, role, text, "", False, piece, i, None
            yield current[0], 0, 0, "", "", "", False, piece, len(roles), piece_table(roles)

    for conv, role, text in rows:
        conv = None if pd.isna(conv) else int(conv)
        changes = current is not None and current != (conv,)
        if changes or len(roles) >= PIECE_ROWS or size >= PIECE_CHARS:
            yield from given(changes)
            roles, texts, size, whole, piece = [], [], 0, changes, piece + 1
        current = (conv,)
        name = role.strip().lower() if isinstance(role, str) else ""
        roles.append(name if name in ROLES else "")
        texts.append(text if isinstance(text, str) else "")
        size += len(texts[-1])
    if current is not None:
        yield from given(False)


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size."""
    names = [c.split()[0] for c in schema.split(", ")]
    nullable = {"conv_id": "Int64"} if "conv_id" in names else {}
    out: list[tuple] = []
    for row in rows:
        out.append(row)
        if len(out) == 5_000:
            yield pd.DataFrame(out, columns=names).astype(nullable)
            out = []
    yield pd.DataFrame(out, columns=names).astype(nullable)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        if "conv_id" in batch:
            batch["conv_id"] = batch["conv_id"].astype("Int64")
        yield from zip(*[batch[c] for c in batch.columns])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Legal, rendered conversations from ``turns`` (conv_id, turn, role, text).

    Returns a row per row given, and one per inserted turn: conv_id, position of
    the turn, part within it (merged rows are parts of one turn), role, text, action
    (keep, relabel, merge, insert) and ``rendered``. Joined in order of position and
    part, the rendered strings are the whole conversation, so long ones are never
    held in one value. Rows are taken by turn, null first, ties by role and text.
    Repeated rows are turns of their own; a null text is empty; rows without conv_id
    form one conversation. Tasks hold one piece of a conversation at a time, and
    any number of tasks share a long one. What the first pass makes is written to
    the work folder, since the cuts must stay the same for all later steps.
    """
    spark = turns.sparkSession
    first = f"{_TURNS}, piece long, place int, costs array<double>"
    ends = "piece long, enters string, leaves string, position long, part int, ended boolean"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(_first_pass(_rows(batches), TaskContext.get().partitionId() << 32), first)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for _, own in groupby(_rows(batches), lambda r: None if pd.isna(r[0]) else r[0]):
                pieces: list[int] = []
                found = _combined(pieces.append(piece) or costs for _, piece, costs in own)
                for piece, end in zip(pieces, found):
                    yield piece, *end, piece == pieces[-1]

        yield from _frames(rows(), ends)

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for _, own in groupby(_rows(batches), lambda r: r[1]):
                convs, _, _, roles, texts, enters, leaves, position, part, ended = zip(*own)
                start = enters[0] if isinstance(enters[0], str) else None
                yield from _turns(convs[0], texts, Repair(start, roles).path(leaves[0]),
                                  position[0], part[0], ended[0])

        yield from _frames(rows(), _TURNS)

    # Equal rows may go to different tasks. Long texts are dealt by how they begin.
    long = F.coalesce(F.length("text") > PREFIX, F.lit(False))
    path = work_dir(spark, "conversation-pieces")
    (turns.select("conv_id", "turn", "role", "text")
     .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, PREFIX), long,
                         F.when(~long, F.rand(0)))
     .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
     .mapInPandas(cut, first).write.parquet(path))
    stored = spark.read.parquet(path)
    names = [c.split()[0] for c in _TURNS.split(", ")]
    places = (stored.where("costs IS NOT NULL").select("conv_id", "piece", "costs")
              .repartition("conv_id").sortWithinPartitions("conv_id", "piece")
              .mapInPandas(combine, ends))
    pieces = (stored.where("piece >= 0 AND costs IS NULL")
              .select("conv_id", "piece", "place", "role", "text").join(places, "piece")
              .select("conv_id", "piece", "place", "role", "text", "enters", "leaves", "position",
                      "part", "ended")
              .repartition("piece").sortWithinPartitions("piece", "place")
              .mapInPandas(repair, _TURNS))
    begins = F.when(F.col("action") == "merge", "\n").otherwise(F.concat(
        F.when(F.col("position") > 0, "<|end|>\n").otherwise(""), F.lit("<|"), "role",
        F.lit("|>\n")))
    return (stored.where("piece < 0").select(names).union(pieces)
            .withColumn("rendered", F.concat(
                begins, "text", F.when(F.col("ended"), "<|end|>\n").otherwise("")))
            .drop("ended"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of ``conversations``, repaired and rendered."""
    return repair_conversations(table(spark, tables_dir, "conversations"))
