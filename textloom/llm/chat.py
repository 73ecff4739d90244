"""Repairing and rendering conversations whose turns break the chat format.

A legal conversation is an optional system turn, then user and assistant turns
in alternation that end with the assistant.  Dynamic programming over this
automaton finds the cheapest way to make one legal: merge a turn into the one
before, give it another role, or insert an empty turn.

Turns are sorted over the whole table, so a very long conversation lies in
several parts of the table.  Each part then gives the least cost from every state before it
to every state after it, which settles the states at the borders, and all
parts are repaired at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import shared_work_dir

ROLES = ("start", "system", "user", "assistant")  # a state is the role of the last turn
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
LAST = 3
MERGE, INSERT, RELABEL = 1, 2, 3
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
REPAIRED = ("conv_id bigint, turn bigint, role string, text string, repaired_role string, action string, "
            "inserted int, rendered string")


class Step(NamedTuple):
    cost: float
    inserted: tuple[int, ...] = ()
    merged: bool = False


NEVER = Step(float("inf"))


def _inserted(state: int, target: int) -> tuple[int, ...] | None:
    """The fewest empty turns after which ``target`` may follow ``state``."""
    paths = [(state, ())]
    for last, path in paths:
        if target in FOLLOWS[last]:
            return path
        if len(path) < len(ROLES):
            paths += [(role, (*path, role)) for role in FOLLOWS[last]]
    return None


def _step(role: int, state: int, target: int) -> Step:
    """The cheapest way for a turn of ``role`` (0: unknown) to leave the
    conversation in ``target``."""
    relabel = RELABEL * (role != target)
    path = _inserted(state, target)
    ways = [NEVER if path is None else Step(relabel + INSERT * len(path), path)]
    if state == target:
        ways.append(Step(relabel + MERGE, merged=True))
    return min(ways, key=lambda way: way.cost)


STEPS = [[[_step(role, state, target) if target else NEVER for target in range(4)] for state in range(4)]
         for role in range(4)]
COSTS = np.array([[[way.cost for way in row] for row in table] for table in STEPS])
# What is missing at the end: the assistant's last turn, perhaps with a user's before it.
ENDINGS = [() if state == LAST else (*_inserted(state, LAST), LAST) for state in range(4)]
END_COSTS = np.array([INSERT * len(x) for x in ENDINGS], float)


def crossing(roles: list[int]) -> np.ndarray:
    """The least cost of turns with these ``roles`` from each state to each."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role]).min(axis=1)
    return total


def repair(roles: list[int], before: int = 0, after: int | None = None) -> list[int]:
    """The state after each turn on the cheapest way from ``before`` to
    ``after``, or to a legal end if that is None."""
    cost, came = np.where(np.arange(4) == before, 0.0, np.inf), []
    for role in roles:
        ways = cost[:, None] + COSTS[role]
        came.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    state = int((cost + END_COSTS).argmin()) if after is None else after
    states = []
    for back in reversed(came):
        states.append(state)
        state = int(back[state])
    return states[::-1]


def render(roles: list[int], texts: list[str | None], states: list[int], before: int, ends: bool) -> list[tuple]:
    """For each turn what happens to it, the number of empty turns inserted
    before it, and its share of the rendered text."""
    rows = []
    for role, text, state in zip(roles, texts, states):
        way = STEPS[role][before][state]
        shown = (text or "").replace("<|", "< |")  # a text can't open or close turns
        if way.merged:
            shown = "\n" + shown
        else:
            heads = "".join(f"{OPEN}{ROLES[r]}\n{CLOSE}" for r in way.inserted)
            shown = f"{CLOSE if before else ''}{heads}{OPEN}{ROLES[state]}\n{shown}"
        action = "relabelled" if role != state else "kept"
        rows.append((ROLES[state], f"{action}, merged" if way.merged else action, len(way.inserted), shown))
        before = state
    if ends and rows:
        heads = "".join(f"{OPEN}{ROLES[r]}\n{CLOSE}" for r in ENDINGS[before])
        rows[-1] = (*rows[-1][:3], rows[-1][3] + CLOSE + heads)
    return rows


def _conversations(batches):
    """Sorted rows, one conversation (or what one part of the table has of it) at
    a time, under the part's number, which is the last column, and its id."""
    key, rows = None, []
    for batch in batches:
        for *row, part in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and (part, row[0]) != key:
                yield key, rows
                rows = []
            key = part, row[0]
            rows.append(row)
    if rows:
        yield key, rows


def _codes(rows: list[tuple]) -> list[int]:
    return [ROLES.index(row[2]) if row[2] in ROLES[1:] else 0 for row in rows]


def _border_parts(batches):
    """The crossing costs of a part's first and last conversation."""
    import pyarrow as pa

    ends = []
    for key, rows in _conversations(batches):
        ends[1:] = [(key, crossing(_codes(rows)).ravel().tolist())]
    if ends:
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0][0] for x in ends], pa.int32()), pa.array([x[0][1] for x in ends], pa.int64()),
             pa.array([x[1] for x in ends], pa.list_(pa.float64()))], names=["part", "conv_id", "costs"])


def border_states(parts: list[tuple[int, int | None, np.ndarray]]) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """The states before and after the parts of conversations that lie in
    several parts.  ``parts`` are (number, conversation, crossing costs) in order."""
    runs: list[list[tuple[int, int | None, np.ndarray]]] = []
    for part in sorted(parts, key=lambda x: x[0]):
        if runs and runs[-1][-1][1] == part[1]:
            runs[-1].append(part)
        else:
            runs.append([part])
    borders = {}
    for run in runs:
        cost, came = np.where(np.arange(4) == 0, 0.0, np.inf), []
        for _, _, costs in run:
            ways = cost[:, None] + costs
            came.append(ways.argmin(axis=0))
            cost = ways.min(axis=0)
        state = int((cost + END_COSTS).argmin())
        for i in range(len(run) - 1, -1, -1):
            before = int(came[i][state])
            borders[run[i][:2]] = (before, None if i == len(run) - 1 else state)
            state = before
    return borders


def formatted(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
              text: str = "text") -> DataFrame:
    """One row per turn with its ``repaired_role``, the ``action`` taken, the
    number of empty turns ``inserted`` before it, and ``rendered``: joined in
    the order of turns, these strings are the conversation in chat markup.

    Turns with one number are ordered by role and text, those without number
    come first, and repeated turns stay.  Any role but system, user and
    assistant, null included, gets the one that fits.  A null text is an empty
    one.  Rows without conversation id make up one conversation."""
    shared_work_dir(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    placed = (turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                           F.col(role).alias("role"), F.col(text).alias("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())  # keeps the parts as they are
    # Two rows for each part at most.
    found = placed.select("conv_id", "turn", "role", "part").mapInArrow(_border_parts, "part int, conv_id bigint, costs array<double>")
    borders = border_states([(x["part"], x["conv_id"], np.array(x["costs"]).reshape(4, 4)) for x in found.collect()])

    def mend(batches):
        import pyarrow as pa

        names = [x.split()[0] for x in REPAIRED.split(", ")]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int32(), pa.string()]
        held = []
        for key, rows in _conversations(batches):
            before, after = borders.get(key, (0, None))
            roles = _codes(rows)
            done = render(roles, [row[3] for row in rows], repair(roles, before, after), before, after is None)
            held += [(*row, *new) for row, new in zip(rows, done)]
            if len(held) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names=names)

    return placed.mapInArrow(mend, REPAIRED)
