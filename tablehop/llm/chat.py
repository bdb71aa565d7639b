"""Rendering chats whose turns are out of order, with the fewest repairs.

A legal chat is an optional system turn, then user and assistant turns in alternation,
starting with the user. Each turn of a broken chat is kept, merged into the turn before
it, given another role, or preceded by an empty turn. Every repair has a price, and a
dynamic program over the legal-turn automaton finds the cheapest combination.

Turns are sorted across the cluster, so a very long chat may span many tasks. Each task then
condenses its share of such a chat into a table of prices from any role to any other; these
tables, two a task at most, give the roles at the borders, and each task repairs its share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.session import checkpointed

MERGE, INSERT, RELABEL, LABEL_UNKNOWN = 1, 2, 3, 1
ROLES = ("start", "system", "user", "assistant")
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
OPEN, CLOSE, JOIN = "<|im_start|>{}\n", "<|im_end|>\n", "\n"

# How one turn leads from the role before it to its own: the price, the repair and a role to insert first.
Move = tuple[float, str, str | None]


def _move(before: str, role: str, label: str) -> Move:
    price = 0 if role == label else RELABEL if label in ROLES else LABEL_UNKNOWN
    name = "keep" if role == label else "relabel"
    if role in NEXT[before]:
        return price, name, None
    if role == before:
        return price + MERGE, "merge" if role == label else "relabel, merge", None
    for between in NEXT[before]:
        if role in NEXT[between] and between != "system":
            return price + INSERT, "insert" if role == label else "relabel, insert", between
    return math.inf, "", None


MOVES = {label: {(a, b): _move(a, b, label) for a in ROLES for b in ROLES[1:]} for label in (*ROLES[1:], "")}


def _label(role: str | None) -> str:
    name = (role or "").strip().lower()
    return name if name in ROLES[1:] else ""


def prices(labels: list[str]) -> list[list[float]]:
    """The lowest price of repairing these turns, from each role before them to each role of the last one."""
    table = []
    for start in ROLES:
        now = {start: 0.0}
        for label in labels:
            now = {b: min(p + MOVES[label][a, b][0] for a, p in now.items()) for b in ROLES[1:]}
        table.append([now.get(r, math.inf) for r in ROLES])
    return table


def repair(labels: list[str], start: str = "start", end: str | None = None) -> list[tuple[str, Move]]:
    """The cheapest repair: each turn's role and move. The first cheapest wins, in the order of ``ROLES``."""
    now, back = {start: 0.0}, []
    for label in labels:
        best = {b: min((p + MOVES[label][a, b][0], i, a) for i, (a, p) in enumerate(now.items())) for b in ROLES[1:]}
        now = {b: price for b, (price, _, _) in best.items()}
        back.append({b: a for b, (_, _, a) in best.items()})
    role = end or min(now, key=now.get)
    path = []
    for label, before in zip(reversed(labels), reversed(back)):
        path.append((role, MOVES[label][before[role], role]))
        role = before[role]
    return path[::-1]


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for chat, turns in groupby(rows, key=lambda row: row["conv_id"]):
        yield chat, list(turns)


def _border_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Price tables of the first and the last chat in a task, which may go on in other tasks."""
    first = last = None
    for i, (chat, turns) in enumerate(_chats(batches)):
        last = (i, repr(chat), [_label(t["role"]) for t in turns])
        first = first or last
    task = TaskContext.get().partitionId()
    for i, chat, labels in [] if first is None else [first] if first is last else [first, last]:
        yield pa.RecordBatch.from_arrays(
            [pa.array([task], pa.int32()), pa.array([i], pa.int64()), pa.array([chat]), pa.array([prices(labels)])],
            ["task", "nth", "chat", "prices"])


def _border_roles(tables: list) -> dict[tuple[int, int], tuple[str, str, bool, bool]]:
    """For each share of a chat at a task's border: the roles before and at its end, and whether the chat starts and ends there."""
    borders = {}
    for _, shares in groupby(sorted(tables, key=lambda t: (t["task"], t["nth"])), key=lambda t: t["chat"]):
        shares = list(shares)
        now, back = {0: 0.0}, []
        for share in shares:
            best = {b: min((p + share["prices"][a][b], a) for a, p in now.items()) for b in range(1, 4)}
            now = {b: price for b, (price, _) in best.items()}
            back.append({b: a for b, (_, a) in best.items()})
        role = min(now, key=now.get)
        for i in reversed(range(len(shares))):
            before = back[i][role]
            borders[shares[i]["task"], shares[i]["nth"]] = ROLES[before], ROLES[role], i == 0, i == len(shares) - 1
            role = before
    return borders


def render_chats(turns: DataFrame) -> DataFrame:
    """Repair and render every chat, one row per turn: ``conv_id, turn, role, new_role, repair, part, rendered``.

    ``turns`` needs ``conv_id, turn, role`` and ``text``. A chat's ``rendered`` pieces,
    joined in the order of ``part``, are the whole rendered chat; they come in pieces so that no chat
    has to fit in one row. Roles are read without regard to case; other or missing roles are given one. Turns with equal
    numbers are ordered by role and text, repeated rows are turns of their own, a missing text is
    empty, and rows without ``conv_id`` form one chat.
    """
    rows = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie"))
    order = ["conv_id", "turn", "role", "tie"]
    placed = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie"))
    tables = placed.select("conv_id", "role").mapInArrow(_border_prices, "task int, nth long, chat string, prices array<array<double>>")
    borders = turns.sparkSession.sparkContext.broadcast(_border_roles(tables.collect()))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, out = TaskContext.get().partitionId(), 0, []
        first = next(batches, None)
        if first is None:
            return
        kinds = pa.schema([*[first.schema.field(c) for c in ("conv_id", "turn", "role")],
                           ("new_role", pa.string()), ("repair", pa.string()), ("part", pa.int64()), ("rendered", pa.string())])
        for i, (_, chat) in enumerate(_chats(chain([first], batches))):
            before, end, starts, ends = borders.value.get((task, i), ("start", None, True, True))
            for n, (turn, (role, (_, name, inserted))) in enumerate(zip(chat, repair([_label(t["role"]) for t in chat], before, end))):
                text = turn.pop("text")
                if "merge" in name:
                    piece = JOIN + text
                else:
                    piece = ("" if starts and n == 0 else CLOSE) + (OPEN.format(inserted) + CLOSE if inserted else "") + OPEN.format(role) + text
                last = CLOSE if ends and n == len(chat) - 1 else ""
                out.append(turn | {"new_role": role, "repair": name, "part": (task << 33) + part, "rendered": piece + last})
                part += 1
            if len(out) > 2000:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, kinds)

    kinds = ", ".join(f"{c} {placed.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn", "role"))
    return placed.mapInArrow(render, f"{kinds}, new_role string, repair string, part long, rendered string")


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``conversations`` table, repaired and rendered."""
    return render_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
