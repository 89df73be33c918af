"""Repair the roles of conversations at minimum cost and render them.

A conversation may start with one system turn; then user and assistant take turns,
the user first.  Real ones break these rules.  For every turn a repair may keep it,
merge it into the turn before, give it another role, or put an empty turn before
it.  Dynamic programming over the last role finds the cheapest legal sequence.

The programme needs only four states, so it runs in blocks: a block of turns is
summed up by the cost of getting from each state to each other, the sums of a long
conversation's blocks fix the states between them, and every block is then repaired
on its own.  A conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.operators.lookups import small_side

TURNS_PER_BLOCK = 4096

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ["", "system", "user", "assistant"]
# Roles that may follow each state.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

MERGE_COST, INSERT_COST, RELABEL_COST = 1, 2, 3
# A turn without a known role has to get one, which costs less than changing one.
UNKNOWN_COST = 1


def _options(role: int) -> list[list[tuple[int, int, str, int]]]:
    """Per state the ways to take a turn: (cost, next state, action, inserted role)."""
    out = []
    for state in range(4):
        ways = []
        for new in (SYSTEM, USER, ASSISTANT):
            change = 0 if new == role else RELABEL_COST if role else UNKNOWN_COST
            action = "relabel" if change else "keep"
            if new in FOLLOWS[state]:
                ways.append((change, new, action, 0))
            if new == state:
                ways.append((change + MERGE_COST, new, "merge", 0))
            ways += [(change + INSERT_COST, new, action, gap) for gap in FOLLOWS[state] if new in FOLLOWS[gap]]
        best: dict[int, tuple[int, int, str, int]] = {}
        for way in sorted(ways, key=lambda w: (w[0], w[1], w[2] == "relabel", w[3])):
            best.setdefault(way[1], way)
        out.append(list(best.values()))
    return out


OPTIONS = [_options(role) for role in range(4)]
_FAR = float("inf")


def repair(roles: list[int], start: int = START, end: int | None = None) -> list[tuple[int, int, str, int]]:
    """The cheapest legal way through ``roles``: one (cost, role, action, inserted role) per turn."""
    costs = [_FAR] * 4
    costs[start] = 0
    back = []
    for role in roles:
        new, came = [_FAR] * 4, [None] * 4
        for state in range(4):
            if costs[state] < _FAR:
                for way in OPTIONS[role][state]:
                    total = costs[state] + way[0]
                    if total < new[way[1]]:
                        new[way[1]], came[way[1]] = total, (state, way)
        costs = new
        back.append(came)
    state = costs.index(min(costs)) if end is None else end
    out = []
    for came in reversed(back):
        state, way = came[state]
        out.append(way)
    return out[::-1]


def block_costs(roles: list[int]) -> list[list[float]]:
    """Cheapest cost of getting from each state to each other through ``roles``."""
    table = []
    for start in range(4):
        costs = [0 if s == start else _FAR for s in range(4)]
        for role in roles:
            new = [_FAR] * 4
            for state, ways in enumerate(OPTIONS[role]):
                for way in ways:
                    new[way[1]] = min(new[way[1]], costs[state] + way[0])
            costs = new
        table.append(costs)
    return table


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["turn", "tie"], na_position="first")
    table = block_costs(rows["role"].tolist())
    return pd.DataFrame({"conv": rows["conv"].iloc[:1], "block": rows["block"].iloc[:1], "costs": [[c for line in table for c in line]]})


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """Fix the states between the blocks of one conversation."""
    rows = rows.sort_values("block", na_position="first")
    costs, back = [0, _FAR, _FAR, _FAR], []
    for flat in rows["costs"]:
        ways = [min((costs[a] + flat[4 * a + b], a) for a in range(4)) for b in range(4)]
        costs = [w[0] for w in ways]
        back.append([w[1] for w in ways])
    ends = [costs.index(min(costs))]
    for came in reversed(back):
        ends.append(came[ends[-1]])
    ends = ends[::-1]
    return pd.DataFrame(
        {"c": rows["conv"], "b": rows["block"], "enter": ends[:-1], "leave": ends[1:], "last": [False] * (len(rows) - 1) + [True]}
    )


def _plain(text: str | None) -> str:
    """Text that can't be mistaken for the markers around turns."""
    return (text or "").replace("<|im_", "<| im_")


def _rendered(turns: list[tuple], enter: int, leave: int | None, last: bool) -> list[tuple]:
    """Repair and render one block; a row repeated word for word adds nothing."""
    fresh = [i for i, t in enumerate(turns) if not i or t[1:5] != turns[i - 1][1:5]]
    ways = dict(zip(fresh, repair([turns[i][5] for i in fresh], enter, leave)))
    state, out = enter, []
    for i, (conv, turn, role, text, _, _) in enumerate(turns):
        if i not in ways:
            out.append([conv, turn, role, NAMES[state], "repeat", None, 0, ""])
            continue
        cost, new, action, gap = ways[i]
        close = "<|im_end|>\n" if state != START else ""
        if action == "merge":
            piece = "\n\n" + _plain(text)
        else:
            empty = f"{close}<|im_start|>{NAMES[gap]}\n" if gap else ""
            piece = f"{empty}{'<|im_end|>' + chr(10) if gap else close}<|im_start|>{NAMES[new]}\n{_plain(text)}"
        out.append([conv, turn, role, NAMES[new], action, NAMES[gap] or None, cost, piece])
        state = new
    if last:
        out[-1][-1] += "<|im_end|>\n"
    return out


RESULT = "conv_id long, turn long, role string, repaired_role string, action string, inserted_before string, cost int, rendered string"


def _formatted(batches):
    """Format block after block as their rows stream by."""
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.string()]
    names = [f.split()[0] for f in RESULT.split(", ")]
    key, turns, frame = None, [], None
    for batch in batches:
        out = []
        for conv, block, turn, role, text, tie, code, enter, leave, last in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and key != (conv, block):
                out += _rendered(turns, *frame)
                turns = []
            key, frame = (conv, block), (enter or START, leave, last is not False)
            turns.append((conv, turn, role, text, tie, code))
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 8, kinds)], names)
    if turns:
        out = _rendered(turns, *frame)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def format_chats(spark: SparkSession, turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """Repair and render conversations given as (conv_id, turn, role, text).

    Returns one row per turn: its role before and after, the action (keep, merge,
    relabel or repeat), the role of an empty turn put before it, the cost, and its
    part of the formatted text.  The parts of a conversation, concatenated in
    order, are the whole formatted conversation.

    Turns go by number, null first; turns with equal numbers by a hash of role and
    text.  Rows repeated word for word are rendered once.  Role names are matched
    without regard to case or blanks; others, and null, count as unknown.  Null
    texts are empty.  Rows with a null conv_id form one conversation.
    """
    name = F.lower(F.trim("role"))
    code = F.when(name == "system", SYSTEM).when(name == "user", USER).when(name == "assistant", ASSISTANT).otherwise(0)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv"),
        F.floor(F.coalesce(F.col("turn"), F.lit(0)) / turns_per_block).alias("block"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        "text",
        F.xxhash64("role", "text").alias("tie"),
        code.alias("code"),
    )
    long = rows.groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select(F.col("conv").alias("long"))
    slim = rows.select("conv", "block", "turn", "tie", F.col("code").alias("role"))
    sums = (
        slim.join(small_side(long), F.col("conv").eqNullSafe(F.col("long")), "left_semi")
        .dropDuplicates(["conv", "turn", "tie"])
        .groupBy("conv", "block")
        .applyInPandas(_summed, "conv long, block long, costs array<double>")
    )
    frames = sums.groupBy("conv").applyInPandas(_joined, "c long, b long, enter int, leave int, last boolean")
    return (
        rows.join(small_side(frames), F.col("conv").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")), "left")
        .select("conv", "block", "turn", "role", "text", "tie", "code", "enter", "leave", "last")
        .repartition("conv", "block")
        .sortWithinPartitions("conv", "block", "turn", "tie")
        .mapInArrow(_formatted, RESULT)
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and render the stored conversations."""
    return format_chats(spark, spark.read.parquet(f"{sf_dir}/conversations.parquet"))
