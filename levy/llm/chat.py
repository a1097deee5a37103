"""Conversations brought into a legal order of roles at the least cost, and rendered.

Legal is: at most one system turn, first; then user and assistant in turns,
the user beginning.  A turn may be kept, merged into the one before it, given
another role, or preceded by an empty turn of the missing role.  Each has a
cost, and dynamic programming over the automaton of legal orders finds the
cheapest repair.

A run of turns acts on the automaton like a 4 x 4 table of costs from state
to state, and two such tables combine into one.  A long conversation is
therefore cut into blocks: each block is summed up by its table, the tables
give every block the states at its ends, and the blocks are repaired apart.
Where a conversation has very many blocks, their tables are combined in runs,
level by level, so that no task holds more than one run.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import read_table, store
from levy.operators.ordering import join_null_safe, rank_within

#: Turns repaired together.
BLOCK_TURNS = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The state before a turn -> roles that may follow.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
KEEP, MERGE, RELABEL, INSERT = 0, 1, 2, 3
#: What each repair costs.  A role that isn't one of the three may be replaced for less.
COSTS = {MERGE: 1, RELABEL: 2, INSERT: 3}
UNKNOWN_ROLE = 1
_NEVER = 1 << 40


def _step(role: int | None) -> tuple[np.ndarray, dict[tuple[int, int], tuple[bool, int]]]:
    """(costs from state to state, the repair behind each: merged or not, role of the empty turn before it)."""
    cost, how = np.full((4, 4), _NEVER, np.int64), {}

    def offer(a: int, b: int, price: int, merged: bool, empty: int) -> None:
        if price < cost[a, b]:
            cost[a, b], how[a, b] = price, (merged, empty)

    for b in (SYSTEM, USER, ASSISTANT):
        renamed = 0 if b == role else UNKNOWN_ROLE if role is None else COSTS[RELABEL]
        for a in range(4):
            if b in FOLLOWS[a]:
                offer(a, b, renamed, False, START)
            if a == b:
                offer(a, b, COSTS[MERGE] + renamed, True, START)
            for between in FOLLOWS[a]:
                if b in FOLLOWS[between]:
                    offer(a, b, COSTS[INSERT] + renamed, False, between)
    return cost, how


_STEPS = {role: _step(role) for role in (None, SYSTEM, USER, ASSISTANT)}


def role_number(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES[1:] else None


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cost table of two runs of turns after each other."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(1), _NEVER)


def summary(roles: list[int | None]) -> np.ndarray:
    out = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for role in roles:
        out = combine(out, _STEPS[role][0])
    return out


def path(tables: list[np.ndarray], begin: int, end: int | None = None) -> list[int]:
    """The cheapest states before, between and after ``tables``; of equal ones the first."""
    reached = [np.where(np.arange(4) == begin, 0, _NEVER)]
    for t in tables:
        reached.append(np.minimum((reached[-1][:, None] + t).min(0), _NEVER))
    states = [int(reached[-1].argmin()) if end is None else end]
    for t, before in zip(reversed(tables), reversed(reached[:-1])):
        states.append(int((before + t[:, states[-1]]).argmin()))
    return states[::-1]


def without_markers(text: str) -> str:
    """``text`` with a backslash in whatever looks like a turn marker, so that no text can begin or end a turn.

    Taking one backslash out of each ``<\\|im_`` gives the text back.
    """
    return re.sub(r"<(\\*)\|im_", r"<\1\\|im_", text)


def render(turns: list[tuple[int | None, str]], begin: int, end: int, last: bool) -> tuple[str, int, int]:
    """(text, turns begun, cost) of a block whose ends are in the given states."""
    states = path([_STEPS[role][0] for role, _ in turns], begin, end)
    out, begun, cost, is_open = [], 0, 0, begin != START
    for (role, text), a, b in zip(turns, states, states[1:]):
        table, how = _STEPS[role]
        merged, empty = how[a, b]
        cost += int(table[a, b])
        for name, words in ([(empty, "")] if empty else []) + [(b, text)]:
            if merged:
                out.append("\n" + words)
                continue
            out.append(("<|im_end|>\n" if is_open else "") + f"<|im_start|>{ROLES[name]}\n{words}")
            is_open, begun = True, begun + 1
    return "".join(out) + ("<|im_end|>\n" if last and is_open else ""), begun, cost


def _summaries(batches):
    for batch in batches:
        tables = [summary([role_number(t["role"]) for t in turns]).ravel().tolist() for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), pa.array(tables, pa.list_(pa.int64()))], ["conv_id", "block", "costs"]
        )


def _combined(batches):
    for batch in batches:
        tables = [reduce(combine, map(_table, blocks)).ravel().tolist() for blocks in batch.column("blocks").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("run"), pa.array(tables, pa.list_(pa.int64()))], ["conv_id", "block", "costs"]
        )


def _table(block: dict) -> np.ndarray:
    return np.array(block["costs"]).reshape(4, 4)


def _ends(batches):
    for batch in batches:
        found = []
        for blocks, begin, end, last in zip(*(batch.column(c).to_pylist() for c in ("blocks", "begin", "end", "last"))):
            states = path([_table(b) for b in blocks], begin, end)
            found.append([
                {"block": b["block"], "begin": x, "end": y, "last": last and i == len(blocks) - 1}
                for i, (b, x, y) in enumerate(zip(blocks, states, states[1:]))
            ])
        kind = pa.list_(pa.struct([("block", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, kind)], ["conv_id", "ends"])


def _end_states(tables: DataFrame, n_blocks: int, run_blocks: int) -> DataFrame:
    """(conv_id, block, begin, end, last) from (conv_id, block, costs), with at most ``n_blocks`` blocks in a conversation."""
    kind = tables.schema["conv_id"].dataType.simpleString()
    runs = tables.groupBy("conv_id", F.floor(F.col("block") / run_blocks).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("blocks")  # at most run_blocks
    )
    if n_blocks <= run_blocks:
        bounded = runs.select("*", F.lit(START).alias("begin"), F.lit(None).cast("int").alias("end"), F.lit(True).alias("last"))
    else:
        runs = store(runs, "conversation-runs")
        above = runs.mapInArrow(_combined, f"conv_id {kind}, block long, costs array<long>")
        states = _end_states(above, -(-n_blocks // run_blocks), run_blocks).withColumnRenamed("block", "run")
        bounded = join_null_safe(runs, states, ["conv_id", "run"])
    ends = bounded.mapInArrow(_ends, f"conv_id {kind}, ends array<struct<block: long, begin: int, end: int, last: boolean>>")
    return ends.select("conv_id", F.explode("ends").alias("e")).select("conv_id", "e.*")


def _rendered(batches):
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("turns", "begin", "end", "last")))
        done = [render([(role_number(t["role"]), without_markers(t["text"] or "")) for t in turns], a, b, last) for turns, a, b, last in rows]
        texts, begun, costs = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), pa.array(begun, pa.int64()), pa.array(costs, pa.int64()), pa.array(texts, pa.string())],
            ["conv_id", "part", "n_turns", "cost", "text"],
        )


def format_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation and ``block_turns`` of its turns: conv_id, part, n_turns, cost, text.

    The parts' texts, one after the other, are the conversation.  ``n_turns``
    counts the repaired turns that begin in the part, ``cost`` what its
    repairs cost.  Turns are taken in order of ``turn``, null first; equal
    numbers in order of role and text.  Repeated rows are turns like others
    (and merge).  A role that is null or unknown is replaced, a null text is
    empty, and turn markers inside a text are made harmless.  Turns without conv_id form one conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    placed = rank_within(turns.select("conv_id", "turn", "role", "text"), ["conv_id"], ["turn", "role", "text"], "at")
    blocks = store(
        placed.groupBy("conv_id", F.floor(F.col("at") / block_turns).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns")  # at most block_turns
        ),
        "conversation-blocks",
    )
    tables = blocks.mapInArrow(_summaries, f"conv_id {kind}, block long, costs array<long>")
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    states = _end_states(tables, n_blocks, max(block_turns, 2))
    return join_null_safe(blocks, states, ["conv_id", "block"]).mapInArrow(
        _rendered, f"conv_id {kind}, part long, n_turns long, cost long, text string"
    )


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations in a legal order of roles, as training text."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
