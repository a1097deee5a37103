"""The prefix trie of conversations against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from levy.llm import conversation_trie
from levy.llm.conversation_trie import place_turns, prefix_trie, share_openings, shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def _rebuilt(rows) -> dict[int, list[tuple[str, str]]]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(ts)] for c, ts in turns.items()}
    out = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        out[c] = own.get(c - c % 5, [])[:h] + own[c][h:]
    return out


def _trie(rows) -> list[tuple]:
    rebuilt = _rebuilt(rows)
    members = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = own + sum(saved[k] for k in children[node])
    ends = {n: ",".join(str(c) for c in sorted(ms) if len(rebuilt[c]) == len(n)) for n, ms in members.items()}
    return sorted(
        (min(ms), len(n), min(members[n[:-1]]) if n else -1, len(ms), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(ends[n].encode()).hexdigest())
        for n, ms in members.items()
    )


def _found(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


def _invented(seed: int) -> list[tuple]:
    """Invented turns: many equal openings, one long conversation and a copy of it, ties, nulls and repeated rows."""
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "", None])) for c in range(60) for t in range(rng.randrange(1, 14))]
    rows += [(c, t, "user", f"step {t}") for c in (100, 101, 200) for t in range(90)]
    return rows + rows[:5] + [(7, None, "user", "first"), (7, 3, "user", "tie"), (7, 3, "user", "tie"), (None, 1, "user", "nobody's")]


@pytest.mark.parametrize("piece", [1, 256])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    rows = _invented(piece)
    clashing = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS at", "1 AS depth", "'n' AS node", "2 AS x")
    assert _found(prefix_trie(*share_openings(place_turns(clashing)))) == _trie(rows)


def test_trie_of_a_table_and_of_none(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/conversations.parquet")
    assert _found(shared_prefixes(spark, sf_small)) == _trie([tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()])
    table.limit(0).write.parquet(f"{tmp_path}/conversations.parquet")
    assert _found(shared_prefixes(spark, str(tmp_path))) == []
