"""Line deduplication against plain dictionaries, through additions and removals, and the filters against sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from levy.llm import cuckoo
from levy.llm.line_index import SHARED_LINES_SQL, LineIndex, deduplicate_lines, shared_lines

SPACE = " \t\n\x0b\f\r"
LINES = ["Shared heading one", "shared HEADING one\r", "\t shared heading one", "short", "", "été à la mer", "ÉTÉ à la mer", "x" * 9, "y" * 10]
SCHEMA = "doc_id long, text string"


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _cleaned(docs, indexed) -> list[tuple]:
    holders = defaultdict(set)
    for doc_id, text in indexed:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 10 or len(holders[_key(x)]) < 2 or min(holders[_key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def _invented(n: int) -> list[tuple]:
    rng = random.Random(n)
    texts = ["\n".join(rng.choice([*LINES, f"a line of document {i}"]) for _ in range(rng.randrange(12))) for i in range(n)]
    return [(i, t or None) for i, t in enumerate(texts)]


def test_additions_and_removals_equal_a_new_start(spark, tmp_path):
    docs = _invented(40)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    index = LineIndex(spark, str(tmp_path), shards=3)
    index.add(frame(docs[:15]), "first")
    index.add(frame(docs[:15]), "first")
    index.add(frame(docs[15:]))
    index = LineIndex(spark, str(tmp_path), shards=50)
    assert index.shards == 3
    assert sorted(map(tuple, index.clean(frame(docs)).collect())) == _cleaned(docs, docs)
    index.remove(frame(docs[:30] + [(999, "")]))
    assert sorted(map(tuple, index.clean(frame(docs[30:])).collect())) == _cleaned(docs[30:], docs[30:])
    held = {_key(x) for _, t in docs[30:] for x in (t or "").split("\n") if len(_key(x)) >= 10}
    filters = [np.frombuffer(r["filter"], np.uint32) for r in index._read("filters", newest=True).collect()]
    assert sum(map(np.count_nonzero, filters)) == len(held)
    index.add(frame(docs[:5]), "back again")
    assert sorted(map(tuple, index.clean(frame(docs[:5] + docs[30:])).collect())) == _cleaned(docs[:5] + docs[30:], docs[:5] + docs[30:])


def test_odd_rows_and_none(spark, tmp_path):
    long = "another long line\n" * 50_000
    rows = [(None, "the same line"), (None, "the same line"), (4, "The same line\nmore"), (4, "the same line"), (5, long), (6, long + "end"), (7, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = deduplicate_lines(docs.selectExpr("*", "1 AS key", "2 AS n", "3 AS keys", "4 AS own_id"), str(tmp_path / "a")).collect()
    kept = [(None, "the same line")] * 2 + [(4, "more"), (4, ""), (5, long), (6, "\nend"[1:]), (7, "")]
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(kept)
    assert deduplicate_lines(docs.limit(0), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("size", ["sf_small"])
def test_table_equals_its_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        want = sorted(db.sql(SHARED_LINES_SQL).fetchall())
    assert sorted(map(tuple, shared_lines(spark, folder).collect())) == want


def test_filters_keep_what_was_added_and_forget_what_was_removed():
    rng = np.random.default_rng(3)
    prints = cuckoo.fingerprints(rng.integers(0, 1 << 63, 50_000, dtype=np.uint64) * np.uint64(2))
    prints[:6] = prints[0]
    table = cuckoo.empty()
    for part in np.array_split(prints, 7):
        table = cuckoo.add(table, part)
    assert cuckoo.contains(table, prints).all() and np.count_nonzero(table) == len(prints)
    table = cuckoo.remove(table, prints[3:20_000])
    assert cuckoo.contains(table, prints[20_000:]).all() and cuckoo.contains(table, prints[:3]).all()
    assert not cuckoo.contains(table, prints[10:20_000]).any()
    assert np.count_nonzero(cuckoo.remove(table, np.concatenate([prints[:3], prints[20_000:]]))) == 0
