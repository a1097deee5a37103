"""Commit records: only a table that was never written counts as empty."""

from __future__ import annotations

from pathlib import Path
from threading import Event

import pytest

from levy.functions.numbers import exact_quantity
from levy.operators.sinks import CommittedTables, read_latest, write_version


def test_unreadable_commit_log_stops_the_write(spark, tmp_path):
    store = CommittedTables(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1,)], "a int")
    assert store.write("b1", {"t": rows})
    assert not store.write("b1", {"t": rows})
    for part in Path(tmp_path, "store", "_commits").glob("*.parquet"):
        part.write_bytes(b"deliberately broken for this test")
        Path(part.parent, f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        store.write("b1", {"t": rows})
    assert len(list(Path(tmp_path, "store", "t", "batch=b1").iterdir())) == 1


def test_tables_are_written_at_the_same_time_and_committed_after_all_else(spark, tmp_path):
    store, rows, told, first = CommittedTables(spark, str(tmp_path)), spark.createDataFrame([(1,), (2,)], "a int"), [], Event()

    def wait() -> None:
        assert first.wait(60)
        assert store.committed().isEmpty()

    def on_written(name: str, batch: str) -> None:
        told.append((name, batch))
        first.set()

    tables = {"t": rows, "u": rows.filter("a > 1"), "sum": lambda written: written["t"].selectExpr("sum(a) as s")}
    assert store.write("b1", tables, on_written, meanwhile=wait)
    assert told == [("t", "b1"), ("u", "b1"), ("sum", "b1")]
    assert store.read("sum").first()["s"] == 3

    def fail() -> None:
        raise ValueError("made up for this test")

    with pytest.raises(ValueError):
        store.write("b2", tables, meanwhile=fail)
    assert store.read("t").count() == 2


def test_a_version_cut_off_half_way_is_never_read(spark, tmp_path):
    root = str(tmp_path / "table")
    write_version(spark.createDataFrame([(1,)], "a int"), root)
    # What a rewrite leaves behind that ended before its record.
    spark.createDataFrame([(2,)], "a int").write.parquet(f"{root}/version=99991231-cut-off")
    assert [r["a"] for r in read_latest(spark, root).collect()] == [1]
    write_version(read_latest(spark, root).selectExpr("a + 2 as a"), root)
    assert [r["a"] for r in read_latest(spark, root).collect()] == [3]


def test_quantity_followed_by_a_line_break_is_malformed(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5\r",), ("12.5\n",)], "q string")
    assert [r[0] is None for r in texts.select(exact_quantity(texts.q)).collect()] == [False, True, True]
