"""Merging assessments into the ledger: one row per record, latest reading wins, reruns change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from levy.plans.ledger import dedupe_ledger
from levy.plans.runs import merge_into_ledger

LEDGER = (
    "id string, registro_id string, anio int, destino string, estrato int, consumo decimal(10,2), "
    "tax_calculada decimal(10,2), tarifa_sobre_consumo decimal(4,3), minimo decimal(12,1), maximo double"
)
NEW = LEDGER + ", file_name string, line_no bigint, batch_no int, landed_at timestamp"
T = dt.datetime(2024, 5, 1)
D = Decimal


def _ledger(spark):
    # Made-up stored rows: a rerun duplicate, a record the feed corrects, a placeholder id, a null id.
    rows = [
        ("id-1", "rec-a", 2023, "Comercial", 0, D("10.00"), D("1.00"), D("0.016"), D("1.0"), 0.0),
        ("id-0", "rec-a", 2023, "Comercial", 0, D("10.00"), D("1.00"), D("0.016"), D("1.0"), 0.0),
        ("id-2", "REC-B ", 2023, "Otros", 0, D("20.00"), D("2.00"), D("0.014"), D("1.0"), 0.0),
        ("id-3", "00000000-0000-0000-0000-000000000000", 2023, "Otros", 0, D("5.00"), D("1.00"), D("0.014"), D("1.0"), 0.0),
        ("id-4", None, 2023, "Otros", 0, D("6.00"), D("1.00"), D("0.014"), D("1.0"), 0.0),
    ]
    return spark.createDataFrame(rows, LEDGER)


def _new(spark):
    # Made-up assessed rows: two readings of rec-b (the later file wins), a new record, a placeholder.
    rows = [
        ("n-1", "rec-b", 2024, "Otros", 0, D("21.00"), D("2.10"), D("0.014"), D("1.0"), 0.0, "f1.txt", 3, 1, T),
        ("n-2", "rec-b", 2024, "Otros", 0, D("22.00"), D("2.20"), D("0.014"), D("1.0"), 0.0, "f2.txt", 1, 1, T + dt.timedelta(days=1)),
        ("n-3", "rec-c", 2024, "Oficial", 0, D("30.00"), D("3.00"), D("0.009"), D("1.0"), 0.0, "f1.txt", 4, 1, T),
        ("n-4", "00000000-0000-0000-0000-000000000000", 2024, "Oficial", 0, D("1.00"), D("1.00"), D("0.009"), D("1.0"), 0.0, "f1.txt", 5, 1, T),
    ]
    return spark.createDataFrame(rows, NEW)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_rules(spark):
    merged = {r["id"]: r["origin"] for r in merge_into_ledger(_ledger(spark), _new(spark)).collect()}
    assert merged == {"id-0": "ledger", "n-2": "feed", "n-3": "feed", "id-3": "ledger", "n-4": "feed", "id-4": "ledger"}


def test_merge_is_idempotent(spark):
    once = merge_into_ledger(_ledger(spark), _new(spark))
    twice = merge_into_ledger(once.drop("origin"), _new(spark))
    assert _rows(once) == _rows(twice)


def test_merge_of_odd_rows(spark):
    """Nulls of a winning reading stay null, ids that come twice stay twice, an id stored for another record is not added."""
    # Made-up rows: rec-a loses its values, n-5 comes twice without a record id, id-2 is stored for rec-b already.
    blank = (None,) * 8
    rows = [
        ("n-1", "rec-a", *blank, "f1.txt", 1, 1, T), ("n-5", None, *blank, "f1.txt", 2, 1, T), ("n-5", None, *blank, "f1.txt", 2, 1, T),
        ("id-2", "", *blank, "f1.txt", 3, 1, T), ("id-4", None, *blank, "f1.txt", 4, 1, T),
    ]
    merged = merge_into_ledger(_ledger(spark), spark.createDataFrame(rows, NEW))
    found = sorted((r["id"], r["anio"], r["tax_calculada"], r["origin"]) for r in merged.collect())
    assert found == [
        ("id-2", 2023, D("2.00"), "ledger"), ("id-3", 2023, D("1.00"), "ledger"), ("id-4", 2023, D("1.00"), "feed"),
        ("n-1", None, None, "feed"), ("n-5", None, None, "feed"), ("n-5", None, None, "feed"),
    ]


def test_merge_reads_each_table_twice_at_most(spark, tmp_path):
    _ledger(spark).write.parquet(str(tmp_path / "ledger"))
    _new(spark).write.parquet(str(tmp_path / "new"))
    merged = merge_into_ledger(*(spark.read.parquet(str(tmp_path / name)) for name in ("ledger", "new")))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 4


def test_ledger_dedupe_keeps_smallest_id_and_is_stable(spark):
    once = dedupe_ledger(_ledger(spark))
    assert sorted(r["id"] for r in once.collect()) == ["id-0", "id-2", "id-3", "id-4"]
    assert _rows(dedupe_ledger(once)) == _rows(once)
