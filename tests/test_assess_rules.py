"""Assessment rules on small made-up sheets: both rule sets, edge cases, validation."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levy.operators.assess import assess
from levy.policy import AS_WRITTEN, CORRECTED
from levy.sources.lookups import LookupValidationError, RawLookups, load_lookups

READINGS_SCHEMA = "file_name string, line_no bigint, record_id string, tax_year int, category string, tier int, quantity decimal(18,2)"


def _sheets(spark, rates=None, floors=None, caps=None):
    # Invented sheets: comma decimals, dot thousands, one padded name.
    rates = rates or [
        ("Taller", None, "2,5%"), ("Granja", None, "0,8%"), ("Hotel", None, "3,0%"), ("Museo ", None, "1,2%"),
        ("Hogar", "0", "0,0%"), ("Hogar", "2", "0,4%"), ("Hogar", "5", "1,5%"),
    ]
    floors = floors or [("2031", "310,40"), ("2032", "1.025,5")]
    caps = caps or [("2031", "Taller", "45.000,00"), ("2032", "Taller", "52.300,75"), ("2031", "Hotel", "8.150,20")]
    return RawLookups(
        spark.createDataFrame(rates, "destino string, estrato string, tarifa_sobre_consumo string"),
        spark.createDataFrame(floors, "anio string, minimo string"),
        spark.createDataFrame(caps, "anio string, destino string, maximo string"),
    )


CASES = [
    # (year, category, tier, quantity, as_written tax, corrected tax)
    (2031, "Taller", 0, "1000000.00", "31040.00", "25000.00"),
    (2031, "Taller", 0, "2400000.10", "60000.00", "45000.00"),
    (2032, "Taller", 0, "812.37", "10255.00", "1025.50"),
    (2031, "Hotel", 0, "123456.78", "31040.00", "3703.70"),
    (2032, "Hotel", 0, "500000.15", "0.00", "15000.00"),
    (2031, "Museo", 0, "99999.99", "31040.00", "1200.00"),
    (2031, "Hogar", 5, "40000.33", "31040.00", "600.00"),
    (2032, "Hogar", 2, "1000.00", "10255.00", "1025.50"),
    (2040, "Taller", 0, "100.10", "0.00", "2.50"),
    (2040, "Granja", 0, "0.63", "0.00", "0.01"),
    (2031, "Puerto", 0, "100.00", "31040.00", "310.40"),
    (2031, "Granja", 0, "-10.00", "31040.00", "310.40"),
    (2031, "Taller", 0, None, None, None),
    (2031, "Taller", None, "20000.00", "31040.00", "310.40"),
]


def _readings(spark):
    rows = [
        ("f.txt", i, f"r{i}", y, c, t, None if q is None else Decimal(q))
        for i, (y, c, t, q, _, _) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


@pytest.mark.parametrize("policy,column", [(AS_WRITTEN, 4), (CORRECTED, 5)])
def test_worked_examples(spark, policy, column):
    lookups = load_lookups(_sheets(spark), policy)
    got = {r["line_no"]: r["tax"] for r in assess(_readings(spark), lookups).collect()}
    want = {i: None if c[column] is None else Decimal(c[column]) for i, c in enumerate(CASES)}
    assert got == want


def test_bounds_law(spark):
    lookups = load_lookups(_sheets(spark), CORRECTED)
    out = assess(_readings(spark), lookups).filter(F.col("bounded").isNotNull()).collect()
    for r in out:
        lo, hi, v = r["floor_amount"], r["cap_amount"], r["bounded"]
        if lo is not None and (hi is None or lo <= hi):
            assert v >= lo
        if hi is not None and (lo is None or lo <= hi):
            assert v <= hi


def test_malformed_or_repeated_lookups_fail_the_run(spark):
    with pytest.raises(LookupValidationError, match="malformed rate"):
        load_lookups(_sheets(spark, rates=[("Comercial", None, "1.7%")]), CORRECTED)
    with pytest.raises(LookupValidationError, match="malformed amount"):
        load_lookups(_sheets(spark, floors=[("2024", "1.5")]), CORRECTED)
    with pytest.raises(LookupValidationError, match="repeated key"):
        load_lookups(_sheets(spark, rates=[("Residencial", None, "0,0%"), ("Residencial", "0", "0,0%")]), CORRECTED)
    with pytest.raises(LookupValidationError, match="year is not a number"):
        load_lookups(_sheets(spark, floors=[(None, "2.000,00")]), CORRECTED)
    empty = RawLookups(
        spark.createDataFrame([], "destino string, estrato string, tarifa_sobre_consumo string"),
        _sheets(spark).floors, _sheets(spark).caps,
    )
    with pytest.raises(LookupValidationError, match="empty lookup"):
        load_lookups(empty, CORRECTED)


def test_odd_tables_fail_validation(spark, data_root):
    with pytest.raises(LookupValidationError):
        load_lookups(RawLookups.read(spark, f"{data_root}/odd"), CORRECTED)


def test_lookups_are_broadcast_and_readings_not_shuffled(spark):
    lookups = load_lookups(_sheets(spark), CORRECTED)
    plan = assess(_readings(spark), lookups)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
