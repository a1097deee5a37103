"""Column expressions: CSV splitting, locale numbers, conform casts, clamp."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from levy.functions.money import clamp, clamp_branch, to_cents
from levy.functions.numbers import (
    amount_as_written,
    amount_corrected,
    exact_quantity,
    integer_part,
    percent_as_written,
    percent_corrected,
)
from levy.functions.text import split_fields, strip_leading_bom, strip_trailing_cr, unquote


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_percent_rules(spark):
    cases = {
        "1,7%": (Decimal("0.017000"), Decimal("0.017000")),
        "1.7%": (Decimal("0.170000"), None),
        "-1,7%": (Decimal("0.017000"), Decimal("-0.017000")),
        " 0,5% ": (Decimal("0.005000"), Decimal("0.005000")),
        "2%": (Decimal("0.020000"), Decimal("0.020000")),
        None: (None, None),
    }
    for text, (written, corrected) in cases.items():
        assert _one(spark, percent_as_written, text) == written, text
        assert _one(spark, percent_corrected, text) == corrected, text


def test_amount_rules(spark):
    cases = {
        "4.816,35": (Decimal("481635.00"), Decimal("4816.35")),
        "9.876,5": (Decimal("98765.00"), Decimal("9876.50")),
        "1.5": (Decimal("15.00"), None),
        "9.876,505": (Decimal("9876505.00"), None),
        "2.115.430,75": (Decimal("211543075.00"), Decimal("2115430.75")),
        "1.750,00": (Decimal("175000.00"), Decimal("1750.00")),
        "12.34": (Decimal("1234.00"), None),
        None: (None, None),
    }
    for text, (written, corrected) in cases.items():
        assert _one(spark, amount_as_written, text) == written, text
        assert _one(spark, amount_corrected, text) == corrected, text


def test_conform_casts(spark):
    years = {"2024": 2024, " 2023": 2023, "2024.0": 2024, "2O24": None, "": None, "x": None, "2024.": None}
    for text, want in years.items():
        assert _one(spark, integer_part, text) == want, text
    quantities = {
        "12.5": Decimal("12.50"), "-10": Decimal("-10.00"), "+3.25": Decimal("3.25"), "1,5": None,
        "1.234": None, " 7 ": Decimal("7.00"), "100000000.00": Decimal("100000000.00"), "abc": None,
    }
    for text, want in quantities.items():
        assert _one(spark, exact_quantity, text) == want, text


def test_split_fields_plain_and_quoted(spark):
    rows = [
        ("a,b,,d",),
        ('"x, y","he said ""hi""",""',),
        ('"open,b',),
        ("",),
        ('a"b,c',),
    ]
    out = spark.createDataFrame(rows, "v string").select(split_fields(F.col("v")).alias("f")).collect()
    assert out[0]["f"] == ["a", "b", "", "d"]
    assert out[1]["f"] == ['"x, y"', '"he said ""hi"""', '""']
    assert out[2]["f"] is None
    assert out[3]["f"] == [""]
    assert out[4]["f"] is None
    unq = spark.createDataFrame([('"he said ""hi"""',), ('""',), ("plain",)], "v string").select(
        unquote(F.col("v")).alias("u")
    ).collect()
    assert [r["u"] for r in unq] == ['he said "hi"', None, "plain"]


def test_long_quoted_field_does_not_overflow(spark):
    long_text = ("palabra, otra " * 2000).strip()
    line = '"id","' + long_text.replace('"', '""') + '"'
    f = spark.createDataFrame([(line,)], "v string").select(split_fields(F.col("v")).alias("f")).collect()[0]["f"]
    assert len(f) == 2 and len(f[1]) == len(long_text) + 2


def test_cr_and_bom(spark):
    assert _one(spark, strip_trailing_cr, "abc\r\r") == "abc\r"
    assert _one(spark, strip_trailing_cr, "abc") == "abc"
    assert _one(spark, strip_leading_bom, "\ufeffid,año") == "id,año"


def test_clamp_order_and_nulls(spark):
    schema = "v decimal(28,8), lo decimal(18,2), hi decimal(18,2)"
    rows = [
        (Decimal("5"), Decimal("10"), Decimal("20")),  # floor
        (Decimal("25"), Decimal("10"), Decimal("20")),  # cap
        (Decimal("15"), Decimal("10"), Decimal("20")),  # within
        (Decimal("5"), Decimal("10"), Decimal("3")),  # cap below floor: floor wins
        (None, Decimal("10"), Decimal("20")),  # null stays null
        (Decimal("5"), None, None),  # unbounded
        (Decimal("10"), Decimal("10"), Decimal("10")),  # strict comparisons
    ]
    df = spark.createDataFrame(rows, schema)
    out = df.select(
        to_cents(clamp(F.col("v"), F.col("lo"), F.col("hi"))).alias("t"),
        clamp_branch(F.col("v"), F.col("lo"), F.col("hi")).alias("b"),
    ).collect()
    assert [r["t"] for r in out] == [
        Decimal("10.00"), Decimal("20.00"), Decimal("15.00"), Decimal("10.00"), None, Decimal("5.00"), Decimal("10.00")
    ]
    assert [r["b"] for r in out] == ["floor", "cap", "within", "floor", "null", "within", "within"]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("2.345"),), (Decimal("-1.005"),)], "v decimal(28,8)")
    assert [r[0] for r in df.select(to_cents(F.col("v"))).collect()] == [
        Decimal("1.01"), Decimal("2.35"), Decimal("-1.01")
    ]
