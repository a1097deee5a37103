"""Property: splitting a quoted line and quoting the fields again gives the line back."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levy.functions.text import split_fields, unquote

# Field text with the characters that make CSV hard: commas, quotes, accents, spaces.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"ñé1.-') + ["ó"]), min_size=0, max_size=12)
PLAIN = st.text(alphabet=st.sampled_from(list("ab ñ1.-")), min_size=0, max_size=8)


def _quote(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=7), min_size=1, max_size=40))
def test_quoted_round_trip(spark, rows):
    lines = [",".join(_quote(f) for f in fields) for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select("i", F.transform(split_fields(F.col("line")), unquote).alias("f")).collect()
    for r in parsed:
        want = [f if f != "" else None for f in rows[r["i"]]]
        assert r["f"] == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PLAIN, min_size=1, max_size=7), min_size=1, max_size=40))
def test_plain_split_keeps_empty_fields(spark, rows):
    lines = [",".join(fields) for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    for r in df.select("i", split_fields(F.col("line")).alias("f")).collect():
        assert r["f"] == rows[r["i"]]
