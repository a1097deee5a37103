"""Reports without reference SQL, against plain Python over the parsed readings."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from levy.plans import approx, assessment, ingest, reports, runs
from sql_compare import duck


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def _rows(con, sql: str) -> list[dict]:
    found = con.execute(sql)
    names = [d[0] for d in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


@pytest.fixture(scope="module")
def readings(con):
    return _rows(con, ingest.CONFORM_READINGS_SQL)


@pytest.fixture(scope="module")
def assessed(con):
    return _rows(con, assessment.ASSESS_CORRECTED_SQL)


def _keys(readings) -> list[tuple]:
    return [(r["tax_year"], r["record_id"].strip(" ").lower()) for r in readings if (r["record_id"] or "").strip(" ")]


def test_field_profile_counts_each_field(spark, sf_small, con, readings):
    typed = {(r["file_name"], r["line_no"]): r for r in readings}
    known = {d.strip(" ") for (d,) in con.execute("SELECT destino FROM rates WHERE destino IS NOT NULL").fetchall()}
    uuid = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
    fields = _rows(con, ingest.SCAN_DELIMITED_SQL)
    invalid = {
        "id": lambda r, t: not uuid.fullmatch(r["id"]),
        "anio": lambda r, t: t["tax_year"] is None,
        "destino": lambda r, t: r["destino"].strip(" ") not in known,
        "estrato": lambda r, t: t["tier"] is None,
        "consumo": lambda r, t: t["quantity"] is None,
    }
    want = {}
    for name, is_invalid in invalid.items():
        filled = [r for r in fields if r[name] is not None]
        bad = sum(is_invalid(r, typed[r["file_name"], r["line_no"]]) for r in filled)
        want["año" if name == "anio" else name] = (len(fields), len(fields) - len(filled), len({r[name] for r in filled}), bad)
    assert {r[0]: tuple(r)[1:] for r in reports.field_profile(spark, sf_small).collect()} == want


def test_lookup_sanity_finds_each_contradiction(spark, tmp_path):
    # Invented sheets, with one entry of each kind of fault.
    rates = [("Tea", None, "10%"), (" Ink", "2", "60%"), ("Wool", None, "50%")]
    caps = [("2020", "Tea", "99,50"), ("2020", "Wool", "100"), ("2021", "Tea ", "1.000")]
    for name, rows, columns in (
        ("rates", rates, "destino string, estrato string, tarifa_sobre_consumo string"),
        ("floors", [("2020", "100")], "anio string, minimo string"),
        ("caps", caps, "anio string, destino string, maximo string"),
    ):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in reports.lookup_sanity(spark, str(tmp_path)).collect()}
    assert got == {
        ("cap_below_floor", 2020, "Tea", None, Decimal("99.5")),
        ("cap_without_floor", 2021, "Tea", None, Decimal(1000)),
        ("key_padded", None, "Ink", 2, None),
        ("key_padded", 2021, "Tea", None, None),
        ("rate_out_of_range", None, "Ink", 2, Decimal("0.6")),
    }


def test_row_ids_are_unique_and_the_same_in_every_run(spark, sf_small, readings):
    first = {(r["file_name"], r["line_no"]): r["row_id"] for r in runs.stable_row_ids(spark, sf_small).collect()}
    again = {(r["file_name"], r["line_no"]): r["row_id"] for r in runs.stable_row_ids(spark, sf_small).repartition(3).collect()}
    assert first == again and len(set(first.values())) == len(readings) == len(first)


def test_run_statistics_are_those_of_the_storable_taxes(spark, sf_small, assessed):
    limit = 10**8  # stored numbers have ten digits, two of them decimals
    stored = [r["tax"] for r in assessed if max(abs(r["quantity"] or 0), abs(r["tax"] or 0)) < limit]
    taxes = [t for t in stored if t is not None]
    (got,) = runs.run_statistics(spark, sf_small).collect()
    assert (got["total_rows"], got["sum_tax"], got["min_tax"], got["max_tax"]) == (len(stored), sum(taxes), min(taxes), max(taxes))
    assert float(got["avg_tax"]) == pytest.approx(float(sum(taxes)) / len(taxes))


def test_estimated_records_are_near_the_exact_number(spark, sf_small, readings):
    exact = defaultdict(set)
    for year, key in _keys(readings):
        if year is not None:
            exact[year].add(key)
    got = {r["tax_year"]: r["approx_distinct"] for r in approx.approx_distinct_records(spark, sf_small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - len(keys)) <= max(1, 0.05 * len(keys)) for y, keys in exact.items())


def test_frequent_records_are_all_found(spark, sf_small, readings):
    counts = Counter(key for _, key in _keys(readings))
    got = dict(map(tuple, approx.approx_frequent_records(spark, sf_small).collect()))
    assert {k for k, n in counts.items() if n > 0.001 * len(readings)} <= set(got)
    assert all(counts[k] == n > 0.0008 * len(readings) for k, n in got.items())


def test_estimated_quantiles_have_nearly_the_right_rank(spark, sf_small, assessed):
    taxes = defaultdict(list)
    for r in assessed:
        if r["tax"] is not None:
            taxes[r["category"] and r["category"].strip(" ")].append(r["tax"])
    got = approx.approx_tax_quantiles(spark, sf_small).collect()
    assert {r["category"] for r in got} == set(taxes)
    for r in got:
        values = sorted(taxes[r["category"]])
        slack = 1 + len(values) / 1000
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert bisect_left(values, r[name]) - slack <= share * len(values) <= bisect_right(values, r[name]) + slack


def test_audit_sample_takes_its_share_of_the_readings(spark, sf_small, assessed):
    everything = {(r["file_name"], r["line_no"]) for r in assessed}
    sample = [(r["file_name"], r["line_no"]) for r in approx.sample_for_audit(spark, sf_small, 0.2, seed=5).collect()]
    assert len(set(sample)) == len(sample) and set(sample) <= everything
    assert abs(len(sample) - 0.2 * len(everything)) < 6 * (0.16 * len(everything)) ** 0.5
