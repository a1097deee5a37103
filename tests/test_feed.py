"""Feed parsing on small made-up deliveries, checked against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from levy.plans.ingest import ingest_status_of
from levy.sources import feed as feed_module
from levy.sources.feed import data_lines, file_layouts, parsed_fields, quarantined_lines

FILES_SCHEMA = "file_name string, folder string, landed_at timestamp"
LINES_SCHEMA = "file_name string, line_no bigint, line string"
T0 = dt.datetime(2024, 1, 1, 0, 0)


def _feed(spark):
    # All rows are made up for the test: ids, values and file names are invented.
    files = [
        ("a.txt", "incoming", T0),
        ("b.txt", "incoming", T0 + dt.timedelta(days=1)),
        ("c.txt", "incoming", T0 + dt.timedelta(days=2)),
        ("d.TXT", "incoming", T0),
        ("e.txt", "incoming/archive", T0),
        ("f.txt", "incoming", T0 + dt.timedelta(days=3)),
        ("g.txt", "incoming", T0 + dt.timedelta(days=4)),
    ]
    lines = [
        ("a.txt", 0, "\ufeffid,año,destino,estrato,consumo\r"),
        ("a.txt", 1, "r1,2024,Comercial,,10.5\r"),
        ("a.txt", 1, "r1,2024,Comercial,,10.5\r"),  # exact copy of a row
        ("a.txt", 2, "\r"),  # blank line
        ("a.txt", 7, "r2,2023,Residencial,2,3\r"),  # gap in line numbers
        ("a.txt", 9, "FIN,2\r"),  # trailer
        ("a.txt", 30, "r3,2023,Otros ,,1.25,extra\r"),
        ("b.txt", 0, "AÑO,ID,Consumo,Destino,Estrato"),
        ("b.txt", 1, "2022,r4,7,Oficial,"),
        ("c.txt", 0, '"id","año","destino","estrato","consumo","observacion"'),
        ("c.txt", 1, '"r5","2024","Industrial","","99.99","dijo ""hola"", y se fue"'),
        ("c.txt", 2, '"r6","2024","Industrial","","1,5","sin cerrar'),
        ("d.TXT", 0, "id,año,destino,estrato,consumo"),
        ("d.TXT", 1, "r7,2024,Comercial,,1"),
        ("f.txt", 0, "id,anio,destino,estrato,consumo"),
        ("f.txt", 1, "r8,2024,Comercial,,1"),
        ("g.txt", 0, "id,año,destino,estrato,consumo"),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


@pytest.mark.parametrize("bucket_span", [1 << 20, 4])
def test_parse_bind_quarantine(spark, bucket_span):
    files, lines = _feed(spark)
    parsed = data_lines(files, lines, bucket_span)
    rows = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
    assert ("d.TXT", 1) not in rows and ("e.txt", 1) not in rows
    assert [rows[("a.txt", n)]["row_index"] for n in (1, 7, 9, 30)] == [0, 1, 2, 3]
    good = {(r["file_name"], r["line_no"]): r for r in parsed_fields(parsed).collect()}
    assert good[("a.txt", 1)]["consumo"] == "10.5" and good[("a.txt", 1)]["estrato"] is None
    assert good[("b.txt", 1)]["id"] == "r4" and good[("b.txt", 1)]["destino"] == "Oficial"
    assert good[("c.txt", 1)]["observacion"] == 'dijo "hola", y se fue'
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantined_lines(parsed).collect()}
    assert bad == {
        ("a.txt", 9): "too few fields",
        ("a.txt", 30): "too many fields",
        ("c.txt", 2): "unbalanced quote",
    }
    status = {r["file_name"]: r for r in ingest_status_of(file_layouts(files, lines), parsed).collect()}
    assert status["a.txt"]["n_data"] == 4 and status["a.txt"]["n_readings"] == 2
    assert status["a.txt"]["n_quarantined"] == 2
    assert status["f.txt"]["status"] == "rejected" and status["f.txt"]["reason"] == "missing column: año"
    assert status["g.txt"]["status"] == "empty"
    assert set(status) == {"a.txt", "b.txt", "c.txt", "f.txt", "g.txt"}


def test_row_index_matches_brute_force_on_a_hot_file(spark):
    import random

    rng = random.Random(7)
    numbers = sorted(rng.sample(range(1, 50_000), 3_000))
    files = spark.createDataFrame([("hot.txt", "incoming", T0)], FILES_SCHEMA)
    rows = [("hot.txt", 0, "id,año,destino,estrato,consumo")]
    rows += [("hot.txt", n, f"k{n},2024,Comercial,,1") for n in numbers]
    rows += [("hot.txt", n, f"k{n},2024,Comercial,,1") for n in numbers[:50]]  # repeated rows
    lines = spark.createDataFrame(rows, LINES_SCHEMA).repartition(5)
    got = {r["line_no"]: r["row_index"] for r in data_lines(files, lines, bucket_span=512).collect()}
    assert got == {n: i for i, n in enumerate(numbers)}
    # the hot file is spread over several buckets, so several tasks share it
    buckets = data_lines(files, lines, bucket_span=512).select(F.floor(F.col("line_no") / 512)).distinct().count()
    assert buckets > 10


def test_jobs_shuffle_only_what_they_use(spark):
    files, lines = _feed(spark)
    used = parsed_fields(data_lines(files, lines)).select("destino", "consumo")
    plan = used._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "count(distinct" not in plan
    shipped = plan.split("RepartitionByExpression")[1].splitlines()[1].split(" AS ")
    assert {part.split("#")[0] for part in shipped[1:]} == {"destino", "consumo"}
    assert not any(f"{name}#" in shipped[0] for name in ("line", "text"))


def test_many_lines_are_dealt_into_more_tasks(spark, monkeypatch):
    """Made-up lines: 30 files of 40 lines, where a task should get 10 of them."""
    monkeypatch.setattr(feed_module, "LINES_PER_TASK", 10)
    files = spark.createDataFrame([(f"f{n}.txt", "incoming", T0) for n in range(30)], FILES_SCHEMA)
    text = ["id,año,destino,estrato,consumo", *(f"k{i},2024,Otros,,{i}" for i in range(39))]
    lines = spark.createDataFrame([(f"f{n}.txt", i, line) for n in range(30) for i, line in enumerate(text)], LINES_SCHEMA)
    parsed = data_lines(files, lines).select("file_name", "line_no", "id")
    assert parsed.rdd.getNumPartitions() == 120
    assert parsed.count() == 30 * 39
