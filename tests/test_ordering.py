"""Order-dependent helpers and connected components against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from levy.operators.graph import component_labels, connected_components
from levy.operators.ordering import exact_quantiles, rank_within, running_max, running_totals, with_previous


def _rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    groups = ["hot"] * (n // 2) + [rng.choice(["a", "b", None]) for _ in range(n - n // 2)]
    return [
        (i, g, rng.choice([None, 1, 2]), rng.randint(-50, 50), Decimal(rng.randint(0, 10_000)) / 100)
        for i, g in enumerate(groups)
    ]


SCHEMA = "id int, g string, h int, v int, amount decimal(18,2)"


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_within_matches_sorting(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r["id"]: r["rank0"] for r in rank_within(df, ["g", "h"], ["v", "id"]).collect()}
    by_group = defaultdict(list)
    for r in rows:
        by_group[(r[1], r[2])].append(r)
    want = {}
    for members in by_group.values():
        for i, r in enumerate(sorted(members, key=lambda r: (r[3], r[0]))):
            want[r[0]] = i
    assert got == want


@pytest.mark.parametrize("tasks", [0, 40])
def test_previous_row_matches_sorting(spark, tasks):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    followed = with_previous(df, ["g", "h"], ["v", "id"], ["h", "id"], tasks=tasks)
    assert not tasks or followed.rdd.getNumPartitions() == tasks
    got = {r["id"]: r["previous"] and tuple(r["previous"]) for r in followed.collect()}
    want, last = {}, {}
    for i, g, h, _, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        want[i] = last.get((g, h))
        last[g, h] = (h, i)
    assert got == want


def test_ordering_keeps_every_row_of_a_large_table_with_more_columns(spark):
    rows = spark.range(0, 200_000, numPartitions=9).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("g"),
        F.xxhash64("id").alias("v"), "id", F.repeat(F.lit("wide "), 5).alias("note"),
    )
    window = Window.partitionBy("g").orderBy("v", "id")
    want = rows.withColumn("want", F.row_number().over(window) - 1).select("id", "want")
    both = rank_within(rows, ["g"], ["v", "id"]).join(want, "id")
    assert both.count() == 200_000
    assert both.filter("rank0 != want").count() == 0
    totals = running_totals(rows.withColumn("one", F.lit(1).cast("long")), ["id"], ["one"])
    assert totals.filter("cum_one = id + 1").count() == 200_000
    highest = running_max(rows.withColumn("w", F.col("id")), ["id"], "w", "m", inclusive=True)
    assert highest.filter("m = id").count() == 200_000


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    odd = spark.createDataFrame([(500, 500), (None, 3), (601, 600), (600, 601), (602, 601)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links.union(odd), "a", "b").collect()}
    assert got == {i: 0 for i in range(201)} | {600: 600, 601: 600, 602: 600}


def test_running_totals_and_max(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = {r["id"]: r for r in running_totals(df, ["v", "id"], ["amount"]).collect()}
    total = Decimal(0)
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        total += r[4]
        assert out[r[0]]["cum_amount"] == total
    mx = {r["id"]: r["m"] for r in running_max(df, ["id"], "v", "m", inclusive=False).collect()}
    best = None
    for r in sorted(rows):
        assert mx[r[0]] == best
        best = r[3] if best is None else max(best, r[3])


def test_exact_quantiles_interpolate(spark):
    rows = _rows(4)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["g"], r["h"]): r for r in exact_quantiles(df, ["g", "h"], "v", {"q1": 0.25, "median": 0.5}, ["id"]).collect()}
    by_group = defaultdict(list)
    for r in rows:
        by_group[(r[1], r[2])].append(r[3])
    for key, values in by_group.items():
        values.sort()
        for label, p in (("q1", 0.25), ("median", 0.5)):
            pos = p * (len(values) - 1)
            lo, hi = int(pos), min(int(pos) + 1, len(values) - 1)
            want = values[lo] + (pos - lo) * (values[hi] - values[lo])
            assert got[key][label] == pytest.approx(want)
        assert got[key]["n"] == len(values)


def test_component_labels(spark):
    # Made-up linkage: files sharing record keys.
    pairs = [("f1", "k1"), ("f2", "k1"), ("f2", "k2"), ("f3", "k2"), ("f4", "k3"), ("f5", "k4"), ("f6", "k4"), ("f4", "k9")]
    df = spark.createDataFrame(pairs, "file_name string, record_key string")
    got = {r["file_name"]: r["label"] for r in component_labels(df, "file_name", "record_key").collect()}
    assert got == {"f1": "f1", "f2": "f1", "f3": "f1", "f4": "f4", "f5": "f5", "f6": "f5"}
