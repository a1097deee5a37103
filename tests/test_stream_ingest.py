"""The ingest stream: files that land in parts, and first readings over many micro-batches."""

from __future__ import annotations

from levy.plans.runs import run_assessment
from levy.streaming.first_seen import PARTITIONS_PER_CORE, FirstSeen


def test_each_key_is_stored_once_and_only_new_rows_are_read(spark, tmp_path):
    schema = "k string, n int"

    def first() -> FirstSeen:
        return FirstSeen(spark, str(tmp_path / "first"), schema, "k")

    def rows(start: int, end: int, n: int):
        return spark.createDataFrame([(f"k{i}", n) for i in range(start, end)] + [(None, n)], schema)

    assert first().read().isEmpty()
    seen, expected = first(), {None: 0}
    for n in range(5):
        if n == 3:  # a restart begins by adding the last rows again
            seen.stop()
            seen = first()
            seen.add(rows(20, 40, 2))
        seen.add(rows(10 * n, 10 * n + 20, n))
        expected |= {f"k{i}": n for i in range(10 * n, 10 * n + 20) if f"k{i}" not in expected}
        assert sum(p["numInputRows"] for p in seen._query.recentProgress) == 21 * (n + 1 if n < 3 else n - 1)
    seen.stop()
    assert sorted(map(tuple, seen.read().collect()), key=str) == sorted(expected.items(), key=str)


def test_the_state_of_seen_keys_has_partitions_for_the_cores(spark, tmp_path):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        seen = FirstSeen(spark, str(tmp_path), "k string", "k")
        seen.add(spark.createDataFrame([("a",), ("b",)], "k string"))
        seen.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    state = [p for p in (tmp_path / "_checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(state) == PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
