"""Replaced deliveries, interrupted appends and sized exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from levy.operators.sinks import read_latest, write_version
from levy.plans import runs
from levy.plans.context import lookups_for
from levy.plans.deliveries import Deliveries, ReplacingLedger, refresh, stored_readings
from sql_compare import compare, duck


def _rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_replaced_files_leave_nothing_behind(spark, sf_small, tmp_path):
    """However deliveries are grouped into runs, the result is that of one run over the last ones."""
    lookups = lookups_for(spark, sf_small)
    every = Deliveries.first(spark, sf_small).union(Deliveries.resent(spark, sf_small))
    times = [r[0] for r in every.files.select("landed_at").distinct().orderBy("landed_at").collect()]
    middle = times[len(times) // 2]

    def part(condition) -> Deliveries:
        keys = every.files.filter(condition).select("file_name", F.coalesce("delivery_id", F.lit(-1)).alias("k"))
        lines = every.lines.withColumn("k", F.coalesce("delivery_id", F.lit(-1))).join(keys, ["file_name", "k"], "left_semi").drop("k")
        return Deliveries(every.files.filter(condition), lines)

    ledger = ReplacingLedger(spark, str(tmp_path / "runs"))
    for number, condition in ((0, F.col("landed_at") <= middle), (1, F.col("landed_at") > middle), (1, F.col("landed_at") > middle)):
        ledger.run(number, part(condition), lookups)
    whole = runs.run_assessment(spark, sf_small, str(tmp_path / "whole"), feed=every.last().feed())
    taxes = ["file_name", "line_no", "batch_no", "record_id", "tax"]
    assert _rows(ledger.current("taxes"), *taxes) == _rows(whole.taxes, *taxes)
    audit = ["file_name", "batch_no", "count_records", "sum_calculated_tax"]
    assert _rows(ledger.current("audit"), *audit) == _rows(whole.audit, *audit)
    totals = whole.taxes.groupBy("tax_year", F.trim("category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("tax"), F.lit(0)).cast("decimal(28,2)").alias("total_tax")
    )
    assert _rows(ledger.totals(), *totals.columns) == _rows(totals, *totals.columns)


def test_a_refresh_without_news_changes_nothing(spark, sf_small, tmp_path):
    first = Deliveries.first(spark, sf_small)
    refresh(spark, str(tmp_path), first, 1)
    before = _rows(stored_readings(spark, str(tmp_path)), "*")
    refresh(spark, str(tmp_path), first, 2)
    assert before and _rows(stored_readings(spark, str(tmp_path)), "*") == before


def test_a_run_cut_off_before_its_audit_can_be_finished(spark, sf_small, tmp_path, monkeypatch):
    ledger, audit = str(tmp_path / "ledger"), str(tmp_path / "audit")
    for table, root in (("tax_ledger", ledger), ("load_audit", audit)):
        write_version(spark.read.parquet(f"{sf_small}/{table}.parquet"), root)
    stored, counted = read_latest(spark, ledger).count(), read_latest(spark, audit).count()
    append_to_latest = runs.append_to_latest

    def cut_off(rows, session, root):
        if root == audit:
            raise OSError("stopped on purpose")
        append_to_latest(rows, session, root)

    monkeypatch.setattr(runs, "append_to_latest", cut_off)
    with pytest.raises(OSError):
        runs.append_run_to_ledger(spark, sf_small, ledger, audit, run_id="tonight")
    monkeypatch.undo()
    for _ in range(2):
        written = runs.append_run_to_ledger(spark, sf_small, ledger, audit, run_id="tonight")
        after, batches = read_latest(spark, ledger), read_latest(spark, audit)
        assert after.count() == after.select("id").distinct().count() == stored + written.count()
        assert batches.count() == batches.select("id").distinct().count()
        assert batches.count() == counted + written.select("file_name", "batch_no").distinct().count()


def test_long_files_are_sorted_in_pieces(spark, sf_small, monkeypatch):
    columns = ["id", "file_name", "line_no", "batch_no", "tax_calculada"]
    whole = _rows(runs.as_written_rows(spark, sf_small), *columns)
    monkeypatch.setattr(runs, "RUN_BUCKET_SPAN", 50)  # many pieces a file
    assert whole and _rows(runs.as_written_rows(spark, sf_small), *columns) == whole


def test_a_run_stages_only_what_its_steps_read(spark, sf_small, tmp_path):
    ledger, audit, reports = (str(tmp_path / name) for name in ("ledger", "audit", "reports"))
    for table, root in (("tax_ledger", ledger), ("load_audit", audit)):
        write_version(spark.read.parquet(f"{sf_small}/{table}.parquet"), root)
    written = runs.append_run_to_ledger(spark, sf_small, ledger, audit, reports_dir=reports)
    staged = spark.read.parquet(*written.inputFiles())
    assert set(staged.columns) == {*written.columns, "quantity", "tax", "storable"}
    assert staged.join(written, "id", "left_semi").count() == written.count()  # the ids of the run are stored, too
    columns = ["file_name", "line_no", "column", "value"]
    too_large = _rows(runs.overflowing(runs.as_written_assessment(spark, sf_small)), *columns)
    assert too_large and _rows(spark.read.parquet(f"{reports}/overflow"), *columns) == too_large


@pytest.mark.parametrize("rows_per_file", [20, 10_000])
def test_exported_files_are_of_even_size(spark, sf_small, rows_per_file):
    found = runs.export_sized(spark, sf_small, rows_per_file).collect()
    assert compare([tuple(r)[:4] for r in found], duck(sf_small).execute(runs.EXPORT_SIZED_TOTALS_SQL).fetchall()) == []
    for r in found:
        assert r["largest_file"] <= rows_per_file and r["n_files"] <= 1 + 2 * r["n_rows"] / rows_per_file


def test_recount_finds_what_count_and_sum_miss(spark, sf_small, tmp_path):
    """Deliberately altered copies of a run's taxes: two taxes exchanged, a row lost, a batch lost."""
    result = runs.run_assessment(spark, sf_small, str(tmp_path))
    taxes, audit = result.taxes, result.audit
    assert {r["finding"] for r in runs.recount(taxes, audit).collect()} == {"agrees"}
    batch = taxes.filter("tax > 0").groupBy("file_name", "batch_no").agg(F.min("tax"), F.max("tax")).filter("min(tax) < max(tax)").first()
    of_batch = (F.col("file_name") == batch["file_name"]) & (F.col("batch_no") == batch["batch_no"])
    low, high = (taxes.filter(of_batch).filter(F.col("tax") == t).first() for t in batch[2:])
    swapped = F.when(F.col("row_id") == low["row_id"], high["tax"]).when(F.col("row_id") == high["row_id"], low["tax"]).otherwise(F.col("tax"))
    for altered, finding in (
        (taxes.withColumn("tax", swapped.cast("decimal(10,2)")), "content"),
        (taxes.filter(F.col("row_id") != low["row_id"]), "count"),
        (taxes.filter(~of_batch), "no rows"),
    ):
        found = runs.recount(altered, audit).filter("finding <> 'agrees'").collect()
        assert [(r["file_name"], r["batch_no"], r["finding"]) for r in found] == [(*batch[:2], finding)]
