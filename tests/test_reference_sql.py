"""Each job against its reference SQL (DuckDB) over the same tables."""

from __future__ import annotations

import pytest

from levy.plans import answers, assessment, deliveries, ingest, ledger, reports, revenue, runs
from levy.sources.lookups import LookupValidationError
from sql_compare import compare, duck

JOBS = {
    "scan_folder": ingest,
    "scan_delimited": ingest,
    "scan_quoted": ingest,
    "header_variants": ingest,
    "ingest_status": ingest,
    "quarantine_bad_lines": ingest,
    "quarantine_summary": ingest,
    "conform_readings": ingest,
    "row_index": ingest,
    "assign_batches": ingest,
    "file_row_counts": ingest,
    "slice_rows": ingest,
    "scan_lookups": assessment,
    "normalize_percent": assessment,
    "normalize_amount": assessment,
    "lookup_load": assessment,
    "join_rate": assessment,
    "join_floor": assessment,
    "join_cap": assessment,
    "apply_rate": assessment,
    "clamp_bounds": assessment,
    "assess_corrected": assessment,
    "assess_as_written": assessment,
    "control_totals": reports,
    "per_file_totals": reports,
    "cumulative_statistics": reports,
    "tax_by_category_year": reports,
    "year_over_year": reports,
    "residential_tier_revenue": reports,
    "top_assessments": reports,
    "quantity_medians": reports,
    "quantity_outliers": reports,
    "bound_branch_counts": reports,
    "preset_impact": reports,
    "lookup_gaps": reports,
    "lookup_usage": reports,
    "category_spellings": reports,
    "duplicate_records": reports,
    "dedupe_readings": reports,
    "correction_log": reports,
    "key_violations": reports,
    "unstored_readings": reports,
    "stored_not_in_feed": reports,
    "file_lateness": reports,
    "landing_volume_daily": reports,
    "redelivered_files": reports,
    "file_overlap_groups": reports,
    "scan_stored": ledger,
    "summary_statistics": ledger,
    "ledger_rerun_duplicates": ledger,
    "ledger_dedupe": ledger,
    "ledger_totals_by_year": ledger,
    "audit_duplicates": ledger,
    "audit_reconciliation": ledger,
    "audit_gaps": ledger,
    "ledger_recheck": ledger,
    "restatement_report": ledger,
    "record_settlement": revenue,
    "revenue_as_known": revenue,
    "fit_schema": runs,
    "overflow_report": runs,
    "load_with_audit": runs,
    "recount_batches": runs,
    "print_statistics": runs,
    "export_partitioned": runs,
    "row_id": runs,
    "ingest_resent_files": deliveries,
    "refresh_readings": deliveries,
    "statistics_per_run": deliveries,
    "answer_deliveries": answers,
    "backup_check": ledger,
    "revenue_target": revenue,
}


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf_small, con, name):
    module = JOBS[name]
    got = [tuple(r) for r in getattr(module, name)(spark, sf_small).collect()]
    want = con.execute(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert compare(got, want) == []


# The odd tables carry nulls, repeated rows and repeated keys.  Their lookup
# sheets are invalid on purpose, so the feed and ledger side is checked against
# the clean sheets of the smallest scale, and the lookup side on its own below.
FEED_AND_LEDGER = ("feed_files", "feed_lines", "tax_ledger", "load_audit", "ledger_batches", "audit_batches", "resent_files",
                   "resent_lines", "ledger_backup")
LOOKUP_SHEETS = ("rates", "floors", "caps")


@pytest.fixture(scope="module")
def odd_feed_dir(tmp_path_factory, data_root, sf_small):
    folder = tmp_path_factory.mktemp("odd-feed")
    for t in FEED_AND_LEDGER:
        (folder / f"{t}.parquet").symlink_to(f"{data_root}/odd/{t}.parquet")
    for t in LOOKUP_SHEETS:
        (folder / f"{t}.parquet").symlink_to(f"{sf_small}/{t}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_feed(spark, odd_feed_dir, name):
    module = JOBS[name]
    got = [tuple(r) for r in getattr(module, name)(spark, odd_feed_dir).collect()]
    want = duck(odd_feed_dir).execute(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert compare(got, want) == []


def test_bad_lookup_sheets_load_nothing(spark, data_root):
    odd = f"{data_root}/odd"
    with pytest.raises(LookupValidationError):
        assessment.lookup_load(spark, odd)
    assert duck(odd).execute(assessment.LOOKUP_LOAD_SQL).fetchall() == []
