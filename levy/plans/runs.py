"""Whole assessment runs and the loaders they use.

A run reads the lookups once (validated), parses the feed once into a
written table of data lines (which cuts the lineage and lets every output
reuse one scan), and then writes: the ingest status per file, quarantined
lines, overflowing readings, the taxes rows and, after them, one audit row
per written batch.  Taxes and audit are committed together, so a replay
never duplicates either.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.keys import is_mergeable_key, record_key
from levy.operators.assess import assess
from levy.operators.conform import batch_number
from levy.operators.ordering import join_null_safe, materialize, rank_within, stored
from levy.operators.sinks import (
    CommittedTables,
    LEDGER_COLUMNS,
    append,
    append_to_latest,
    fit_to_ledger,
    is_missing,
    overflowing,
    read_latest,
    stable_row_id,
    write_version,
)
from levy.plans.context import assessed, lookups_for, readings_of
from levy.plans.ingest import ingest_status_of
from levy.plans.ledger import read_ledger, summary_statistics_of
from levy.policy import AS_WRITTEN, CORRECTED, Policy
from levy.session import fresh_dir
from levy.sources.feed import INPUT_FOLDER, INPUT_SUFFIX, RUN_LINE_COLUMNS, Feed, data_lines, file_layouts, quarantined_lines
from levy.sources.files import read_delivery_folder
from levy.sources.lookups import Lookups, RawLookups, broadcast_if_small
from levy.plans.feed_sql import FEED_CTES

log = logging.getLogger(__name__)

TAXES_COLUMNS = (
    "row_id", "file_name", "line_no", "batch_no", "record_id", "tax_year", "category", "tier",
    "quantity", "rate", "floor_amount", "cap_amount", "tax",
)
TABLE_NAME = "taxes"
#: Line numbers of one file that a task of a run into the ledger sorts together.  Such a run sorts
#: lines with all their fields, so a long file is dealt into more pieces than for most reports.
RUN_BUCKET_SPAN = 1 << 18


def uuid_text(hex_digest):
    """Format the first 32 hex digits of a digest as a UUID-shaped id."""
    h = hex_digest
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def assessed_lines(lines: DataFrame, lookups: Lookups, batch_size: int = 1000) -> DataFrame:
    """Readings of parsed lines, assessed, with batch_no and a stable row_id."""
    return assess(readings_of(lines), lookups).withColumn(
        "batch_no", batch_number(F.col("row_index"), batch_size)
    ).withColumn("row_id", uuid_text(stable_row_id(F.col("file_name"), F.col("row_index"))))


def _fingerprint(columns: Sequence[str]) -> Column:
    """Sum of the rows' hashes: the same in any order, another one when a value changes or moves to another row."""
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])  # a null alone leaves a hash as it is
    return F.sum(row.cast("decimal(20,0)"))


def audit_rows(taxes: DataFrame, content: Sequence[str] = ()) -> DataFrame:
    """One row per written (file, batch): row count and sum of rounded taxes (null adds 0).

    With ``content`` also a ``fingerprint`` of the values in these columns.
    """
    return taxes.groupBy("file_name", "batch_no").agg(
        F.lit(TABLE_NAME).alias("table_name"),
        F.count(F.lit(1)).alias("count_records"),
        F.coalesce(F.sum("tax"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("sum_calculated_tax"),
        *([_fingerprint(content).alias("fingerprint")] if content else []),
    )


def recount(taxes: DataFrame, audit: DataFrame) -> DataFrame:
    """Each stored batch against its audit row: file_name, batch_no, finding, count_records, sum_calculated_tax.

    ``finding`` is 'agrees', or the first of 'no rows', 'no audit', 'count',
    'sum' and 'content' that applies; the figures are those of the rows, or
    of the audit where there are none.  A batch recorded twice gives two rows.
    """
    rows, noted = audit_rows(taxes, TAXES_COLUMNS).alias("r"), audit.alias("a")
    keys = ["file_name", "batch_no"]
    differs = {c: ~F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("count_records", "sum_calculated_tax", "fingerprint")}
    finding = (
        F.when(F.col("r.table_name").isNull(), "no rows").when(F.col("a.table_name").isNull(), "no audit")
        .when(differs["count_records"], "count").when(differs["sum_calculated_tax"], "sum")
        .when(differs["fingerprint"], "content").otherwise("agrees")
    )
    return rows.join(noted, keys, "full").select(
        *keys, finding.alias("finding"),
        *[F.coalesce(f"r.{c}", f"a.{c}").alias(c) for c in ("count_records", "sum_calculated_tax")],
    )


def assessment_tables(feed: Feed, lookups: Lookups, scratch: str, batch_size: int = 1000) -> dict:
    """Everything that a run stores about the input files of ``feed``, for :meth:`CommittedTables.write`.

    The parsed lines are written once to the new folder ``scratch``, so every
    table reuses them instead of reparsing; the audit is computed from the
    taxes as they are stored.
    """
    data_lines(feed.feed_files, feed.feed_lines).select(*RUN_LINE_COLUMNS).write.parquet(scratch)
    lines = feed.feed_files.sparkSession.read.parquet(scratch)
    rows = fit_to_ledger(assessed_lines(lines, lookups, batch_size))
    return {
        "ingest_status": ingest_status_of(file_layouts(feed.feed_files, feed.feed_lines), lines),
        "quarantine": quarantined_lines(lines),
        "overflow": overflowing(rows),
        "taxes": rows.filter("storable").select(
            *[c for c in TAXES_COLUMNS if c not in ("quantity", "tax")],
            F.col("consumo").alias("quantity"), F.col("tax_calculada").alias("tax"),
            "landed_at", "row_index", "tarifa_sobre_consumo", "minimo", "maximo",
        ),
        "audit": lambda written: audit_rows(written["taxes"], TAXES_COLUMNS),
    }


@dataclass
class RunResult:
    out_dir: str
    taxes: DataFrame
    audit: DataFrame
    status: DataFrame
    quarantine: DataFrame
    overflow: DataFrame
    statistics: DataFrame


def run_assessment(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    policy: Policy = CORRECTED,
    batch_size: int = 1000,
    run_id: str = "full",
    feed: Feed | None = None,
) -> RunResult:
    """Assess every input file of ``tables_dir`` and write the results under ``out_dir``.

    With ``feed`` only the lookups are read from ``tables_dir``.

    All outputs of a run are committed together under ``run_id``: running
    again into the same folder finds the commit and writes nothing, and a
    run cut off before its commit leaves only an unread scratch folder and
    is redone in full.
    """
    store = CommittedTables(spark, f"{out_dir}/committed")
    batch = f"r{run_id}"
    if not store.is_committed(batch):
        lookups = lookups_for(spark, tables_dir, policy)
        scratch = f"{out_dir}/scratch-{uuid.uuid4().hex[:12]}"
        store.write(batch, assessment_tables(feed or Feed.read(spark, tables_dir), lookups, scratch, batch_size))
    stored = store.read("taxes")
    return RunResult(
        out_dir=out_dir,
        taxes=stored,
        audit=store.read("audit"),
        status=store.read("ingest_status"),
        quarantine=store.read("quarantine"),
        overflow=store.read("overflow"),
        statistics=summary_statistics_of(stored, "tax"),
    )


def run_delivery(spark: SparkSession, root: str, out_dir: str, policy: Policy = CORRECTED) -> RunResult:
    """Whole run over delivered files: text files in ``incoming`` and the three CSV sheets below ``root``.

    The files' lines are stored once before anything else, so that every
    later step works on the same rows even if new files arrive meanwhile.
    """
    tables_dir = f"{out_dir}/delivered-{uuid.uuid4().hex[:12]}"
    RawLookups.read_sheets(spark, root).write(tables_dir)
    feed = read_delivery_folder(spark, root, INPUT_FOLDER, INPUT_SUFFIX)
    return run_assessment(spark, tables_dir, out_dir, policy, feed=feed)


def tax_run_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole corrected run into a fresh folder; returns the written taxes table."""
    result = run_assessment(spark, tables_dir, fresh_dir(spark, "tax-run"), CORRECTED)
    log.info("run statistics: %s", result.statistics.collect())
    return result.taxes.select(*TAXES_COLUMNS)


def run_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, average, sum, minimum and maximum over the taxes a corrected run wrote."""
    result = run_assessment(spark, tables_dir, fresh_dir(spark, "tax-run"), CORRECTED)
    return result.statistics


def load_with_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the taxes and then their audit; returns the audit as stored."""
    result = run_assessment(spark, tables_dir, fresh_dir(spark, "load"), CORRECTED)
    return result.audit.select("file_name", "batch_no", "table_name", "count_records", "sum_calculated_tax")


def recount_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a run, then counts every batch again and compares it with its audit row, content included."""
    result = run_assessment(spark, tables_dir, fresh_dir(spark, "recount"), CORRECTED)
    return recount(result.taxes, result.audit)


def ledger_form(fitted: DataFrame, *more: str) -> DataFrame:
    """Fitted assessed rows under the ledger's names and stored types (plus file, line, batch and the columns ``more``)."""
    return fitted.select(
        F.col("row_id").alias("id"), F.col("record_id").alias("registro_id"), F.col("tax_year").alias("anio"),
        F.col("category").alias("destino"), F.col("tier").alias("estrato"), "consumo", "tax_calculada",
        "tarifa_sobre_consumo", "minimo", "maximo", "file_name", "line_no", "batch_no", "landed_at", *more,
    )


def as_written_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading assessed under the original rules and fitted to the stored types; ``storable`` says which rows fit."""
    lookups = lookups_for(spark, tables_dir, AS_WRITTEN)
    feed = Feed.read(spark, tables_dir)
    return fit_to_ledger(assessed_lines(data_lines(feed.feed_files, feed.feed_lines, RUN_BUCKET_SPAN), lookups))


def as_written_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a run under the original rules stores, in ledger form, without writing them."""
    return ledger_form(as_written_assessment(spark, tables_dir).filter("storable"))


def next_audit_rows(audit: DataFrame, start_after: int) -> DataFrame:
    """Audit rows in the stored audit form with ids after ``start_after``.

    Ids follow (file, batch) order; the numbering is a distributed rank, so
    no single task sees all batches.
    """
    ranked = rank_within(audit, [], ["file_name", "batch_no"])
    return ranked.select(
        (F.lit(start_after) + F.col("rank0") + 1).cast("long").alias("id"),
        F.lit(TABLE_NAME).alias("table_name"),
        F.col("count_records").cast("int").alias("count_records"),
        F.col("sum_calculated_tax").cast("double").alias("sum_calculated_tax"),
        F.current_timestamp().alias("timestamp"),
        "file_name", "batch_no",
    )


def _audit_start(spark: SparkSession, audit_root: str, run_id: str) -> tuple[int, bool]:
    """(the audit id after which the run's own ids begin, whether the run was begun before)."""
    notes = f"{audit_root.rstrip('/')}/_runs"
    try:
        known = spark.read.parquet(notes).filter(F.col("run_id") == run_id).agg(F.min("top").alias("top")).first()["top"]
    except AnalysisException as error:
        if not is_missing(error):
            raise
        known = None
    if known is not None:
        return known, True
    top = read_latest(spark, audit_root).agg(F.max("id").alias("m")).first()["m"] or 0
    append(spark.createDataFrame([(run_id, top)], "run_id string, top long").coalesce(1), notes)
    return top, False


def append_run_to_ledger(
    spark: SparkSession, tables_dir: str, ledger_root: str, audit_root: str, run_id: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Run under the original rules, appending rows to the ledger and batches to the audit.

    Both targets are versioned tables; rows go into their newest version as
    new files.  Returns the appended rows with file, line and batch.

    Row ids are those of the run: another run over the same files gets new
    ones, a retry with the same ``run_id`` the same.  The run notes down where
    its audit ids begin before it writes anything.  A retry finds the note and
    adds only what is missing, so a run that was cut off between rows and
    audit can be finished, and one that was complete changes nothing.

    Values too large to store are not appended but listed in ``overflow``
    below ``reports_dir`` (a new folder by default); ``statistics`` there sums
    up the ledger after the run.
    """
    run_id = run_id or uuid.uuid4().hex
    reports_dir = reports_dir or fresh_dir(spark, "ledger-reports")
    staged = fresh_dir(spark, "ledger-append")
    of_run = uuid_text(F.md5(F.concat_ws("|", F.lit(run_id), "id")))
    checked = ("quantity", "tax", "storable")
    # Stored once, with the ids and only the columns that the steps below read.
    rows = ledger_form(as_written_assessment(spark, tables_dir), *checked).withColumn("id", of_run).drop("landed_at")
    rows.write.mode("errorifexists").parquet(staged)
    fitted = spark.read.schema(rows.schema).parquet(staged)
    overflowing(fitted.filter("not storable")).write.parquet(f"{reports_dir}/overflow")
    written = fitted.filter("storable").drop(*checked)
    top, is_retry = _audit_start(spark, audit_root, run_id)
    batches = audit_rows(written.withColumnRenamed("tax_calculada", "tax"))
    audit = next_audit_rows(batches, top).select("id", "table_name", "count_records", "sum_calculated_tax", "timestamp")
    for rows, root in ((written.select(*LEDGER_COLUMNS), ledger_root), (audit, audit_root)):
        if is_retry:
            rows = rows.join(read_latest(spark, root).select("id"), "id", "left_anti").select(*rows.columns)
            rows = materialize(rows)  # the table that is read here is about to grow
        append_to_latest(rows, spark, root)
    summary_statistics_of(read_latest(spark, ledger_root)).write.parquet(f"{reports_dir}/statistics")
    log.info("overflowing values and statistics of the run are in %s", reports_dir)
    return written


def print_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics over the ledger as it stands after a run under the original rules."""
    stored = read_ledger(spark, tables_dir).select(*LEDGER_COLUMNS)
    new = as_written_rows(spark, tables_dir).select(*LEDGER_COLUMNS)
    return summary_statistics_of(stored.unionByName(new))


def merge_into_ledger(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Ledger with ``new_rows`` merged in, one row per record key.

    For a key present among the new rows, the reading from the latest landed
    file (then highest line number) wins and the ledger's rows for it are dropped; a
    key only in the ledger keeps its row with the smallest id.  Null, empty
    and placeholder ids are never merged.  Both tables meet in one shuffle; its
    max and min over structs are partial aggregations that stay cheap for a hot key.
    """
    cols = list(LEDGER_COLUMNS)
    usable = F.coalesce(is_mergeable_key(F.col("_key")), F.lit(False))
    new = new_rows.withColumn("_key", record_key(F.col("registro_id"))).withColumn("_usable", usable)
    old = ledger.withColumn("_key", record_key(F.col("registro_id"))).withColumn("_usable", usable)
    fed = new.filter("_usable").select("_key", F.struct("landed_at", "line_no", "file_name", *cols).alias("fed"))
    kept = old.filter("_usable").select("_key", F.struct(*cols).alias("kept"))
    by_key = fed.unionByName(kept, allowMissingColumns=True).groupBy("_key").agg(
        F.max("fed").alias("fed"), F.min("kept").alias("kept")
    )
    is_fed = F.col("fed").isNotNull()
    merged = by_key.select(
        *[F.when(is_fed, F.col(f"fed.{c}")).otherwise(F.col(f"kept.{c}")).alias(c) for c in cols],
        F.when(is_fed, F.lit("feed")).otherwise(F.lit("ledger")).alias("origin"),
    )
    # Rows without a usable key are all kept.  Their ids are stable, so a
    # rerun recognises the ones already stored: those are not added twice
    # and keep the origin 'feed'.
    loose = new.filter("not _usable").select("id", F.struct(*cols).alias("fed"))
    stored_ids = old.select("id", F.lit(True).alias("_stored"), F.when(~F.col("_usable"), F.struct(*cols)).alias("kept"))
    matched = loose.join(stored_ids, "id", "full").filter("_stored is null or kept is not null")
    row = F.coalesce("kept", "fed")
    return merged.unionByName(matched.select(
        *[row[c].alias(c) for c in cols], F.when(is_fed, F.lit("feed")).otherwise(F.lit("ledger")).alias("origin")
    ))


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this feed's assessments into the ledger and write the merged ledger."""
    new_rows = stored(as_written_rows(spark, tables_dir))  # the merge reads them twice
    merged = merge_into_ledger(read_ledger(spark, tables_dir), new_rows)
    root = fresh_dir(spark, "merged-ledger")
    write_version(merged, root)
    return read_latest(spark, root)


def fit_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original-rule assessments rounded to the stored types, flagging overflow."""
    rows = fit_to_ledger(assessed(spark, tables_dir, AS_WRITTEN))
    return rows.select(
        "file_name", "line_no", "consumo", "tax_calculada", "tarifa_sobre_consumo", "minimo", "maximo", "fits"
    )


def overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose quantity or tax cannot be stored in decimal(10,2)."""
    return overflowing(assessed(spark, tables_dir, CORRECTED))


def row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random UUIDs for every assessed row: how many rows and how many distinct ids."""
    ids = assessed(spark, tables_dir, CORRECTED).select(F.expr("uuid()").alias("id"))
    return ids.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_distinct"))


def stable_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An id per reading that depends only on its file and position."""
    from levy.plans.context import feed_readings

    rows = feed_readings(spark, tables_dir)
    return rows.select("file_name", "line_no", uuid_text(stable_row_id(F.col("file_name"), F.col("row_index"))).alias("row_id"))


EXPORT_SCHEMA = (
    "file_name string, line_no bigint, record_id string, tier int, quantity decimal(18,2), rate decimal(9,6), "
    "floor_amount decimal(18,2), cap_amount decimal(18,2), tax decimal(18,2), tax_year int, category string"
)


def export_by_year_category(rows: DataFrame, root: str, rows_per_file: int = 1_000_000) -> str:
    """Write assessed rows as a new version laid out by tax_year and trimmed category, in files of even size.

    Each year and category is dealt into as many pieces as its number of rows
    asks for, three quarters of ``rows_per_file`` each, so that chance never
    fills one up.  Large groups are thus written by many tasks and small ones
    by one; no file exceeds ``rows_per_file``.
    """
    groups = ["tax_year", "category"]
    category = F.nullif(F.trim(F.col("category")), F.lit(""))
    out = materialize(rows.withColumn("category", category).select(*[c.split()[0] for c in EXPORT_SCHEMA.split(", ")]))
    pieces = out.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / F.lit(0.75 * rows_per_file)).alias("_pieces"))
    dealt = join_null_safe(out, broadcast_if_small(pieces), groups)
    laid_out = dealt.repartition(*groups, F.pmod(F.xxhash64("file_name", "line_no"), F.col("_pieces"))).drop("_pieces")
    return write_version(laid_out, root, groups, rows_per_file)


def read_export(spark: SparkSession, root: str) -> DataFrame:
    from levy.operators.sinks import VERSION_COLUMN, latest_version

    version = latest_version(spark, root)
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{root.rstrip('/')}/{VERSION_COLUMN}={version}")


def export_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed taxes written by year and category (twice: the rerun replaces), read back."""
    from levy.operators.assess import ASSESSED_COLUMNS

    rows = assessed(spark, tables_dir, CORRECTED).select(*ASSESSED_COLUMNS)
    root = fresh_dir(spark, "export")
    export_by_year_category(rows, root)
    export_by_year_category(rows, root)
    return read_export(spark, root).select(*ASSESSED_COLUMNS)


def export_sized(spark: SparkSession, tables_dir: str, rows_per_file: int = 10_000) -> DataFrame:
    """Rows, tax and files of each year and category, as found in the exported files."""
    from levy.operators.assess import ASSESSED_COLUMNS

    root = fresh_dir(spark, "sized-export")
    export_by_year_category(assessed(spark, tables_dir, CORRECTED).select(*ASSESSED_COLUMNS), root, rows_per_file)
    files = read_export(spark, root).groupBy("tax_year", "category", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tax").alias("tax")
    )
    return files.groupBy("tax_year", "category").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum("tax"), F.lit(0)).cast("decimal(28,2)").alias("total_tax"),
        F.count(F.lit(1)).alias("n_files"),
        F.max("n").alias("largest_file"),
    )


# Reference SQL (DuckDB) for the jobs above; see levy.plans.feed_sql.
_STORABLE = "(quantity IS NULL OR TRY_CAST(quantity AS DECIMAL(10,2)) IS NOT NULL) AND (tax IS NULL OR TRY_CAST(tax AS DECIMAL(10,2)) IS NOT NULL)"
FIT_SCHEMA_SQL = FEED_CTES + """
SELECT file_name, line_no, TRY_CAST(quantity AS DECIMAL(10,2)) AS consumo, TRY_CAST(tax AS DECIMAL(10,2)) AS tax_calculada,
       TRY_CAST(round(rate, 3) AS DECIMAL(4,3)) AS tarifa_sobre_consumo,
       TRY_CAST(round(floor_amount, 1) AS DECIMAL(12,1)) AS minimo, CAST(cap_amount AS DOUBLE) AS maximo,
       (quantity IS NULL OR TRY_CAST(quantity AS DECIMAL(10,2)) IS NOT NULL)
       AND (tax IS NULL OR TRY_CAST(tax AS DECIMAL(10,2)) IS NOT NULL)
       AND (rate IS NULL OR TRY_CAST(round(rate, 3) AS DECIMAL(4,3)) IS NOT NULL)
       AND (floor_amount IS NULL OR TRY_CAST(round(floor_amount, 1) AS DECIMAL(12,1)) IS NOT NULL) AS fits
FROM assessed_as_written
"""
OVERFLOW_REPORT_SQL = FEED_CTES + """
SELECT file_name, line_no, 'quantity' AS "column", CAST(quantity AS DECIMAL(18,2)) AS value
FROM assessed_corrected WHERE abs(quantity) >= 100000000
UNION ALL
SELECT file_name, line_no, 'tax', CAST(tax AS DECIMAL(18,2)) FROM assessed_corrected WHERE abs(tax) >= 100000000
"""
LOAD_WITH_AUDIT_SQL = FEED_CTES + f"""
SELECT file_name, batch_no, 'taxes' AS table_name, CAST(count(*) AS BIGINT) AS count_records,
       CAST(coalesce(sum(CAST(tax AS DECIMAL(10,2))), 0) AS DECIMAL(20,2)) AS sum_calculated_tax
FROM assessed_corrected WHERE {_STORABLE} GROUP BY 1, 2
"""
RECOUNT_BATCHES_SQL = f"SELECT file_name, batch_no, 'agrees' AS finding, count_records, sum_calculated_tax FROM ({LOAD_WITH_AUDIT_SQL})"
PRINT_STATISTICS_SQL = FEED_CTES + f"""
, stored AS (
  SELECT tax_calculada FROM tax_ledger
  UNION ALL SELECT CAST(tax AS DECIMAL(10,2)) FROM assessed_as_written WHERE {_STORABLE})
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(sum(tax_calculada) AS DOUBLE) / nullif(count(tax_calculada), 0) AS avg_tax,
       CAST(sum(tax_calculada) AS DECIMAL(20,2)) AS sum_tax, min(tax_calculada) AS min_tax, max(tax_calculada) AS max_tax
FROM stored
"""
EXPORT_PARTITIONED_SQL = FEED_CTES + """
SELECT file_name, line_no, record_id, tax_year, nullif(trim(category, ' '), '') AS category, tier, quantity, rate,
       floor_amount, cap_amount, tax
FROM assessed_corrected
"""
ROW_ID_SQL = FEED_CTES + "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct FROM assessed_corrected"

EXPORT_SIZED_TOTALS_SQL = FEED_CTES + """
SELECT tax_year, nullif(trim(category, ' '), '') AS category, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS total_tax
FROM assessed_corrected GROUP BY 1, 2
"""
