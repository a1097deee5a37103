"""Jobs over what earlier runs stored: the taxes ledger and its audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.money import base_tax, clamp, to_cents
from levy.functions.numbers import RATE_TYPE
from levy.operators.assess import assess
from levy.operators.ordering import rank_within
from levy.plans.context import lookups_for
from levy.plans.feed_sql import FEED_CTES, percent_as_written_sql
from levy.policy import AS_WRITTEN, CORRECTED
from levy.sources.lookups import RawLookups, broadcast_if_small, clean_rates
from levy.sources.tables import AUDIT_BATCHES, LEDGER_BACKUP, LEDGER_BATCHES, LOAD_AUDIT, TAX_LEDGER, read_table

LEDGER_COLUMNS = (
    "id", "registro_id", "anio", "destino", "estrato", "consumo", "tax_calculada",
    "tarifa_sobre_consumo", "minimo", "maximo",
)
VALUE_COLUMNS = LEDGER_COLUMNS[2:]


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAX_LEDGER)


def scan_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ledger row, exactly as stored."""
    return read_ledger(spark, tables_dir).select(*LEDGER_COLUMNS)


def summary_statistics_of(ledger: DataFrame, tax: str = "tax_calculada") -> DataFrame:
    """Count of all rows; sum, min, max and mean of the non-null taxes."""
    t = F.col(tax)
    return ledger.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(t).cast("decimal(20,2)").alias("sum_tax"),
        F.count(t).alias("_n"),
        F.min(t).cast("decimal(10,2)").alias("min_tax"),
        F.max(t).cast("decimal(10,2)").alias("max_tax"),
    ).select(
        "total_rows",
        (F.col("sum_tax").cast("double") / F.nullif(F.col("_n"), F.lit(0)).cast("double")).alias("avg_tax"),
        "sum_tax", "min_tax", "max_tax",
    )


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, average, sum, minimum and maximum of the stored taxes."""
    return summary_statistics_of(read_ledger(spark, tables_dir))


def ledger_rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids stored more than once, with how many distinct versions they have."""
    ledger = read_ledger(spark, tables_dir).filter(F.col("registro_id").isNotNull())
    return (
        ledger.groupBy("registro_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*VALUE_COLUMNS)).alias("n_versions"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """First stored row (smallest id) per record id; rows without a record id are kept.

    A min over a struct pre-reduces inside each task, so a record stored a
    million times costs one row per task in the shuffle.
    """
    keyed = ledger.filter(F.col("registro_id").isNotNull())
    first = keyed.groupBy("registro_id").agg(F.min(F.struct("id", *[c for c in LEDGER_COLUMNS if c != "id"])).alias("r"))
    kept = first.select("r.*").select(*LEDGER_COLUMNS)
    return kept.unionByName(ledger.filter(F.col("registro_id").isNull()).select(*LEDGER_COLUMNS))


def ledger_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without rerun duplicates."""
    return dedupe_ledger(read_ledger(spark, tables_dir))


def ledger_totals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored revenue per year and category, as stored and without rerun duplicates."""
    ledger = read_ledger(spark, tables_dir)
    group = ["anio", "destino"]
    totals = ledger.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("registro_id").alias("n_records"),
        F.coalesce(F.sum("tax_calculada"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_tax"),
    )
    firsts = (
        ledger.filter(F.col("registro_id").isNotNull())
        .groupBy(*group, "registro_id")
        .agg(F.min(F.struct("id", "tax_calculada")).alias("r"))
        .select(*group, F.col("r.tax_calculada").alias("tax_calculada"))
    )
    unkeyed = ledger.filter(F.col("registro_id").isNull()).select(*group, "tax_calculada")
    deduped = firsts.unionByName(unkeyed).groupBy(*group).agg(
        F.coalesce(F.sum("tax_calculada"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_tax_deduped")
    )
    out = totals.join(
        deduped.withColumnRenamed("anio", "_a").withColumnRenamed("destino", "_d"),
        F.col("anio").eqNullSafe(F.col("_a")) & F.col("destino").eqNullSafe(F.col("_d")),
        "left",
    )
    return out.select(
        *group, "n_rows", "n_records", "total_tax",
        F.coalesce("total_tax_deduped", F.lit(0).cast("decimal(28,2)")).alias("total_tax_deduped"),
    )


def audit_duplicates(spark: SparkSession, tables_dir: str, within_seconds: float = 60.0) -> DataFrame:
    """Audit rows repeating their predecessor (by id) within a short time: retried writes."""
    audit = read_table(spark, tables_dir, LOAD_AUDIT)
    ranked = rank_within(audit, [], ["id"])
    prev = ranked.select(
        (F.col("rank0") + 1).alias("rank0"), F.col("id").alias("previous_id"),
        F.col("table_name").alias("_t"), F.col("count_records").alias("_c"),
        F.col("sum_calculated_tax").alias("_s"), F.col("timestamp").alias("_ts"),
    )
    seconds = (F.unix_micros("timestamp") - F.unix_micros("_ts")).cast("double") / 1e6
    return (
        ranked.join(prev, "rank0")
        .filter(
            F.col("table_name").eqNullSafe(F.col("_t")) & F.col("count_records").eqNullSafe(F.col("_c"))
            & F.col("sum_calculated_tax").eqNullSafe(F.col("_s"))
            & (seconds >= 0) & (seconds <= within_seconds)
        )
        .select("id", "previous_id", "count_records", "sum_calculated_tax", seconds.alias("seconds_apart"))
    )


def audit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger totals against audit totals, in one aggregation over both tables."""
    ledger = read_ledger(spark, tables_dir).select(
        F.lit(1).alias("l_row"), F.col("tax_calculada").cast("decimal(28,2)").alias("l_tax"),
        F.lit(0).alias("a_row"), F.lit(None).cast("long").alias("a_count"), F.lit(None).cast("double").alias("a_tax"),
    )
    audit = read_table(spark, tables_dir, LOAD_AUDIT).select(
        F.lit(0).alias("l_row"), F.lit(None).cast("decimal(28,2)").alias("l_tax"),
        F.lit(1).alias("a_row"), F.col("count_records").cast("long").alias("a_count"),
        F.col("sum_calculated_tax").cast("double").alias("a_tax"),
    )
    both = ledger.unionByName(audit).agg(
        F.sum("l_row").cast("long").alias("ledger_rows"),
        F.coalesce(F.sum("l_tax"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("ledger_tax"),
        F.sum("a_row").cast("long").alias("audit_rows"),
        F.coalesce(F.sum("a_count"), F.lit(0)).cast("long").alias("audit_count"),
        F.coalesce(F.sum("a_tax"), F.lit(0.0)).alias("audit_tax"),
    )
    return both.select(
        "ledger_rows", "ledger_tax", "audit_rows", "audit_count", "audit_tax",
        (F.col("audit_count") - F.col("ledger_rows")).alias("row_gap"),
        (F.col("audit_tax") - F.col("ledger_tax").cast("double")).alias("tax_gap"),
    )


def audit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batches without an audit row, and audit rows that disagree with the ledger rows they count.

    Audit sums are of unrounded taxes, so a sum may differ by one cent per
    row.  A batch recorded twice has each of its audit rows judged alone.
    """
    ledger_links = read_table(spark, tables_dir, LEDGER_BATCHES).filter(F.col("batch_id").isNotNull()).distinct()
    audit_links = read_table(spark, tables_dir, AUDIT_BATCHES).filter(F.col("batch_id").isNotNull()).distinct()
    stored = (
        read_ledger(spark, tables_dir).select(F.col("id").alias("ledger_id"), "tax_calculada")
        .join(ledger_links, "ledger_id")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.coalesce(F.sum("tax_calculada"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("_tax"),
        )
    )
    recorded = (
        read_table(spark, tables_dir, LOAD_AUDIT)
        .select(F.col("id").alias("audit_id"), "count_records", "sum_calculated_tax")
        .join(audit_links, "audit_id")
    )
    both = stored.join(recorded, "batch_id", "full_outer").select(
        F.when(F.col("audit_id").isNull(), "missing").otherwise("differs").alias("kind"), "batch_id", "audit_id",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("ledger_rows"),
        F.coalesce("_tax", F.lit(0).cast("decimal(20,2)")).alias("ledger_tax"),
        "count_records", "sum_calculated_tax",
    )
    apart = F.abs(F.col("sum_calculated_tax") - F.col("ledger_tax").cast("double"))
    agrees = (
        (F.col("count_records") == F.col("ledger_rows")) & ~F.isnan("sum_calculated_tax")
        & (apart <= F.col("ledger_rows") * F.lit(0.01))
    )
    return both.filter((F.col("kind") == "missing") | ~F.coalesce(agrees, F.lit(False)))


def ledger_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose tax does not follow from their stored inputs, or whose
    rate differs from the current sheet read under the original rules."""
    ledger = read_ledger(spark, tables_dir)
    rates = clean_rates(RawLookups.read(spark, tables_dir).rates, AS_WRITTEN).select(
        F.col("category").alias("_c"), F.col("tier").alias("_t"), F.col("rate").alias("_r")
    )
    rates = broadcast_if_small(rates.groupBy("_c", "_t").agg(F.max("_r").alias("_r")))
    base = base_tax(F.col("tarifa_sobre_consumo").cast(RATE_TYPE), F.col("consumo"))
    expected = to_cents(clamp(base, F.col("minimo"), F.col("maximo").cast("decimal(18,2)")))
    tier = F.coalesce(F.col("estrato"), F.lit(0))
    out = (
        ledger.join(rates, (F.col("destino") == F.col("_c")) & (F.col("estrato").isNotNull()) & (tier == F.col("_t")), "left")
        .withColumn("expected_tax", expected)
        .withColumn("sheet_rate", F.coalesce(F.col("_r"), F.lit(0).cast(RATE_TYPE)).cast(RATE_TYPE))
        .withColumn("tax_ok", F.col("tax_calculada").eqNullSafe(F.col("expected_tax")))
        .withColumn("rate_ok", F.col("tarifa_sobre_consumo").eqNullSafe(F.round(F.col("sheet_rate"), 3).cast("decimal(4,3)")))
    )
    return out.filter(~F.col("tax_ok") | ~F.col("rate_ok")).select(
        "id", "registro_id", "tax_calculada", "expected_tax", "tarifa_sobre_consumo", "sheet_rate", "tax_ok", "rate_ok"
    )


def restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored tax next to its value under the corrected rules."""
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    ledger = read_ledger(spark, tables_dir)
    as_readings = ledger.select(
        "id", "registro_id", "tax_calculada",
        F.col("anio").alias("tax_year"), F.col("destino").alias("category"),
        F.col("estrato").alias("tier"), F.col("consumo").cast("decimal(18,2)").alias("quantity"),
    )
    out = assess(as_readings, lookups)
    return out.select(
        "id", "registro_id", "tax_calculada", F.col("tax").alias("corrected_tax"),
        (F.col("tax_calculada") - F.col("tax")).cast("decimal(19,2)").alias("difference"),
    )


def rewrite_deduped(spark: SparkSession, ledger_root: str) -> str:
    """Rewrite a versioned ledger without rerun duplicates, as its new version.

    Earlier versions stay on disk untouched; readers take the newest.
    """
    from levy.operators.sinks import read_latest, write_version

    return write_version(dedupe_ledger(read_latest(spark, ledger_root)), ledger_root)


def backup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that the ledger's backup lacks, has in addition or holds otherwise.

    ``kind`` says what happened since the backup: 'added', 'lost' or 'changed',
    the last with the names of the differing columns in table order.  Nulls
    equal each other.  Rows that agree aren't listed.
    """
    ledger = read_table(spark, tables_dir, TAX_LEDGER).select("id", F.struct(*LEDGER_COLUMNS[1:]).alias("now"))
    backup = read_table(spark, tables_dir, LEDGER_BACKUP).select("id", F.struct(*LEDGER_COLUMNS[1:]).alias("then"))
    different = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}")), F.lit(c)) for c in LEDGER_COLUMNS[1:]]
    both = F.col("now").isNotNull() & F.col("then").isNotNull()
    return (
        ledger.join(backup, "id", "full_outer")
        .withColumn("changed_columns", F.when(both, F.concat_ws(",", *different)))
        .filter(~both | (F.col("changed_columns") != ""))
        .select(
            "id", F.when(both, "changed").when(F.col("now").isNull(), "lost").otherwise("added").alias("kind"), "changed_columns",
            F.col("then.tax_calculada").alias("backup_tax"), F.col("now.tax_calculada").alias("ledger_tax"),
        )
    )


# Reference SQL (DuckDB) for the jobs above.
_LEDGER = "id, registro_id, anio, destino, estrato, consumo, tax_calculada, tarifa_sobre_consumo, minimo, maximo"
SCAN_STORED_SQL = f"SELECT {_LEDGER} FROM tax_ledger"
SUMMARY_STATISTICS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(sum(tax_calculada) AS DOUBLE) / nullif(count(tax_calculada), 0) AS avg_tax,
       CAST(sum(tax_calculada) AS DECIMAL(20,2)) AS sum_tax, min(tax_calculada) AS min_tax, max(tax_calculada) AS max_tax
FROM tax_ledger
"""
LEDGER_RERUN_DUPLICATES_SQL = """
SELECT registro_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (anio, destino, estrato, consumo, tax_calculada, tarifa_sobre_consumo, minimo, maximo)) AS BIGINT)
         AS n_versions,
       min(id) AS first_id
FROM tax_ledger WHERE registro_id IS NOT NULL GROUP BY registro_id HAVING count(*) >= 2
"""
LEDGER_DEDUPE_SQL = f"""
SELECT {_LEDGER} FROM (
  SELECT *, row_number() OVER (PARTITION BY registro_id ORDER BY id) AS rn FROM tax_ledger WHERE registro_id IS NOT NULL)
WHERE rn = 1
UNION ALL SELECT {_LEDGER} FROM tax_ledger WHERE registro_id IS NULL
"""
LEDGER_TOTALS_BY_YEAR_SQL = """
SELECT anio, destino, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT registro_id) AS BIGINT) AS n_records,
       CAST(coalesce(sum(tax_calculada), 0) AS DECIMAL(28,2)) AS total_tax,
       CAST(coalesce(sum(tax_calculada) FILTER (WHERE registro_id IS NULL OR rn = 1), 0) AS DECIMAL(28,2)) AS total_tax_deduped
FROM (SELECT *, row_number() OVER (PARTITION BY anio, destino, registro_id ORDER BY id) AS rn FROM tax_ledger)
GROUP BY anio, destino
"""
AUDIT_DUPLICATES_SQL = """
SELECT id, previous_id, count_records, sum_calculated_tax, seconds_apart FROM (
  SELECT id, count_records, sum_calculated_tax, table_name, "timestamp",
         lag(id) OVER w AS previous_id, lag(table_name) OVER w AS p_table, lag(count_records) OVER w AS p_count,
         lag(sum_calculated_tax) OVER w AS p_sum,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1000000.0 AS seconds_apart
  FROM load_audit WINDOW w AS (ORDER BY id))
WHERE previous_id IS NOT NULL AND table_name IS NOT DISTINCT FROM p_table AND count_records IS NOT DISTINCT FROM p_count
  AND sum_calculated_tax IS NOT DISTINCT FROM p_sum AND seconds_apart >= 0 AND seconds_apart <= 60
"""
AUDIT_RECONCILIATION_SQL = """
WITH l AS (SELECT CAST(count(*) AS BIGINT) AS ledger_rows,
                  CAST(coalesce(sum(tax_calculada), 0) AS DECIMAL(28,2)) AS ledger_tax FROM tax_ledger),
a AS (SELECT CAST(count(*) AS BIGINT) AS audit_rows, CAST(coalesce(sum(count_records), 0) AS BIGINT) AS audit_count,
             coalesce(sum(sum_calculated_tax), 0.0) AS audit_tax FROM load_audit)
SELECT ledger_rows, ledger_tax, audit_rows, audit_count, audit_tax, audit_count - ledger_rows AS row_gap,
       audit_tax - CAST(ledger_tax AS DOUBLE) AS tax_gap
FROM l, a
"""
AUDIT_GAPS_SQL = """
WITH stored AS (
  SELECT b.batch_id, count(*) AS n, CAST(coalesce(sum(l.tax_calculada), 0) AS DECIMAL(20,2)) AS tax
  FROM tax_ledger l JOIN (SELECT DISTINCT ledger_id, batch_id FROM ledger_batches) b ON l.id = b.ledger_id
  WHERE b.batch_id IS NOT NULL GROUP BY b.batch_id),
recorded AS (
  SELECT b.batch_id, a.id AS audit_id, a.count_records, a.sum_calculated_tax
  FROM load_audit a JOIN (SELECT DISTINCT audit_id, batch_id FROM audit_batches) b ON a.id = b.audit_id
  WHERE b.batch_id IS NOT NULL)
SELECT 'missing' AS kind, batch_id, CAST(NULL AS BIGINT) AS audit_id, CAST(n AS BIGINT) AS ledger_rows, tax AS ledger_tax,
       CAST(NULL AS INTEGER) AS count_records, CAST(NULL AS DOUBLE) AS sum_calculated_tax
FROM stored WHERE batch_id NOT IN (SELECT batch_id FROM recorded)
UNION ALL
SELECT 'differs', r.batch_id, r.audit_id, CAST(coalesce(s.n, 0) AS BIGINT), coalesce(s.tax, 0), r.count_records, r.sum_calculated_tax
FROM recorded r LEFT JOIN stored s USING (batch_id)
WHERE r.count_records IS NULL OR r.count_records <> coalesce(s.n, 0)
   OR r.sum_calculated_tax IS NULL OR isnan(r.sum_calculated_tax)
   OR abs(r.sum_calculated_tax - CAST(coalesce(s.tax, 0) AS DOUBLE)) > 0.01 * coalesce(s.n, 0)
"""
LEDGER_RECHECK_SQL = f"""
WITH rates_w AS (
  SELECT destino AS category,
         CASE WHEN estrato IS NULL THEN 0 ELSE TRY_CAST(trim(estrato, ' ') AS INTEGER) END AS tier,
         max({percent_as_written_sql('tarifa_sobre_consumo')}) AS rate
  FROM rates GROUP BY 1, 2),
checked AS (
  SELECT l.id, l.registro_id, l.tax_calculada,
         CAST(round(CASE WHEN CAST(l.tarifa_sobre_consumo AS DECIMAL(9,6)) * CAST(l.consumo AS DECIMAL(20,2)) < l.minimo THEN CAST(l.minimo AS DECIMAL(28,8))
                         WHEN CAST(l.tarifa_sobre_consumo AS DECIMAL(9,6)) * CAST(l.consumo AS DECIMAL(20,2)) > CAST(l.maximo AS DECIMAL(18,2)) THEN CAST(CAST(l.maximo AS DECIMAL(18,2)) AS DECIMAL(28,8))
                         ELSE CAST(CAST(l.tarifa_sobre_consumo AS DECIMAL(9,6)) * CAST(l.consumo AS DECIMAL(20,2)) AS DECIMAL(28,8)) END, 2) AS DECIMAL(18,2)) AS expected_tax,
         l.tarifa_sobre_consumo,
         CAST(coalesce(CASE WHEN l.estrato IS NOT NULL THEN r.rate END, 0) AS DECIMAL(9,6)) AS sheet_rate
  FROM tax_ledger l LEFT JOIN rates_w r ON l.destino = r.category AND l.estrato = r.tier)
SELECT id, registro_id, tax_calculada, expected_tax, tarifa_sobre_consumo, sheet_rate,
       tax_calculada IS NOT DISTINCT FROM expected_tax AS tax_ok,
       tarifa_sobre_consumo IS NOT DISTINCT FROM CAST(round(sheet_rate, 3) AS DECIMAL(4,3)) AS rate_ok
FROM checked
WHERE NOT (tax_calculada IS NOT DISTINCT FROM expected_tax)
   OR NOT (tarifa_sobre_consumo IS NOT DISTINCT FROM CAST(round(sheet_rate, 3) AS DECIMAL(4,3)))
"""
RESTATEMENT_REPORT_SQL = FEED_CTES + """
, restated AS (
  SELECT l.id, l.registro_id, l.tax_calculada,
         CAST(coalesce(rc.rate, 0) AS DECIMAL(9,6)) * CAST(l.consumo AS DECIMAL(20,2)) AS base,
         fc.floor_amount, cc.cap_amount
  FROM tax_ledger l
  LEFT JOIN rates_c rc ON trim(l.destino, ' ') = rc.category AND l.estrato = rc.tier
  LEFT JOIN floors_c fc ON l.anio = fc.tax_year
  LEFT JOIN caps_c cc ON l.anio = cc.tax_year AND trim(l.destino, ' ') = cc.category)
SELECT id, registro_id, tax_calculada,
       CAST(round(CASE WHEN base < floor_amount THEN CAST(floor_amount AS DECIMAL(28,8))
                       WHEN base > cap_amount THEN CAST(cap_amount AS DECIMAL(28,8)) ELSE CAST(base AS DECIMAL(28,8)) END, 2)
            AS DECIMAL(18,2)) AS corrected_tax,
       CAST(tax_calculada - CAST(round(CASE WHEN base < floor_amount THEN CAST(floor_amount AS DECIMAL(28,8))
                       WHEN base > cap_amount THEN CAST(cap_amount AS DECIMAL(28,8)) ELSE CAST(base AS DECIMAL(28,8)) END, 2)
            AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS difference
FROM restated
"""

BACKUP_CHECK_SQL = """
SELECT * FROM (
  SELECT coalesce(l.id, b.id) AS id, CASE WHEN b.id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'lost' ELSE 'changed' END AS kind,
         CASE WHEN b.id IS NOT NULL AND l.id IS NOT NULL THEN concat_ws(',', """ + ", ".join(
    f"CASE WHEN l.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in LEDGER_COLUMNS[1:]
) + """) END AS changed_columns, b.tax_calculada AS backup_tax, l.tax_calculada AS ledger_tax
  FROM tax_ledger l FULL JOIN ledger_backup b ON l.id = b.id)
WHERE changed_columns IS DISTINCT FROM ''
"""
