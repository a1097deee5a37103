"""Jobs that read the lookup sheets and assess readings."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.money import base_tax
from levy.functions.numbers import (
    AMOUNT_TYPE,
    BASE_TYPE,
    RATE_TYPE,
    amount_as_written,
    amount_corrected,
    percent_as_written,
    percent_corrected,
)
from levy.operators.assess import ASSESSED_COLUMNS, with_cap, with_floor, with_rate
from levy.plans.context import assessed, feed_readings, lookups_for
from levy.plans.feed_sql import (
    ASSESSED_COLS,
    FEED_CTES,
    READING_COLS,
    amount_as_written_sql,
    amount_corrected_sql,
    percent_as_written_sql,
    percent_corrected_sql,
)
from levy.policy import AS_WRITTEN, CORRECTED
from levy.sources.lookups import LookupValidationError, RawLookups
from levy.sources.lookups import scan_lookups as scan_lookup_rows

READING_KEY = ("file_name", "line_no", "record_id", "tax_year", "category", "tier", "quantity")


def scan_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of rates, floors and caps as text; an empty sheet is an error."""
    raw = RawLookups.read(spark, tables_dir)
    for name in ("rates", "floors", "caps"):
        if getattr(raw, name).isEmpty():
            raise LookupValidationError(f"empty lookup: {name}")
    return scan_lookup_rows(raw)


def lookup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated corrected sheets, one row per entry; an invalid sheet stops the job with an error."""
    return lookups_for(spark, tables_dir, CORRECTED).as_rows()


def normalize_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rate text read under both rule sets."""
    rates = RawLookups.read(spark, tables_dir).rates
    text = F.col("tarifa_sobre_consumo")
    return rates.select(
        "destino", "estrato", text.alias("text"),
        percent_as_written(text).alias("as_written"), percent_corrected(text).alias("corrected"),
    )


def normalize_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each floor and cap text read under both rule sets."""
    raw = RawLookups.read(spark, tables_dir)
    floors = raw.floors.select(
        F.lit("floors").alias("lookup"), "anio", F.lit(None).cast("string").alias("destino"),
        F.col("minimo").alias("text"),
    )
    caps = raw.caps.select(F.lit("caps").alias("lookup"), "anio", "destino", F.col("maximo").alias("text"))
    both = floors.unionByName(caps)
    return both.select(
        "lookup", "anio", "destino", "text",
        amount_as_written(F.col("text")).alias("as_written"), amount_corrected(F.col("text")).alias("corrected"),
    )


def join_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the corrected rate of their category and tier (null when none)."""
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    return with_rate(feed_readings(spark, tables_dir), lookups).select(
        *READING_KEY, F.col("rate").cast(RATE_TYPE)
    )


def join_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the floor of their exact year (null when none)."""
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    return with_floor(feed_readings(spark, tables_dir), lookups).select(
        *READING_KEY, F.col("floor_amount").cast(AMOUNT_TYPE)
    )


def join_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the cap of their year and category (null when none)."""
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    return with_cap(feed_readings(spark, tables_dir), lookups).select(
        *READING_KEY, F.col("cap_amount").cast(AMOUNT_TYPE)
    )


def apply_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbounded base tax, rate x quantity, exact; a missing rate counts as 0."""
    lookups = lookups_for(spark, tables_dir, CORRECTED)
    rated = with_rate(feed_readings(spark, tables_dir), lookups)
    rate = F.coalesce(F.col("rate"), F.lit(0).cast(RATE_TYPE)).cast(RATE_TYPE)
    return rated.select("file_name", "line_no", rate.alias("rate"), "quantity").withColumn(
        "base", base_tax(F.col("rate"), F.col("quantity"))
    )


def clamp_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tax bounded by floor then cap, unrounded, with the deciding branch."""
    rows = assessed(spark, tables_dir, CORRECTED)
    return rows.select(
        "file_name", "line_no", F.col("base").cast(BASE_TYPE), "floor_amount", "cap_amount",
        F.col("bounded").cast(BASE_TYPE), "branch",
    )


def assess_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded tax of every reading under the corrected rules."""
    return assessed(spark, tables_dir, CORRECTED).select(*ASSESSED_COLUMNS)


def assess_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded tax of every reading under the original job's value rules."""
    return assessed(spark, tables_dir, AS_WRITTEN).select(*ASSESSED_COLUMNS)


# Reference SQL (DuckDB) for the jobs above; see levy.plans.feed_sql.
SCAN_LOOKUPS_SQL = """
SELECT 'rates' AS lookup, destino, estrato, CAST(NULL AS VARCHAR) AS anio, tarifa_sobre_consumo AS value_text FROM rates
UNION ALL SELECT 'floors', NULL, NULL, anio, minimo FROM floors
UNION ALL SELECT 'caps', destino, NULL, anio, maximo FROM caps
"""
NORMALIZE_PERCENT_SQL = f"""
SELECT destino, estrato, tarifa_sobre_consumo AS text,
       {percent_as_written_sql('tarifa_sobre_consumo')} AS as_written,
       {percent_corrected_sql('tarifa_sobre_consumo')} AS corrected
FROM rates
"""
NORMALIZE_AMOUNT_SQL = f"""
SELECT 'floors' AS lookup, anio, CAST(NULL AS VARCHAR) AS destino, minimo AS text,
       {amount_as_written_sql('minimo')} AS as_written, {amount_corrected_sql('minimo')} AS corrected FROM floors
UNION ALL
SELECT 'caps', anio, destino, maximo, {amount_as_written_sql('maximo')}, {amount_corrected_sql('maximo')} FROM caps
"""
LOOKUP_LOAD_SQL = FEED_CTES + """,
lookup_failures AS (
  SELECT 1 FROM rates_c WHERE tier IS NULL OR rate IS NULL
  UNION ALL SELECT 1 FROM floors_c WHERE tax_year IS NULL OR floor_amount IS NULL
  UNION ALL SELECT 1 FROM caps_c WHERE tax_year IS NULL OR cap_amount IS NULL
  UNION ALL SELECT 1 FROM rates_c GROUP BY category, tier HAVING count(*) > 1
  UNION ALL SELECT 1 FROM floors_c GROUP BY tax_year HAVING count(*) > 1
  UNION ALL SELECT 1 FROM caps_c GROUP BY tax_year, category HAVING count(*) > 1
  UNION ALL SELECT 1 WHERE NOT EXISTS (SELECT 1 FROM rates) OR NOT EXISTS (SELECT 1 FROM floors)
                        OR NOT EXISTS (SELECT 1 FROM caps)
),
loaded AS (
  SELECT 'rates' AS lookup, CAST(NULL AS INTEGER) AS tax_year, category, tier, CAST(rate AS DECIMAL(18,6)) AS value
  FROM rates_c
  UNION ALL SELECT 'floors', tax_year, NULL, NULL, CAST(floor_amount AS DECIMAL(18,6)) FROM floors_c
  UNION ALL SELECT 'caps', tax_year, category, NULL, CAST(cap_amount AS DECIMAL(18,6)) FROM caps_c
)
-- A bad sheet fails the whole load: no rows at all.
SELECT * FROM loaded WHERE NOT EXISTS (SELECT 1 FROM lookup_failures)
"""
JOIN_RATE_SQL = FEED_CTES + f"SELECT {READING_COLS}, CASE WHEN rate_found THEN rate END AS rate FROM assessed_corrected"
JOIN_FLOOR_SQL = FEED_CTES + f"SELECT {READING_COLS}, floor_amount FROM assessed_corrected"
JOIN_CAP_SQL = FEED_CTES + f"SELECT {READING_COLS}, cap_amount FROM assessed_corrected"
APPLY_RATE_SQL = FEED_CTES + "SELECT file_name, line_no, rate, quantity, base FROM assessed_corrected"
CLAMP_BOUNDS_SQL = FEED_CTES + (
    "SELECT file_name, line_no, base, floor_amount, cap_amount, bounded, branch FROM assessed_corrected"
)
ASSESS_CORRECTED_SQL = FEED_CTES + f"SELECT {ASSESSED_COLS} FROM assessed_corrected"
ASSESS_AS_WRITTEN_SQL = FEED_CTES + f"SELECT {ASSESSED_COLS} FROM assessed_as_written"
