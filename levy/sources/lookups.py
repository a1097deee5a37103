"""The rate, floor and cap sheets: scanning, cleaning and validation.

Lookups are read whole (no row limit) as text and cleaned under a
:class:`~levy.policy.Policy`.  ``load_lookups`` validates them once per run
and fails the run on an empty sheet, a malformed value, a non-numeric key or
a key repeated after cleaning, so a bad cap can never silently mean
"unbounded".  Validation also proves a size bound, which is what allows the
cleaned sheets to be broadcast into the joins.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.numbers import amount, percent
from levy.functions.text import ascii_trim
from levy.policy import Policy
from levy.sources.tables import CAPS, FLOORS, RATES, read_table, table_path

# Sheets up to this many rows are broadcast into the joins; larger ones are
# joined by shuffle.  The bound is checked on every load.
MAX_BROADCAST_ROWS = 200_000

STRICT_INT_PATTERN = r"^-?[0-9]+\z"


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the answer is "too big"; a larger side is left to a shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


class LookupValidationError(ValueError):
    """A lookup sheet is empty, malformed or has repeated keys."""


# Headers of the delivered CSV sheets, in lower case, and the columns they fill.
SHEET_HEADERS = {
    RATES: {"destino": "destino", "estrato": "estrato", "tarifa_sobre_consumo": "tarifa_sobre_consumo"},
    FLOORS: {"año": "anio", "mínimo": "minimo"},
    CAPS: {"año": "anio", "destino": "destino", "máximo": "maximo"},
}


def read_sheet(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One delivered CSV sheet as text, columns found by header whatever their order and case.

    Further columns, a byte-order mark and CRLF line ends don't matter; empty
    fields are null.  A missing column or a sheet without rows raises.
    """
    sheet = spark.read.csv(path, header=True, escape='"')
    headers = [unicodedata.normalize("NFC", h.lstrip("\ufeff").strip(' "').lower()) for h in sheet.columns]
    missing = [h for h in SHEET_HEADERS[name] if h not in headers]
    if missing:
        raise LookupValidationError(f"{name}: missing column {', '.join(missing)}")
    by_position = sheet.toDF(*[f"c{i}" for i in range(len(headers))])
    rows = by_position.select(*[
        F.nullif(F.col(f"c{headers.index(h)}"), F.lit("")).alias(column) for h, column in SHEET_HEADERS[name].items()
    ])
    if rows.isEmpty():
        raise LookupValidationError(f"{name}: no data rows")
    return rows


@dataclass(frozen=True)
class RawLookups:
    rates: DataFrame
    floors: DataFrame
    caps: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "RawLookups":
        return cls(*(read_table(spark, tables_dir, n) for n in (RATES, FLOORS, CAPS)))

    @classmethod
    def read_sheets(cls, spark: SparkSession, folder: str) -> "RawLookups":
        """The delivered ``rates.csv``, ``floors.csv`` and ``caps.csv`` of a folder."""
        return cls(*(read_sheet(spark, n, f"{folder.rstrip('/')}/{n}.csv") for n in (RATES, FLOORS, CAPS)))

    def write(self, tables_dir: str) -> None:
        """Store the sheets as the lookup tables of a feed folder."""
        for name, sheet in ((RATES, self.rates), (FLOORS, self.floors), (CAPS, self.caps)):
            sheet.write.mode("errorifexists").parquet(table_path(tables_dir, name))


def scan_lookups(raw: RawLookups) -> DataFrame:
    """All rows of the three sheets as text, tagged by sheet, repeats kept."""
    s = "string"
    rates = raw.rates.select(
        F.lit("rates").alias("lookup"), F.col("destino").cast(s), F.col("estrato").cast(s),
        F.lit(None).cast(s).alias("anio"), F.col("tarifa_sobre_consumo").cast(s).alias("value_text"),
    )
    floors = raw.floors.select(
        F.lit("floors").alias("lookup"), F.lit(None).cast(s).alias("destino"), F.lit(None).cast(s).alias("estrato"),
        F.col("anio").cast(s), F.col("minimo").cast(s).alias("value_text"),
    )
    caps = raw.caps.select(
        F.lit("caps").alias("lookup"), F.col("destino").cast(s), F.lit(None).cast(s).alias("estrato"),
        F.col("anio").cast(s), F.col("maximo").cast(s).alias("value_text"),
    )
    return rates.unionByName(floors).unionByName(caps)


def _int_key(text: Column, strict: bool) -> Column:
    t = ascii_trim(text)
    if strict:
        return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))
    return t.try_cast("int")


def _category_key(text: Column, policy: Policy) -> Column:
    return ascii_trim(text) if policy.trim_keys else text


def clean_rates(rates: DataFrame, policy: Policy) -> DataFrame:
    """category, tier (null estrato is 0), rate, and a per-row problem text."""
    tier = F.when(F.col("estrato").isNull(), F.lit(0)).otherwise(_int_key(F.col("estrato"), policy.strict_formats))
    rate = percent(F.col("tarifa_sobre_consumo"), policy.strict_formats)
    problem = F.when(tier.isNull(), F.lit("tier is not a number"))
    if policy.strict_formats:
        problem = problem.when(rate.isNull(), F.lit("malformed rate"))
    return rates.select(
        _category_key(F.col("destino"), policy).alias("category"),
        tier.alias("tier"),
        rate.alias("rate"),
        F.col("tarifa_sobre_consumo").alias("value_text"),
        problem.alias("problem"),
    )


def clean_floors(floors: DataFrame, policy: Policy) -> DataFrame:
    year = _int_key(F.col("anio"), policy.strict_formats)
    value = amount(F.col("minimo"), policy.strict_formats)
    problem = F.when(year.isNull(), F.lit("year is not a number"))
    if policy.strict_formats:
        problem = problem.when(value.isNull(), F.lit("malformed amount"))
    return floors.select(
        year.alias("tax_year"), value.alias("floor_amount"), F.col("minimo").alias("value_text"),
        problem.alias("problem"),
    )


def clean_caps(caps: DataFrame, policy: Policy) -> DataFrame:
    year = _int_key(F.col("anio"), policy.strict_formats)
    value = amount(F.col("maximo"), policy.strict_formats)
    problem = F.when(year.isNull(), F.lit("year is not a number"))
    if policy.strict_formats:
        problem = problem.when(value.isNull(), F.lit("malformed amount"))
    return caps.select(
        year.alias("tax_year"), _category_key(F.col("destino"), policy).alias("category"),
        value.alias("cap_amount"), F.col("maximo").alias("value_text"), problem.alias("problem"),
    )


@dataclass(frozen=True)
class Lookups:
    """Cleaned, validated sheets and their proven row counts."""

    policy: Policy
    rates: DataFrame  # category, tier, rate
    floors: DataFrame  # tax_year, floor_amount
    caps: DataFrame  # tax_year, category, cap_amount
    rows: dict

    def joinable(self, name: str) -> DataFrame:
        """The sheet, marked for broadcast when its checked size allows it."""
        df = getattr(self, name)
        return F.broadcast(df) if self.rows[name] <= MAX_BROADCAST_ROWS else df

    def as_rows(self) -> DataFrame:
        """One row per entry: lookup, tax_year, category, tier, value decimal(18,6)."""
        v = "decimal(18,6)"
        rates = self.rates.select(
            F.lit("rates").alias("lookup"), F.lit(None).cast("int").alias("tax_year"), "category", "tier",
            F.col("rate").cast(v).alias("value"),
        )
        floors = self.floors.select(
            F.lit("floors").alias("lookup"), "tax_year", F.lit(None).cast("string").alias("category"),
            F.lit(None).cast("int").alias("tier"), F.col("floor_amount").cast(v).alias("value"),
        )
        caps = self.caps.select(
            F.lit("caps").alias("lookup"), "tax_year", "category", F.lit(None).cast("int").alias("tier"),
            F.col("cap_amount").cast(v).alias("value"),
        )
        return rates.unionByName(floors).unionByName(caps)


_KEYS = {"rates": ("category", "tier"), "floors": ("tax_year",), "caps": ("tax_year", "category")}


def lookup_problems(cleaned: dict) -> DataFrame:
    """Rows describing every problem: bad values or keys, and repeated keys."""
    parts = []
    for name, df in cleaned.items():
        keys = _KEYS[name]
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys])
        parts.append(
            df.filter(F.col("problem").isNotNull()).select(
                F.lit(name).alias("lookup"), key_text.alias("key"), "problem"
            )
        )
        parts.append(
            df.groupBy(*keys).count().filter(F.col("count") > 1).select(
                F.lit(name).alias("lookup"), key_text.alias("key"), F.lit("repeated key").alias("problem")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_lookups(raw: RawLookups, policy: Policy) -> Lookups:
    """Clean and validate the three sheets once; raise on any problem."""
    cleaned = {
        "rates": clean_rates(raw.rates, policy),
        "floors": clean_floors(raw.floors, policy),
        "caps": clean_caps(raw.caps, policy),
    }
    sizes = scan_lookups(raw).groupBy("lookup").agg(F.count(F.lit(1)).alias("n")).select(
        "lookup", F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("problem"), "n"
    )
    # One row per sheet and kind of problem, however many entries have it.
    found = lookup_problems(cleaned).groupBy("lookup", "problem").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("n")
    )
    report = sizes.unionByName(found).collect()
    counts = {r["lookup"]: r["n"] for r in report if r["problem"] is None}
    problems = [r for r in report if r["problem"] is not None]
    empty = [n for n in _KEYS if counts.get(n, 0) == 0]
    if empty:
        raise LookupValidationError(f"empty lookup: {', '.join(empty)}")
    if problems:
        listed = "; ".join(f"{p['lookup']}: {p['problem']} ({p['n']} times, such as [{p['key']}])" for p in problems)
        raise LookupValidationError(f"invalid lookups under '{policy.name}' rules: {listed}")
    return Lookups(
        policy=policy,
        rates=cleaned["rates"].select("category", "tier", "rate"),
        floors=cleaned["floors"].select("tax_year", "floor_amount"),
        caps=cleaned["caps"].select("tax_year", "category", "cap_amount"),
        rows=counts,
    )
