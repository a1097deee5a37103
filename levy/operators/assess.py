"""Attach rate, floor and cap to readings and compute the bounded tax.

Three left equi-joins against validated lookups (broadcast when their size is
proven small) followed by one projection: no shuffle of the readings and no
Python evaluation.  The same functions serve both rule sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levy.functions.money import base_tax, clamp, clamp_branch, to_cents
from levy.functions.numbers import AMOUNT_TYPE, RATE_TYPE
from levy.functions.text import ascii_trim
from levy.sources.lookups import Lookups

ASSESSED_COLUMNS = (
    "file_name", "line_no", "record_id", "tax_year", "category", "tier", "quantity",
    "rate", "floor_amount", "cap_amount", "tax",
)


def _with_key(readings: DataFrame, lookups: Lookups) -> DataFrame:
    key = ascii_trim(F.col("category")) if lookups.policy.trim_keys else F.col("category")
    return readings.withColumn("_category_key", key)


def with_rate(readings: DataFrame, lookups: Lookups) -> DataFrame:
    """Rate by (category, tier); null when no entry matches (a null tier matches nothing)."""
    df = readings if "_category_key" in readings.columns else _with_key(readings, lookups)
    r = lookups.joinable("rates").select(
        F.col("category").alias("_r_category"), F.col("tier").alias("_r_tier"), "rate"
    )
    cond = (df["_category_key"] == r["_r_category"]) & (df["tier"] == r["_r_tier"])
    return df.join(r, cond, "left").drop("_r_category", "_r_tier")


def with_floor(readings: DataFrame, lookups: Lookups) -> DataFrame:
    """Floor of the exact year; no fallback to an earlier year."""
    f = lookups.joinable("floors").select(F.col("tax_year").alias("_f_year"), "floor_amount")
    return readings.join(f, readings["tax_year"] == f["_f_year"], "left").drop("_f_year")


def with_cap(readings: DataFrame, lookups: Lookups) -> DataFrame:
    """Cap of (year, category)."""
    df = readings if "_category_key" in readings.columns else _with_key(readings, lookups)
    c = lookups.joinable("caps").select(
        F.col("tax_year").alias("_c_year"), F.col("category").alias("_c_category"), "cap_amount"
    )
    cond = (df["tax_year"] == c["_c_year"]) & (df["_category_key"] == c["_c_category"])
    return df.join(c, cond, "left").drop("_c_year", "_c_category")


def with_bounds(readings: DataFrame, lookups: Lookups) -> DataFrame:
    """Readings with rate, floor_amount, cap_amount as matched (nulls kept)
    and ``cap_found`` / ``floor_found`` / ``rate_found`` flags."""
    df = with_cap(with_floor(with_rate(_with_key(readings, lookups), lookups), lookups), lookups)
    return (
        df.withColumn("rate_found", F.col("rate").isNotNull())
        .withColumn("floor_found", F.col("floor_amount").isNotNull())
        .withColumn("cap_found", F.col("cap_amount").isNotNull())
        .drop("_category_key")
    )


def assess(readings: DataFrame, lookups: Lookups) -> DataFrame:
    """Bounded tax of every reading.

    Adds rate, floor_amount, cap_amount (the values used), base (exact),
    bounded (unrounded), branch, tax (half-up cents) and the found flags.
    Under the corrected rules a missing rate is 0 and a missing bound is
    null (unbounded); under the original rules all three become 0.
    """
    zero = F.lit(0)
    df = with_bounds(readings, lookups).withColumn(
        "rate", F.coalesce(F.col("rate"), zero.cast(RATE_TYPE)).cast(RATE_TYPE)
    )
    if lookups.policy.missing_bound_is_zero:
        df = df.withColumn("floor_amount", F.coalesce("floor_amount", zero.cast(AMOUNT_TYPE))).withColumn(
            "cap_amount", F.coalesce("cap_amount", zero.cast(AMOUNT_TYPE))
        )
    base = base_tax(F.col("rate"), F.col("quantity"))
    return (
        df.withColumn("floor_amount", F.col("floor_amount").cast(AMOUNT_TYPE))
        .withColumn("cap_amount", F.col("cap_amount").cast(AMOUNT_TYPE))
        .withColumn("base", base)
        .withColumn("bounded", clamp(F.col("base"), F.col("floor_amount"), F.col("cap_amount")))
        .withColumn("branch", clamp_branch(F.col("base"), F.col("floor_amount"), F.col("cap_amount")))
        .withColumn("tax", to_cents(F.col("bounded")))
    )


def assess_both(readings: DataFrame, corrected: Lookups, as_written: Lookups) -> DataFrame:
    """Both rule sets in one pass over the readings (no join of two assessments).

    Adds tax_corrected, branch_corrected, tax_as_written, branch_as_written
    and cap_found_as_written next to the reading columns.
    """
    first = assess(readings, corrected)
    first = first.select(
        *readings.columns,
        F.col("tax").alias("tax_corrected"),
        F.col("branch").alias("branch_corrected"),
    )
    second = assess(first, as_written)
    return second.select(
        *first.columns,
        F.col("tax").alias("tax_as_written"),
        F.col("branch").alias("branch_as_written"),
        F.col("cap_found").alias("cap_found_as_written"),
    )
