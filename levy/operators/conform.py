"""Typed readings from parsed text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levy.functions.numbers import exact_quantity, integer_part

READING_COLUMNS = ("file_name", "line_no", "record_id", "tax_year", "category", "tier", "quantity")
BATCH_SIZE = 1000


def conform_readings(parsed: DataFrame) -> DataFrame:
    """record_id as sent; year and tier from decimal text (integer part);
    a missing tier is 0 and a non-numeric one null; quantity exact with at
    most two decimals, else null.  Carries row_index and landed_at along.
    """
    tier = F.when(F.col("estrato").isNull(), F.lit(0)).otherwise(integer_part(F.col("estrato")))
    return parsed.select(
        "file_name",
        "line_no",
        F.col("id").alias("record_id"),
        integer_part(F.col("anio")).alias("tax_year"),
        F.col("destino").alias("category"),
        tier.alias("tier"),
        exact_quantity(F.col("consumo")).alias("quantity"),
        "row_index",
        "landed_at",
    )


def batch_number(row_index, size: int = BATCH_SIZE):
    """Batches of ``size`` data lines per file, numbered from 1."""
    return (F.floor(row_index / F.lit(size)) + 1).cast("int")
