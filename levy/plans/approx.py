"""Approximate answers with bounded memory, and random review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.keys import record_key
from levy.operators.assess import ASSESSED_COLUMNS
from levy.plans.context import assessed, feed_readings, trimmed_category
from levy.policy import CORRECTED


def approx_distinct_records(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct record keys per year by HyperLogLog++ (relative error about ``rsd``)."""
    rows = feed_readings(spark, tables_dir).withColumn("record_key", record_key(F.col("record_id")))
    rows = rows.filter(F.col("tax_year").isNotNull() & F.col("record_key").isNotNull() & (F.col("record_key") != ""))
    return rows.groupBy("tax_year").agg(F.approx_count_distinct("record_key", rsd).alias("approx_distinct"))


def approx_tax_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of tax per trimmed category (rank error ≤ n/accuracy)."""
    rows = assessed(spark, tables_dir, CORRECTED).filter(F.col("tax").isNotNull())
    q = F.percentile_approx("tax", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(trimmed_category().alias("category")).agg(q.alias("_q")).select(
        "category",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_frequent_records(
    spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Record keys held by more than ``support`` of all readings, with their counts.

    Counting is a partial aggregation (one row per key per task before the
    shuffle), so a placeholder id held by a third of all readings is cheap;
    counts are exact, which is within any error bound.  Keys below
    ``support - error`` never appear.
    """
    rows = feed_readings(spark, tables_dir)
    total = rows.count()
    keyed = rows.withColumn("record_key", record_key(F.col("record_id"))).filter(
        F.col("record_key").isNotNull() & (F.col("record_key") != "")
    )
    counts = keyed.groupBy("record_key").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.filter(F.col("approx_count") > F.lit(total * (support - error))).select(
        "record_key", "approx_count"
    )


def sample_for_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each assessed reading kept independently with probability ``fraction``."""
    rows = assessed(spark, tables_dir, CORRECTED).select(*ASSESSED_COLUMNS)
    return rows.sample(withReplacement=False, fraction=fraction, seed=seed)
