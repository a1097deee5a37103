"""Shared building blocks of the jobs: parsed feed, readings, lookups, assessments.

Every job takes the Spark session and the folder holding the feed tables and
builds one lazy plan; nothing here runs an action except lookup validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.operators.assess import assess
from levy.operators.conform import batch_number, conform_readings
from levy.policy import CORRECTED, Policy
from levy.sources.feed import Feed, data_lines, parsed_fields
from levy.sources.lookups import Lookups, RawLookups, load_lookups


def feed_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed.read(spark, tables_dir)
    return data_lines(feed.feed_files, feed.feed_lines)


def readings_of(lines: DataFrame) -> DataFrame:
    """Typed readings (plus row_index, landed_at) of parsed data lines."""
    return conform_readings(parsed_fields(lines))


def feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_of(feed_data_lines(spark, tables_dir))


def lookups_for(spark: SparkSession, tables_dir: str, policy: Policy = CORRECTED) -> Lookups:
    return load_lookups(RawLookups.read(spark, tables_dir), policy)


def assessed(spark: SparkSession, tables_dir: str, policy: Policy = CORRECTED) -> DataFrame:
    """Every reading assessed under ``policy``, with batch_no."""
    lookups = lookups_for(spark, tables_dir, policy)
    return assess(feed_readings(spark, tables_dir), lookups).withColumn("batch_no", batch_number(F.col("row_index")))


def trimmed_category(col: str = "category"):
    """Report grouping key: category trimmed of ASCII spaces, case kept."""
    return F.trim(F.col(col))
