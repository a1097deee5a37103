"""Answers to those who deliver files: what became of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.functions.money import fits_decimal
from levy.operators.assess import assess
from levy.operators.ordering import materialize
from levy.plans.context import lookups_for, readings_of
from levy.plans.feed_sql import FEED_CTES
from levy.session import fresh_dir
from levy.sources.feed import Feed, data_lines, file_layouts
from levy.sources.lookups import Lookups, broadcast_if_small

ANSWER_SCHEMA = "line_no bigint, status string, reason string, tax decimal(10,2), file_name string"


def answers(feed: Feed, lookups: Lookups) -> DataFrame:
    """One row per data line of every input file: file_name, line_no, status, reason, tax.

    ``status`` is 'rejected' (the whole file), 'malformed', 'no quantity',
    'too large' to be stored, or 'charged', the only one with a tax.
    """
    lines = materialize(data_lines(feed.feed_files, feed.feed_lines).drop("line", "text", "observacion"))
    read = F.col("accepted") & F.col("problem").isNull()
    taxed = assess(readings_of(lines), lookups)
    fits = fits_decimal(F.col("quantity"), 10, 2) & fits_decimal(F.col("tax"), 10, 2)
    status = F.when(F.col("quantity").isNull(), "no quantity").when(~fits, "too large").otherwise("charged")
    none = F.lit(None)
    charged = taxed.select("file_name", "line_no", status.alias("status"), none.cast("string").alias("reason"), "tax").withColumn(
        "tax", F.when(F.col("status") == "charged", F.col("tax")).try_cast("decimal(10,2)")
    )
    missing = file_layouts(feed.feed_files, feed.feed_lines).select("file_name", "missing")
    refused = lines.filter(~read).join(broadcast_if_small(missing), "file_name").select(
        "file_name", "line_no",
        F.when(F.col("accepted"), "malformed").otherwise("rejected").alias("status"),
        F.when(F.col("accepted"), F.col("problem")).otherwise(F.concat(F.lit("missing column: "), F.col("missing"))).alias("reason"),
        none.cast("decimal(10,2)").alias("tax"),
    )
    return charged.unionByName(refused)


def write_answers(rows: DataFrame, path: str) -> None:
    """One folder of CSV files per input file, in line order; the files of a large one follow each other by name."""
    ordered = rows.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.write.partitionBy("file_name").csv(path, header=True)


def answer_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the answers to all input files, and return them as written."""
    path = fresh_dir(spark, "answers")
    write_answers(answers(Feed.read(spark, tables_dir), lookups_for(spark, tables_dir)), path)
    found = spark.read.schema(ANSWER_SCHEMA).csv(path, header=True)
    return found.select("file_name", "line_no", "status", "reason", "tax")


# Reference SQL (DuckDB); see levy.plans.feed_sql.
ANSWER_DELIVERIES_SQL = FEED_CTES + """
SELECT d.file_name, d.line_no,
       CASE WHEN NOT d.accepted THEN 'rejected' WHEN d.problem IS NOT NULL THEN 'malformed' WHEN a.quantity IS NULL THEN 'no quantity'
            WHEN abs(a.quantity) >= 100000000 OR abs(a.tax) >= 100000000 THEN 'too large' ELSE 'charged' END AS status,
       CASE WHEN NOT d.accepted THEN 'missing column: ' || f.missing ELSE d.problem END AS reason,
       CASE WHEN abs(a.quantity) < 100000000 AND abs(a.tax) < 100000000 THEN a.tax END AS tax
FROM data_lines d JOIN file_layouts f USING (file_name) LEFT JOIN assessed_corrected a USING (file_name, line_no)
"""
