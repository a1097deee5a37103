"""Jobs over the delivered files: listing, parsing, binding, indexing, batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.operators.conform import READING_COLUMNS, batch_number
from levy.plans.context import feed_data_lines, feed_readings
from levy.plans.feed_sql import FEED_CTES, READING_COLS
from levy.session import fresh_dir
from levy.sources.feed import (
    FIELD_NAMES,
    FREE_TEXT_COLUMN,
    REQUIRED_COLUMNS,
    Feed,
    data_lines,
    file_layouts,
    input_files,
    parsed_fields,
    quarantined_lines,
)

SLICE_FILE = "lecturas_historico_consolidado.txt"


def scan_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input files with arrival time and their number of distinct lines."""
    feed = Feed.read(spark, tables_dir)
    n_lines = feed.feed_lines.groupBy("file_name").agg(F.countDistinct("line_no").alias("n_lines"))
    return (
        input_files(feed.feed_files)
        .join(n_lines, "file_name", "left")
        .select("file_name", "landed_at", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
    )


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of accepted files as named text fields, bound by header name."""
    return parsed_fields(feed_data_lines(spark, tables_dir)).select("file_name", "line_no", *FIELD_NAMES)


def scan_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the six-column quoted layout, free text kept whole."""
    rows = parsed_fields(feed_data_lines(spark, tables_dir))
    return rows.filter(F.col("has_free_text") & (F.col("n_fields") == 6)).select(
        "file_name", "line_no", *FIELD_NAMES, FREE_TEXT_COLUMN
    )


def header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct header among input files, how many files use it, what it lacks."""
    feed = Feed.read(spark, tables_dir)
    return (
        file_layouts(feed.feed_files, feed.feed_lines)
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("n_files"), F.max("missing").alias("missing"))
        .withColumn("accepted", F.col("missing") == "")
    )


def ingest_status_of(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_data"),
        F.count(F.when(F.col("accepted") & F.col("problem").isNull(), 1)).alias("n_readings"),
    )
    n_data = F.coalesce("n_data", F.lit(0)).cast("long")
    n_readings = F.coalesce("n_readings", F.lit(0)).cast("long")
    status = F.when(~F.col("accepted"), "rejected").when(n_data == 0, "empty").otherwise("accepted")
    reason = F.when(~F.col("accepted"), F.concat(F.lit("missing column: "), F.col("missing")))
    return layouts.join(counts, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        reason.alias("reason"),
        n_data.alias("n_data"),
        F.when(F.col("accepted"), n_readings).otherwise(F.lit(0).cast("long")).alias("n_readings"),
        F.when(F.col("accepted"), n_data - n_readings).otherwise(F.lit(0).cast("long")).alias("n_quarantined"),
    )


def ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: accepted, empty or rejected (with the missing columns), and line counts."""
    feed = Feed.read(spark, tables_dir)
    lines = data_lines(feed.feed_files, feed.feed_lines)
    return ingest_status_of(file_layouts(feed.feed_files, feed.feed_lines), lines)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed data lines of accepted files, with the reason, written to a table of their own and read back."""
    path = fresh_dir(spark, "quarantine")
    bad = quarantined_lines(feed_data_lines(spark, tables_dir))
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per accepted file and reason, with the first and last line number."""
    bad = quarantined_lines(feed_data_lines(spark, tables_dir))
    return bad.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every accepted file."""
    return feed_readings(spark, tables_dir).select(*READING_COLUMNS)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based position of each data line within its accepted file."""
    return feed_data_lines(spark, tables_dir).filter("accepted").select("file_name", "line_no", "row_index")


def assign_batches(spark: SparkSession, tables_dir: str, size: int = 1000) -> DataFrame:
    """Batches of ``size`` data lines per accepted file, numbered from 1."""
    lines = feed_data_lines(spark, tables_dir).filter("accepted")
    return (
        lines.withColumn("batch_no", batch_number(F.col("row_index"), size))
        .groupBy("file_name", "batch_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("problem").isNull(), 1)).alias("n_readings"),
        )
    )


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per accepted file that has any."""
    return parsed_fields(feed_data_lines(spark, tables_dir)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def slice_rows(
    spark: SparkSession, tables_dir: str, file_name: str = SLICE_FILE, start: int = 100, size: int = 1000
) -> DataFrame:
    """Data lines [start, start + size) of one file by position, with their fields.

    Only lines of that file are read and counted.
    """
    feed, of_file = Feed.read(spark, tables_dir), F.col("file_name") == file_name
    lines = data_lines(feed.feed_files.filter(of_file), feed.feed_lines.filter(of_file)).filter(
        F.col("accepted") & (F.col("row_index") >= start) & (F.col("row_index") < start + size)
    )
    return lines.select("row_index", "line_no", "line", *FIELD_NAMES)


__all__ = [
    "REQUIRED_COLUMNS", "scan_folder", "scan_delimited", "scan_quoted", "header_variants", "ingest_status",
    "quarantine_bad_lines", "quarantine_summary", "conform_readings", "row_index", "assign_batches", "file_row_counts", "slice_rows",
]


# Reference SQL (DuckDB) for the jobs above; see levy.plans.feed_sql.

SCAN_FOLDER_SQL = """
SELECT f.file_name, f.landed_at, CAST(coalesce(n.n_lines, 0) AS BIGINT) AS n_lines
FROM (SELECT file_name, landed_at FROM feed_files WHERE folder = 'incoming' AND suffix(file_name, '.txt')) f
LEFT JOIN (SELECT file_name, count(DISTINCT line_no) AS n_lines FROM feed_lines GROUP BY file_name) n USING (file_name)
"""
SCAN_DELIMITED_SQL = FEED_CTES + "SELECT file_name, line_no, id, anio, destino, estrato, consumo FROM parsed"
SCAN_QUOTED_SQL = FEED_CTES + (
    "SELECT file_name, line_no, id, anio, destino, estrato, consumo, observacion FROM parsed "
    "WHERE has_free_text AND n_fields = 6"
)
HEADER_VARIANTS_SQL = FEED_CTES + """
SELECT header, CAST(count(*) AS BIGINT) AS n_files, max(missing) AS missing, max(missing) = '' AS accepted
FROM file_layouts GROUP BY header
"""
INGEST_STATUS_SQL = FEED_CTES + """
SELECT f.file_name,
       CASE WHEN NOT f.accepted THEN 'rejected' WHEN coalesce(c.n_data, 0) = 0 THEN 'empty' ELSE 'accepted' END AS status,
       CASE WHEN NOT f.accepted THEN 'missing column: ' || f.missing END AS reason,
       CAST(coalesce(c.n_data, 0) AS BIGINT) AS n_data,
       CAST(CASE WHEN f.accepted THEN coalesce(c.n_readings, 0) ELSE 0 END AS BIGINT) AS n_readings,
       CAST(CASE WHEN f.accepted THEN coalesce(c.n_data, 0) - coalesce(c.n_readings, 0) ELSE 0 END AS BIGINT) AS n_quarantined
FROM file_layouts f
LEFT JOIN (SELECT file_name, count(*) AS n_data, count(*) FILTER (WHERE accepted AND problem IS NULL) AS n_readings
           FROM data_lines GROUP BY file_name) c USING (file_name)
"""
QUARANTINE_BAD_LINES_SQL = FEED_CTES + (
    "SELECT file_name, line_no, text AS line, problem AS reason FROM data_lines WHERE accepted AND problem IS NOT NULL"
)
QUARANTINE_SUMMARY_SQL = FEED_CTES + """
SELECT file_name, problem AS reason, CAST(count(*) AS BIGINT) AS n_lines, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM data_lines WHERE accepted AND problem IS NOT NULL GROUP BY 1, 2
"""
CONFORM_READINGS_SQL = FEED_CTES + f"SELECT {READING_COLS} FROM readings"
ROW_INDEX_SQL = FEED_CTES + "SELECT file_name, line_no, CAST(row_index AS BIGINT) AS row_index FROM data_lines WHERE accepted"
ASSIGN_BATCHES_SQL = FEED_CTES + """
SELECT file_name, CAST(floor(row_index / 1000) + 1 AS INTEGER) AS batch_no,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE problem IS NULL) AS BIGINT) AS n_readings
FROM data_lines WHERE accepted GROUP BY 1, 2
"""
FILE_ROW_COUNTS_SQL = FEED_CTES + "SELECT file_name, CAST(count(*) AS BIGINT) AS n_rows FROM parsed GROUP BY file_name"
SLICE_ROWS_SQL = FEED_CTES + """
SELECT CAST(d.row_index AS BIGINT) AS row_index, d.line_no, d.line, p.id, p.anio, p.destino, p.estrato, p.consumo
FROM data_lines d LEFT JOIN parsed p USING (file_name, line_no)
WHERE d.accepted AND d.file_name = 'lecturas_historico_consolidado.txt' AND d.row_index >= 100 AND d.row_index < 1100
"""
