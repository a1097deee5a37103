"""Delivered reading files, as line records, bound by header name.

The feed arrives as ``feed_lines`` (file_name, line_no, line) plus the file
listing ``feed_files``.  This module turns it into parsed readings:

* ``input_files``: top-level ``.txt`` files of ``incoming``.
* ``file_layouts``: one row per input file with its header, the position of
  each required column and whether the file is accepted.
* ``data_lines``: one row per distinct non-empty data line of an input file,
  with a dense ``row_index`` in file order and its parsed fields.

Scale: lines are split and bound to their columns where they are read, then
shuffled once, on (file_name, line bucket), to remove copies and number them.
Only the columns that a job uses take part in that shuffle, and no lines of
files that are not input.  Buckets are fixed ``line_no`` ranges, so a file
holding a third of all lines is spread over many tasks.  Row positions need
the line counts of earlier buckets, which come from line numbers alone; jobs
that don't use positions don't count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.functions.text import split_fields, strip_leading_bom, strip_quotes, strip_trailing_cr, unquote
from levy.sources.tables import FEED_FILES, FEED_LINES, read_table

# Columns a reading file must carry, compared in Unicode lower case.
REQUIRED_COLUMNS = ("id", "año", "destino", "estrato", "consumo")
FREE_TEXT_COLUMN = "observacion"
# Output names of the bound fields, in the order of REQUIRED_COLUMNS.
FIELD_NAMES = ("id", "anio", "destino", "estrato", "consumo")
INPUT_FOLDER = "incoming"
INPUT_SUFFIX = ".txt"
# line_no range handled by one bucket; a bucket never holds more lines.
BUCKET_SPAN = 1 << 20
# Lines that one task sorts, about, once there are more of them than tasks at a time.
LINES_PER_TASK = 250_000
# Layouts of up to this many files are sent to every task (about 100 bytes
# each); with more files, lines and layouts are joined by shuffle.
MAX_BROADCAST_FILES = 200_000


@dataclass(frozen=True)
class Feed:
    """The two feed tables of one delivery folder."""

    feed_files: DataFrame
    feed_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Feed":
        return cls(read_table(spark, tables_dir, FEED_FILES), read_table(spark, tables_dir, FEED_LINES))


def is_input() -> Column:
    """Whether a run must read the file: ``.txt`` (case matters) directly in ``incoming``."""
    return (F.col("folder") == INPUT_FOLDER) & F.col("file_name").endswith(INPUT_SUFFIX)


def input_files(feed_files: DataFrame) -> DataFrame:
    """Name and arrival of the files that a run must read."""
    return feed_files.filter(is_input()).select("file_name", "landed_at")


def header_lines(feed_lines: DataFrame) -> DataFrame:
    """Line 0 of each file; repeated copies of it are identical."""
    return feed_lines.filter(F.col("line_no") == 0).groupBy("file_name").agg(F.min("line").alias("header_line"))


def _header_names(header_line: Column) -> Column:
    text = strip_leading_bom(strip_trailing_cr(header_line))
    raw = F.coalesce(split_fields(text), F.split(text, ",", -1))
    return F.when(header_line.isNotNull(), F.transform(raw, strip_quotes))


def file_layouts(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """One row per input file: header names, column positions and acceptance."""
    names = _header_names(F.col("header_line"))
    lower = F.transform(F.coalesce(F.col("names"), F.array().cast("array<string>")), F.lower)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.array_sort(F.filter(required, lambda r: ~F.array_contains(F.col("lower_names"), r)))
    out = (
        input_files(feed_files)
        .join(header_lines(feed_lines), "file_name", "left")
        .withColumn("names", names)
        .withColumn("lower_names", lower)
        .withColumn("header", F.array_join("names", ","))
        .withColumn("n_fields", F.coalesce(F.size("names"), F.lit(0)))
        .withColumn("missing", F.array_join(missing, ","))
        .withColumn("accepted", F.col("missing") == "")
        .withColumn("pos_observacion", F.array_position("lower_names", F.lit(FREE_TEXT_COLUMN)).cast("int"))
    )
    for field, column in zip(FIELD_NAMES, REQUIRED_COLUMNS):
        out = out.withColumn(f"pos_{field}", F.array_position("lower_names", F.lit(column)).cast("int"))
    return out.drop("lower_names")


LAYOUT_COLUMNS = (
    "landed_at", "accepted", "n_fields", "pos_observacion",
    *(f"pos_{f}" for f in FIELD_NAMES),
)


def _text_lines(feed_files: DataFrame, feed_lines: DataFrame, bucket_span: int) -> DataFrame:
    """Non-empty data lines of input files, copies included: file_name, line_no, bucket, line, text (without one trailing CR)."""
    return (
        feed_lines.filter(F.col("line_no") > 0)
        .withColumn("text", strip_trailing_cr(F.col("line")))
        .filter(F.col("text") != "")
        .join(feed_files.select("file_name"), "file_name", "left_semi")
        .withColumn("bucket", F.floor(F.col("line_no") / F.lit(bucket_span)).cast("long"))
    )


def tasks_for_lines(feed_lines: DataFrame) -> int:
    """Tasks that keep each one's share of the lines small enough to be sorted in memory; counts the lines.

    As many as fill all cores a whole number of times; 0 where the lines are
    so few that Spark may choose.
    """
    cores = feed_lines.sparkSession.sparkContext.defaultParallelism
    turns = -(-feed_lines.count() // (LINES_PER_TASK * cores))
    return turns * cores if turns > 1 else 0


def _by_bucket(lines: DataFrame, tasks: int) -> DataFrame:
    return lines.repartition(*([tasks] if tasks else []), "file_name", "bucket")


def _line_counts(lines: DataFrame, tasks: int) -> DataFrame:
    """One row per file and bucket: how many distinct lines the file has in earlier buckets."""
    per_bucket = (
        _by_bucket(lines.select("file_name", "bucket", "line_no"), tasks)
        .groupBy("file_name", "bucket")
        .agg(F.count_distinct("line_no").alias("_n"))
    )
    earlier = Window.partitionBy("file_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select("file_name", "bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("bucket_offset"))


def data_lines(feed_files: DataFrame, feed_lines: DataFrame, bucket_span: int = BUCKET_SPAN) -> DataFrame:
    """Every distinct non-empty data line of every input file, parsed.

    Columns: file_name, line_no, line (raw), text, row_index, landed_at, accepted,
    n_fields, has_free_text, problem (null, 'too few fields', 'too many
    fields' or 'unbalanced quote'), the bound fields id, anio, destino,
    estrato, consumo and observacion (null on malformed lines and on rejected
    files).

    Counts the file listing, to see whether it may be sent to every task, and
    the lines, to deal them into enough tasks.
    """
    tasks = tasks_for_lines(feed_lines)
    files = input_files(feed_files)
    layouts = file_layouts(feed_files, feed_lines).select("file_name", *LAYOUT_COLUMNS)
    if files.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES:
        files, layouts = F.broadcast(files.select("file_name")), F.broadcast(layouts)
    lines = _text_lines(files, feed_lines, bucket_span)
    # Split below the join: filters on the parse result that Spark pushes into
    # the join condition then refer to this one column instead of repeating
    # the whole splitting expression.
    split = lines.withColumn("_fields", split_fields(F.col("text"))).join(layouts, "file_name")
    fields = F.col("_fields")
    n = F.size(fields)
    problem = (
        F.when(fields.isNull(), F.lit("unbalanced quote"))
        .when(n < F.col("n_fields"), F.lit("too few fields"))
        .when(n > F.col("n_fields"), F.lit("too many fields"))
    )
    parsed = split.select("*", problem.alias("problem"))
    usable = F.col("accepted") & F.col("problem").isNull()
    names = (*FIELD_NAMES, FREE_TEXT_COLUMN)
    bound = parsed.select(
        "file_name", "bucket", "line_no", "line", "text", "landed_at", "accepted", "n_fields",
        (F.col("pos_observacion") > 0).alias("has_free_text"), "problem",
        *[F.when(usable & (F.col(f"pos_{c}") > 0), F.try_element_at(fields, F.col(f"pos_{c}"))).alias(c) for c in names],
    )
    # In one pass over each sorted bucket, ``lag`` spots repeated copies and
    # ``dense_rank`` numbers the distinct lines.
    in_bucket = Window.partitionBy("file_name", "bucket").orderBy("line_no")
    distinct = (
        _by_bucket(bound, tasks)
        .withColumn("_rank", F.dense_rank().over(in_bucket))
        .withColumn("_previous", F.lag("line_no").over(in_bucket))
        .filter(F.col("_previous").isNull() | (F.col("_previous") != F.col("line_no")))
    )
    # A left join with one row per bucket: Spark leaves it out where nobody reads row_index.
    return distinct.join(_line_counts(lines, tasks).hint("shuffle_hash"), ["file_name", "bucket"], "left").select(
        "file_name", "line_no", "line", "text", (F.col("bucket_offset") + F.col("_rank") - 1).alias("row_index"),
        "landed_at", "accepted", "n_fields", "has_free_text", "problem", *[unquote(F.col(c)).alias(c) for c in names],
    )


def parsed_fields(lines: DataFrame) -> DataFrame:
    """Well-formed data lines of accepted files (the readings before typing)."""
    return lines.filter(F.col("accepted") & F.col("problem").isNull())


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines of accepted files, with the reason."""
    return lines.filter(F.col("accepted") & F.col("problem").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("problem").alias("reason")
    )


# Columns a run keeps when it stores parsed lines: everything the readings,
# the status and the quarantine need, without the raw line or free text.
RUN_LINE_COLUMNS = (
    "file_name", "line_no", "text", "row_index", "landed_at", "accepted", "n_fields", "has_free_text",
    "problem", *FIELD_NAMES,
)

