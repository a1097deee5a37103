"""Exact deduplication against a persistent index of text digests.

The index is a table (digest, keep_id) in shared storage, bucketed and sorted
by digest.  A batch is reduced to one row per digest, compared with the index
by a sort-merge anti-join that reads the index in place, and what is new is
appended.  A batch's cost therefore follows the batch, apart from one ordered
read of the index's narrow columns.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.ordering import join_null_safe
from levy.operators.sinks import is_missing
from levy.session import fresh_dir

#: Buckets of a new index.  An index that is to hold billions of digests wants thousands.
BUCKETS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case, as lowercase hex; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered.cast("binary"), 256)


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> tuple[str, int]:
    """(name of the table over the index at ``path``, its number of buckets); a missing index is created.

    ``buckets`` counts for a new index only.  The number is kept with the
    index, because digests are found in the bucket that they were written to.
    """
    note = f"{path.rstrip('/')}/_buckets"
    try:
        buckets = spark.read.parquet(note).first()[0]
    except AnalysisException as error:
        if not is_missing(error):
            raise
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(note)
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name, buckets


def deduplicate(docs: DataFrame, index_path: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256; new digests join the index.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty.  Of equal texts in a batch the row with the largest doc_id stays,
    unless the index knows the text already: then ``keep_id`` is the document
    kept at that time.  ``group_size`` counts the batch's rows with the text.
    A batch that is run again gets the same answer.  Only one batch at a time
    may use an index.  Of rows that repeat both
    doc_id and text one stays.  A null doc_id is smaller than any number.
    """
    spark = docs.sparkSession
    index, buckets = open_index(spark, index_path, buckets)
    rows = store(
        docs.select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest"))
        .groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("n")),
        "digests",
    )
    batch = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    new = batch.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id").repartition(buckets, "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    # Stored first: a text that very many rows share is then joined by a shuffle that Spark can split.
    answer = store(batch.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "groups")
    return (
        rows.join(answer, "digest")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame, index_path: str, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` without the rows that :func:`deduplicate` drops."""
    verdicts = deduplicate(docs, index_path, buckets).groupBy("doc_id", F.col("text_sha256").alias("_sha")).agg(
        F.bool_or("kept").alias("_kept"), F.count(F.lit(1)).alias("_n")
    )
    changed = store(verdicts.filter("not _kept or _n > 1"), "dropped")
    marked = docs.select("doc_id", text_digest(F.col("text")).alias("_sha"), F.struct("*").alias("_row"))
    keys = ["doc_id", "_sha"]
    out = join_null_safe(marked, broadcast_if_small(changed.select(*keys)), keys, "left_anti")
    repeated = changed.filter("_kept").select(*keys)
    if repeated.limit(1).count():
        one_each = join_null_safe(marked, broadcast_if_small(repeated), keys, "left_semi").dropDuplicates(keys)
        out = out.unionByName(one_each)
    return out.select("_row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, starting from an empty index."""
    return deduplicate(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "digest-index"))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
