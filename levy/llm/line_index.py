"""Lines that several documents share are kept in one of them only, in a corpus that grows and shrinks.

An index in shared storage remembers which document holds which line:

* ``references``: (key, doc_id, n) for each document and distinct line, the
  exact counts; a removed document's rows are taken back by rows with -n.
* ``filters``: one cuckoo filter for each shard of the keys, with exactly one
  fingerprint for each key that some document still holds.
* ``repeated``: keys that had a second document when they were added.

New documents ask the filters first.  Most lines are new, and only for those
that may be known are the exact counts consulted.  When a document is removed,
keys that nobody else holds leave the filters, so later copies count as new.
Every change writes files of its own and counts once it is recorded, so one
that was cut off can be made again.
"""

from __future__ import annotations

import hashlib
import string
import uuid

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm import cuckoo
from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.sinks import append, is_missing
from levy.session import fresh_dir

#: Shorter lines are never dropped.
LEAST_CHARACTERS = 10
#: Parts of the keys in a new index.  One task holds a part's filter and its new keys, so allow for a few million keys each.
SHARDS = 64
WHITE_SPACE = " \t\n\x0b\f\r"
#: Stands for a missing doc_id, which is smaller than any other.
NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """The line without white space around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _held(docs: DataFrame) -> DataFrame:
    """(key, doc_id) for every document and distinct key of at least ``LEAST_CHARACTERS``."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.array_distinct(F.filter(F.transform(lines, line_key), lambda k: F.char_length(k) >= LEAST_CHARACTERS))
    return docs.select(_id(), F.explode(keys).alias("k")).select(F.unhex(F.md5("k")).alias("key"), "doc_id")


def _id() -> Column:
    return F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")


class LineIndex:
    """The index at ``path``.  One change at a time may be made to it; ``shards`` counts for a new one only."""

    def __init__(self, spark: SparkSession, path: str, shards: int = SHARDS):
        self.spark, self.path = spark, path.rstrip("/")
        known = self._changes()
        self.shards = known[0]["shards"] if known else shards

    def _changes(self) -> list:
        try:
            return self.spark.read.parquet(f"{self.path}/changes").orderBy("number").collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []

    def _read(self, table: str, newest: bool = False) -> DataFrame | None:
        changes = self._changes()[-1:] if newest else self._changes()
        return self.spark.read.parquet(*[f"{self.path}/{table}/{c['place']}" for c in changes]) if changes else None

    def _record(self, name: str, place: str) -> None:
        row = [(len(self._changes()), name, place, self.shards)]
        append(self.spark.createDataFrame(row, "number int, name string, place string, shards int").coalesce(1), f"{self.path}/changes")

    def _write(self, df: DataFrame, table: str, place: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{table}/{place}")
        return self.spark.read.parquet(f"{self.path}/{table}/{place}")

    def _with_filters(self, keys: DataFrame, work, schema: str) -> DataFrame:
        """``work(filter, keys)`` for every shard that has either."""
        sharded = keys.select(F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard"), "key")
        filters = self._read("filters", newest=True)
        if filters is None:
            filters = self.spark.createDataFrame([], "shard int, filter binary")

        def shard(left: pa.Table, right: pa.Table) -> pa.Table:
            number = (left if left.num_rows else right).column("shard")[0].as_py()
            table = np.frombuffer(left.column("filter")[0].as_py(), np.uint32).reshape(-1, cuckoo.PLACES).copy() if left.num_rows else cuckoo.empty()
            return work(number, table, right.column("key").combine_chunks())

        return filters.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInArrow(shard, schema)

    def _changed_filters(self, keys: DataFrame, change) -> DataFrame:
        def work(number: int, table: np.ndarray, found: pa.Array) -> pa.Table:
            return pa.table({"shard": pa.array([number], pa.int32()), "filter": pa.array([change(table, _prints(found)).tobytes()], pa.binary())})

        return self._with_filters(keys, work, "shard int, filter binary")

    def _counts(self, keys: DataFrame) -> DataFrame:
        """(key, doc_id) of the documents that hold one of ``keys`` now."""
        held = self._read("references").join(broadcast_if_small(keys), "key", "left_semi")
        return held.groupBy("key", "doc_id").agg(F.sum("n").alias("n")).filter("n > 0").drop("n")

    def add(self, docs: DataFrame, name: str | None = None) -> None:
        """Adds documents (doc_id, text).  A change whose ``name`` is known already isn't made again."""
        if name and any(c["name"] == name for c in self._changes()):
            return
        place = uuid.uuid4().hex
        held = self._write(_held(docs).withColumn("n", F.lit(1).cast("long")), "references", place)
        new = store(held.groupBy("key").agg((F.min("doc_id") < F.max("doc_id")).alias("several")), "line-keys")
        repeated = new.filter("several").select("key")
        if self._changes():
            def seen(number: int, table: np.ndarray, found: pa.Array) -> pa.Table:
                return pa.table({"key": found.filter(pa.array(cuckoo.contains(table, _prints(found)), pa.bool_()))})

            maybe = store(self._with_filters(new, seen, "key binary"), "maybe-known-lines")
            known = store(self._counts(maybe).select("key").distinct(), "known-lines")
            repeated, new = repeated.union(known).distinct(), new.join(broadcast_if_small(known), "key", "left_anti")
        self._write(repeated, "repeated", place)
        self._write(self._changed_filters(new, cuckoo.add), "filters", place)
        self._record(name or place, place)

    def remove(self, doc_ids: DataFrame, name: str | None = None) -> None:
        """Forgets documents by their ``doc_id``; those that aren't known are passed over."""
        changes = self._changes()
        if not changes or name and any(c["name"] == name for c in changes):
            return
        place = uuid.uuid4().hex
        gone = doc_ids.select(_id()).distinct()
        theirs = self._read("references").join(broadcast_if_small(gone), "doc_id", "left_semi")
        back = theirs.groupBy("key", "doc_id").agg((-F.sum("n")).alias("n")).filter("n < 0")
        taken = self._write(back, "references", place)
        keys = store(taken.select("key").distinct(), "line-keys")
        others = self._counts(keys).join(broadcast_if_small(gone), "doc_id", "left_anti").select("key").distinct()
        self._write(keys.limit(0), "repeated", place)
        self._write(self._changed_filters(keys.join(others, "key", "left_anti"), cuckoo.remove), "filters", place)
        self._record(name or place, place)

    def clean(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_lines, n_dropped, text) of every document, without lines whose key a smaller doc_id holds.

        Only keys of at least ``LEAST_CHARACTERS`` that two documents of the
        index hold are dropped, all their lines at once.  A null or empty text
        is one empty line.  A document whose lines are all dropped becomes
        empty.  A missing doc_id is smaller than any other, and rows that
        repeat a doc_id are one document.
        """
        if not self._changes():
            repeated = self.spark.createDataFrame([], "key binary, doc_id long")
        else:
            repeated = store(self._counts(self._read("repeated").distinct()), "repeated-lines")
        first = repeated.groupBy("key").agg(F.min("doc_id").alias("first"))
        # Stored first: a line that very many documents share is then joined by a shuffle that Spark can split.
        dropped = repeated.join(broadcast_if_small(store(first, "first-holders")), "key").filter("doc_id > first")
        of_each = dropped.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))  # at most the lines of one document
        known = docs.select(F.col("doc_id").alias("own_id"), _id(), "text").join(of_each, "doc_id", "left")
        return known.select(F.col("own_id").alias("doc_id"), "text", "keys").mapInArrow(
            _without_lines, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, text string"
        )


def _prints(keys: pa.Array) -> np.ndarray:
    """Fingerprints of an array of 16-byte keys."""
    if not len(keys):
        return np.zeros(0, np.uint32)
    joined = np.frombuffer(b"".join(keys.to_pylist()), np.uint64)
    return cuckoo.fingerprints(joined[::2])


def _without_lines(batches):
    space = WHITE_SPACE.encode()
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, keys in zip(batch.column("text"), batch.column("keys").to_pylist()):
            lines = (text.as_py() or "").encode().split(b"\n")
            kept, keys = lines, set(keys or ())
            if keys:
                kept = [x for x in lines if hashlib.md5(x.strip(space).lower(), usedforsecurity=False).digest() not in keys]
            texts.append(b"\n".join(kept))
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_lines", "n_dropped", "text"],
        )


def deduplicate_lines(docs: DataFrame, index_path: str, deliveries: int = 2, shards: int = SHARDS) -> DataFrame:
    """All of ``docs`` added to a new index and cleaned; see :meth:`LineIndex.clean`.

    The documents are added in several deliveries, together all of them.  Each
    one's shuffles are then smaller, and after a failure only one is repeated.
    """
    index = LineIndex(docs.sparkSession, index_path, shards)
    delivery = F.pmod(F.xxhash64("doc_id"), F.lit(deliveries))
    for i in range(deliveries):
        index.add(docs.filter(delivery == i), f"delivery {i}")
    return index.clean(docs)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them an earlier document holds, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return deduplicate_lines(docs, fresh_dir(spark, "line-index")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS i, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, E' \t\n\x0B\f\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM lines
), judged AS (
    SELECT *, length(k) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY k) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
