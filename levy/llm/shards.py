"""Shards of near equal bytes from a k-d tree over document metadata.

Each document is a point whose dimensions are its size, language and source.
Starting from one node, every node is cut along its widest dimension at the
weighted median of bytes, level by level, until each leaf holds its share.
Medians are found for all nodes of a level at once by refining histograms, so
a level costs a few grouped sums over narrow columns, whatever the skew.

All coordinates end in bits of two hashes, so that a value held by very many
documents can be cut as well.  The first is that of the text: copies stay
next to each other.  The second is that of the document's number, so that
copies can be cut at 65,536 places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.ordering import rank_within

#: A coordinate is a 31-bit value, 15 bits of the text's hash and 16 of the document's; four histograms of 2**16 bins tell all apart.
_HASH_BITS, _BIN_BITS, _BITS = 31, 16, 64
DIMENSIONS = ("_at_size", "_at_lang", "_at_source")


def _coordinate(value: Column, spread: Column) -> Column:
    return F.shiftleft(value.cast("long"), _HASH_BITS) + F.shiftrightunsigned(spread, 64 - _HASH_BITS)


def _points(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    named = [F.shiftrightunsigned(F.xxhash64(c), 33) for c in ("lang", "source")]
    of_text, of_doc = F.xxhash64("text_crc32", "size"), F.xxhash64("doc_id")
    spread = F.shiftleft(F.shiftrightunsigned(of_text, 49), 49) + F.shiftleft(F.shiftrightunsigned(of_doc, 48), 33)
    sized = docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sized.select(
        "doc_id", "size", "text_crc32",
        _coordinate(F.least("size", F.lit((1 << 31) - 1)), spread).alias("_at_size"),
        _coordinate(named[0], spread).alias("_at_lang"),
        _coordinate(named[1], spread).alias("_at_source"),
    )


def _cuts(rows: DataFrame) -> DataFrame:
    """(shard, leaves, along, cut) for each node of ``rows`` that holds several leaves."""
    open_rows = rows.filter("leaves > 1")
    ends = open_rows.groupBy("shard", "leaves").agg(
        F.sum("size").alias("bytes"), *[f(c).alias(f"{n}{c}") for c in DIMENSIONS for f, n in ((F.min, "lo"), (F.max, "hi"))]
    )
    overall = rows.agg(*[(F.max(c) - F.min(c) + 1).alias(f"all{c}") for c in DIMENSIONS])
    # One row of extents over the whole table.
    widths = F.array_sort(F.array(*[
        F.struct((-(F.col(f"hi{c}") - F.col(f"lo{c}")) / F.col(f"all{c}")).alias("w"), F.lit(i).alias("i"))
        for i, c in enumerate(DIMENSIONS)
    ]))
    nodes = ends.join(F.broadcast(overall)).select(
        "shard", "leaves", widths[0]["i"].alias("along"),
        (F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("wanted"),
        F.lit(0).cast("long").alias("base"), F.lit(0).cast("long").alias("below"),
    )
    for step in range(_BITS // _BIN_BITS):
        shift = _BITS - _BIN_BITS * (step + 1)
        nodes = store(nodes, "tree-nodes")
        placed = open_rows.join(broadcast_if_small(nodes), ["shard", "leaves"]).withColumn(
            "_at", F.element_at(F.array(*DIMENSIONS), F.col("along") + 1)
        )
        # Shifting by all 64 bits would leave a number as it is; at first every row is inside.
        inside = placed.filter(F.shiftright("_at", shift + _BIN_BITS) == F.shiftright("base", shift + _BIN_BITS)) if step else placed
        bins = inside.groupBy("shard", "leaves", "along", "wanted", "below", F.shiftright("_at", shift).alias("bin")).agg(
            F.sum("size").alias("bytes")
        )
        # At most 2**16 bins per node.
        upto = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        summed = bins.withColumn("upto", F.col("below") + F.sum("bytes").over(upto))
        first = F.min_by(F.struct("bin", "bytes", "upto"), "bin")
        reached = summed.filter(F.col("upto") >= F.col("wanted")).groupBy("shard", "leaves", "along", "wanted").agg(first.alias("f"))
        nodes = reached.select(
            "shard", "leaves", "along", "wanted", F.shiftleft("f.bin", shift).alias("base"),
            (F.col("f.upto") - F.col("f.bytes")).alias("below"), F.col("f.upto").alias("upto"),
        )
    nearer_above = F.col("upto") - F.col("wanted") < F.col("wanted") - F.col("below")
    return nodes.select("shard", "leaves", "along", (F.col("base") + nearer_above.cast("long")).alias("cut"))


def _grow(points: DataFrame, shards: int) -> DataFrame:
    rows = points.withColumn("shard", F.lit(0)).withColumn("leaves", F.lit(shards))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        cuts = store(_cuts(rows), "tree-cuts")
        right = F.coalesce(F.element_at(F.array(*DIMENSIONS), F.col("along") + 1) >= F.col("cut"), F.lit(False))
        low = F.floor(F.col("leaves") / 2).cast("int")
        rows = rows.join(broadcast_if_small(cuts), ["shard", "leaves"], "left").select(
            *points.columns,
            F.when(F.col("cut").isNull() | ~right, F.col("shard")).otherwise(F.col("shard") + low).alias("shard"),
            F.when(F.col("cut").isNull(), F.col("leaves")).when(right, F.col("leaves") - low).otherwise(low).alias("leaves"),
        )
    return rows


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's length in UTF-8 bytes plus 1 (null: 0 plus 1).
    Without ``shards`` there are as many as keep each at ``target_bytes`` or
    less on average.  ``slot`` numbers a shard's documents from 0 by doc_id,
    without gaps.  Shards differ by about the size of one document.  Null
    languages and sources are a value of their own.  An empty table gives no
    rows.  Repeated rows are placed like different ones.
    """
    points = store(_points(docs), "points")
    if shards is None:
        total = points.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    leaves = _grow(points, shards).select("doc_id", "size", "text_crc32", "shard")
    return rank_within(leaves, ["shard"], ["doc_id", "text_crc32", "size"], "slot")


def eight_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes.

    ``grown_shard`` is null: with one more shard the tree is built anew.
    """
    return shard_documents(read_table(spark, tables_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
