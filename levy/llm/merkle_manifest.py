"""A hash tree over a dataset, with the proof that each document belongs to it.

The documents of each source form one tree, and the roots of these trees form
another, so that a source can be checked or replaced by itself.  Whoever holds
the last root can check a single document from its path, without the dataset.

A level is built by spreading each parent's children into one column per slot.
All columns together make the parent's hash, and all but a child's own column
are what the child's proof needs.  Levels are stored as they are built, going
up; paths are put together on the way down, so that they are only written out
in full for the documents themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.ordering import join_null_safe, rank_within

#: Children of a node.
FANOUT = 3
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def document_leaf(**changed: Column) -> Column:
    """The hash of a document's fields, each with its length, so that no two documents are written alike; null is ``-``."""
    fields = [changed.get(name, F.col(name)).cast("string") for name in DOCUMENT_FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return digest(F.concat(*written))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))


def siblings(path: Column) -> Column:
    """All hashes of a path, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _slots(fanout: int) -> list[str]:
    return [f"slot{i}" for i in range(fanout)]


def _climb(nodes: DataFrame, group: list[str], fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """(the stored levels from the lowest up, the root of each group with the ``level`` it was reached at).

    ``nodes`` has the group, ``at`` (position from 0), ``n`` (nodes of the
    group) and ``node``, a struct with a field ``hash``.
    """
    levels, roots = [], [nodes.filter("n = 1").select(*group, F.lit(0).alias("level"), F.col("node.hash").alias("hash"))]
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        own = [F.first(F.when(F.col("at") % fanout == i, F.col("node")), ignorenulls=True).alias(s) for i, s in enumerate(_slots(fanout))]
        wide = store(
            nodes.filter("n > 1").groupBy(*group, F.floor(F.col("at") / fanout).alias("at")).agg(
                F.ceil(F.max("n") / fanout).alias("n"), *own
            ),
            "hash-level",
        )
        levels.append(wide)
        joined = digest(F.concat_ws("", *[F.col(f"{s}.hash") for s in _slots(fanout)]))
        nodes = wide.select(*group, "at", "n", F.struct(joined.alias("hash")).alias("node"))
        roots.append(nodes.filter("n = 1").select(*group, F.lit(len(levels)).alias("level"), "node.hash"))
        largest = -(-largest // fanout)
    return levels, reduce(DataFrame.union, roots)


def _children(wide: DataFrame, group: list[str], kept: list[str], fanout: int) -> DataFrame:
    """The nodes below each row, their siblings put before the row's own path."""
    hashes = [F.col(f"{s}.hash") for s in _slots(fanout)]
    below = [
        F.when(F.col(s).isNotNull(), F.struct(
            (F.col("at") * fanout + i).alias("at"), F.col(s).alias("node"),
            F.struct(F.concat_ws("", *hashes[:i]).alias("before"), F.concat_ws("", *hashes[i + 1 :]).alias("after")).alias("level"),
        ))
        for i, s in enumerate(_slots(fanout))
    ]
    return wide.select(*group, *kept, "path", F.explode(F.array_compact(F.array(*below))).alias("c")).select(
        *group, "c.at", "c.node", F.concat(F.array("c.level"), "path").alias("path"), *kept
    )


def prove(rows: DataFrame, group: list[str], order: list[str], fanout: int = FANOUT) -> DataFrame:
    """``rows`` with ``path``, ``top`` and, for groups, ``group_top``: the way from each row's ``hash`` to the root.

    Rows of a group are ordered by ``order``, null first, and then by hash;
    while several nodes remain, each ``fanout`` consecutive ones become one.
    The roots of the groups, ordered by ``group``, are then joined likewise.
    A lone node is its own root.  ``path`` lists the levels from the row up,
    each with the hashes ``before`` and ``after`` it.  No rows give no rows.
    """
    row = F.struct(*rows.columns)
    keys = rows.select(*group, *[F.col(c).alias(f"_order{i}") for i, c in enumerate([*order, "hash"])], row.alias("node"))
    placed = rank_within(keys, group, [f"_order{i}" for i in range(len(order) + 1)], "at").select(*group, "at", "node")
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    if group:
        nodes = join_null_safe(placed, broadcast_if_small(store(sizes, "hash-groups")), group)
    else:
        nodes = placed.withColumn("n", F.lit(sizes.first()["n"]))
    levels, roots = _climb(nodes, group, fanout)
    if group:
        tops = store(prove(roots, [], group, fanout).withColumnRenamed("hash", "group_top"), "hash-roots")
        kept = ["group_top", "top"]
    else:
        tops, kept = roots.withColumn("path", F.array().cast("array<struct<before: string, after: string>>")).withColumnRenamed("hash", "top"), ["top"]
    tops = tops.withColumn("at", F.lit(0).cast("long"))

    def reached(level: int) -> DataFrame:
        return tops.filter(F.col("level") == level).select(*group, "at", "path", *kept)

    paths = reached(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        below = _children(join_null_safe(levels[level], paths, [*group, "at"]), group, kept, fanout)
        paths = below if level == 0 else below.drop("node").unionByName(reached(level))
    lone = join_null_safe(nodes.filter("n = 1"), reached(0), [*group, "at"]).select(*group, "at", "node", "path", *kept)
    return (paths.unionByName(lone) if levels else lone).select("node.*", "path", *kept)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether it is still verified after a careless copy.

    The copy loses the line breaks of every second document (by the checksum
    of its number).  Only documents that had any fail.  Documents without
    number aren't changed.
    """
    docs = read_table(spark, tables_dir, "documents").select(*DOCUMENT_FIELDS)
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    copied = F.when(damaged, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("source", "doc_id", document_leaf().alias("hash"), document_leaf(text=copied).alias("copied"))
    return prove(leaves, ["source"], ["doc_id"]).withColumn("folded_root", fold(F.col("copied"), F.col("path"))).select(
        "doc_id", F.col("hash").alias("leaf"), F.col("group_top").alias("subroot"), F.col("top").alias("root"),
        digest(siblings(F.col("path"))).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("top")).alias("verified"),
    )
