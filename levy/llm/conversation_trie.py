"""The trie of everything that conversations begin with, and what each of its subtrees adds up to.

Training on many conversations that open alike costs the shared openings again
and again.  The trie has one node for each distinct sequence of first turns, so
that its subtrees tell how much a packed layout saves.

A sequence is known by the exclusive or of its turns' hashes, each taken with
the turn's position.  Unlike a chain of hashes this can be computed in pieces,
so a conversation of any length is spread over many tasks.

Totals of subtrees come from parallel tree contraction.  Each round first rakes
all leaves into their parents and then compresses chains: of nodes with a
single child, those at the turn of a chain that comes first in a halving order
are taken out, never two neighbours at once.  The number of rounds grows with
the logarithm of the longest conversation.  Afterwards the nodes taken out
return in reverse order, and each adds its own share to its child's total.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.ordering import materialize, rank_within

#: Conversation numbers that are written into one piece of a node's list.
PIECE = 256
#: A rebuilt conversation takes fewer than this many turns from the first one of its family of ``FAMILY``.
OPENINGS, FAMILY = 9, 5
_KEY = ["depth", "x", "y"]


def place_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, digest, size) of every turn: its position from 0, a digest of role and text, the text's UTF-8 bytes.

    Turns go by ``turn``, null first; equal numbers by role and text.  A null
    role or text is empty.  Repeated rows are turns like others.  Turns that
    belong to no conversation (null conv_id) are left out.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))))
    return rank_within(turns, ["conv_id"], ["turn", "role", "text"], "at").select(
        "conv_id", "at", digest.alias("digest"), F.octet_length("text").cast("long").alias("size")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Adds the keys of the sequence up to each turn (x, y) and up to the one before (px, py)."""
    own = {k: F.xxhash64(F.lit(i), F.col("depth"), F.col("digest")) for i, k in enumerate("xy")}
    ranged = materialize(
        turns.select("*", *[h.alias(f"_{k}") for k, h in own.items()])
        .repartitionByRange("conv_id", "depth").withColumn("_part", F.spark_partition_id())
    )
    # One row for each task and conversation in it: a long conversation continues where the task before left it.
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part", "conv_id").agg(*[F.bit_xor(f"_{k}").alias(f"_{k}") for k in own]).select(
        "_part", "conv_id", *[F.coalesce(F.bit_xor(f"_{k}").over(earlier), F.lit(0)).alias(f"_o{k}") for k in own]
    )
    so_far = Window.partitionBy("_part", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.bit_xor(f"_{k}").over(so_far).alias(k) for k in own])
    joined = local.join(offsets, ["_part", "conv_id"])
    for k in own:
        joined = joined.withColumn(k, F.col(k).bitwiseXOR(F.col(f"_o{k}"))).withColumn(f"p{k}", F.col(k).bitwiseXOR(F.col(f"_{k}")))
    return joined.select(*turns.columns, "x", "y", "px", "py")


def _halving(depth: Column) -> Column:
    """Orders depths by their binary digits from the last one, so that every second one is ahead of its neighbours."""
    return F.reverse(F.lpad(F.bin(depth), 63, "0"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, values) with each value summed over the node's subtree, from (node, parent, n_children, values).

    ``node`` and ``parent`` are structs with a field ``depth`` that grows from
    parent to child.  The only node without parent is the root.
    """
    alive = store(tree.select("node", "parent", "n_children", *values), "trie-alive")
    done, taken_out = [], []
    while alive.limit(2).count() > 1:
        leaf = F.col("n_children") == 0
        done.append(alive.filter(leaf).select("node", *values))
        below = alive.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.when(~leaf, 1)).alias("_left"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v))), F.lit(0)).alias(f"_{v}") for v in values],
        )
        ahead = F.lit(True)
        for neighbour in ("parent", "child"):
            ahead = ahead & (_halving(F.col("node.depth")) > _halving(F.col(f"{neighbour}.depth")))
        raked = store(
            alive.filter(~leaf).join(below, "node").select(
                "node", "parent", F.col("_left").alias("n_children"), "child",
                *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values],
                F.coalesce((F.col("_left") == 1) & ahead, F.lit(False)).alias("_out"),
            ),
            "trie-raked",
        )
        out = raked.filter("_out")
        nothing = F.lit(None).cast(raked.schema["parent"].dataType)
        news = out.select(F.col("child").alias("node"), F.col("parent").alias("_parent"), *[F.lit(0).alias(f"_{v}") for v in values]).union(
            out.select("parent", nothing, *values)
        ).groupBy("node").agg(F.max("_parent").alias("_parent"), *[F.sum(f"_{v}").alias(f"_{v}") for v in values])
        alive = store(
            raked.filter("not _out").join(news, "node", "left").select(
                "node", F.coalesce("_parent", "parent").alias("parent"), "n_children",
                *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values],
            ),
            "trie-alive",
        )
        taken_out.append((len(done), out))
    known = [alive.select("node", *values)]
    for n, out in reversed(taken_out):
        known += done[n:]
        del done[n:]
        totals = reduce(DataFrame.union, known).select(F.col("node").alias("child"), *[F.col(v).alias(f"_{v}") for v in values])
        known.append(store(
            out.join(totals, "child").select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]), "trie-returned"
        ))
    return reduce(DataFrame.union, known + done)


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has (conv_id, depth, digest, size) with depths from 1 without
    gaps, ``members`` (conv_id, length) of every conversation, those without
    turns too; conv_id is never null.  Returns conv_id (the smallest
    conversation that starts so), depth, parent_conv_id, n_convs, n_children,
    and over the node's subtree n_leaves and saved_tokens: bytes of the last
    turn's text, for every conversation but one.  ``ends`` is the SHA-256 of
    the numbers of the conversations that end here, ascending and joined by
    commas.  Without members there are no rows.
    """
    at = store(_prefixes(turns), "trie-prefixes")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    zero = F.lit(0).cast("long")
    nodes = store(
        at.groupBy(*_KEY, "px", "py").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"))
        .unionByName(root.select("*", *[zero.alias(c) for c in (*_KEY, "px", "py", "size")])),
        "trie-nodes",
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, ["depth", "px", "py"], "left")
    fanout = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    above = F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    tree = store(
        linked.join(fanout, _KEY, "left").withColumn("n_children", F.coalesce("n_children", zero)).select(
            "*", F.struct("conv_id", "depth").alias("node"), F.when(F.col("depth") > 0, above).alias("parent"),
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
        ),
        "trie-tree",
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    last = at.join(broadcast_if_small(members), "conv_id").filter("depth = length").select(*_KEY, "conv_id").union(
        members.filter("length = 0").select(*[zero.alias(c) for c in _KEY], "conv_id")
    )
    return (
        tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(number_digests(last, _KEY), _KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends"),
        )
    )


def number_digests(rows: DataFrame, key: list[str]) -> DataFrame:
    """(key, ends): SHA-256 of each key's conv_ids, ascending and joined by commas.

    Numbers that lie near each other are joined first, so a key that very many
    share reaches its one task as few pieces, which are digested as they come.
    ``key`` names columns of type long.
    """
    pieces = rows.groupBy(*key, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("numbers")  # at most PIECE
    )
    ordered = pieces.repartition(*key).sortWithinPartitions(*key, "piece")

    def digests(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for *of, numbers in zip(*(batch.column(c).to_pylist() for c in [*key, "numbers"])):
                if of == current:
                    state.update(b"," + numbers.encode())
                    continue
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = of, hashlib.sha256(numbers.encode())
            yield _rows(done, key)
        if current is not None:
            yield _rows([(*current, state.hexdigest())], key)

    return ordered.mapInArrow(digests, ", ".join(f"{k} long" for k in key) + ", ends string")


def _rows(rows: list[tuple], key: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(key) + 1)
    kinds = [pa.int64()] * len(key) + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*key, "ends"])


def share_openings(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns are those of the first one in their family: (turns, members) for :func:`prefix_trie`.

    Conversation c takes h turns (0 to 8, from the checksum of its number) of
    conversation c - c % 5, or all where that has fewer, and goes on with its
    own turns after its first h.
    """
    lengths = store(placed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")), "conversation-lengths")
    first = lengths.select(F.col("conv_id").alias("first"), F.col("n").alias("n_first"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS
    members = store(
        lengths.select("*", taken.alias("h"), (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("first"))
        .join(first, "first", "left")
        .withColumn("n_taken", F.least("h", F.coalesce("n_first", F.lit(0))).cast("long"))
        .select("conv_id", "first", "h", "n_taken", (F.col("n_taken") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("length")),
        "rebuilt-conversations",
    )
    openings = placed.filter(F.col("at") < OPENINGS - 1).withColumnRenamed("conv_id", "first")
    borrowed = members.select("conv_id", "first", "h").join(openings, "first").filter("at < h").select(
        "conv_id", (F.col("at") + 1).alias("depth"), "digest", "size"
    )
    own = placed.join(broadcast_if_small(members.select("conv_id", "h", "n_taken")), "conv_id").filter("at >= h").select(
        "conv_id", (F.col("n_taken") + F.col("at") - F.col("h") + 1).alias("depth"), "digest", "size"
    )
    return borrowed.unionByName(own), members.select("conv_id", "length")


def shared_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations after their openings were shared within families."""
    trie = prefix_trie(*share_openings(place_turns(read_table(spark, tables_dir, "conversations"))))
    return trie.withColumnRenamed("ends", "ends_sha256")
