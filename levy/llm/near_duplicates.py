"""Documents linked by the Jaccard similarity of their word n-grams, exactly and without comparing all pairs.

1. Every text becomes the sorted set of its shingle hashes.  Texts with equal
   sets are one node from here on.
2. Sets are put into size bands whose bounds lie one similarity ratio apart,
   so linked sets share a band or lie in bands that one tile spans.  In a
   tile at most k shingles can differ between linked sets.  The hash range is
   cut into more than k slices, so at least one slice is equal in both.  Sets
   that hold an equal slice form a tile group, and each group adds one link
   per member to its first member.  Slices without any shingle but very common
   ones don't count (a few such slices are allowed for), so a passage that
   many documents quote does not bring them together.
3. The groups connected by these links are the candidates.  Within one, bit
   counts of hashed bitmaps bound the overlap of two sets from above; what
   passes is decided by intersecting the sorted arrays.  Sets that are
   already connected are not compared again.
4. A candidate group beyond ``BLOCK_SETS`` is split into blocks.  Sets outside
   the largest class found so far are then compared with all blocks, more of
   them in every round, until none is left.

Memory: a task holds one block of sets.  Nothing is capped or sampled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levy.llm.tables import broadcast_if_small, read_table, store
from levy.llm.words import mix, slices, word_hashes
from levy.operators.graph import connected_components

#: Sets that one task compares among themselves at most, and the shingles they hold on average at most.
BLOCK_SETS = 4096
MEAN_SHINGLES = 2048
#: How many times as many sets of a split group each round compares as the one before.
MORE_SETS = 4
#: A shingle found in more than one of so many documents is common.
COMMON = 1000
_STEP = np.uint64(0xD6E8FEB86659FD93)


# --- shingle sets ---------------------------------------------------------------------------------


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words has one shingle, its whole word
    sequence; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    rows = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for i in range(words):
        rows = mix(rows * _STEP + hashes[i : i + len(rows)])
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= words:
            yield np.unique(rows[begin : end - words + 1])
        elif end > begin:
            yield mix(np.array([_fold(hashes[begin:end].tolist())], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _fold(hashes: list[int]) -> int:
    out = len(hashes)
    for h in hashes:
        out = (out * int(_STEP) + h) % (1 << 64)
    return out


def set_hash(shingles: np.ndarray) -> int | None:
    """A signed 64-bit name of the set, the same for equal sets; None for the empty one."""
    if not len(shingles):
        return None
    total = mix(shingles + _STEP).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


# --- tiles ----------------------------------------------------------------------------------------


@lru_cache(maxsize=8)
def _tiles(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """(smallest size, largest size, slices, spare slices) of each tile up to sets of ``largest`` shingles.

    0 slices: only equal sets can be linked there.  -1: the sets are so small
    that slices would often be empty; the smallest hashes of a set serve instead.
    A set in which more slices are idle (empty, or with common shingles only)
    than there are spare ones shares its idle slices too.
    """
    out, low = [], 1
    while low <= largest:
        high = max(low, math.ceil(low * 100 / percent) - 1)
        most = high * 100 // percent
        differ = (100 - percent) * (most + high) // (100 + percent)
        count = 0
        if differ:
            for count in range(differ + 1, 2 * differ + 4):
                idle = count * (1 - 1 / count) ** low + 0.03 * count
                if count - differ - 1 >= idle + 3 * math.sqrt(idle) - 0.5:
                    break
            else:
                count = -1
        out.append((low, most, count, count - differ - 1))
        low = high + 1
    return out


@lru_cache(maxsize=512)
def _cuts(count: int) -> np.ndarray:
    return np.array([i * (1 << 64) // count for i in range(1, count)], np.uint64)


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which of ``values`` the sorted ``table`` holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def tile_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of one set; sets with a similarity of ``percent`` or more share a key (or are equal).

    That holds for any sorted table of ``common`` shingles, as long as it is
    the same for all sets.
    """
    n, keys = len(shingles), []
    if not n:
        return np.zeros(0, np.uint64)
    sums, rare = None, ~_is_in(shingles, common)
    for number, (low, most, count, spare) in enumerate(_tiles(percent, 1 << max(n - 1, 1).bit_length())):
        if not count or not low <= n <= most:
            continue
        if count == -1:
            ordered = np.concatenate((shingles[rare], shingles[~rare]))
            keys.append(mix(ordered[: n - (percent * n + 99) // 100 + 1] + _STEP))
            continue
        if sums is None:
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
            rare_before = np.concatenate(([0], np.cumsum(rare)))
        ends = np.concatenate(([0], np.searchsorted(shingles, _cuts(count)), [n]))
        held = np.diff(rare_before[ends]) > 0
        names = np.arange(count, dtype=np.uint64) * _STEP + np.uint64(number)
        found = mix(mix(names) + sums[ends[1:]] - sums[ends[:-1]])
        keys.append(found if count - held.sum() > spare else found[held])
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


# --- comparing sets -------------------------------------------------------------------------------


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` percent of their union in common."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = int((b[at] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = 1 << min(max(map(len, sets), default=0).bit_length() + 1, 14)
    bits = max(bits, 64)
    out = np.zeros((len(sets), bits // 8), np.uint8)
    for i, s in enumerate(sets):
        flags = np.zeros(bits, bool)
        flags[(s & np.uint64(bits - 1)).astype(np.int64)] = True
        out[i] = np.packbits(flags)
    return out.view(np.uint64)


def links_within(sets: list[np.ndarray], percent: int, n_queries: int | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that connect whatever similar sets connect.

    With ``n_queries``, only pairs that hold one of the first so many sets count.
    """
    sizes = np.array([len(s) for s in sets])
    maps, labels, out = _bitmaps(sets), np.arange(len(sets)), []
    for i in range(len(sets) if n_queries is None else n_queries):
        other = np.flatnonzero((labels != labels[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        other = other[other > i]
        if not len(other):
            continue
        only_i = np.bitwise_count(maps[i] & ~maps[other]).sum(1, dtype=np.int64)
        only_j = np.bitwise_count(maps[other] & ~maps[i]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_i, sizes[other] - only_j)  # of shingles in both
        for j in other[100 * most >= percent * (sizes[i] + sizes[other] - most)].tolist():
            if labels[j] != labels[i] and linked(sets[i], sets[j], percent):
                out.append((i, j))
                labels[labels == labels[j]] = labels[i]
    return out


# --- Spark steps ----------------------------------------------------------------------------------


#: Names a row by its document number and text, so that rows which only share their number are told apart.
ROW_COLUMNS = ("doc_id", "text")


def _describe(words: int):
    def run(batches):
        for batch in batches:
            for first, end in slices(batch.num_rows, batch.column("text")):
                part = batch.slice(first, end - first)
                sizes, names = [], []
                for s in shingle_sets(part.column("text"), words):
                    sizes.append(len(s))
                    names.append(set_hash(s))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), part.column("_row")],
                    ["doc_id", "n_shingles", "set_id", "_row"],
                )

    return run


def held_by_many(sets: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingles that at least ``least`` sets hold, and how many do.  Empties the list to save memory."""
    shingles = np.concatenate(sets)
    sets.clear()
    shingles.sort()
    runs = shingles[least - 1 :] == shingles[: max(len(shingles) - least + 1, 0)]
    names = np.unique(shingles[: len(runs)][runs])
    return names, np.searchsorted(shingles, names, "right") - np.searchsorted(shingles, names)


def _count_common(words: int):
    """Shingles that are common within some thousand documents, with the number of those that have them."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        names, counts = held_by_many(sets, max(2, len(sets) // COMMON))
        return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    def run(batches):
        sets, held = [], 0
        for batch in batches:
            for s in _sets_of(batch, words):
                sets.append(s)
                held += len(s)
                if held > 4_000_000:
                    yield counted(sets)
                    sets, held = [], 0
        if sets:
            yield counted(sets)

    return run


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The sorted shingles that more than one in ``COMMON`` documents have.

    There are at most ``COMMON`` times as many as an average document has, so
    the table's size does not grow with the number of documents.
    """
    counts = texts.mapInArrow(_count_common(words), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counts.filter(F.col("n") > max(2, texts.count() // COMMON)).select("shingle").toArrow()
    return np.sort(often.column(0).to_numpy().astype(np.int64).view(np.uint64))


def _emit_keys(words: int, percent: int, common: np.ndarray):
    def run(batches):
        done: set[int] = set()  # sets that this task has seen lately: copies add no new keys
        for batch in batches:
            for first, end in slices(batch.num_rows, batch.column("text"), 1 << 20):
                names, keys = [], []
                for s in shingle_sets(batch.column("text").slice(first, end - first), words):
                    name = set_hash(s)
                    if name is None or name in done:
                        continue
                    done.add(name)
                    keys.append(tile_keys(s, percent, common).view(np.int64))
                    names.append(np.full(len(keys[-1]), name, np.int64))
                if len(done) > 200_000:
                    done.clear()
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), pa.array(np.concatenate(names))], ["key", "set_id"]
                    )

    return run


def _group_links(batches):
    """Links from each member of a tile group to its first; rows come sorted by key."""
    key, leader = None, None
    for batch in batches:
        keys, sets = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "set_id"))
        if not len(keys):
            continue
        new = np.concatenate(([key is None or keys[0] != key], keys[1:] != keys[:-1]))
        at = np.flatnonzero(new)
        leaders = np.concatenate(([0 if leader is None else leader], sets[at]))[np.cumsum(new)]
        key, leader = keys[-1], leaders[-1]
        differ = leaders != sets
        if differ.any():
            yield pa.RecordBatch.from_arrays([pa.array(sets[differ]), pa.array(leaders[differ])], ["a", "b"])


def _compare(words: int, percent: int):
    """Links between similar sets of one block; rows come sorted by block, with queries first."""

    def decide(names: list[int], sets: list[np.ndarray], n_queries: int) -> pa.RecordBatch:
        order = np.argsort(names[n_queries:], kind="stable") + n_queries
        order = [*range(n_queries), *order.tolist()]
        found = links_within([sets[i] for i in order], percent, n_queries or None)
        pairs = [(names[order[i]], names[order[j]]) for i, j in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"]
        )

    def run(batches):
        block, names, sets, held, n_queries = None, [], [], set(), 0
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("cluster", "block", "query")), strict=True)
            for (cluster, number, query), shingles in zip(rows, _sets_of(batch, words)):
                if (cluster, number) != block:
                    if len(names) > 1:
                        yield decide(names, sets, n_queries)
                    block, names, sets, held, n_queries = (cluster, number), [], [], set(), 0
                name = set_hash(shingles)
                # Rows that are repeated whole bring their texts along.
                if name is not None and name not in held:
                    held.add(name)
                    names.append(name)
                    sets.append(shingles)
                    n_queries += query
        if len(names) > 1:
            yield decide(names, sets, n_queries)

    return run


def _sets_of(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for first, end in slices(batch.num_rows, batch.column("text")):
        yield from shingle_sets(batch.column("text").slice(first, end - first), words)


def _verified_links(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``rows``: cluster, block, query (first in its block), text."""
    ordered = rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", F.desc("query"))
    return ordered.select("cluster", "block", "query", "text").mapInArrow(_compare(words, percent), "a long, b long")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_id, component_id.

    Two documents are linked when the shingles they share are at least
    ``percent`` percent of those that either has.  ``component_id`` is the
    smallest doc_id reachable over links, the document's own included.

    Null and empty texts, and those of white space only, have no shingles and
    are linked with nothing.  A null doc_id gets a row like any other and
    never names a class that has another number.  Repeated rows are equal
    texts.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = store(
        texts.withColumn("_row", F.xxhash64(*ROW_COLUMNS)).mapInArrow(
            _describe(words), f"doc_id {id_type}, n_shingles long, set_id long, _row long"
        ),
        "shingle-sets",
    )
    keys = texts.mapInArrow(_emit_keys(words, percent, common_shingles(texts, words)), "key long, set_id long")
    tile_links = keys.repartition("key").sortWithinPartitions("key").mapInArrow(_group_links, "a long, b long")
    links = _links_of_candidates(texts, sets, connected_components(tile_links, "a", "b"), words, percent, block_sets)
    return label_documents(sets, links)


def label_documents(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the smallest doc_id of each document's class."""
    classes = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    named = sets.filter("set_id is not null").join(classes, "set_id", "left").withColumn(
        "_class", F.coalesce("component", "set_id")
    ).drop("component")
    # Stored first: the join is then one between two shuffled tables, where Spark splits a class of very many documents.
    lowest = store(named.groupBy("_class").agg(F.min("doc_id").alias("component_id")), "class-names")
    return (
        named.join(lowest, "_class").select("doc_id", "n_shingles", "set_id", "component_id")
        .union(sets.filter("set_id is null").select("doc_id", "n_shingles", "set_id", F.col("doc_id").alias("component_id")))
    )


def _links_of_candidates(
    texts: DataFrame, sets: DataFrame, candidates: DataFrame, words: int, percent: int, block_sets: int
) -> DataFrame:
    """Links between similar sets, compared within each candidate group."""
    # One document stands for each set; its text is fetched once.
    standing = candidates.join(
        sets.groupBy(F.col("set_id").alias("node")).agg(
            F.min("_row").alias("_row"), F.max("n_shingles").alias("_size")
        ),
        "node",
    )
    sizes = standing.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / block_sets, F.sum("_size") / (block_sets * MEAN_SHINGLES))).alias("n_blocks")
    )
    placed = store(
        standing.join(sizes, "component").select(
            F.col("node").alias("set_id"), F.col("component").alias("cluster"), "_row", "n_blocks",
            F.pmod(F.xxhash64("node"), "n_blocks").alias("block"),
        ),
        "candidate-sets",
    )
    members = texts.withColumn("_row", F.xxhash64(*ROW_COLUMNS)).join(broadcast_if_small(placed), "_row").drop("doc_id", "_row")
    split = placed.filter("n_blocks > 1").limit(1).count() > 0
    links = _verified_links(members.withColumn("query", F.lit(0)), words, percent)
    if not split:
        return links
    return _links_across_blocks(
        store(members.filter("n_blocks > 1"), "split-groups"), store(links, "links"), words, percent, block_sets
    )


def _links_across_blocks(members: DataFrame, links: DataFrame, words: int, percent: int, block_sets: int) -> DataFrame:
    """Adds the links between blocks of the split groups.

    Each round takes sets that lie outside their group's largest class and
    compares them with all its blocks: about ``block_sets`` per group at
    first, ``MORE_SETS`` times as many in every further round.  What the first
    ones link need not be compared any more, and a group without a large class
    still takes few rounds.  A set that has been compared with everything is
    done, so the rounds end.  A hash chooses the sets and deals them into parts
    of one block's size, so no task has to see a whole group.
    """
    nodes = members.select("set_id", "cluster", "n_blocks").distinct()
    done, turn = None, 0
    while True:
        classes = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
        open_sets = nodes.join(classes, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        counts = open_sets.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = counts.groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("_largest"))
        waiting = open_sets.join(largest, "cluster").filter("component != _largest")
        if done is not None:
            waiting = waiting.join(done, "set_id", "left_anti")
        waiting = store(waiting.select("set_id", "cluster", "n_blocks"), "waiting-sets")
        count = F.count(F.lit(1))
        turns = waiting.groupBy("cluster").agg(
            F.ceil(count / (block_sets * MORE_SETS**turn)).alias("_turns"), count.alias("_n")
        ).withColumn("_parts", F.ceil(F.col("_n") / (F.col("_turns") * block_sets))).drop("_n")
        if turns.isEmpty():
            return links
        turn += 1
        chosen = F.pmod(F.xxhash64("set_id", F.lit(turn)), "_turns") == 0
        part = F.pmod(F.xxhash64(F.lit(turn), "set_id"), "_parts")
        queries = store(waiting.join(turns, "cluster").filter(chosen).select("set_id", part.alias("_part")), "queries")
        asked = members.join(queries, "set_id").withColumn("block", _each("n_blocks"))
        others = members.join(turns.drop("_turns"), "cluster").withColumn("_part", _each("_parts")).drop("_parts")
        rows = asked.withColumn("query", F.lit(1)).unionByName(others.withColumn("query", F.lit(0)))
        rows = rows.withColumn("block", F.col("_part") * F.col("n_blocks") + F.col("block"))
        links = store(links.union(_verified_links(rows, words, percent)), "links")
        done = queries.select("set_id") if done is None else done.union(queries.select("set_id"))


def _each(count: str) -> Column:
    """A row for each number from 0 to below the value of ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def keep_one_of_each_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of near copies, that with the smallest doc_id.

    Documents without words are linked with nothing and all stay, as do rows
    without a doc_id.  Where rows with different texts share a doc_id, they
    stay as long as one of them does.
    """
    classes = near_duplicate_classes(docs, words, percent)
    dropped = (
        classes.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("_drop"))
        .filter("_drop").select("doc_id")
    )
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their three-word shingles."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), words=3, percent=90)
