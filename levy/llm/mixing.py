"""A mixture of sources with given shares of words, by entropy balancing.

Every document gets a rate, the expected number of its copies in the mixture.
Of all rates that give each source its target, those nearest to 1 in relative
entropy are exponentials of the document's size times one number per source,
up to the most copies allowed.  That number solves a convex dual problem;
Newton steps, kept inside a bracket, find it for all sources at once.

Rates depend on source and size only.  The iterations therefore run on a
table of (source, size, documents), which stays small as documents grow.
Rates become whole copies by carrying the rounding remainder from one size to
the next, so a source's total misses its target by less than one long text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levy.llm.quality import split_words
from levy.llm.tables import broadcast_if_small, read_table, store
from levy.operators.ordering import join_null_safe, materialize

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mixture, and of any source's part in it, as a multiple of the words there are.
TOTAL, MOST_COPIES = 1.5, 2
#: Relative miss of a source's target at which the iterations end, and their number at most (bisection is done by then).
TOLERANCE, MAX_STEPS = 1e-7, 80
#: Documents of one source and size that are ranked in one group.
RANKED_TOGETHER = 100_000


def source_targets(cells: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, size, n).

    Sources share the total by weight.  None gets more than ``MOST_COPIES``
    times its size; what it can't take goes to the others by weight.
    """
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    weighed = sizes.withColumn("w", F.element_at(weights, (place % len(WEIGHTS) + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * float(MOST_COPIES)
    )
    order = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * TOTAL - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("w").over(onwards))
    # Sources are full up to the first one whose share of the rest fits.
    fitting = F.when(F.col("level") * F.col("w") <= F.col("most"), F.col("most") / F.col("w"))
    level = F.coalesce(F.min_by("level", fitting).over(everything), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least(F.col("most"), F.col("w") * level).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * size, F.lit(50.0))))


def _solve(cells: DataFrame) -> DataFrame:
    """(source, tilt) from (source, size, n, target), all with room below the most copies."""
    words = (F.col("size") * F.col("n")).cast("double")
    state = cells.groupBy("source").agg(
        F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"), F.lit(1.0).alias("miss")
    )
    for _ in range(MAX_STEPS):
        state = materialize(state)  # one row per source
        if not state.filter(F.col("miss") > TOLERANCE).limit(1).count():
            break
        rate = _rate(F.col("tilt"), F.col("size"))
        sums = join_null_safe(cells, broadcast_if_small(state), ["source"]).groupBy("source", "tilt", "low", "high").agg(
            F.first("target").alias("target"), F.sum(words * rate).alias("taken"),
            F.sum(F.when(rate < MOST_COPIES, words * F.col("size") * rate).otherwise(0.0)).alias("slope"),
        )
        over = F.col("taken") - F.col("target")
        newton = F.col("tilt") - over / F.nullif(F.col("slope"), F.lit(0.0))
        narrowed = sums.select(
            "source", "tilt", newton.alias("newton"), (F.abs(over) / F.greatest("target", F.lit(1.0))).alias("miss"),
            F.when(over < 0, F.col("tilt")).otherwise(F.col("low")).alias("low"),
            F.when(over < 0, F.col("high")).otherwise(F.col("tilt")).alias("high"),
        )
        state = narrowed.select(
            "source",
            F.when(F.col("miss") <= TOLERANCE, F.col("tilt"))
            .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
            "low", "high", "miss",
        )
    return state.select("source", "tilt")


def _copies_by_size(docs: DataFrame) -> DataFrame:
    """(source, size, n, all_copies, source_size, target): the copies that the n documents of a cell get together."""
    cells = store(docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mixing-sizes")
    aimed = store(join_null_safe(cells, broadcast_if_small(source_targets(cells)), ["source"]), "mixing-targets")
    full = F.col("target") >= F.col("source_size") * (MOST_COPIES - 1e-9)
    tilts = _solve(aimed.filter(~full & (F.col("size") > 0)))
    rate = F.when(full, F.lit(float(MOST_COPIES))).otherwise(_rate(F.coalesce("tilt", F.lit(0.0)), F.col("size")))
    # Rows per source: as many as there are different sizes.
    upto = Window.partitionBy("source").orderBy(F.desc("size"))
    wanted = join_null_safe(aimed, broadcast_if_small(tilts), ["source"], "left").withColumn("_wanted", F.col("n") * rate)
    summed = wanted.withColumn("_upto", F.round(F.sum("_wanted").over(upto)).cast("long"))
    return summed.select(
        "source", "size", "n", (F.col("_upto") - F.lag("_upto", 1, 0).over(upto)).alias("all_copies"), "source_size", "target"
    )


def with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size and perhaps a struct ``_row``) with source_size, target and copies.

    ``copies`` is 0 to ``MOST_COPIES``.  Which documents of equal source and
    size get more follows from a hash of doc_id, so reruns agree.  A null
    source is a source like any other, the last.  Documents without words
    count for nothing and get a copy or two.  Repeated rows count each.
    """
    cells = store(_copies_by_size(docs), "mixing-copies")
    placed = join_null_safe(docs, broadcast_if_small(cells), ["source", "size"])
    part = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n") / RANKED_TOGETHER))
    rank = F.row_number().over(Window.partitionBy("source", "size", part).orderBy(F.xxhash64("doc_id"), "doc_id")).cast("long")
    # all_copies spread evenly over the ranks 1 to n.
    upto, before = (F.expr(f"(2 * {k} * all_copies + n) div (2 * n)") for k in ("_rank", "(_rank - 1)"))
    return placed.withColumn("_rank", rank).withColumn("copies", upto - before).drop(
        "_rank", "n", "all_copies"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mixture has it."""
    wrapped = docs.select("doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size"), F.struct("*").alias("_row"))
    taken = with_copies(wrapped).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mixture takes from it."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size"))
    return with_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
