"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to one task.  When a key, a year or a file may hold a third of all rows, that
task becomes the whole job.  The helpers here range-partition on
(group, order) instead, so a hot group is split over many tasks, and then
stitch the pieces together with per-partition offsets, which are tiny
(at most one row per partition and group).

The partition of each row is decided once and stored with the row.  Range
boundaries are sampled anew each time a plan runs, so offsets and rows that
came from two runs of the same partitioning would not fit together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys may be null)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _ranged(df: DataFrame, order: Sequence[str | Column], tasks: int = 0) -> DataFrame:
    """``df`` range-partitioned on ``order`` (into ``tasks`` parts, if given), with each row's partition stored as ``_part``."""
    ranged = df.repartitionByRange(*([tasks] if tasks else []), *_cols(order))
    return materialize(ranged.withColumn("_part", F.spark_partition_id()))


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str = "rank0"
) -> DataFrame:
    """Add the 0-based position of each row within its group by ``order``.

    ``order`` must make rows of a group distinct for the result to be
    deterministic (add unique tie-breakers).  Works whatever the group sizes:
    rows are range-partitioned on (group, order); each partition numbers its
    own rows, and the number of rows of the same group in earlier partitions
    is added.
    """
    group = list(group)
    ranged = _ranged(df, [*group, *order])
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_part", *group).orderBy(*_cols(order))
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return (
        join_null_safe(numbered, offsets, ["_part", *group])
        .withColumn(name, F.col("_offset") + F.col("_local") - 1)
        .drop("_part", "_offset", "_local")
    )


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: Sequence[str],
    prefix: str = "cum_",
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums of ``sums`` over the whole table in ``order``.

    ``order`` must be unique per row.  The table is range-partitioned on the
    order; partition totals (one row per partition) give each partition its
    starting offset.
    """
    ranged = _ranged(df, order)
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.sum(f"_t_{c}").over(before).alias(f"_o_{c}") for c in sums]
    )
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy("_part").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    out = ranged
    for c in sums:
        out = out.withColumn(f"_l_{c}", F.sum(c).over(local))
    # One row per range partition: bounded by the partition count, not the data.
    out = out.join(F.broadcast(offsets), "_part", "left")
    for c in sums:
        zero = F.lit(0).cast(df.schema[c].dataType)
        out = out.withColumn(
            f"{prefix}{c}",
            F.coalesce(F.col(f"_o_{c}"), zero) + F.coalesce(F.col(f"_l_{c}"), zero),
        )
    return out.drop("_part", *[f"_l_{c}" for c in sums], *[f"_o_{c}" for c in sums])


def running_max(df: DataFrame, order: Sequence[str | Column], value: str, name: str, inclusive: bool) -> DataFrame:
    """Add the running maximum of ``value`` in ``order`` (optionally excluding the row itself)."""
    ranged = _ranged(df, order)
    totals = ranged.groupBy("_part").agg(F.max(value).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.max("_t").over(before).alias("_o"))
    frame_end = Window.currentRow if inclusive else -1
    local = Window.partitionBy("_part").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    return (
        ranged.withColumn("_l", F.max(value).over(local))
        .join(F.broadcast(offsets), "_part", "left")  # one row per range partition
        .withColumn(name, F.greatest(F.col("_o"), F.col("_l")))
        .drop("_part", "_o", "_l")
    )


def with_previous(
    df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str], name: str = "previous", tasks: int = 0
) -> DataFrame:
    """Add ``values`` of the row before each row in its group by ``order``, as a struct; null on a group's first row.

    ``order`` must be unique within a group.  Rows are range-partitioned on
    (group, order), so the row before a partition's first one is the last one
    of the partition before it: one row per partition is carried over.  With
    ``tasks``, there are so many partitions, however Spark would deal the rows.
    """
    keys = [*group, *order]
    ranged = _ranged(df, keys, tasks)
    if tasks:
        ranged = ranged.repartition(tasks, "_part")
    row = F.struct(F.struct(*group).alias("group"), F.struct(*values).alias("row"))
    last = ranged.groupBy("_part").agg(F.max_by(row, F.struct(*keys)).alias("_last"))
    carried = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carried"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_part").orderBy(*keys)), F.col("_carried"))
    return (
        ranged.join(F.broadcast(carried), "_part")  # one row per range partition
        .withColumn("_before", before)
        .withColumn(name, F.when(F.col("_before.group").eqNullSafe(F.struct(*group)), F.col("_before.row")))
        .drop("_part", "_carried", "_before")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Multi-pass algorithms use it so that each pass reads a stored table
    instead of recomputing the whole upstream plan.
    """
    from levy.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as a table: better where later steps read only some of its columns each."""
    from levy.session import fresh_dir

    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, probabilities: dict[str, float], tie_break: Sequence[str]
) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position p·(n−1).

    Returns one row per group with ``n`` and one double column per entry of
    ``probabilities``.  Rows are ranked with :func:`rank_within`; only the two
    neighbouring ranks of each position are kept, so at most
    2·len(probabilities) values per group are ever brought together.
    """
    group = list(group)
    base = materialize(df.filter(F.col(value).isNotNull()).select(*group, value, *tie_break))
    ranked = rank_within(base, group, [value, *tie_break])
    wanted = base.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    for label, p in probabilities.items():
        pos = (F.col("n") - 1) * F.lit(p)
        wanted = wanted.withColumn(f"_pos_{label}", pos).withColumn(f"_lo_{label}", F.floor(pos).cast("long")).withColumn(
            f"_hi_{label}", F.ceil(pos).cast("long")
        )
    needed_ranks = F.array_distinct(
        F.array(*[F.col(f"_{side}_{label}") for label in probabilities for side in ("lo", "hi")])
    )
    needs = wanted.select(*group, F.explode(needed_ranks).alias("rank0"))
    picked = join_null_safe(ranked, needs, [*group, "rank0"], "left_semi")
    values = picked.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("rank0", F.col(value).cast("double")))).alias("_vals")
    )
    out = join_null_safe(wanted, values, group, "left")
    for label in probabilities:
        lo = F.element_at(F.col("_vals"), F.col(f"_lo_{label}"))
        hi = F.element_at(F.col("_vals"), F.col(f"_hi_{label}"))
        frac = F.col(f"_pos_{label}") - F.col(f"_lo_{label}")
        out = out.withColumn(label, lo + frac * (hi - lo))
    return out.select(*group, "n", *probabilities.keys())
