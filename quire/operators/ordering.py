"""Order-dependent helpers that stay distributed.

Two things in the catalogue depend on a total order over many rows: dense
1-based positions (``ord``, new ``doc_id``s, ranks) and "the previous record
of the same key" (change detection).  The obvious Spark spellings - a window
without ``partitionBy``, or a window partitioned by a key that may hold a
third of all rows - funnel data through one task.  These helpers avoid that:

* ``with_position`` range-partitions rows on the order, numbers them inside
  each partition, and adds the sizes of the earlier partitions, which is a
  table with one row per partition.
* ``with_previous`` range-partitions on (key, order) so a hot key is spread
  over many tasks, takes the previous row inside each slice, and fetches the
  last row of the preceding slice only for a slice's first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage, sized_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_slices(
    df: DataFrame, order: Sequence[Column], name: str, value: Column, sort: bool = False
) -> DataFrame:
    """``df`` dealt into ranges of ``order`` and checkpointed, with ``name`` = ``value``
    taken from each row's place among the ranges.

    Dealing by range reads its input twice, once to find the borders.  The rows are
    therefore kept on disk until the checkpoint is written, so that an expensive input
    (decoded messages, parsed pages) is computed once.
    """
    partitions = sized_partitions(df)
    level = df.storageLevel
    own = not (level.useDisk or level.useMemory)
    if own:
        df.persist(StorageLevel.DISK_ONLY)
    try:
        ranged = df.repartitionByRange(partitions, *order)
        if sort:
            ranged = ranged.sortWithinPartitions(*order)
        return cut_lineage(ranged.withColumn(name, value))
    finally:
        if own:
            df.unpersist()


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    start: int | Column = 0,
    group: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + the 1-based position of each row in ``order``.

    ``order`` must be unique per row (add a tie-breaker if it is not), so the
    result is deterministic.  With ``group``, positions restart at 1 inside
    each group, null being a group too.  The ranged frame is checkpointed so that
    partition positions cannot change between the counting and numbering passes.
    Rows meet their group's counts per partition, so a group of any size stays spread.
    """
    group = list(group or [])
    order_cols = _cols([*group, *order])
    ranged = range_slices(df, order_cols, "_mono", F.monotonically_increasing_id(), sort=True)
    ranged = ranged.withColumn("_pid", F.shiftright("_mono", _LOCAL_BITS))
    own = [F.col(g).alias(f"_group{i}") for i, g in enumerate(group)]
    counts = ranged.groupBy(F.col("_pid").alias("_part"), *own).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    keys = [f"_group{i}" for i in range(len(group))]
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_part", *keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    same = F.col("_pid") == F.col("_part")
    for g, key in zip(group, keys):
        same &= F.col(g).eqNullSafe(F.col(key))
    if not group:
        starts = F.broadcast(starts)  # one row per partition
    position = F.col("_before") + F.col("_mono") - F.col("_first") + 1
    start_col = start if isinstance(start, Column) else F.lit(start)
    return ranged.join(starts, same).withColumn(name, (start_col + position).cast("long")).drop(
        "_mono", "_pid", "_part", "_before", "_first", *keys
    )


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the previous row with the same
    ``key`` in ``order`` (null for a key's first row).

    Rows are range-partitioned on (key, order), so one key's rows may span
    several slices.  Inside a slice the previous row comes from ``lag``; the
    first row of a slice takes the last row of the key's preceding slice,
    found in a table with one row per (key, slice).
    """
    key = list(key)
    order = list(order)
    sort_cols = _cols([*key, *order])
    ranged = range_slices(df, sort_cols, "_slice", F.spark_partition_id())
    vals = F.struct(*[F.col(v) for v in values])
    in_slice = Window.partitionBy(*key, "_slice").orderBy(*order)
    local = ranged.withColumn("_prev", F.lag(vals).over(in_slice)).withColumn(
        "_first", F.row_number().over(in_slice) == 1
    )
    tails = ranged.groupBy(*key, "_slice").agg(
        F.max_by(vals, F.struct(*[F.col(o) for o in order])).alias("_tail")
    )
    tails = tails.withColumn(
        "_carry", F.lag("_tail").over(Window.partitionBy(*key).orderBy("_slice"))
    ).select(*key, "_slice", "_carry")
    joined = local.join(tails, [*key, "_slice"], "left")
    return joined.withColumn(
        name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    ).drop("_slice", "_prev", "_first", "_carry")


def with_group_first(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str = "first",
) -> DataFrame:
    """Add ``name``: a struct of the ``order`` columns of the first row of the
    row's ``key`` group.

    Joining rows back to a per-group aggregate on ``key`` alone would send a
    group holding a third of all rows to one task.  Instead rows are
    range-partitioned on (key, order), each (key, slice) pair gets the group's
    first position from a table with one row per pair, and rows join that
    table on (key, slice), so a hot group is spread over many tasks.
    """
    key = list(key)
    order = list(order)
    sort_cols = _cols([*key, *order])
    ranged = range_slices(df, sort_cols, "_slice", F.spark_partition_id())
    position = F.struct(*[F.col(o) for o in order])
    per_slice = ranged.groupBy(*key, "_slice").agg(F.min(position).alias("_slice_first"))
    per_group = per_slice.groupBy(*key).agg(F.min("_slice_first").alias(name))
    slices = per_slice.select(*key, "_slice").join(per_group, key)
    return ranged.join(slices, [*key, "_slice"]).drop("_slice")
