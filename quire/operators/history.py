"""What the stored tables and their metrics were after each daily batch.

Replaying the log batch by batch and re-running the load each time would cost
one full load per batch.  Instead, every row's history is derived once:

* A row's *versions* are its stored values (from before the first batch) and
  its values at the end of each batch that touched its key - the last record
  of the key in that batch.  Versions are per (key, batch), so a hot key
  contributes one row per batch, aggregated map-side.
* Counts and sums move by deltas: a version adds its values and removes those
  of the row's previous version.  Summing deltas per batch and accumulating
  over batches gives every batch's totals.
* Maximum and minimum do not move by deltas.  A version holds from its batch
  until the row's next version; each such interval of batches is split into
  at most two blocks per level of a binary tree over the batch indexes, the
  extreme of each block is aggregated, and a batch's extreme is the extreme of
  the blocks on its path to the root.  The work is proportional to the
  versions, never to versions times batches.

The tables with one row per batch (or per tree block) are small: their size
grows with the number of daily batches, not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators import upsert
from quire.operators.metrics import PRICE_DECIMAL, RATING_KEYS
from quire.operators.ordering import with_position


def batch_index(log: DataFrame) -> DataFrame:
    """Every distinct batch id of the log with its 1-based index."""
    batches = log.select("batch_id").distinct()
    return with_position(batches, ["batch_id"], "idx")


def key_targets(stored: DataFrame, key_fn) -> DataFrame:
    """The stored row each key updates: the lowest doc_id with that key."""
    stored = upsert.with_bookkeeping(stored)
    return (
        stored.select(key_fn(F.col("last_partition"), F.col("last_offset")).alias("merge_key"),
                      "doc_id")
        .filter(F.col("merge_key").isNotNull())
        .groupBy("merge_key")
        .agg(F.min("doc_id").alias("target_doc_id"))
    )


def keyed_records(records: DataFrame, key_fn) -> DataFrame:
    return records.withColumn("merge_key", key_fn(F.col("partition"), F.col("offset")))


def new_rows_per_batch(stored: DataFrame, records: DataFrame, key_fn) -> DataFrame:
    """Rows added by each batch: keys without a stored row, counted at the
    batch of their first record (each keyless record is its own key)."""
    keyed = keyed_records(records, key_fn)
    firsts = keyed.groupBy("merge_key").agg(F.min("batch_id").alias("batch_id"))
    new = firsts.join(key_targets(stored, key_fn), "merge_key", "left_anti")
    return new.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new"))


def table_growth(
    batches: DataFrame, stored: DataFrame, records: DataFrame, key_fn, prefix: str
) -> DataFrame:
    """Per batch: ``<prefix>_rows`` after it and ``<prefix>_new`` added by it."""
    base = stored.agg(F.count(F.lit(1))).scalar()
    added = new_rows_per_batch(stored, records, key_fn)
    running = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    per_batch = batches.join(added, "batch_id", "left").withColumn(
        "new", F.coalesce(F.col("new"), F.lit(0))
    )
    return per_batch.select(
        "batch_id",
        "idx",
        (base + F.sum("new").over(running)).cast("long").alias(f"{prefix}_rows"),
        F.col("new").cast("long").alias(f"{prefix}_new"),
    )


def versions(
    batches: DataFrame, stored: DataFrame, records: DataFrame, key_fn, fields: list[str]
) -> DataFrame:
    """Every version of every row: ``row`` identity, ``start`` batch index
    (0 for stored values) and the ``fields`` values."""
    keyed = keyed_records(records, key_fn)
    seq = F.struct("batch_id", "partition", "offset")
    ends = keyed.groupBy("merge_key", "batch_id").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), seq).alias("v")
    )
    targets = key_targets(stored, key_fn)
    touched = (
        ends.join(targets, "merge_key", "left")
        .join(batches, "batch_id")
        .select(
            F.coalesce(
                F.concat(F.lit("doc:"), F.col("target_doc_id").cast("string")), F.col("merge_key")
            ).alias("row"),
            F.col("idx").alias("start"),
            *[F.col(f"v.{f}").alias(f) for f in fields],
        )
    )
    kept = stored.select(
        F.concat(F.lit("doc:"), F.col("doc_id").cast("string")).alias("row"),
        F.lit(0).cast("long").alias("start"),
        *fields,
    )
    return kept.unionByName(touched)


# Doubles too large for the exact sum are added up in this unit, so that no sum is infinite.
HUGE_UNIT = 2.0**70


def _billion() -> Column:
    return F.lit(10**9).cast("decimal(10,0)")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _price_parts(price: Column) -> tuple[Column, Column]:
    """Whole billions and the exact rest of a price; 0 if it is null or huge.  Sums of
    either part have room for more rows than any table has."""
    exact = F.coalesce(price.try_cast(PRICE_DECIMAL), F.lit(0).cast(PRICE_DECIMAL))
    return _div(exact, _billion()).cast("decimal(28,0)"), (exact % _billion()).cast("decimal(27,12)")


def _exact_mean(billions: Column, rest: Column, count: Column) -> Column:
    """Mean, rounded to cents, of prices summed in two parts."""
    count = count.cast("decimal(19,0)")
    over = ((billions % count).cast("decimal(19,0)") * _billion() + rest) / count
    whole = _div(billions, count).cast("decimal(19,0)") * _billion()
    return F.bround(whole + over.cast("decimal(38,8)"), 2)


def _huge(price: Column) -> Column:
    return F.when(price.try_cast(PRICE_DECIMAL).isNull(), price / HUGE_UNIT)


def _deltas(vers: DataFrame) -> DataFrame:
    """Per start index, the change each version makes to row count, price
    sum, price count and rating counts."""
    by_row = Window.partitionBy("row").orderBy("start")
    prev = vers.withColumn("_prev", F.lag(F.struct("price", "rating")).over(by_row))
    had = F.col("_prev").isNotNull()
    new, old = _price_parts(F.col("price")), _price_parts(F.col("_prev.price"))
    d = {
        "d_rows": F.when(had, 0).otherwise(1),
        "d_billions": new[0] - old[0],
        "d_rest": new[1] - old[1],
        "d_priced": F.when(F.col("price").isNotNull(), 1).otherwise(0)
        - F.when(had & F.col("_prev.price").isNotNull(), 1).otherwise(0),
    }
    for k in RATING_KEYS:
        d[f"d_rated_{k}"] = F.when(F.col("rating") == int(k), 1).otherwise(0) - F.when(
            had & (F.col("_prev.rating") == int(k)), 1
        ).otherwise(0)
    return prev.groupBy("start").agg(*[F.sum(e).alias(n) for n, e in d.items()])


def _levels(batch_count: int) -> tuple[int, int]:
    """Leaf offset N (a power of two above every index) and the level count."""
    levels = 1
    while (1 << levels) < batch_count + 2:
        levels += 1
    return 1 << levels, levels


def _blocks(vers: DataFrame, batch_count: int) -> DataFrame:
    """For each tree block, the max and min price and the sum of huge prices of the versions
    covering the whole block (each version's interval split into canonical blocks)."""
    leaf, levels = _levels(batch_count)
    by_row = Window.partitionBy("row").orderBy("start")
    spans = vers.filter(F.col("price").isNotNull()).select(
        "price",
        (F.col("start") + leaf).alias("lo"),
        (F.coalesce(F.lead("start").over(by_row), F.lit(batch_count + 1)) + leaf).alias("hi"),
    )
    per_level = spans.select(
        "price", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("lvl")
    ).select(
        "price",
        F.expr("shiftright(lo + shiftleft(1L, lvl) - 1, lvl)").alias("l"),
        F.expr("shiftright(hi, lvl)").alias("r"),
    )
    left = F.when((F.col("l") < F.col("r")) & (F.col("l") % 2 == 1), F.col("l"))
    l_next = F.col("l") + F.col("l") % 2
    right = F.when((l_next < F.col("r")) & (F.col("r") % 2 == 1), F.col("r") - 1)
    nodes = per_level.select("price", F.explode(F.array(left, right)).alias("node")).filter(
        F.col("node").isNotNull()
    )
    return nodes.groupBy("node").agg(
        F.max("price").alias("hi"), F.min("price").alias("lo"), F.sum(_huge(F.col("price"))).alias("huge")
    )


def _extremes(batches: DataFrame, blocks: DataFrame, batch_count: int) -> DataFrame:
    """Per batch index, the max and min price alive after it and the sum of huge ones (null
    without any).  As nothing is subtracted, a sum is as exact as its largest price."""
    leaf, levels = _levels(batch_count)
    path = batches.select(
        "idx", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("lvl")
    ).select("idx", F.expr(f"shiftright(idx + {leaf}, lvl)").alias("node"))
    return path.join(blocks, "node").groupBy("idx").agg(
        F.max("hi").alias("max_price"), F.min("lo").alias("min_price"), F.sum("huge").alias("huge")
    )


def metrics_history(
    batches: DataFrame, batch_count: int, stored: DataFrame, records: DataFrame, key_fn,
    fields: list[str],
) -> DataFrame:
    """Per batch: row count, price statistics and rating counts of the shop
    table after that batch."""
    vers = versions(batches, stored, records, key_fn, fields)
    deltas = _deltas(vers)
    running = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    totals_cols = [
        "d_rows", "d_billions", "d_rest", "d_priced",
        *[f"d_rated_{k}" for k in RATING_KEYS],
    ]
    # Index 0 holds the stored table; indexes 1..B the batches.
    frame = batches.select("batch_id", F.col("idx").alias("start")).unionByName(
        batches.sparkSession.range(1).select(
            F.lit(None).cast("long").alias("batch_id"), F.lit(0).cast("long").alias("start")
        )
    )
    cumulative = frame.join(deltas, "start", "left").select(
        "batch_id", "start",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).alias(c[2:]) for c in totals_cols],
    ).filter(F.col("batch_id").isNotNull())
    extremes = _extremes(batches, _blocks(vers, batch_count), batch_count)
    joined = cumulative.join(extremes, cumulative["start"] == extremes["idx"], "left")
    exact = _exact_mean(F.col("billions"), F.col("rest"), F.col("priced")).cast("double")
    others = (F.col("billions").cast("double") * 1e9 + F.col("rest").cast("double")) / HUGE_UNIT
    rough = (F.col("huge") + others) / F.col("priced") * HUGE_UNIT
    avg = F.when(F.col("priced") > 0, F.coalesce(rough, exact))
    return joined.select(
        "batch_id",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(avg.cast("double"), F.lit(0.0)).alias("avg_price"),
        F.coalesce("max_price", F.lit(0.0)).alias("max_price"),
        F.coalesce("min_price", F.lit(0.0)).alias("min_price"),
        F.col("priced").cast("long").alias("price_count"),
        *[F.col(f"rated_{k}").cast("long").alias(f"rated_{k}") for k in RATING_KEYS],
    )


def price_index(batches: DataFrame, records: DataFrame) -> DataFrame:
    """How prices move from batch to batch when each title is compared with itself.

    ``batches`` has every ``batch_id``, ``records`` are shop records.  ``change`` is the
    geometric mean of new price over old price of all titles priced before the batch, and
    ``price_index`` chains these from 100.  Titles that merely join change nothing."""
    prices = records.where("title is not null and price > 0").groupBy("title", "batch_id").agg(
        F.max_by("price", F.struct("partition", "offset")).alias("price")
    )
    # one row per title and batch, so no title has more rows than there are batches
    before = F.lag("price").over(Window.partitionBy("title").orderBy("batch_id"))
    moves = prices.withColumn("before", before).groupBy("batch_id").agg(
        F.count_if(F.col("before").isNull()).alias("joined"),
        F.count_if(F.col("price") > F.col("before")).alias("up"),
        F.count_if(F.col("price") < F.col("before")).alias("down"),
        F.sum(F.ln("price") - F.ln("before")).alias("growth"),
    )
    by_batch = Window.orderBy("batch_id")  # one row per batch
    known = F.sum("joined").over(by_batch.rowsBetween(Window.unboundedPreceding, -1))
    counted = batches.join(moves, "batch_id", "left").na.fill(0).withColumn(
        "books", F.coalesce(known, F.lit(0))
    ).withColumn("mean_growth", F.coalesce(F.try_divide("growth", "books"), F.lit(0.0)))
    total = F.sum("mean_growth").over(by_batch.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(
        "batch_id", "books", "up", "down",
        F.exp("mean_growth").alias("change"), (100 * F.exp(total)).alias("price_index"),
    )
