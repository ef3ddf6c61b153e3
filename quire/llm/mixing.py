"""Mix sources to target weights.

The share of each source in the tokens is raised to an exponent: 1 keeps the
natural mix, 0 makes all sources equal.  The exponent is found by bisection, so
that the mix meets an entropy or repeats no source more often than allowed.  Its
weights are then carried out exactly: each source's documents lie in blocks, an
epoch is a permutation of the blocks, and blocks are dealt until the source's
budget of tokens is used.

Only DataFrame operations run.  The sources may be any number: each pass of the
bisection returns a fixed number of sums to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.columns import numbered_columns
from quire.session import cut_lineage, sized_partitions
from quire.sources.tables import table_path

BLOCKS = 1 << 10
STEPS = 5  # halvings of the interval that one pass over the sources decides
PASSES = 6


def word_count(text: Column) -> Column:
    """Tokens of a text for budgets: its runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def bisect_exponent(totals: DataFrame, flat_enough: Callable[[dict[str, float]], bool]) -> float:
    """The largest exponent in [0, 1] for which ``flat_enough`` holds; 0 if none.

    ``totals`` has ``share`` per source.  The test gets, for an exponent a: ``z`` (sum
    of share**a), ``entropy`` (bits) of the weights share**a / z, and ``repeats``, how
    often the smallest source is used while the largest is used once.  One pass computes
    these for all exponents that the next ``STEPS`` halvings can ask for.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        parts = 1 << STEPS
        asked = [low + (high - low) * k / parts for k in range(parts + 1)]
        power = lambda a: F.pow("share", F.lit(a))
        sums = totals.agg(
            F.min("share").alias("least"),
            F.max("share").alias("most"),
            *(F.sum(power(a)).alias(f"z{k}") for k, a in enumerate(asked)),
            *(F.sum(power(a) * a * F.log2("share")).alias(f"s{k}") for k, a in enumerate(asked)),
        ).first()
        if sums["most"] is None:
            return 1.0

        def holds(k: int) -> bool:
            z = sums[f"z{k}"]
            return flat_enough(
                {
                    "z": z,
                    "entropy": log2(z) - sums[f"s{k}"] / z,
                    "repeats": (sums["least"] / sums["most"]) ** (asked[k] - 1),
                }
            )

        if holds(parts):
            return high
        first, last = 0, parts
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (middle, last) if holds(middle) else (first, middle)
        low, high = asked[first], asked[last]
    return low


def mix_sources(
    docs: DataFrame,
    most_repeats: float | None = 2.0,
    least_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` as often as the mix uses them, with ``_epoch`` and ``_place``.

    The mix is as even as ``most_repeats`` allows: no source is used more often than
    that for one use of the largest (1 keeps the natural mix).  With
    ``least_entropy``, it is instead as close to the natural mix as that many bits
    over the sources allow; beyond reach, all weights are equal.

    ``budget`` is the number of tokens of the mix, to within a block per source; by
    default it is the least that uses every document at least once.  A source's last,
    partial epoch takes whole blocks (about a thousandth of its documents each).
    ``_place`` (0 to 1) is where in the mix a row stands: sorted by it, any stretch has
    the target weights, and uses of the same document are far apart.  These columns replace others of the same name.

    Rows without ``source`` are a source of their own.  Rows without words follow
    their block.  Repeated rows stay together.
    """
    plain, named_back = numbered_columns(docs, "doc_id", "text", "source")
    ready = plain.withColumns(
        {
            "_tokens": word_count(F.col("text")),
            "_block": F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(seed)), F.lit(BLOCKS)),
        }
    )
    blocks = cut_lineage(
        ready.groupBy("source", "_block").agg(F.sum("_tokens").alias("tokens"))
    )
    # the smallest size is one token, so that a source without words has a weight
    sizes = blocks.groupBy("source").agg(F.greatest(F.sum("tokens"), F.lit(1)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    totals = cut_lineage(sizes.withColumn("share", F.col("size") / total))
    if least_entropy is not None:
        exponent = bisect_exponent(totals, lambda x: x["entropy"] >= least_entropy)
    else:
        limit = most_repeats or 1.0
        exponent = bisect_exponent(totals, lambda x: x["repeats"] >= limit)
    weight = F.pow("share", F.lit(exponent))
    scale = totals.agg(F.sum(weight).alias("z"), F.max(F.col("size") / weight).alias("need")).first()
    per_weight = scale["need"] if budget is None else budget / (scale["z"] or 1)
    epochs = totals.select(
        F.col("source").alias("_source"),
        (weight * (per_weight or 0) / F.col("size")).alias("epochs"),
        "size",
    ).withColumn(
        # a rounding error must not start another epoch
        "_epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("epochs") - 1e-6).cast("int") - 1))
    ).where("epochs > 1e-6")
    # Each epoch shuffles the blocks within the same eighths, so that two uses of a document
    # are never closer than most of an epoch.
    order = Window.partitionBy("source", "_epoch").orderBy(
        F.pmod(F.xxhash64("_block", F.lit(seed)), F.lit(8)),
        F.xxhash64("_block", "_epoch", F.lit(seed)),
        "_block",
    )
    width = F.col("tokens") / F.col("size") / F.col("epochs")
    earlier = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    dealt = (
        blocks.join(epochs, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("before", F.coalesce(earlier, F.lit(0)))
        .withColumn("_start", (F.col("_epoch") + F.col("before") / F.col("size")) / F.col("epochs"))
        .where("_start < 1 - 1e-6 or epochs >= _epoch + 1 - 1e-6")
        .groupBy("_source", F.col("_block").alias("_of"))
        .agg(F.collect_list(F.struct("_epoch", "_start", width.alias("_width"))).alias("_uses"))
    )
    within = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(1)), F.lit(1 << 20)) / (1 << 20)
    place = F.col("_use._start") + F.col("_use._width") * within
    own = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of"))
    added = ("_tokens", "_epoch", "_place")
    return named_back(
        ready.join(dealt, own)
        .withColumn("_use", F.explode("_uses"))
        .withColumns({"_epoch": F.col("_use._epoch"), "_place": F.least(place, F.lit(1.0))}),
        leave=added,
        add=added,
    )


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """A training mix of all documents in which no source is used over twice as often
    as the largest: each use of a document, its epoch and its place in the mix."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return mix_sources(docs).select(
        "doc_id",
        "source",
        F.col("_tokens").alias("n_tokens"),
        F.col("_epoch").alias("epoch"),
        F.col("_place").alias("place"),
    )


def mix_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, once at least, in the mix's order.

    Partition k has the k-th stretch of the mix, sorted, and so has the k-th file written.
    """
    plain, named_back = numbered_columns(docs, "doc_id", "text", "source")
    mixed = mix_sources(plain)
    parts = sized_partitions(docs)
    stretch = F.least(F.floor(F.col("_place") * parts), F.lit(parts - 1)).cast("int")
    return named_back(mixed.repartitionById(parts, stretch).sortWithinPartitions("_place", "doc_id"))
