"""Last-arrival-wins upserts of book records into keyed tables.

Semantics (the loader's): records are applied in arrival order
(``batch_id``, ``partition``, ``offset``).  For each key the last record
supplies every field, nulls included.  If stored rows have that key, the one
with the lowest ``doc_id`` takes the values and keeps its id; other rows are
never touched and nothing is deleted.  Unknown keys add one row; each keyless
record adds its own row.  New ids are above every existing id and rise with
the key's first arrival.

Stored versions written by this package carry the position of the last record
applied to each row (``last_batch_id``, ``last_partition``, ``last_offset``).
That makes loading idempotent: a record not newer than a row's last applied
record changes nothing, and a keyless record finds the row it created by its
position.  Loading the same log twice, replaying a micro-batch or splitting
the log into any batches all converge on the same table.

Plan shape: the records collapse to one row per key with a partial
(map-side) aggregation, so a hot key costs one row per task before the
shuffle.  Stored rows meet the records through two joins on unique keys
(``merge_key`` then ``doc_id``), so no join side is skewed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.ordering import with_position, with_previous

BOOKKEEPING = ["last_batch_id", "last_partition", "last_offset"]
SEQ = ["batch_id", "partition", "offset"]

KeyFn = Callable[..., Column]


def _seq(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in SEQ])


def latest_per_key(records: DataFrame, fields: list[str], merge_key: Column) -> DataFrame:
    """Collapse records to one row per ``merge_key``: the last record's
    ``fields``, the first and last positions and the number of records."""
    keyed = records.withColumn("merge_key", merge_key)
    seq = _seq()
    agg = keyed.groupBy("merge_key").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), seq).alias("_last"),
        F.min(seq).alias("_first_pos"),
        F.max(seq).alias("_last_pos"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select(
        "merge_key",
        *[F.col(f"_last.{f}").alias(f) for f in fields],
        "records",
        *[F.col(f"_first_pos.{c}").alias(f"first_{c}") for c in SEQ],
        *[F.col(f"_last_pos.{c}").alias(f"last_{c}") for c in SEQ],
    )


def with_bookkeeping(stored: DataFrame) -> DataFrame:
    """Add null bookkeeping columns to a table that has none (a seed table)."""
    for c, t in zip(BOOKKEEPING, ["long", "int", "long"]):
        if c not in stored.columns:
            stored = stored.withColumn(c, F.lit(None).cast(t))
    return stored


def merge(
    stored: DataFrame,
    latest: DataFrame,
    fields: list[str],
    source: str,
    key_fn: KeyFn,
    last_id: int | None = None,
) -> DataFrame:
    """The new table after applying ``latest`` (from ``latest_per_key``) to
    ``stored``.  Output: ``doc_id``, ``fields``, ``source`` and bookkeeping.

    ``stored`` may be only the part of a table that can have the keys; ``last_id`` is
    then the highest ``doc_id`` of the whole table."""
    stored = with_bookkeeping(stored)
    stored_key = key_fn(F.col("last_partition"), F.col("last_offset"))
    targets = (
        stored.select(stored_key.alias("merge_key"), "doc_id")
        .filter(F.col("merge_key").isNotNull())
        .groupBy("merge_key")
        .agg(F.min("doc_id").alias("target_doc_id"))
    )
    matched = latest.join(targets, "merge_key", "left")

    updates = matched.filter(F.col("target_doc_id").isNotNull()).select(
        "target_doc_id",
        *[F.col(f).alias(f"new_{f}") for f in fields],
        *[F.col(c).alias(f"new_{c}") for c in BOOKKEEPING],
    )
    joined = stored.join(updates, stored["doc_id"] == updates["target_doc_id"], "left")
    newer = F.col("target_doc_id").isNotNull() & (
        F.col("last_batch_id").isNull() | (_seq("new_last_") > _seq("last_"))
    )
    updated = joined.select(
        "doc_id",
        *[F.when(newer, F.col(f"new_{f}")).otherwise(F.col(f)).alias(f) for f in fields],
        F.lit(source).alias("source"),
        *[F.when(newer, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in BOOKKEEPING],
    )

    inserts = matched.filter(F.col("target_doc_id").isNull())
    max_doc = last_id
    if max_doc is None:
        max_doc = stored.agg(F.coalesce(F.max("doc_id"), F.lit(0)).cast("long")).scalar()
    inserted = with_position(
        inserts, ["first_batch_id", "first_partition", "first_offset"], "doc_id", start=max_doc
    ).select(
        "doc_id",
        *fields,
        F.lit(source).alias("source"),
        *BOOKKEEPING,
    )
    return updated.unionByName(inserted)


def load_counts(
    stored: DataFrame, records: DataFrame, fields: list[str], key_fn: KeyFn
) -> DataFrame:
    """Matched / modified / upserted counts of applying ``records`` to
    ``stored`` one record at a time in arrival order.

    A keyless record, or one whose key has neither a stored row nor an
    earlier record, is upserted.  Any other record is matched, and modified
    when a field differs (null-safely) from the values just before it: the
    key's previous record, else its stored row.
    """
    stored = with_bookkeeping(stored)
    vals = F.struct(*[F.col(f) for f in fields])
    stored_rows = (
        stored.select(key_fn().alias("merge_key"), "doc_id", vals.alias("_v"))
        .filter(F.col("merge_key").isNotNull())
        .groupBy("merge_key")
        .agg(F.min_by("_v", "doc_id").alias("stored"))
    )
    # Keyless records (null key) go through the same single pass; their
    # predecessor is never used, they always count as upserted.
    keyed = records.withColumn("merge_key", key_fn())
    prev = with_previous(keyed, ["merge_key"], SEQ, fields, name="previous")
    # Only a key's first record can meet the stored row, so a hot key joins once.
    opens = F.col("merge_key").isNotNull() & F.col("previous").isNull()
    opening = prev.filter(opens).join(stored_rows, "merge_key", "left").select(
        *fields, F.col("stored").alias("before")
    )
    following = prev.filter(~opens).select(
        *fields, F.when(F.col("merge_key").isNotNull(), F.col("previous")).alias("before")
    )
    walked = opening.unionByName(following)
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f).eqNullSafe(F.col(f"before.{f}"))
    matched = F.col("before").isNotNull()
    return walked.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & ~same).alias("modified"),
    ).select(
        "records",
        "matched",
        "modified",
        (F.col("records") - F.col("matched")).alias("upserted"),
        (F.col("records") - F.col("matched") + F.col("modified")).alias("affected"),
    )
