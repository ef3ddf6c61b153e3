"""Turning book records into log messages.

Each record becomes one keyless UTF-8 JSON message whose object has exactly
the record's fields, nulls written as null.  A publish appends one new batch:
``batch_id`` is one above the largest in the log, offsets continue above the
largest offset of their partition, and within a partition offsets follow the
records' order.  Records are spread over the topic's partitions by a hash of
the book's key (work id, else title), so all versions of one book stay in one
partition and keep their order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.ordering import with_position


def json_value(fields: list[str]) -> Column:
    """The record as UTF-8 JSON bytes, null fields included."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def book_key(fields: list[str]) -> Column:
    """The partitioning key: the work id when there is one, else the title."""
    if "ol_id" in fields:
        return F.coalesce(F.nullif(F.col("ol_id"), F.lit("")), F.col("title"), F.lit(""))
    return F.coalesce(F.col("title"), F.lit(""))


def messages(
    records: DataFrame,
    log: DataFrame,
    topic: str,
    fields: list[str],
    order: list[str],
    batch_id: Column,
    published_at: datetime | None = None,
) -> DataFrame:
    """New log rows for ``records`` on ``topic`` in batch ``batch_id``.

    ``order`` is the records' order; it must be unique per record."""
    published_at = published_at or datetime.now(timezone.utc)
    topic_log = log.filter(F.col("topic") == topic)
    partitions = topic_log.agg(
        F.coalesce(F.max("partition") + 1, F.lit(1)).cast("int")
    ).scalar()
    ends = topic_log.groupBy("partition").agg(F.max("offset").alias("_end"))
    placed = records.withColumn(
        "partition", F.pmod(F.xxhash64(book_key(fields)), partitions).cast("int")
    )
    numbered = with_position(placed, order, "_n", group=["partition"])
    joined = numbered.join(F.broadcast(ends), "partition", "left")
    return joined.select(
        F.lit(topic).alias("topic"),
        "partition",
        (F.coalesce(F.col("_end"), F.lit(-1)) + F.col("_n")).cast("long").alias("offset"),
        batch_id.cast("long").alias("batch_id"),
        F.lit(published_at).cast("timestamp").alias("timestamp"),
        json_value(fields).alias("value"),
    )
