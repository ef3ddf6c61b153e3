"""Upsert keys of book records.

Shop records are keyed by their exact title.  API records are keyed by their
work id (``ol_id``) when it is a non-empty string, else by (title, author)
when both are present.  A record with no key is never deduplicated: it is
identified by its own log position, so that loading the same message again is
harmless.

``merge_key`` is the single string used to group and join: the two kinds of
API key carry different prefixes and can never equal each other, and parts
are JSON-encoded so that no separator can make different keys collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shop_key_kind() -> Column:
    return F.when(F.col("title").isNotNull(), F.lit("title")).otherwise(F.lit("none"))


def api_key_kind() -> Column:
    return (
        F.when(F.col("ol_id").isNotNull() & (F.col("ol_id") != ""), F.lit("ol_id"))
        .when(F.col("title").isNotNull() & F.col("author").isNotNull(), F.lit("title_author"))
        .otherwise(F.lit("none"))
    )


def _position_key(partition: Column, offset: Column) -> Column:
    """Key of a keyless record: its log position (null when unknown)."""
    return F.when(
        partition.isNotNull() & offset.isNotNull(),
        F.concat(F.lit("pos:"), F.to_json(F.array(partition.cast("long"), offset))),
    )


def shop_merge_key(partition: Column | None = None, offset: Column | None = None) -> Column:
    """Key of a shop record or row; keyless ones are keyed by ``partition`` and
    ``offset`` when given (the record's log position), else null."""
    keyed = F.concat(F.lit("title:"), F.to_json(F.array(F.col("title"))))
    pos = _position_key(partition, offset) if partition is not None else F.lit(None)
    return F.when(F.col("title").isNotNull(), keyed).otherwise(pos)


def api_merge_key(partition: Column | None = None, offset: Column | None = None) -> Column:
    kind = api_key_kind()
    pos = _position_key(partition, offset) if partition is not None else F.lit(None)
    return (
        F.when(kind == "ol_id", F.concat(F.lit("ol_id:"), F.to_json(F.array(F.col("ol_id")))))
        .when(
            kind == "title_author",
            F.concat(F.lit("title_author:"), F.to_json(F.array(F.col("title"), F.col("author")))),
        )
        .otherwise(pos)
    )


def with_shop_key(records):
    """upsert key columns of accepted shop records."""
    return records.select(
        "batch_id",
        "partition",
        "offset",
        shop_key_kind().alias("key_kind"),
        F.col("title").alias("key_title"),
    )


def with_api_key(records):
    """upsert key columns of accepted API records."""
    kind = api_key_kind()
    return records.select(
        "batch_id",
        "partition",
        "offset",
        kind.alias("key_kind"),
        F.when(kind == "ol_id", F.col("ol_id")).alias("key_ol_id"),
        F.when(kind == "title_author", F.col("title")).alias("key_title"),
        F.when(kind == "title_author", F.col("author")).alias("key_author"),
    )


def key_columns(api: bool) -> list[Column]:
    """``key_kind``, ``key_1`` and ``key_2`` of a record, the last two null where unused."""
    null = F.lit(None).cast("string")
    if not api:
        return [shop_key_kind().alias("key_kind"), F.col("title").alias("key_1"), null.alias("key_2")]
    kind = api_key_kind()
    first = F.when(kind == "ol_id", F.col("ol_id")).when(kind == "title_author", F.col("title"))
    return [
        kind.alias("key_kind"), first.alias("key_1"),
        F.when(kind == "title_author", F.col("author")).alias("key_2"),
    ]
