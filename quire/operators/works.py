"""Books that the upsert keys keep apart although they are one work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import single_spaced, trim_to_null
from quire.operators.components import components
from quire.session import cut_lineage

FIELDS = ["title", "author", "year", "subjects", "ol_id"]


def _spelling(column: str) -> Column:
    """Text without regard to case and white space; null if blank."""
    return F.nullif(F.lower(single_spaced(F.col(column))), F.lit(""))


def _known(field: str) -> Column:
    if field == "subjects":
        return F.when(F.size("subjects") > 0, F.col("subjects"))
    if field == "ol_id":
        return trim_to_null(F.col("ol_id"))
    if field == "year":
        return F.col("year")
    return F.when(trim_to_null(F.col(field)).isNotNull(), F.col(field))


def merge_works(entries: DataFrame) -> DataFrame:
    """One row per work of ``entries`` (``FIELDS`` and ``at``, a unique sortable position).

    Entries are one work if they share the work id, or title and author up to case and
    white space, or if others link them.  Each field takes its last known value.  An entry
    with neither key stays alone.

    The graph has one node per key, not per entry: entries with the same two keys are
    collapsed first, so a work that is sent again and again costs one row."""
    name = F.to_json(F.array(_spelling("title"), _spelling("author")))
    named = _spelling("title").isNotNull() & _spelling("author").isNotNull()
    keyed = entries.select(
        F.concat(F.lit("id:"), _known("ol_id")).alias("by_id"),
        F.when(named, F.concat(F.lit("name:"), name)).alias("by_name"),
        *[F.when(_known(f).isNotNull(), F.struct("at", _known(f).alias("value"))).alias(f) for f in FIELDS],
    )
    alone = keyed.where("by_id is null and by_name is null").select(
        *FIELDS, F.array().cast("array<string>").alias("ol_ids"), F.lit(1).cast("long").alias("entries")
    )
    latest = [F.max(f).alias(f) for f in FIELDS]
    pairs = cut_lineage(
        keyed.where("by_id is not null or by_name is not null")
        .groupBy("by_id", "by_name").agg(*latest, F.count("*").alias("entries"))
    )
    links = pairs.where("by_id is not null and by_name is not null")
    labels = components(links.select(F.col("by_id").alias("a"), F.col("by_name").alias("b")))
    works = (
        pairs.withColumn("node", F.coalesce("by_id", "by_name"))
        .join(labels, "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(*latest, F.array_sort(F.collect_set("ol_id.value")).alias("ol_ids"), F.sum("entries").alias("entries"))
    )
    merged = works.select(*FIELDS, "ol_ids", "entries").unionByName(alone)
    values = {f: F.col(f"{f}.value") for f in FIELDS}
    values["subjects"] = F.coalesce(values["subjects"], F.array().cast("array<string>"))
    return merged.select(*[v.alias(f) for f, v in values.items()], "ol_ids", "entries")
