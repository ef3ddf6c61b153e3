"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node in links ``a``-``b``.

    Each pass gives a node the least label among its neighbours and then that
    label's own label, so chains shorten quickly; it ends when nothing changes.
    """
    both = cut_lineage(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    )
    labels = cut_lineage(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("component"))
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = cut_lineage(
            lower.join(jump, "next").select("node", "old", F.least("next", "further").alias("component"))
        )
        labels = moved.drop("old")
        if moved.where("component != old").isEmpty():
            return labels
