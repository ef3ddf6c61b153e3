"""What the shops list now, as their last complete crawls show it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import trim_to_null


def shop_states(complete: DataFrame, kept: DataFrame) -> DataFrame:
    """Complete crawls (from ``complete_crawls``) that kept a page; ``current`` marks the
    last one of each host."""
    # one row per crawl, so the crawls of one host are few
    latest_first = Window.partitionBy("host").orderBy(F.desc("began"), F.desc("crawl_id"))
    return complete.join(kept, "crawl_id", "left_semi").select(
        "crawl_id", "host", "began", (F.row_number().over(latest_first) == 1).alias("current")
    )


def listed_titles(cards: DataFrame, states: DataFrame) -> DataFrame:
    """Per trimmed title: ``shops`` that list it now and when any shop last listed it."""
    return (
        cards.select("crawl_id", trim_to_null(F.col("title")).alias("title"))
        .where("title is not null")
        .join(states, "crawl_id")
        .groupBy("title", "host")
        .agg(F.max("current").alias("current"), F.max("began").alias("began"))
        .groupBy("title")
        .agg(F.count_if("current").alias("shops"), F.max("began").alias("last_listed"))
    )


def with_listing(books: DataFrame, listed: DataFrame) -> DataFrame:
    """Stored books with ``status`` (listed, delisted or unseen), ``shops`` and ``last_listed``.

    Books without a title may be many and match nothing, so they take no part in the join."""
    found = books.where("title is not null").join(listed, "title", "left")
    untitled = books.where("title is null").select(
        "*", F.lit(None).cast("long").alias("shops"), F.lit(None).cast("timestamp").alias("last_listed")
    )
    status = F.when(F.col("shops") > 0, "listed").when(F.col("shops") == 0, "delisted").otherwise("unseen")
    return found.unionByName(untitled).select(
        *books.columns, status.alias("status"), F.coalesce("shops", F.lit(0)).alias("shops"), "last_listed"
    )


def compare_offers(cards: DataFrame, states: DataFrame, books: DataFrame) -> DataFrame:
    """Per title that a shop offers now: how many do, the price range, the cheapest shop and
    the price in the catalogue.  A card without a title or price is no offer."""
    offers = (
        cards.withColumn("title", trim_to_null(F.col("title")))
        .where("title is not null and price != 0")
        .join(states.where("current"), "crawl_id")
        .groupBy("title", "host")
        .agg(F.max_by(F.struct("price", "availability"), F.struct("page_num", "card_pos")).alias("offer"))
        .select("title", "host", "offer.*")
    )
    compared = offers.groupBy("title").agg(
        F.count("*").alias("shops"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("price", "host", "availability")).alias("cheapest"),
    )
    stored = books.where("title is not null").groupBy("title").agg(
        F.min_by("price", "doc_id").alias("catalog_price")
    )
    return compared.join(stored, "title", "left").select(
        "title", "shops", "min_price", "max_price",
        F.col("cheapest.host").alias("cheapest_host"), "cheapest.availability", "catalog_price",
    )
