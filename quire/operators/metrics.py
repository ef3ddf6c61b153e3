"""Catalogue metrics over the stored book tables.

Each metric is a small aggregate: counts and price statistics are one global
aggregation with map-side partial aggregation, the category counts one grouped
aggregation, and the top-10 lists a bounded ``TakeOrderedAndProject``.
``metrics_document`` assembles them into the one-row snapshot.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RATING_KEYS = ["1", "2", "3", "4", "5"]

# Exact-enough decimal for summing binary prices: the sum does not depend on
# how rows are partitioned, unlike a floating-point sum.
PRICE_DECIMAL = "decimal(38,12)"


def totals(api: DataFrame, shop: DataFrame) -> DataFrame:
    """Row counts of both tables (every row counts)."""
    return shop.agg(F.count(F.lit(1)).alias("books_scraped")).select(
        api.agg(F.count(F.lit(1))).scalar().alias("books_api"), "books_scraped"
    )


def round_cents(x: Column) -> Column:
    """Half-even rounding to two decimals of an exact decimal value."""
    return F.bround(x, 2)


def mean_price() -> Column:
    """Mean of the non-null prices, rounded to cents: from an exact sum where all
    prices fit the decimal type, else from doubles."""
    price = F.col("price")
    exact = price.try_cast(PRICE_DECIMAL)
    fits = F.count(exact) == F.count(price)
    mean = F.try_sum(exact) / F.count(price)
    return F.coalesce(
        F.when(fits, round_cents(mean).try_cast("double")), F.bround(F.avg(price), 2)
    )


def price_stats(shop: DataFrame) -> DataFrame:
    """Mean (rounded to cents), max, min and count of non-null prices; zeros
    included.  All four are 0 when no price is present."""
    priced = shop.filter(F.col("price").isNotNull())
    agg = priced.agg(
        mean_price().alias("_mean"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(
        F.coalesce("_mean", F.lit(0.0)).alias("avg_price"),
        F.coalesce("max_price", F.lit(0.0)).alias("max_price"),
        F.coalesce("min_price", F.lit(0.0)).alias("min_price"),
        F.col("count").cast("long").alias("count"),
    )


def ratings_counts(shop: DataFrame) -> DataFrame:
    """One row with the number of books rated 1..5 (columns rated_1..rated_5)."""
    return shop.agg(
        *[F.count_if(F.col("rating") == int(k)).alias(f"rated_{k}") for k in RATING_KEYS]
    )


def ratings_distribution(shop: DataFrame) -> DataFrame:
    """Exactly five rows (rating_key '1'..'5', books); other ratings ignored."""
    counts = ratings_counts(shop)
    stack = ", ".join(f"'{k}', rated_{k}" for k in RATING_KEYS)
    return counts.selectExpr(f"stack(5, {stack}) as (rating_key, books)")


def folded_category() -> Column:
    """Null and '' categories count as 'unknown'."""
    return F.coalesce(F.nullif(F.col("category"), F.lit("")), F.lit("unknown"))


def category_counts(shop: DataFrame) -> DataFrame:
    return shop.groupBy(folded_category().alias("category")).agg(
        F.count(F.lit(1)).alias("books")
    )


def category_price_stats(shop: DataFrame) -> DataFrame:
    """Per category (null and '' folded into 'unknown'): number of books, and
    mean (rounded to cents), minimum and maximum of the non-null prices."""
    return shop.groupBy(folded_category().alias("category")).agg(
        F.count(F.lit(1)).alias("books"),
        mean_price().alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def top_by(shop: DataFrame, field: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows with non-null ``field``, largest first, ties by
    lower doc_id; with ``rank`` 1..n."""
    order = [F.col(field).desc(), F.col("doc_id").asc()]
    top = shop.filter(F.col(field).isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title", "price", "rating", "category",
    )


def _summary_list(top: DataFrame) -> Column:
    """The top rows as an ordered array of (title, price, rating, category)."""
    entry = F.struct("rank", F.struct("title", "price", "rating", "category").alias("book"))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["book"])


def format_generated_at(run_time: datetime | None) -> str:
    """UTC time as yyyy-MM-ddTHH:mm:ss.ffffff (six fraction digits, no offset)."""
    run_time = run_time or datetime.now(timezone.utc)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    return run_time.strftime("%Y-%m-%dT%H:%M:%S.%f")


def metrics_document(
    spark: SparkSession, api: DataFrame, shop: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """The one-row metrics snapshot of the two tables (also for empty ones)."""
    stats = price_stats(shop)
    ratings = ratings_counts(shop)
    categories = category_counts(shop)
    top_price = top_by(shop, "price")
    top_rating = top_by(shop, "rating")
    ratings_map = F.map_from_arrays(
        F.array(*[F.lit(k) for k in RATING_KEYS]),
        F.array(*[F.col(f"rated_{k}") for k in RATING_KEYS]),
    )
    empty_list = F.array().cast("array<struct<title:string,price:double,rating:int,category:string>>")
    return spark.range(1).select(
        F.lit(format_generated_at(run_time)).alias("generated_at"),
        F.struct(
            api.agg(F.count(F.lit(1))).scalar().alias("books_api"),
            shop.agg(F.count(F.lit(1))).scalar().alias("books_scraped"),
        ).alias("totals"),
        stats.select(F.struct("avg_price", "max_price", "min_price", "count")).scalar().alias(
            "price_stats"
        ),
        ratings.select(ratings_map).scalar().alias("ratings_distribution"),
        F.coalesce(
            categories.agg(
                F.map_from_entries(F.collect_list(F.struct("category", "books")))
            ).scalar(),
            F.create_map().cast("map<string,bigint>"),
        ).alias("category_counts"),
        F.coalesce(top_price.agg(_summary_list(top_price)).scalar(), empty_list).alias(
            "top_10_most_expensive"
        ),
        F.coalesce(top_rating.agg(_summary_list(top_rating)).scalar(), empty_list).alias(
            "top_10_best_rated"
        ),
    )
