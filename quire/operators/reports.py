"""Catalogue reports over the stored book tables.

These back the catalogue dashboard: charts computed on the unfiltered shop
table, the author lookup that enriches the catalogue, and the search over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import contains_pattern
from quire.operators.metrics import top_by
from quire.operators.ordering import with_position

HISTOGRAM_BINS = 30
MISSING_AUTHOR = "-"
ALL_CATEGORIES = "(todas)"


def price_histogram(shop: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of non-null prices in ``bins`` equal-width bins from the lowest
    to the highest price (the highest falls in the last bin).  All rows share
    one bin when every price is equal; no rows when there is no price."""
    priced = shop.filter(F.col("price").isNotNull()).select("price")
    bounds = priced.agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    bin_of = F.when(lo == hi, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor(bins * (F.col("price") - lo) / (hi - lo)) + 1).cast("int"))
    )
    counts = priced.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("books"))
    # The frame of bins has at most ``bins`` rows, and none without a price.
    same = F.col("lo") == F.col("hi")
    frame = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.when(same, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias(
            "bin"
        ),
        "lo",
        "hi",
    )
    span = (F.col("hi") - F.col("lo")) / bins
    return frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * span).alias("bin_lo"),
        F.when(same, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * span).alias("bin_hi"),
        F.coalesce(F.col("books"), F.lit(0)).cast("long").alias("books"),
    )


def category_frequency(shop: DataFrame) -> DataFrame:
    """Books per non-null category ('' and 'unknown' kept as their own
    groups), ranked by count descending then category."""
    counts = (
        shop.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("books"))
    )
    ranked = with_position(counts, [F.col("books").desc(), F.col("category").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "category", "books")


def rating_share(shop: DataFrame) -> DataFrame:
    """Count and share of each observed non-null rating, 0 and out-of-range
    values included."""
    rated = shop.filter(F.col("rating").isNotNull())
    total = rated.agg(F.count(F.lit(1))).scalar()
    return (
        rated.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("books"))
        .select("rating", "books", (F.col("books") / total).alias("share"))
    )


def distinct_categories(shop: DataFrame) -> DataFrame:
    """Distinct non-null categories in code point order, numbered from 1."""
    cats = shop.filter(F.col("category").isNotNull()).select("category").distinct()
    ranked = with_position(cats, [F.col("category").asc()], "pos")
    return ranked.select(F.col("pos").cast("int").alias("pos"), "category")


def author_by_title(api: DataFrame) -> DataFrame:
    """For each API title (null included), the author of its highest doc_id
    row, even when that author is null."""
    return api.groupBy("title").agg(F.max_by("author", "doc_id").alias("author"))


CATALOG_COLUMNS = ["doc_id", "title", "price", "availability", "rating", "category"]


def enriched_catalog(shop: DataFrame, api: DataFrame) -> DataFrame:
    """Every shop row with an author looked up by exact title ('-' on a miss
    or a null author).  The lookup has one row per title, so shop rows are
    never multiplied.  A null title matches a null title: all such shop rows
    share one author, taken as a single value rather than by a join, so any
    number of untitled rows never lands in one task."""
    lookup = author_by_title(api.filter(F.col("title").isNotNull()))
    titled = shop.filter(F.col("title").isNotNull()).join(lookup, "title", "left").select(
        *CATALOG_COLUMNS, "author"
    )
    untitled_author = api.filter(F.col("title").isNull()).agg(
        F.max_by("author", "doc_id")
    ).scalar()
    untitled = shop.filter(F.col("title").isNull()).select(
        *CATALOG_COLUMNS, untitled_author.alias("author")
    )
    return titled.unionByName(untitled).select(
        *CATALOG_COLUMNS, F.coalesce(F.col("author"), F.lit(MISSING_AUTHOR)).alias("author")
    )


def catalog_search(
    catalog: DataFrame,
    title_q: str | None = None,
    author_q: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Filter the enriched catalogue: title and author by case-insensitive
    regular expression (empty or None keeps all), category exactly (None or
    '(todas)' keeps all); the three combine with AND."""
    out = catalog
    if title_q:
        out = out.filter(contains_pattern(F.col("title"), title_q))
    if author_q:
        out = out.filter(contains_pattern(F.col("author"), author_q))
    if category is not None and category != ALL_CATEGORIES:
        out = out.filter(F.col("category") == category)
    return out


def feed_overlap(shop: DataFrame, api: DataFrame) -> DataFrame:
    """How far shop rows are covered by API records with the same title (a
    null title matching a null title)."""
    titles = api.filter(F.col("title").isNotNull()).select("title").distinct()
    api_has_untitled = api.filter(F.col("title").isNull()).agg(F.count(F.lit(1)) > 0).scalar()
    marked = shop.join(titles.withColumn("_hit", F.lit(True)), "title", "left").withColumn(
        "_hit", F.col("_hit") | (F.col("title").isNull() & api_has_untitled)
    )
    enriched = enriched_catalog(shop, api)
    shop_titles = shop.select(F.col("title").alias("_title")).filter(F.col("_title").isNotNull())
    api_only = (
        api.select(F.col("title").alias("_title"))
        .filter(F.col("_title").isNotNull())
        .distinct()
        .join(shop_titles.distinct(), "_title", "left_anti")
    )
    return marked.agg(
        F.count(F.lit(1)).alias("shop_rows"),
        F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("matched_rows"),
    ).select(
        "shop_rows",
        "matched_rows",
        enriched.agg(F.count_if(F.col("author") != MISSING_AUTHOR)).scalar().alias("with_author_rows"),
        api_only.agg(F.count(F.lit(1))).scalar().alias("api_only_titles"),
    )


def top_chart(shop: DataFrame, field: str, n: int = 10) -> DataFrame:
    """The rows of ``top_by(field)`` listed for a horizontal bar chart: by
    ``field`` ascending, ``chart_pos`` 1..n."""
    top = top_by(shop, field, n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col(field).asc(), F.col("rank").desc()))
        .cast("int")
        .alias("chart_pos"),
        "title", field, "category",
    )


def money(x: Column) -> Column:
    """'£' and two decimals, correctly rounded, no grouping."""
    return F.concat(F.lit("£"), F.call_function("format_number", x, F.lit("0.00")))


def kpis(api: DataFrame, shop: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Current row counts with the price figures and time of the stored
    snapshot (which may be older); '£0.00' and null without a snapshot."""
    snap = snapshot.limit(1).select(
        F.struct(
            F.col("price_stats.avg_price").alias("avg"),
            F.col("price_stats.max_price").alias("max"),
            F.col("generated_at").alias("at"),
        )
    ).scalar()
    counts = shop.agg(F.count(F.lit(1)).alias("books_scraped")).select(
        api.agg(F.count(F.lit(1))).scalar().alias("books_api"), "books_scraped"
    )
    return counts.select(
        "books_api",
        "books_scraped",
        money(F.coalesce(snap["avg"], F.lit(0.0))).alias("avg_price"),
        money(F.coalesce(snap["max"], F.lit(0.0))).alias("max_price"),
        snap["at"].alias("generated_at"),
    )
