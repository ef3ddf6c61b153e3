"""Jobs over the stored book tables and the metrics snapshot.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame.  With a ``store``, it reports on the tables that the load jobs
last wrote there.  ``compute_metrics`` also replaces the stored snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quire import schemas
from quire.operators import metrics, reports
from quire.session import new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_table


def stored_table(
    spark: SparkSession, tables_dir: str, name: str, store: TableStore | None = None
) -> DataFrame:
    """The current version of a table in ``store``, or the table of ``tables_dir``."""
    if store is None:
        return read_table(spark, tables_dir, name)
    if name == "metric_snapshots":
        return store.read_document(name, schemas.METRICS)
    return store.read(name, schemas.TABLES[name])


def _shop(spark: SparkSession, tables_dir: str, store: TableStore | None) -> DataFrame:
    return stored_table(spark, tables_dir, "shop_books", store)


def _api(spark: SparkSession, tables_dir: str, store: TableStore | None) -> DataFrame:
    return stored_table(spark, tables_dir, "api_books", store)


def totals(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Row counts of the API and shop tables."""
    return metrics.totals(_api(spark, tables_dir, store), _shop(spark, tables_dir, store))


def price_stats(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Mean, max, min and count of shop prices, sentinel zeros included."""
    return metrics.price_stats(_shop(spark, tables_dir, store))


def ratings_distribution(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Shop books per star rating 1..5, always all five."""
    return metrics.ratings_distribution(_shop(spark, tables_dir, store))


def category_counts(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Shop books per category, null and '' folded into 'unknown'."""
    return metrics.category_counts(_shop(spark, tables_dir, store))


def category_price_stats(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Books and price statistics per category, for the category chart's
    details."""
    return metrics.category_price_stats(_shop(spark, tables_dir, store))


def top_by_price(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The ten most expensive shop books, ties in insertion order."""
    return metrics.top_by(_shop(spark, tables_dir, store), "price")


def top_by_rating(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The ten best-rated shop books, ties in insertion order."""
    return metrics.top_by(_shop(spark, tables_dir, store), "rating")


def top_price_chart(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The ten most expensive shop books listed by ascending price."""
    return reports.top_chart(_shop(spark, tables_dir, store), "price")


def top_rating_chart(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The ten best-rated shop books listed by ascending rating."""
    return reports.top_chart(_shop(spark, tables_dir, store), "rating")


def price_histogram(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Shop prices in 30 equal-width bins."""
    return reports.price_histogram(_shop(spark, tables_dir, store))


def category_frequency(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Shop books per non-null category, largest first."""
    return reports.category_frequency(_shop(spark, tables_dir, store))


def rating_share(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Count and share of each observed rating."""
    return reports.rating_share(_shop(spark, tables_dir, store))


def distinct_categories(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Sorted distinct shop categories, the choices of the category filter."""
    return reports.distinct_categories(_shop(spark, tables_dir, store))


def enriched_catalog(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The shop catalogue with authors looked up by exact title."""
    return reports.enriched_catalog(_shop(spark, tables_dir, store), _api(spark, tables_dir, store))


def catalog_search(
    spark: SparkSession,
    tables_dir: str,
    title_q: str | None = "lantern|harbor",
    author_q: str | None = "van",
    category: str | None = "fiction",
    store: TableStore | None = None,
) -> DataFrame:
    """Search the enriched catalogue by title pattern, author pattern and
    category."""
    return reports.catalog_search(enriched_catalog(spark, tables_dir, store), title_q, author_q, category)


def feed_overlap(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Coverage of the shop catalogue by API records with the same title."""
    return reports.feed_overlap(_shop(spark, tables_dir, store), _api(spark, tables_dir, store))


def snapshot_read(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The stored metrics document (no row when there is none)."""
    return stored_table(spark, tables_dir, "metric_snapshots", store).limit(1)


def kpis(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Headline figures: current counts, snapshot prices and time."""
    return reports.kpis(
        _api(spark, tables_dir, store),
        _shop(spark, tables_dir, store),
        stored_table(spark, tables_dir, "metric_snapshots", store),
    )


def compute_metrics(
    spark: SparkSession,
    tables_dir: str,
    run_time: datetime | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Compute the metrics document from the stored tables and replace the
    stored snapshot with it; returns the snapshot as written.

    ``store`` is where the snapshot version is written (by default a new
    folder below the session's checkpoint folder, seeded from
    ``tables_dir``)."""
    store = store or TableStore(spark, new_run_root(spark, "metrics"), tables_dir)
    doc = metrics.metrics_document(
        spark, _api(spark, tables_dir, store), _shop(spark, tables_dir, store), run_time
    )
    return store.replace_document("metric_snapshots", doc)


# -- the same results in SQL over the tables (DuckDB dialect) ------------------
# Used by the tests as an independent statement of each report.

TOTALS_SQL = """
SELECT (SELECT count(*) FROM api_books) AS books_api,
       (SELECT count(*) FROM shop_books) AS books_scraped
"""

PRICE_STATS_SQL = """
SELECT coalesce(round_even(sum(price::DECIMAL(38,12)) / count(*), 2)::DOUBLE, 0.0) AS avg_price,
       coalesce(max(price), 0.0) AS max_price,
       coalesce(min(price), 0.0) AS min_price,
       count(*)::BIGINT AS count
FROM shop_books WHERE price IS NOT NULL
"""

RATINGS_DISTRIBUTION_SQL = """
SELECT k.rating_key, count(s.rating)::BIGINT AS books
FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5')) AS k(rating_key)
LEFT JOIN shop_books s ON s.rating = k.rating_key::INTEGER
GROUP BY k.rating_key
"""

CATEGORY_COUNTS_SQL = """
SELECT coalesce(nullif(category, ''), 'unknown') AS category, count(*)::BIGINT AS books
FROM shop_books GROUP BY 1
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT coalesce(nullif(category, ''), 'unknown') AS category, count(*)::BIGINT AS books,
       round_even(avg(price::DECIMAL(38,12)), 2)::DOUBLE AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM shop_books GROUP BY 1
"""

TOP_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY price DESC, doc_id)::INTEGER AS rank,
       title, price, rating, category
FROM shop_books WHERE price IS NOT NULL
ORDER BY price DESC, doc_id LIMIT 10
"""

TOP_BY_RATING_SQL = """
SELECT row_number() OVER (ORDER BY rating DESC, doc_id)::INTEGER AS rank,
       title, price, rating, category
FROM shop_books WHERE rating IS NOT NULL
ORDER BY rating DESC, doc_id LIMIT 10
"""

TOP_PRICE_CHART_SQL = """
WITH top AS (
  SELECT doc_id, title, price, category FROM shop_books WHERE price IS NOT NULL
  ORDER BY price DESC, doc_id LIMIT 10)
SELECT row_number() OVER (ORDER BY price, doc_id DESC)::INTEGER AS chart_pos,
       title, price, category FROM top
"""

TOP_RATING_CHART_SQL = """
WITH top AS (
  SELECT doc_id, title, rating, category FROM shop_books WHERE rating IS NOT NULL
  ORDER BY rating DESC, doc_id LIMIT 10)
SELECT row_number() OVER (ORDER BY rating, doc_id DESC)::INTEGER AS chart_pos,
       title, rating, category FROM top
"""

PRICE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(price) AS lo, max(price) AS hi FROM shop_books WHERE price IS NOT NULL),
bins AS (
  SELECT unnest(CASE WHEN lo = hi THEN [1] ELSE range(1, 31) END) AS bin, lo, hi
  FROM b WHERE lo IS NOT NULL),
counts AS (
  SELECT CASE WHEN b.lo = b.hi THEN 1
              ELSE least(30, floor(30 * (s.price - b.lo) / (b.hi - b.lo))::BIGINT + 1) END AS bin,
         count(*) AS books
  FROM shop_books s, b WHERE s.price IS NOT NULL GROUP BY 1)
SELECT bins.bin::INTEGER AS bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (bins.bin - 1) * ((hi - lo) / 30) END AS bin_lo,
       CASE WHEN lo = hi THEN hi ELSE lo + bins.bin * ((hi - lo) / 30) END AS bin_hi,
       coalesce(counts.books, 0)::BIGINT AS books
FROM bins LEFT JOIN counts ON bins.bin = counts.bin
"""

CATEGORY_FREQUENCY_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category COLLATE "C")::INTEGER AS rank,
       category, count(*)::BIGINT AS books
FROM shop_books WHERE category IS NOT NULL GROUP BY category
"""

RATING_SHARE_SQL = """
SELECT rating, count(*)::BIGINT AS books,
       count(*) / (SELECT count(*) FROM shop_books WHERE rating IS NOT NULL) AS share
FROM shop_books WHERE rating IS NOT NULL GROUP BY rating
"""

DISTINCT_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY category COLLATE "C")::INTEGER AS pos, category
FROM (SELECT DISTINCT category FROM shop_books WHERE category IS NOT NULL)
"""

ENRICHED_CATALOG_SQL = """
WITH lookup AS (
  SELECT title, author FROM (
    SELECT title, author, row_number() OVER (PARTITION BY title ORDER BY doc_id DESC) AS rn
    FROM api_books) WHERE rn = 1)
SELECT s.doc_id, s.title, s.price, s.availability, s.rating, s.category,
       coalesce(l.author, '-') AS author
FROM shop_books s LEFT JOIN lookup l ON s.title IS NOT DISTINCT FROM l.title
"""

CATALOG_SEARCH_SQL = """
WITH lookup AS (
  SELECT title, author FROM (
    SELECT title, author, row_number() OVER (PARTITION BY title ORDER BY doc_id DESC) AS rn
    FROM api_books) WHERE rn = 1),
catalog AS (
  SELECT s.doc_id, s.title, s.price, s.availability, s.rating, s.category,
         coalesce(l.author, '-') AS author
  FROM shop_books s LEFT JOIN lookup l ON s.title IS NOT DISTINCT FROM l.title)
SELECT * FROM catalog
WHERE coalesce(regexp_matches(title, 'lantern|harbor', 'i'), false)
  AND coalesce(regexp_matches(author, 'van', 'i'), false)
  AND category = 'fiction'
"""

FEED_OVERLAP_SQL = """
WITH lookup AS (
  SELECT title, author FROM (
    SELECT title, author, row_number() OVER (PARTITION BY title ORDER BY doc_id DESC) AS rn
    FROM api_books) WHERE rn = 1)
SELECT
  (SELECT count(*) FROM shop_books) AS shop_rows,
  (SELECT count(*) FROM shop_books s
    WHERE EXISTS (SELECT 1 FROM api_books a WHERE a.title IS NOT DISTINCT FROM s.title))
    AS matched_rows,
  (SELECT count(*) FROM shop_books s JOIN lookup l ON s.title IS NOT DISTINCT FROM l.title
    WHERE l.author IS NOT NULL) AS with_author_rows,
  (SELECT count(*) FROM (SELECT DISTINCT title FROM api_books WHERE title IS NOT NULL
    EXCEPT SELECT DISTINCT title FROM shop_books WHERE title IS NOT NULL)) AS api_only_titles
"""

KPIS_SQL = """
SELECT (SELECT count(*) FROM api_books) AS books_api,
       (SELECT count(*) FROM shop_books) AS books_scraped,
       '£' || printf('%.2f', coalesce((SELECT price_stats.avg_price FROM metric_snapshots LIMIT 1), 0.0))
         AS avg_price,
       '£' || printf('%.2f', coalesce((SELECT price_stats.max_price FROM metric_snapshots LIMIT 1), 0.0))
         AS max_price,
       (SELECT generated_at FROM metric_snapshots LIMIT 1) AS generated_at
"""
