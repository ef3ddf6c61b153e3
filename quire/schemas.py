"""Declared schemas of every stored table, message and job output.

Tables are always read with these schemas, never inferred, so that a missing
or empty table still yields correctly typed (empty) results.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- landed inputs ---------------------------------------------------------

MESSAGE_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("subject_pos", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SHOP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# -- stored keyed tables ----------------------------------------------------

SHOP_BOOKS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("availability", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("source", T.StringType()),
])

API_BOOKS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("subjects", T.ArrayType(T.StringType())),
    T.StructField("ol_id", T.StringType()),
    T.StructField("source", T.StringType()),
])

BOOK_SUMMARY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("generated_at", T.StringType()),
    T.StructField("totals", T.StructType([
        T.StructField("books_api", T.LongType()),
        T.StructField("books_scraped", T.LongType()),
    ])),
    T.StructField("price_stats", T.StructType([
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ])),
    T.StructField("ratings_distribution", T.MapType(T.StringType(), T.LongType())),
    T.StructField("category_counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("top_10_most_expensive", T.ArrayType(BOOK_SUMMARY)),
    T.StructField("top_10_best_rated", T.ArrayType(BOOK_SUMMARY)),
])

TABLES = {
    "message_log": MESSAGE_LOG,
    "search_responses": SEARCH_RESPONSES,
    "shop_pages": SHOP_PAGES,
    "shop_books": SHOP_BOOKS,
    "api_books": API_BOOKS,
    "metric_snapshots": METRICS,
}

# -- normalised records -------------------------------------------------------

API_FIELDS = ["title", "author", "year", "subjects", "ol_id"]
SHOP_FIELDS = ["title", "price", "availability", "rating", "category"]

API_SOURCE = "openlibrary"
SHOP_SOURCE = "books_to_scrape"

API_TOPIC = "books_api"
SHOP_TOPIC = "books_scraping"


def _feed(table: T.StructType) -> T.StructType:
    """Accepted records of a topic: position, the record fields, source."""
    fields = [f for f in table.fields if f.name != "doc_id"]
    return T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
        ]
        + fields
    )


API_FEED = _feed(API_BOOKS)
SHOP_FEED = _feed(SHOP_BOOKS)
