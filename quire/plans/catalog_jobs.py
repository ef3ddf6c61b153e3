"""Jobs that combine the feeds with the stored catalogue.

Jobs that write take a ``store``; by default each call works in a new one below
the session's checkpoint folder, seeded from ``tables_dir``.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from quire import schemas
from quire.functions.text import single_spaced
from quire.operators import decode, offers, reports
from quire.operators.ordering import with_group_first, with_position, with_previous
from quire.operators.upsert import SEQ
from quire.operators.works import FIELDS, merge_works
from quire.plans import load_jobs, table_jobs
from quire.plans.shop_jobs import Crawl
from quire.session import new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_table

TOPICS = {"api": load_jobs.API, "shop": load_jobs.SHOP}


def _panel(rows: DataFrame, name: str, pos: str, label: str | None, number: str) -> DataFrame:
    return rows.select(
        F.lit(name).alias("panel"),
        F.col(pos).cast("int").alias("pos"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        F.col(number).cast("double").alias("number"),
    )


def live_dashboard(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the log, recompute the metrics and give every dashboard panel, one row
    per ``panel`` and ``pos``, from the tables and the snapshot just written."""
    store = store or TableStore(spark, new_run_root(spark, "dashboard"), tables_dir)
    load_jobs.load_api_books(spark, tables_dir, store)
    load_jobs.load_shop_books(spark, tables_dir, store)
    snapshot = table_jobs.compute_metrics(spark, tables_dir, run_time, store)
    figures = {
        "books_api": "totals.books_api",
        "books_scraped": "totals.books_scraped",
        "avg_price": "price_stats.avg_price",
        "max_price": "price_stats.max_price",
    }
    kpis = snapshot.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("label"),
                 F.col(source).cast("double").alias("number"))
        for i, (name, source) in enumerate(figures.items(), 1)
    ])))
    tops = [
        _panel(
            snapshot.select(F.posexplode(column).alias("at", "book")).select(
                (F.col("at") + 1).alias("pos"), "book.*"
            ),
            panel, "pos", "title", number,
        )
        for panel, column, number in (
            ("top_price", "top_10_most_expensive", "price"),
            ("top_rating", "top_10_best_rated", "rating"),
        )
    ]
    ratings = with_position(table_jobs.rating_share(spark, tables_dir, store), ["rating"], "pos")
    panels = [
        _panel(kpis, "kpis", "pos", "label", "number"),
        _panel(table_jobs.price_histogram(spark, tables_dir, store),
               "price_histogram", "bin", None, "books"),
        _panel(table_jobs.category_frequency(spark, tables_dir, store),
               "categories", "rank", "category", "books"),
        _panel(ratings, "ratings", "pos", "rating", "books"),
        *tops,
    ]
    return reduce(DataFrame.unionByName, panels)


# A field without a known value holds one of these.
GAPS = {"price": [0.0], "availability": ["unknown", ""], "rating": [0], "category": ["unknown", ""]}


def _known(field: str, column: Column) -> Column:
    """The value of ``field``, null where it is a gap."""
    return F.when(~column.isin(GAPS[field]), column)


def fill_shop_gaps(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load the shop table like ``load_shop_books``, but where a title's last record
    lacks a price, rating, availability or category, keep the last one known from its
    earlier records or else its stored row.  ``filled`` names the fields so kept."""
    store = store or TableStore(spark, new_run_root(spark, "fill"), tables_dir)
    table = load_jobs.SHOP
    stored = store.read(table.name, table.stored_schema)
    records = load_jobs.accepted_records(table, store.read_log())
    loaded = load_jobs.new_table(table, stored, records)
    # One row per title, so no join below is skewed by a hot title.
    known = records.where("title is not null").groupBy(F.col("title").alias("_title")).agg(
        F.max(F.struct(*SEQ)).alias("_seq"),
        *[
            F.max_by(f, F.when(_known(f, F.col(f)).isNotNull(), F.struct(*SEQ))).alias(f"_last_{f}")
            for f in GAPS
        ],
    )
    before = stored.select(
        F.col("doc_id").alias("_doc_id"), *[_known(f, F.col(f)).alias(f"_stored_{f}") for f in GAPS]
    )
    applied = F.struct(*[F.col(f"last_{c}").alias(c) for c in SEQ])
    # Only the row that took a title's last record has that record's position.
    filled = (
        loaded.withColumn("_applied", F.when(F.col("title").isNotNull(), applied))
        .join(known, (F.col("_applied") == F.col("_seq")) & (F.col("title") == F.col("_title")), "left")
        .join(before, F.col("doc_id") == F.col("_doc_id"), "left")
    )
    better = {
        f: F.when(
            F.col("_title").isNotNull() & _known(f, F.col(f)).isNull(),
            F.coalesce(f"_last_{f}", f"_stored_{f}"),
        )
        for f in GAPS
    }
    names = F.array(*[F.when(better[f].isNotNull(), F.lit(f)) for f in sorted(GAPS)])
    result = filled.select(
        *[F.coalesce(better[c], F.col(c)).alias(c) if c in GAPS else c for c in loaded.columns],
        F.array_compact(names).alias("filled"),
    )
    return store.write(table.name, result).select("doc_id", *table.fields, "filled")


def price_by_subject(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Shop prices and ratings per subject that the search API gives for a book's
    exact title.  Missing prices (0.0) and ratings (0) enter no average."""
    shop, api = (table_jobs.stored_table(spark, tables_dir, t, store) for t in ("shop_books", "api_books"))
    subjects = api.where("title is not null").groupBy("title").agg(
        F.max_by(F.array_distinct("subjects"), "doc_id").alias("subjects")
    )
    # Counted first, so that a title on many rows joins only a few times.
    books = shop.where("title is not null").groupBy("title", "price", "rating").agg(
        F.count("*").alias("n")
    )
    price, rating = (F.when(F.col(c) != 0, F.col(c)) for c in ("price", "rating"))
    priced, rated = (F.when(v.isNotNull(), F.col("n")).otherwise(0) for v in (price, rating))
    return (
        books.join(subjects, "title")
        .withColumn("subject", F.explode("subjects"))
        .where("subject is not null")
        .groupBy("subject")
        .agg(
            F.sum("n").alias("books"),
            F.sum(priced).alias("priced"),
            F.try_divide(F.sum(price * F.col("n")), F.sum(priced)).alias("avg_price"),
            F.percentile(price, 0.5, F.col("n")).alias("median_price"),
            F.sum(rated).alias("rated"),
            F.try_divide(F.sum(rating * F.col("n")), F.sum(rated)).alias("avg_rating"),
        )
    )


def author_candidates(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Every author the API knows for each shop book's title, case and white space
    aside, and whether the enriched catalogue shows that one."""
    shop, api = (table_jobs.stored_table(spark, tables_dir, t, store) for t in ("shop_books", "api_books"))
    key = F.lower(single_spaced(F.col("title")))
    authors = (
        api.where("title is not null and author is not null")
        .groupBy(key.alias("_key"), "author")
        .agg(F.count("*").alias("works"))
        .withColumn("candidates", F.count("*").over(Window.partitionBy("_key")))
    )
    shown = reports.enriched_catalog(shop.where("title is not null"), api).select(
        "doc_id", "title", F.col("author").alias("_shown"), key.alias("_key")
    )
    return shown.join(authors, "_key").select(
        "doc_id", "title", "author", "works", "candidates",
        (F.col("author") == F.col("_shown")).alias("chosen"),
    )


def compact_log(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The messages that still decide the stored tables: the last accepted one of each
    key, all accepted ones without a key, and those of other topics.  They are written
    as ``compacted_log`` of ``store``; the log itself stays as it is."""
    store = store or TableStore(spark, new_run_root(spark, "compact"), tables_dir)
    messages = decode.distinct_messages(store.read_log())
    deciding = [
        load_jobs.accepted_records(table, store.read_log())
        .groupBy(table.merge_key(F.col("partition"), F.col("offset")).alias("key"))
        .agg(F.max(F.struct(*SEQ)).alias("last"))
        .select(F.lit(table.topic).alias("topic"), "last.partition", "last.offset")
        for table in TOPICS.values()
    ]
    fed = F.coalesce(F.col("topic").isin([t.topic for t in TOPICS.values()]), F.lit(False))
    kept = messages.where(fed).join(
        deciding[0].unionByName(deciding[1]), ["topic", "partition", "offset"], "left_semi"
    )
    columns = schemas.MESSAGE_LOG.fieldNames()
    return store.write(
        "compacted_log", kept.select(*columns).unionByName(messages.where(~fed).select(*columns))
    )


def content_digest(fields: list[str], schema: StructType) -> Column:
    """32 bytes that are equal where all ``fields`` are (null equals null, 0.0 equals -0.0)."""
    values = [
        (F.col(f) + F.lit(0.0) if isinstance(schema[f].dataType, DoubleType) else F.col(f)).alias(f)
        for f in fields
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def _replays(log: DataFrame, feed: str) -> DataFrame:
    """Per batch the records of a topic that re-send older content, and those of them
    that overwrite newer content of their key.

    The records are dealt out and sorted several times, so digests stand for their texts."""
    table = TOPICS[feed]
    records = decode.accepted(
        table.normalize(decode.topic_messages(log, table.topic)), [*SEQ, *table.fields, "value"]
    )
    digests = records.select(
        *SEQ, table.merge_key().alias("key"), content_digest(table.fields, records.schema).alias("content"),
        F.unhex(F.sha2("value", 256)).alias("digest"),
    )
    # Equal bytes are all accepted or all rejected, so the first record has the first copy.
    dated = with_group_first(digests, ["digest"], SEQ, name="first").drop("digest")
    walked = with_previous(dated, ["key"], SEQ, ["content", "first"])
    resent = F.struct(*SEQ) > F.col("first")
    same = F.col("content") == F.col("previous.content")
    stale = resent & F.col("key").isNotNull() & ~same & (F.col("previous.first") > F.col("first"))
    return walked.groupBy("batch_id").agg(
        F.count_if(resent).alias(f"{feed}_resent"), F.count_if(stale).alias(f"{feed}_stale")
    )


def stale_replays_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily batch and feed: records that re-send older content, and how many of
    them thereby overwrite newer content."""
    log = read_table(spark, tables_dir, "message_log")
    batches = log.select("batch_id").distinct()
    for feed in TOPICS:
        batches = batches.join(_replays(log, feed), "batch_id", "left")
    return batches.na.fill(0)


def merge_duplicate_works(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """One row per work of the API: stored rows and records of the log that share a work id,
    or title and author up to case and white space, are one, however long the chain.  They
    are written as ``api_works`` of ``store``; the API table itself stays as it is."""
    store = store or TableStore(spark, new_run_root(spark, "works"), tables_dir)
    table = load_jobs.API
    # Stored rows come first, then the log in arrival order.
    stored = store.read(table.name, table.schema).select(
        *FIELDS, F.struct(F.lit(0).cast("long").alias("batch_id"), F.lit(0).alias("partition"),
                          F.col("doc_id").alias("offset")).alias("seq"), F.lit(0).alias("part"),
    )
    sent = load_jobs.accepted_records(table, store.read_log()).select(
        *FIELDS, F.struct(*SEQ).alias("seq"), F.lit(1).alias("part")
    )
    entries = stored.unionByName(sent).select(*FIELDS, F.struct("part", "seq").alias("at"))
    return store.write("api_works", merge_works(entries))


def mark_delisted_books(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """For each shop book, whether a shop still lists it (``listed``), only earlier crawls did
    (``delisted``) or none ever did (``unseen``).  All but the delisted ones are written as
    ``active_shop_books`` of ``store``; the shop table itself stays as it is."""
    store = store or TableStore(spark, new_run_root(spark, "delisted"), tables_dir)
    crawl = Crawl.of(read_table(spark, tables_dir, "shop_pages"))
    listed = offers.listed_titles(
        crawl.kept_cards(), offers.shop_states(crawl.complete(), crawl.kept)
    )
    books = store.read("shop_books", schemas.SHOP_BOOKS)
    marked = store.write("shop_book_listing", offers.with_listing(books, listed))
    store.write("active_shop_books", marked.where("status != 'delisted'").select(*books.columns))
    return marked.select("doc_id", "title", "status", "shops", "last_listed")


def compare_shop_offers(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """What all shops ask for each book now, by their last complete crawls, beside the one
    price of the catalogue, which is whatever arrived last."""
    crawl = Crawl.of(read_table(spark, tables_dir, "shop_pages"))
    return offers.compare_offers(
        crawl.kept_cards(),
        offers.shop_states(crawl.complete(), crawl.kept),
        table_jobs.stored_table(spark, tables_dir, "shop_books", store),
    )
