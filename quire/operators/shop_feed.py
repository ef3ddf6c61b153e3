"""Extraction of shop book messages from landed shop crawls.

A crawl lands listing pages (page 1 at ``https://HOST/``, page N at
``https://HOST/catalogue/page-N.html``) and the detail pages their cards link
to.  The job numbers the listing pages, cuts each crawl at its first stop,
extracts the product cards of the kept pages and looks up each card's
category on its detail page.

Only the HTML reading runs in Python (``mapInArrow`` over batches of
pages, see ``quire.functions.html``); numbering, cut-off, price and rating
parsing and the category lookup are Spark expressions and joins.  Pages past a
crawl's first unfetched/404 page are never parsed, parsed cards are
materialised once and shared by the cut-off and the output, and each detail
page is read at most once per crawl.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quire.functions import html as H
from quire.session import cpu_partitions, cut_lineage, ship_package, sized_partitions

UNKNOWN = "unknown"
BLOCK = 1 << 16  # page numbers of a crawl that are listed together
PAGES_AT_ONCE = 64  # pages whose rows a Python worker holds before it hands them on
# Star-rating class words and the ratings they stand for.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

RAW_CARD = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("has_link", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("detail_url", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("availability_text", T.StringType()),
    T.StructField("rating_classes", T.ArrayType(T.StringType())),
])

BREADCRUMB = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("links", T.IntegerType()),
    T.StructField("third_link", T.StringType()),
])


# -- pages and the listing frontier --------------------------------------------


def page_index(pages: DataFrame) -> DataFrame:
    """One row per landed (crawl, url) without the page body: status,
    page_id and fetch time.  Copies are identical, so any row's values do.
    The body column is not read."""
    return pages.groupBy("crawl_id", "url").agg(
        F.min("status").alias("status"),
        F.min("page_id").alias("page_id"),
        F.min("fetched_at").alias("fetched_at"),
    )


def page_bodies(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` (unique per ``crawl_id``, ``url``) with the
    page's html, one row per pair; pairs without a body are left out.

    Only these page bodies are shuffled and read.  The last shuffle has an
    explicit partition count, which adaptive execution keeps: page bodies are
    small on disk but costly to parse, so they are spread over every core
    instead of being coalesced into a few tasks.  Its columns stand in another order than
    in the join, or Spark would leave it out as a repetition of the join's own shuffle."""
    chosen = pages.select("crawl_id", "url", "html").filter(F.col("html").isNotNull()).join(
        wanted, ["crawl_id", "url"]
    )
    spread = chosen.repartition(cpu_partitions(pages), "url", "crawl_id")
    return spread.dropDuplicates(["crawl_id", "url"])


def crawl_hosts(pages: DataFrame) -> DataFrame:
    """The host of each crawl's earliest fetched page."""
    first = F.struct(F.col("fetched_at"), F.col("page_id"), F.col("url"))
    return pages.groupBy("crawl_id").agg(
        F.min(first)["url"].alias("_first_url")
    ).select("crawl_id", F.try_parse_url(F.col("_first_url"), F.lit("HOST")).alias("host"))


def listing_url(host: Column, page_num: Column) -> Column:
    return F.when(page_num == 1, F.concat(F.lit("https://"), host, F.lit("/"))).otherwise(
        F.concat(F.lit("https://"), host, F.lit("/catalogue/page-"), page_num.cast("string"),
                 F.lit(".html"))
    )


def listing_number(url: Column, host: Column) -> Column:
    """Page number of a listing url of ``host``, or null for other pages."""
    n = F.regexp_extract(url, r"/catalogue/page-([0-9]+)\.html$", 1)
    as_num = n.try_cast("int")
    return (
        F.when(url == F.concat(F.lit("https://"), host, F.lit("/")), F.lit(1))
        .when((as_num >= 2) & (url == listing_url(host, as_num)), as_num)
    )


def landed_listings(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The landed listing pages of each crawl, with their numbers.  ``index`` is
    ``page_index(pages)`` when the caller already has it."""
    index = page_index(pages) if index is None else index
    return index.join(crawl_hosts(index), "crawl_id").withColumn(
        "page_num", listing_number(F.col("url"), F.col("host"))
    ).filter(F.col("page_num").isNotNull()).select(
        "crawl_id", "host", "page_num", "url", "status", "page_id"
    )


def first_gaps(listings: DataFrame) -> DataFrame:
    """Per crawl ``gap``: the first page below its highest one that was not landed, or
    null if there is none.

    Pages 1 up to the first one without a successor are all there, if page 1 is.  So a
    crawl's pages are only compared with their neighbours, and a stray page with a
    huge number costs as much as any other."""
    number = F.col("page_num").cast("long")
    # each page tells the one before it that it has a successor
    near = listings.select("crawl_id", number.alias("n"), F.lit(1).alias("own")).union(
        listings.select("crawl_id", number - 1, F.lit(0))
    )
    last_of_run = near.groupBy("crawl_id", "n").agg(F.min("own").alias("last"), F.max("own").alias("own"))
    return last_of_run.filter("own = 1").groupBy("crawl_id").agg(
        F.min("n").alias("_first"), F.max("n").alias("_highest"),
        F.min(F.when(F.col("last") == 1, F.col("n"))).alias("_run"),
    ).select(
        "crawl_id",
        F.when(F.col("_first") > 1, F.lit(1))
        .when(F.col("_run") < F.col("_highest"), F.col("_run") + 1)
        .cast("int").alias("gap"),
    )


def page_frontier(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Listing pages 1..N of each crawl, where N is its highest landed page
    number (capped by ``max_pages``; None or 0 means no cap), with whether and
    how each was landed.

    Only this report lists pages that were never landed.  They are made in blocks
    that are spread over the tasks, so no row or task grows with the page number."""
    listings = landed_listings(pages)
    highest = F.least(F.max("page_num"), F.lit(max_pages or None).cast("int"))  # null does not count
    blocks = listings.groupBy("crawl_id", "host").agg(highest.alias("_last")).select(
        "crawl_id", "host", "_last",
        F.explode(F.expr(f"sequence(0, cast((_last - 1) div {BLOCK} as int))")).alias("_block"),
    ).repartition(sized_partitions(pages), "crawl_id", "_block")
    start = F.col("_block") * BLOCK
    numbers = blocks.select(
        "crawl_id", "host",
        F.explode(F.sequence(start + 1, start + F.least(F.lit(BLOCK), F.col("_last") - start)))
        .alias("page_num"),
    )
    landed = listings.select("crawl_id", "page_num", "status", "page_id", F.lit(True).alias("landed"))
    return numbers.join(landed, ["crawl_id", "page_num"], "left").select(
        "crawl_id",
        "page_num",
        listing_url(F.col("host"), F.col("page_num")).alias("url"),
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
        "status",
        "page_id",
    )


# -- product cards --------------------------------------------------------------


def page_reader(rows_of: Callable[..., list[tuple]], schema: T.StructType) -> Callable:
    """For ``mapInArrow``: the rows that ``rows_of`` finds in each page, given its columns.

    A few pages at a time become Python values and their rows are handed on, so a worker's
    memory does not grow with the pages of a task or the rows in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for first in range(0, batch.num_rows, PAGES_AT_ONCE):
                few = batch.slice(first, PAGES_AT_ONCE)
                rows = [row for page in zip(*(c.to_pylist() for c in few.columns)) for row in rows_of(*page)]
                if rows:
                    columns = [pa.array(values, f.type) for values, f in zip(zip(*rows), arrow)]
                    yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return run


def _card_rows(crawl_id: int, page_num: int, url: str, html: str) -> list[tuple]:
    return [
        (crawl_id, page_num, card.card_pos, card.has_link, card.title, card.href, card.detail_url,
         card.price_text, card.availability, card.rating_classes)
        for card in H.product_cards(html, url)
    ]


def parse_price(text: Column) -> Column:
    """Digits and dots of the price text as a number; 0.0 when absent or not
    a number ('-1,234.50' gives 1234.5, '1.2.3' gives 0.0)."""
    kept = F.regexp_replace(text, r"[^0-9.]", "")
    return F.coalesce(kept.try_cast("double"), F.lit(0.0))


def parse_rating(classes: Column) -> Column:
    """The first class that is exactly One..Five, as 1..5; else 0."""
    words = F.create_map(*[x for w, n in RATING_WORDS.items() for x in (F.lit(w), F.lit(n))])
    found = F.filter(classes, lambda c: c.isin(*RATING_WORDS))
    return F.coalesce(F.try_element_at(words, F.get(found, 0)), F.lit(0))


def parse_cards(listing_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Product cards of fetched listing pages (status below 400, html
    present), with price, availability and rating parsed.  ``pages`` supplies
    the page bodies."""
    chosen = listing_pages.filter(F.col("status") < 400).select(
        "crawl_id", "url", "page_num"
    )
    fetched = page_bodies(pages, chosen)
    ship_package(listing_pages.sparkSession)
    raw = fetched.select("crawl_id", "page_num", "url", "html").mapInArrow(
        page_reader(_card_rows, RAW_CARD), RAW_CARD
    )
    return raw.select(
        "crawl_id", "page_num", "card_pos", "has_link", "title", "href", "detail_url",
        parse_price(F.col("price_text")).alias("price"),
        F.coalesce(F.col("availability_text"), F.lit(UNKNOWN)).alias("availability"),
        parse_rating(F.col("rating_classes")).cast("int").alias("rating"),
    )


# -- crawl cut-off ----------------------------------------------------------------


def _bounded(page_num: Column, max_pages: int | None) -> Column:
    return F.lit(True) if not max_pages else page_num <= max_pages


def crawl_outcomes(
    listings: DataFrame, gaps: DataFrame, card_counts: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Per crawl: the stop page (first page not landed, failed to fetch,
    404, or fetched without a card), whether a server error came first (within
    the cap), and the number of landed pages."""
    pages = listings.join(card_counts, ["crawl_id", "page_num"], "left")
    cards = F.coalesce(F.col("cards"), F.lit(0))
    stop = (
        F.col("status").isNull()
        | (F.col("status") == 404)
        | ((F.col("status") < 400) & (cards == 0))
    )
    # a server error is no stop, and a crawl fails if its first one comes before the stop
    error = (F.col("status") >= 400) & (F.col("status") != 404) & _bounded(F.col("page_num"), max_pages)
    firsts = pages.groupBy("crawl_id").agg(
        F.min(F.when(stop, F.col("page_num"))).alias("_stop"),
        F.min(F.when(error, F.col("page_num"))).alias("_error"),
        F.count(F.lit(1)).cast("int").alias("pages_landed"),
    )
    stop_page = F.least("_stop", "gap")  # null only if there is neither
    return firsts.join(gaps, "crawl_id").select(
        "crawl_id", stop_page.alias("stop_page"), "pages_landed",
        (F.col("_error").isNotNull() & (stop_page.isNull() | (F.col("_error") < stop_page))).alias("failed"),
    )


def kept_pages(
    listings: DataFrame, outcomes: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Listing pages before their crawl's stop and within the cap, of crawls
    that did not fail."""
    joined = listings.join(outcomes, "crawl_id")
    keep = (
        ~F.col("failed")
        & (F.col("stop_page").isNull() | (F.col("page_num") < F.col("stop_page")))
        & _bounded(F.col("page_num"), max_pages)
    )
    return joined.filter(keep).select("crawl_id", "page_num", "url", "page_id")


def readable_cards(listings: DataFrame, gaps: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards of the listing pages before each crawl's first page that was not landed,
    failed to fetch or is a 404, parsed once and materialised (they feed both the cut-off
    and the output)."""
    unread = F.col("status").isNull() | (F.col("status") == 404)
    stops = listings.groupBy("crawl_id").agg(
        F.min(F.when(unread, F.col("page_num"))).alias("_unread")
    ).join(gaps, "crawl_id").select("crawl_id", F.least("_unread", "gap").alias("_stop"))
    readable = listings.join(stops, "crawl_id").filter(
        F.col("_stop").isNull() | (F.col("page_num") < F.col("_stop"))
    )
    return cut_lineage(parse_cards(readable, pages))


def card_counts(cards: DataFrame) -> DataFrame:
    return cards.groupBy("crawl_id", "page_num").agg(F.count(F.lit(1)).alias("cards"))


# -- detail pages and categories -------------------------------------------------------


def _breadcrumb_rows(crawl_id: int, url: str, html: str) -> list[tuple]:
    links = H.breadcrumb(html)
    return [(crawl_id, url, len(links), links[2].element_text() if len(links) >= 3 else None)]


def breadcrumbs(bodies: DataFrame) -> DataFrame:
    """Breadcrumb link count and third link text of page bodies
    (``crawl_id``, ``url``, ``html``)."""
    ship_package(bodies.sparkSession)
    return bodies.select("crawl_id", "url", "html").mapInArrow(
        page_reader(_breadcrumb_rows, BREADCRUMB), BREADCRUMB
    )


def detail_pages(
    pages: DataFrame, wanted: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Landed pages (those in ``wanted``, or all) with their category: the
    text of the third breadcrumb link, or 'unknown' (fewer than three links,
    failed fetch, no html).  Also carries what the miss report needs."""
    index = (page_index(pages) if index is None else index).select("crawl_id", "url", "status")
    if wanted is not None:
        index = index.join(wanted.select("crawl_id", "url").distinct(), ["crawl_id", "url"],
                           "left_semi")
    fetched_pages = index.filter(F.col("status").isNotNull() & (F.col("status") < 400))
    crumbs = breadcrumbs(page_bodies(pages, fetched_pages.select("crawl_id", "url")))
    joined = index.join(crumbs, ["crawl_id", "url"], "left")
    fetched = F.col("status").isNotNull() & (F.col("status") < 400) & F.col("links").isNotNull()
    return joined.select(
        "crawl_id", "url", "status",
        fetched.alias("fetched"),
        F.coalesce(F.col("links"), F.lit(0)).alias("links"),
        F.coalesce(F.col("third_link"), F.lit(UNKNOWN)).alias("category"),
    )


def detail_category(pages: DataFrame) -> DataFrame:
    return detail_pages(pages).select("crawl_id", "url", "category")


def category_lookup(
    cards: DataFrame, pages: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Each card with the category of its detail page in the same crawl
    ('unknown' when the crawl has no page at that url).  Only detail pages
    some card points at are read, each once per crawl."""
    wanted = cards.select("crawl_id", F.col("detail_url").alias("url"))
    details = detail_pages(pages, wanted, index).withColumnRenamed("url", "detail_url")
    return cards.join(details, ["crawl_id", "detail_url"], "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNKNOWN))
    )


def miss_reason() -> Column:
    """Why a card's category is 'unknown' (the first that applies)."""
    return (
        F.when(~F.col("has_link"), F.lit("no_link"))
        .when(F.col("fetched").isNull(), F.lit("not_landed"))
        .when(~F.col("fetched"), F.lit("failed"))
        .when(F.col("links") < 3, F.lit("short_breadcrumb"))
        .otherwise(F.lit("literal"))
    )


# -- changes between crawls ------------------------------------------------------------


def complete_crawls(index: DataFrame, listings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Crawls that read their shop to its end (a 404 or a page without cards), each with its
    ``host``, when it ``began``, and the host's ``previous_crawl_id`` and ``next_crawl_id``."""
    ends = listings.filter(F.col("status").isNotNull()).select(
        "crawl_id", F.col("page_num").alias("stop_page")
    )
    began = index.groupBy("crawl_id").agg(F.min("fetched_at").alias("began"))
    # one row per crawl, so the crawls of one host are few
    by_host = Window.partitionBy("host").orderBy("began", "crawl_id")
    return (
        outcomes.filter(~F.col("failed"))
        .join(ends, ["crawl_id", "stop_page"], "left_semi")
        .join(crawl_hosts(index), "crawl_id")
        .join(began, "crawl_id")
        .select(
            "crawl_id", "host", "began",
            F.lag("crawl_id").over(by_host).alias("previous_crawl_id"),
            F.lead("crawl_id").over(by_host).alias("next_crawl_id"),
        )
    )


def crawl_changes(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per book that differs between a crawl and the previous one.

    A book is known by its exact ``detail_url``; its last card in a crawl counts.  Each
    book is sent to the comparison of its own crawl and to that of the next."""
    at = F.struct("page_num", "card_pos")
    books = cards.filter(F.col("href") != "").groupBy("crawl_id", "detail_url").agg(
        F.max_by(F.struct("title", "price"), at).alias("book")
    )
    comparisons = F.array(
        F.struct(F.col("crawl_id").alias("at"), F.col("previous_crawl_id").alias("before"),
                 F.col("book").alias("new"), F.lit(None).alias("old")),
        F.struct(F.col("next_crawl_id").alias("at"), F.col("crawl_id").alias("before"),
                 F.lit(None).alias("new"), F.col("book").alias("old")),
    )
    pairs = (
        books.join(crawls, "crawl_id").select("detail_url", F.inline(comparisons))
        .filter(F.col("at").isNotNull() & F.col("before").isNotNull())
        .groupBy("at", "before", "detail_url")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
    )
    change = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "gone")
        .when(F.col("old.price") != F.col("new.price"), "repriced")
    )
    return pairs.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        F.col("at").alias("crawl_id"),
        F.col("before").alias("previous_crawl_id"),
        "detail_url",
        "change",
        F.when(F.col("new").isNull(), F.col("old.title"))
        .otherwise(F.col("new.title")).alias("title"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )
