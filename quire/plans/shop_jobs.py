"""Jobs that turn landed shop crawls into shop book messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import shop_feed as S
from quire.session import cut_lineage, new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_table

FEED_COLUMNS = [
    "crawl_id", "page_num", "card_pos", "title", "price", "availability", "rating", "category",
]
CARD_COLUMNS = [
    "crawl_id", "page_num", "card_pos", "title", "href", "detail_url", "price",
    "availability", "rating",
]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_pages")


@dataclass
class Crawl:
    """The stages of reading a set of crawls, shared by the shop jobs.

    The page index (one narrow row per landed page) and the listing pages in it
    are materialised once in the checkpoint folder: every later stage reads
    them, and they are small next to the page bodies, which are read only by
    the two HTML extractors."""

    pages: DataFrame
    index: DataFrame
    listings: DataFrame
    cards: DataFrame
    outcomes: DataFrame
    kept: DataFrame

    @classmethod
    def of(cls, pages: DataFrame, max_pages: int | None = None) -> Crawl:
        index = cut_lineage(S.page_index(pages))
        listings = cut_lineage(S.landed_listings(pages, index))
        gaps = cut_lineage(S.first_gaps(listings))
        cards = S.readable_cards(listings, gaps, pages)
        outcomes = S.crawl_outcomes(listings, gaps, S.card_counts(cards), max_pages)
        kept = S.kept_pages(listings, outcomes, max_pages)
        return cls(pages, index, listings, cards, outcomes, kept)

    def kept_cards(self) -> DataFrame:
        return self.cards.join(self.kept.select("crawl_id", "page_num"), ["crawl_id", "page_num"],
                               "left_semi")

    def complete(self) -> DataFrame:
        return S.complete_crawls(self.index, self.listings, self.outcomes)

    def categorized(self) -> DataFrame:
        return S.category_lookup(self.kept_cards(), self.pages, self.index)


def page_frontier(spark: SparkSession, tables_dir: str, max_pages: int | None = None) -> DataFrame:
    """Numbered listing pages of each crawl and whether each was landed."""
    return S.page_frontier(_pages(spark, tables_dir), max_pages)


def listing_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product cards of every fetched listing page, with no cut-off."""
    pages = _pages(spark, tables_dir)
    return S.parse_cards(S.landed_listings(pages), pages).select(*CARD_COLUMNS)


def detail_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category of every landed page (third breadcrumb link or
    'unknown')."""
    return S.detail_category(_pages(spark, tables_dir))


def crawl_cutoff(
    spark: SparkSession, tables_dir: str, max_pages: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Listing pages kept before each crawl's first stop and within the cap;
    crawls that hit a server error first keep nothing and are written to the
    ``failed_crawls`` table of ``store``."""
    store = store or TableStore(spark, new_run_root(spark, "cutoff"), tables_dir)
    crawl = Crawl.of(_pages(spark, tables_dir), max_pages)
    store.write("failed_crawls", crawl.outcomes.filter(F.col("failed")))
    return crawl.kept


def category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card of a kept page with its detail page's category."""
    crawl = Crawl.of(_pages(spark, tables_dir))
    return crawl.categorized().select("crawl_id", "page_num", "card_pos", "detail_url", "category")


def shop_feed(pages: DataFrame) -> DataFrame:
    """Shop book messages of the crawls in ``pages``."""
    return Crawl.of(pages).categorized().select(*FEED_COLUMNS)


def scrape_shop_feed(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Shop book messages of all landed crawls: listing pages picked and cut
    at each crawl's first stop, cards extracted, categories looked up.
    Failed crawls are written to the ``failed_crawls`` table of ``store``."""
    store = store or TableStore(spark, new_run_root(spark, "scrape"), tables_dir)
    crawl = Crawl.of(_pages(spark, tables_dir))
    store.write("failed_crawls", crawl.outcomes.filter(F.col("failed")))
    return crawl.categorized().select(*FEED_COLUMNS)


def crawl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: host, pages landed and kept, stop page, failure, cards and
    cards without a category."""
    pages = _pages(spark, tables_dir)
    crawl = Crawl.of(pages)
    kept_counts = crawl.kept.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages_kept"))
    card_counts = crawl.categorized().groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("category") == S.UNKNOWN).alias("unknown_category"),
    )
    crawls = S.crawl_hosts(crawl.index)
    return (
        crawls.join(crawl.outcomes, "crawl_id", "left")
        .join(kept_counts, "crawl_id", "left")
        .join(card_counts, "crawl_id", "left")
        .select(
            "crawl_id", "host",
            F.coalesce("pages_landed", F.lit(0)).cast("int").alias("pages_landed"),
            F.col("stop_page").cast("int").alias("stop_page"),
            F.coalesce("failed", F.lit(False)).alias("failed"),
            F.coalesce("pages_kept", F.lit(0)).cast("int").alias("pages_kept"),
            F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
            F.coalesce("unknown_category", F.lit(0)).cast("long").alias("unknown_category"),
        )
    )


def category_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept card whose category is 'unknown', with the reason."""
    crawl = Crawl.of(_pages(spark, tables_dir))
    misses = crawl.categorized().filter(F.col("category") == S.UNKNOWN)
    return misses.select(
        "crawl_id", "page_num", "card_pos", "detail_url", S.miss_reason().alias("reason")
    )


def failed_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawls that met a server error before their first stop: they
    contribute no cards and should be crawled again."""
    crawl = Crawl.of(_pages(spark, tables_dir))
    hosts = S.crawl_hosts(crawl.index)
    return crawl.outcomes.filter(F.col("failed")).join(hosts, "crawl_id").select(
        "crawl_id", "host", "pages_landed", "stop_page"
    )


def crawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books that are new, gone or repriced in a complete crawl, against the previous
    complete crawl of the same shop: loads never delete, so the tables cannot show it."""
    crawl = Crawl.of(_pages(spark, tables_dir))
    return S.crawl_changes(crawl.kept_cards(), crawl.complete())
