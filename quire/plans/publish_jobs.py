"""Publishing the extracted feeds to the log, the daily refresh and its
audit of rows per stage."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import decode, history, metrics, publish
from quire.operators import search_feed as SF
from quire.operators.ordering import with_position
from quire.plans import load_jobs, shop_jobs
from quire.session import cut_lineage, new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_table

log = logging.getLogger(__name__)

SEARCH_ORDER = ["subject_pos", "request_id", "doc_pos"]
SHOP_ORDER = ["crawl_id", "page_num", "card_pos"]


def _store(spark: SparkSession, tables_dir: str, store: TableStore | None, purpose: str):
    return store or TableStore(spark, new_run_root(spark, purpose), tables_dir)


def _next_batch(store: TableStore) -> int:
    """The batch id of the next append: one above the log's largest, also if that
    batch had no messages.  A single number is brought to the driver; it names the
    batch's folder."""
    largest = store.read_log().agg(F.max("batch_id")).first()[0]
    return max(int(largest or 0), store.last_appended_batch()) + 1


def search_messages(
    spark: SparkSession, tables_dir: str, store: TableStore, batch_id: int,
    run_id: int | None = None, published_at: datetime | None = None,
) -> DataFrame:
    """Log rows for the API messages extracted in run ``run_id`` (default the
    latest run).  Only that run's responses are parsed."""
    responses = read_table(spark, tables_dir, "search_responses")
    run = F.lit(run_id) if run_id is not None else responses.agg(F.max("run_id")).scalar()
    responses = responses.filter(F.col("run_id") == run)
    store.write("search_quarantine", SF.search_quarantine(responses))
    return publish.messages(
        SF.feed_messages(responses), store.read_log(), schemas.API_TOPIC, schemas.API_FIELDS, SEARCH_ORDER,
        F.lit(batch_id), published_at,
    )


def shop_messages(
    spark: SparkSession, tables_dir: str, store: TableStore, batch_id: int,
    published_at: datetime | None = None,
) -> DataFrame:
    """Log rows for the shop messages of all landed crawls."""
    crawl = shop_jobs.Crawl.of(read_table(spark, tables_dir, "shop_pages"))
    store.write("failed_crawls", crawl.outcomes.filter(F.col("failed")))
    feed = crawl.categorized().select(*shop_jobs.FEED_COLUMNS)
    return publish.messages(
        feed, store.read_log(), schemas.SHOP_TOPIC, schemas.SHOP_FIELDS, SHOP_ORDER,
        F.lit(batch_id), published_at,
    )


def _append(store: TableStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append ``batch`` to the log and report how many messages it added."""
    appended = store.append_log(batch, batch_id)
    count = appended.count()
    log.info("appended %d messages to the log as batch %d", count, batch_id)
    store.write("publish_counts", appended.groupBy("batch_id", "topic").agg(
        F.count(F.lit(1)).alias("messages")))
    return appended


def publish_search_feed(
    spark: SparkSession, tables_dir: str, run_id: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Append the API messages of one extraction run to the log as one new
    batch on topic books_api; returns the appended rows."""
    store = _store(spark, tables_dir, store, "publish")
    batch_id = _next_batch(store)
    return _append(store, search_messages(spark, tables_dir, store, batch_id, run_id), batch_id)


def publish_shop_feed(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Append the shop messages of the scraped crawls to the log as one new
    batch on topic books_scraping; returns the appended rows."""
    store = _store(spark, tables_dir, store, "publish")
    batch_id = _next_batch(store)
    return _append(store, shop_messages(spark, tables_dir, store, batch_id), batch_id)


def stage_rows(feed: str, counts: dict[str, object]) -> list:
    return [F.struct(F.lit(feed).alias("feed"), F.lit(stage).alias("stage"),
                     count.cast("long").alias("row_count"))
            for stage, count in counts.items()]


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stage for each feed: extracted, published, consumed,
    rejected and loaded, over the whole input.

    Each stage is counted without building more than the count needs: the
    search feed is not numbered, shop cards are counted before their category
    lookup (which never changes their number), and the loaded table size is
    the stored size plus the keys and keyless records that add rows."""
    store = TableStore(spark, new_run_root(spark, "stages"), tables_dir)
    log_df = store.read_log()
    responses = read_table(spark, tables_dir, "search_responses")
    api_extracted = _count(SF.api_titled(SF.limit_per_subject(SF.api_search_scan(responses))))
    crawl = shop_jobs.Crawl.of(read_table(spark, tables_dir, "shop_pages"))
    shop_extracted = _count(crawl.kept_cards())
    rows = []
    for feed, table, extracted in (("api", load_jobs.API, api_extracted),
                                   ("shop", load_jobs.SHOP, shop_extracted)):
        normalized = table.normalize(decode.topic_messages(log_df, table.topic))
        stored = store.read(table.name, table.stored_schema)
        records = decode.accepted(normalized, ["batch_id", "partition", "offset", *table.fields])
        added = history.new_rows_per_batch(stored, records, table.merge_key)
        split = normalized.agg(
            F.struct(
                F.count_if(F.col("reject_reason").isNull()).alias("consumed"),
                F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
            )
        ).scalar()
        rows += stage_rows(feed, {
            "extracted": extracted,
            "published": extracted,
            "consumed": split["consumed"],
            "rejected": split["rejected"],
            "loaded": _count(stored) + F.coalesce(added.agg(F.sum("new")).scalar(), F.lit(0)),
        })
    return spark.range(1).select(F.inline(F.array(*rows)))


def refresh_catalog(
    spark: SparkSession,
    tables_dir: str,
    run_time: datetime | None = None,
    run_id: int | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """The daily refresh: extract both feeds, publish them as one new batch,
    reload both tables from the whole log and recompute the metrics snapshot
    at ``run_time``; returns the snapshot.

    Every step writes to ``store`` (by default a new folder below the
    checkpoint folder, seeded from ``tables_dir``).  If a step fails, what the
    earlier steps wrote stays and later steps do not run."""
    store = _store(spark, tables_dir, store, "refresh")
    run_time = run_time or datetime.now(timezone.utc)
    batch_id = _next_batch(store)
    # The two extractions are independent until the append: their eager steps
    # (side tables, materialised crawl stages) run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        api_future = pool.submit(
            search_messages, spark, tables_dir, store, batch_id, run_id, run_time
        )
        shop_future = pool.submit(shop_messages, spark, tables_dir, store, batch_id, run_time)
        api_batch, shop_batch = api_future.result(), shop_future.result()
    _append(store, api_batch.unionByName(shop_batch), batch_id)
    api = load_jobs.load(spark, load_jobs.API, store)
    shop = load_jobs.load(spark, load_jobs.SHOP, store)
    store.write("stage_counts", _refresh_stage_counts(spark, store, batch_id))
    snapshot = metrics.metrics_document(spark, api, shop, run_time)
    return store.replace_document("metric_snapshots", snapshot)


def _refresh_stage_counts(spark: SparkSession, store: TableStore, batch_id: int) -> DataFrame:
    """Rows per stage of one refresh, read back from what it wrote."""
    log_df = store.read_log()
    batch = log_df.filter(F.col("batch_id") == batch_id)
    rows = []
    for feed, table in (("api", load_jobs.API), ("shop", load_jobs.SHOP)):
        published = _count(batch.filter(F.col("topic") == table.topic))
        counts = store.read(f"load_counts_{table.name}", load_jobs.LOAD_COUNTS)
        quarantine = store.read(f"quarantine_{table.topic}", decode.QUARANTINE_SCHEMA)
        rows += stage_rows(feed, {
            "extracted": published,
            "published": published,
            "consumed": counts.agg(F.sum("records")).scalar(),
            "rejected": _count(quarantine),
            "loaded": _count(store.read(table.name, table.schema)),
        })
    return spark.range(1).select(F.inline(F.array(*rows)))


def _utc_date(at: Column) -> Column:
    """The date of a time in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))


def rebuild_catalog(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the log, both tables and the snapshot from landed data alone.  Returns one
    row per run day with the messages sent and the tables' figures afterwards.

    Run days are the UTC dates on which a response or a crawl's first page was fetched;
    each is one batch of the log, numbered from 1.  An upsert depends only on the order
    of arrival, so one load of all batches leaves the same tables as a load per day;
    each day's figures come from the history of the tables' rows.

    ``store`` must have neither log nor tables; later daily runs on it go on from there.
    """
    store = store or TableStore(spark, new_run_root(spark, "rebuild"))
    if store.log_paths() or any(store.current_path(t.name) for t in (load_jobs.API, load_jobs.SHOP)):
        raise ValueError("a rebuild needs a store without log and tables")
    run_time = run_time or datetime.now(timezone.utc)
    responses = read_table(spark, tables_dir, "search_responses")
    crawl = shop_jobs.Crawl.of(read_table(spark, tables_dir, "shop_pages"))
    store.write("search_quarantine", SF.search_quarantine(responses))
    store.write("failed_crawls", crawl.outcomes.filter(F.col("failed")))

    fetched = {
        "request_id": responses.groupBy("request_id").agg(F.min("fetched_at").alias("at")),
        "crawl_id": crawl.index.groupBy("crawl_id").agg(F.min("fetched_at").alias("at")),
    }
    dated = {key: rows.select(key, _utc_date(F.col("at")).alias("run_date"))
             for key, rows in fetched.items()}
    dates = dated["request_id"].select("run_date").union(dated["crawl_id"].select("run_date"))
    days = cut_lineage(with_position(dates.distinct(), ["run_date"], "batch_id"))
    feeds = (
        (load_jobs.API, "request_id", SF.feed_messages(responses), ["run_id", *SEARCH_ORDER]),
        (load_jobs.SHOP, "crawl_id", crawl.categorized().select(*shop_jobs.FEED_COLUMNS), SHOP_ORDER),
    )
    messages = [
        publish.messages(
            feed.join(dated[key].join(days, "run_date").drop("run_date"), key), store.read_log(),
            table.topic, table.fields, ["batch_id", *order], F.col("batch_id"), run_time,
        )
        for table, key, feed, order in feeds
    ]
    batch_count = days.count()
    appended = store.append_log(messages[0].unionByName(messages[1]), batch_count)

    batches = days.select("batch_id", F.col("batch_id").alias("idx"))
    before = [store.read(t.name, t.stored_schema) for t in (load_jobs.API, load_jobs.SHOP)]
    api_records, shop_records = (
        load_jobs.accepted_records(t, appended) for t in (load_jobs.API, load_jobs.SHOP)
    )
    api = history.table_growth(batches, before[0], api_records, load_jobs.API.merge_key, "api")
    shop = history.metrics_history(
        batches, batch_count, before[1], shop_records, load_jobs.SHOP.merge_key, ["price", "rating"]
    )
    loaded = [load_jobs.load(spark, t, store) for t in (load_jobs.API, load_jobs.SHOP)]
    store.replace_document("metric_snapshots", metrics.metrics_document(spark, *loaded, run_time))

    sent = appended.groupBy("batch_id").agg(
        F.count_if(F.col("topic") == load_jobs.API.topic).alias("api_sent"),
        F.count_if(F.col("topic") == load_jobs.SHOP.topic).alias("shop_sent"),
    )
    return (
        days.join(sent, "batch_id", "left").join(api, "batch_id").join(shop, "batch_id")
        .select(
            "run_date", "batch_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("api_sent", "shop_sent")],
            F.col("api_rows").alias("books_api"), F.col("rows").alias("books_scraped"),
            "avg_price", "max_price", "min_price",
        )
    )
