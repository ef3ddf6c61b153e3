"""A single odd value, file layout or restart changes nothing for the other rows."""

from __future__ import annotations

from datetime import datetime

from quire import schemas
from quire.operators import metrics, shop_feed
from quire.plans import log_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore
from quire.streaming import jobs as streams

PAGE = "https://shop.example/catalogue/page-2.html"


def _messages(spark, values: list[str], batch_id: int):
    # made-up messages for this test
    rows = [
        ("books_scraping", 0, 1000 * batch_id + i, batch_id, datetime(2026, 1, 1), v.encode())
        for i, v in enumerate(values)
    ]
    names = ["topic", "partition", "offset", "batch_id", "timestamp", "value"]
    frame = spark.createDataFrame(
        rows, "topic string, partition int, offset long, batch_id long, timestamp timestamp, value binary"
    )
    assert set(names) == set(schemas.MESSAGE_LOG.fieldNames())
    return frame.select(*schemas.MESSAGE_LOG.fieldNames())


def test_a_malformed_url_leaves_other_crawls_alone(spark):
    rows = [
        (1, 1, "https://[bad", 200, "", datetime(2026, 1, 1)),
        (2, 2, "https://shop.example/", 200, "", datetime(2026, 1, 1)),
        (3, 2, PAGE, 200, "", datetime(2026, 1, 2)),
        (4, 2, "https://shop.example/catalogue/page-99999999999999.html", 404, "", datetime(2026, 1, 3)),
    ]
    pages = spark.createDataFrame(rows, schemas.TABLES["shop_pages"])
    found = shop_feed.page_frontier(pages).select("crawl_id", "page_num").collect()
    assert sorted(map(tuple, found)) == [(2, 1), (2, 2)]


def test_a_huge_price_still_gives_statistics(spark):
    prices = spark.createDataFrame([(1.0,), (3.005,), (None,)], "price double")
    assert tuple(metrics.price_stats(prices).first()) == (2.0, 3.005, 1.0, 2)
    huge = prices.union(spark.createDataFrame([(3e30,)], "price double"))
    mean, top, low, n = metrics.price_stats(huge).first()
    assert (round(mean / 1e30, 9), top, low, n) == (1.0, 3e30, 1.0, 3)


def test_an_empty_object_is_no_missing_category(spark, scratch):
    good = '{"title": "A", "price": 1, "rating": 1, "availability": "", "category": []}'
    bad = '{"title": "B", "price": 1, "rating": 1, "availability": {}, "category": "x"}'
    _messages(spark, [good, bad], 1).write.parquet(f"{scratch}/message_log.parquet")
    rows = log_jobs.consume_shop_feed(spark, scratch).collect()
    assert [(r.title, r.availability, r.category) for r in rows] == [("A", "unknown", "unknown")]


def test_a_fresh_checkpoint_reads_folders_and_appended_batches(spark, scratch):
    value = '{{"title": "{}", "price": 1, "rating": 1, "availability": "x", "category": "y"}}'
    values = [value.format(i) for i in range(10)]
    _messages(spark, values, 1).repartition(3).write.parquet(f"{scratch}/message_log.parquet")
    store = TableStore(spark, new_run_root(spark, "odd-stream"), scratch)
    read = lambda name: streams.stream_consume_shop(
        spark, scratch, store=store, checkpoint=f"{store.root}/_checkpoints/{name}"
    )
    assert read("one").count() == 10
    store.append_log(_messages(spark, values, 2), 2)
    assert read("two").count() == 20
    assert read("one").count() == 20
    table = streams.stream_upsert_shop(spark, scratch, store=store)
    assert table.count() == 10
