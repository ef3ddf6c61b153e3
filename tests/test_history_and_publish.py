"""Batch-by-batch history equals replaying the loads; published messages
decode back to the feed; metrics keep their edge rules."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import ROUND_HALF_EVEN, Decimal

import brute
import pyarrow.parquet as pq
import pytest
from datadirs import data_dir
from pyspark.sql.types import StructField, StructType

from quire import schemas
from quire.operators import decode, metrics
from quire.plans import load_jobs, publish_jobs, search_jobs, table_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore


def test_daily_history_equals_replayed_loads(spark):
    tables = data_dir("sf0.01")
    log = pq.read_table(f"{tables}/message_log.parquet").to_pylist()
    batches = sorted({r["batch_id"] for r in log})
    shop_stored = pq.read_table(f"{tables}/shop_books.parquet").to_pylist()
    api_stored = pq.read_table(f"{tables}/api_books.parquet").to_pylist()
    shop_records, _ = brute.consume(log, schemas.SHOP_TOPIC, brute.normalize_shop)
    api_records, _ = brute.consume(log, schemas.API_TOPIC, brute.normalize_api)
    history = {r["batch_id"]: r for r in load_jobs.daily_metrics_history(spark, tables).collect()}
    growth = {r["batch_id"]: r for r in load_jobs.daily_table_growth(spark, tables).collect()}
    assert sorted(history) == batches == sorted(growth)
    previous = (len(api_stored), len(shop_stored))
    for b in [batches[0], batches[1], batches[len(batches) // 2], batches[-1]]:
        shop, _ = brute.upsert(shop_stored, [r for r in shop_records if r["batch_id"] <= b],
                               schemas.SHOP_FIELDS, brute.shop_key, schemas.SHOP_SOURCE)
        api, _ = brute.upsert(api_stored, [r for r in api_records if r["batch_id"] <= b],
                              schemas.API_FIELDS, brute.api_key, schemas.API_SOURCE)
        prices = [r["price"] for r in shop if r["price"] is not None]
        mean = sum(Decimal(p) for p in prices) / len(prices)
        row = history[b]
        assert (row["books_api"], row["books_scraped"]) == (len(api), len(shop))
        assert abs(row["avg_price"] - float(mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN))) < 0.011
        assert (row["max_price"], row["min_price"], row["price_count"]) == (
            max(prices), min(prices), len(prices))
        assert [row[f"rated_{k}"] for k in range(1, 6)] == [
            sum(1 for r in shop if r["rating"] == k) for k in range(1, 6)]
        assert (growth[b]["api_rows"], growth[b]["shop_rows"]) == (len(api), len(shop))
        if b == batches[0]:
            assert growth[b]["api_new"] == len(api) - previous[0]


def test_published_messages_decode_to_the_feed(spark):
    tables = data_dir("sf0.01")
    store = TableStore(spark, new_run_root(spark, "test-publish"), tables)
    appended = publish_jobs.publish_search_feed(spark, tables, store=store)
    feed = search_jobs.extract_search_feed(spark, tables)
    runs = pq.read_table(f"{tables}/search_responses.parquet").column("run_id").to_pylist()
    want = sorted(
        ((r["title"], r["author"], r["year"], tuple(r["subjects"]), r["ol_id"])
         for r in feed.filter(f"run_id = {max(runs)}").collect()), key=repr)
    rows = appended.collect()
    log_max = pq.read_table(f"{tables}/message_log.parquet").column("batch_id").to_pylist()
    assert {r["batch_id"] for r in rows} == {max(log_max) + 1}
    assert {r["topic"] for r in rows} == {schemas.API_TOPIC}
    got = sorted(((d["title"], d["author"], d["year"], tuple(d["subjects"]), d["ol_id"])
                  for d in (json.loads(r["value"]) for r in rows)), key=repr)
    assert got == want
    assert all(set(json.loads(r["value"])) == set(schemas.API_FIELDS) for r in rows)
    # Offsets are new and rise with ord within each partition.
    ends = {}
    for r in pq.read_table(f"{tables}/message_log.parquet").to_pylist():
        if r["topic"] == schemas.API_TOPIC:
            ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"])
    assert all(r["offset"] > ends.get(r["partition"], -1) for r in rows)
    # And the whole log, new batch included, still decodes.
    consumed = decode.consume_api(store.read_log()).filter(f"batch_id = {max(log_max) + 1}")
    assert consumed.count() == len(rows)


def test_metrics_document_on_empty_tables(spark):
    shop = spark.createDataFrame([], schemas.SHOP_BOOKS)
    api = spark.createDataFrame([], schemas.API_BOOKS)
    at = datetime(2026, 5, 1, 12, 0, 0, tzinfo=timezone.utc)
    (doc,) = metrics.metrics_document(spark, api, shop, at).collect()
    assert doc["generated_at"] == "2026-05-01T12:00:00.000000"
    assert tuple(doc["totals"]) == (0, 0)
    assert tuple(doc["price_stats"]) == (0.0, 0.0, 0.0, 0)
    assert doc["ratings_distribution"] == {k: 0 for k in "12345"}
    assert doc["category_counts"] == {} and doc["top_10_most_expensive"] == []


def test_metrics_edge_rules(spark):
    rows = [(i, f"b{i}", 0.0 if i == 0 else 10.0, "In stock", r, c, "books_to_scrape")
            for i, (r, c) in enumerate([(0, ""), (5, "unknown"), (5, None), (7, "x")]
                                       + [(5, "y")] * 10)]
    shop = spark.createDataFrame(rows, schemas.SHOP_BOOKS)
    api = spark.createDataFrame([], schemas.API_BOOKS)
    (doc,) = metrics.metrics_document(spark, api, shop).collect()
    assert doc["ratings_distribution"]["5"] == 12 and doc["ratings_distribution"]["1"] == 0
    assert doc["category_counts"]["unknown"] == 3
    best = [b["title"] for b in doc["top_10_best_rated"]]
    assert best == ["b3"] + [f"b{i}" for i in (1, 2, 4, 5, 6, 7, 8, 9, 10)]
    assert doc["price_stats"]["count"] == 14


def test_compute_metrics_matches_reports(spark):
    tables = data_dir("sf0.01")
    (doc,) = table_jobs.compute_metrics(spark, tables).collect()
    (stats,) = table_jobs.price_stats(spark, tables).collect()
    assert tuple(doc["price_stats"]) == tuple(stats)
    ratings = {r["rating_key"]: r["books"] for r in table_jobs.ratings_distribution(spark, tables).collect()}
    assert doc["ratings_distribution"] == ratings
    top = [tuple(r)[1:] for r in table_jobs.top_by_price(spark, tables).orderBy("rank").collect()]
    assert [tuple(b) for b in doc["top_10_most_expensive"]] == top


def test_daily_history_takes_any_finite_price(spark, scratch):
    """Made-up messages: 20 books with one price per day."""
    value = '{{"title": "{}", "price": {}, "rating": 1, "availability": "x", "category": "y"}}'
    prices = {1: 9e25, 2: 1.25, 3: 1.7e308, 4: 1e25, 5: 0.015, 6: -9e25}
    rows = [
        (schemas.SHOP_TOPIC, 0, day * 100 + i, day, datetime(2026, 1, 1), value.format(i, price).encode())
        for day, price in prices.items() for i in range(20)
    ]
    # on the third day, one book has a price that the sum of the others would swallow
    rows.append((schemas.SHOP_TOPIC, 0, 999, 7, datetime(2026, 1, 1), value.format(0, 1e300).encode()))
    rows += [(*r[:2], r[2] + 1000, 8, *r[4:]) for r in rows if r[3] == 2]
    names = ["topic", "partition", "offset", "batch_id", "timestamp", "value"]
    kinds = {f.name: f.dataType for f in schemas.MESSAGE_LOG.fields}
    log = spark.createDataFrame(rows, StructType([StructField(n, kinds[n]) for n in names]))
    log.select(*schemas.MESSAGE_LOG.fieldNames()).write.parquet(f"{scratch}/message_log.parquet")
    found = {r.batch_id: r for r in load_jobs.daily_metrics_history(spark, scratch).collect()}
    assert [found[d].price_count for d in sorted(found)] == [20] * 8
    for day, price in prices.items():
        assert found[day].avg_price == pytest.approx(price, rel=1e-12, abs=0.0051)
    assert found[7].avg_price == pytest.approx(1e300 / 20)
    assert found[2].avg_price == found[8].avg_price == 1.25
