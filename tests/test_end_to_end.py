"""End-to-end refresh, log scan, ordered union, API keys and crawl report."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import brute
import pyarrow.parquet as pq
from datadirs import data_dir
from test_feeds import expected_search_feed

from quire import schemas
from quire.operators import metrics
from quire.plans import load_jobs, log_jobs, publish_jobs, search_jobs, shop_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore


def test_refresh_catalog_is_consistent(spark):
    tables = data_dir("sf0.01")
    store = TableStore(spark, new_run_root(spark, "test-refresh"), tables)
    at = datetime(2026, 12, 31, 6, 0, tzinfo=timezone.utc)
    (snapshot,) = publish_jobs.refresh_catalog(spark, tables, run_time=at, store=store).collect()
    old_max = max(pq.read_table(f"{tables}/message_log.parquet").column("batch_id").to_pylist())
    new_batch = store.read_log().filter(f"batch_id = {old_max + 1}")
    topics = {r["topic"]: r["count"] for r in new_batch.groupBy("topic").count().collect()}
    assert set(topics) == {schemas.API_TOPIC, schemas.SHOP_TOPIC}
    # Loading the extended log again changes nothing, and the snapshot is
    # the metrics of the tables the refresh wrote.
    api = store.read("api_books", schemas.API_BOOKS)
    shop = store.read("shop_books", schemas.SHOP_BOOKS)
    again = load_jobs.load_api_books(spark, tables, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, api.collect()))
    (expected,) = metrics.metrics_document(spark, api, shop, at).collect()
    assert snapshot.asDict(recursive=True) == expected.asDict(recursive=True)
    stages = {(r["feed"], r["stage"]): r["row_count"]
              for r in store.read("stage_counts", _stage_schema()).collect()}
    assert stages[("api", "published")] == topics[schemas.API_TOPIC]
    assert stages[("shop", "loaded")] == shop.count()


def _stage_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("feed", T.StringType()),
                         T.StructField("stage", T.StringType()),
                         T.StructField("row_count", T.LongType())])


def test_topic_scan_matches_strict_json(spark):
    tables = data_dir("odd")
    rows = pq.read_table(f"{tables}/message_log.parquet").to_pylist()
    want = {}
    for r in rows:
        key = (r["topic"], r["partition"], r["offset"])
        if key in want:
            continue
        if r["value"] is None:
            want[key] = (None, "missing")
            continue
        try:
            value = brute.strict_loads(r["value"])
        except brute.Reject:
            want[key] = (None, "invalid")
            continue
        kind = {dict: "object", list: "array", str: "string", bool: "boolean",
                type(None): "null"}.get(type(value), "number")
        want[key] = (r["value"].decode("utf-8"), kind)
    got = {(r["topic"], r["partition"], r["offset"]): (r["json"], r["kind"])
           for r in log_jobs.topic_scan(spark, tables).collect()}
    assert got == want


def test_union_batches_orders_by_subject_list(spark):
    tables = data_dir("sf0.01")
    responses = {r["request_id"]: r for r in
                 pq.read_table(f"{tables}/search_responses.parquet").to_pylist()}
    subjects = ["history", "fiction"]
    feed = [e for e in expected_search_feed(tables)
            if responses[e["request_id"]]["subject"] in subjects]
    feed.sort(key=lambda e: (e["run_id"], subjects.index(responses[e["request_id"]]["subject"]),
                             e["subject_pos"], e["request_id"], e["doc_pos"]))
    got = sorted(search_jobs.union_batches(spark, tables, subjects).collect(),
                 key=lambda r: r["ord"])
    assert [(r["request_id"], r["doc_pos"]) for r in got] == [
        (e["request_id"], e["doc_pos"]) for e in feed]
    assert [r["ord"] for r in got] == list(range(1, len(feed) + 1))


def test_upsert_key_api(spark):
    tables = data_dir("odd")
    log = pq.read_table(f"{tables}/message_log.parquet").to_pylist()
    records, _ = brute.consume(log, schemas.API_TOPIC, brute.normalize_api)
    want = {}
    for r in records:
        k = brute.api_key(r)
        kind = k[0] if k else "none"
        want[(r["partition"], r["offset"])] = (
            kind,
            r["ol_id"] if kind == "ol_id" else None,
            r["title"] if kind == "title_author" else None,
            r["author"] if kind == "title_author" else None,
        )
    got = {(r["partition"], r["offset"]): (r["key_kind"], r["key_ol_id"], r["key_title"],
                                           r["key_author"])
           for r in log_jobs.upsert_key_api(spark, tables).collect()}
    assert got == want


def test_published_shop_messages_round_trip(spark):
    tables = data_dir("sf0.01")
    store = TableStore(spark, new_run_root(spark, "test-publish-shop"), tables)
    appended = publish_jobs.publish_shop_feed(spark, tables, store=store).collect()
    feed = shop_jobs.scrape_shop_feed(spark, tables).collect()
    want = sorted(((r["title"], r["price"], r["availability"], r["rating"], r["category"])
                   for r in feed), key=repr)
    got = sorted((tuple(json.loads(r["value"])[f] for f in schemas.SHOP_FIELDS)
                  for r in appended), key=repr)
    assert got == want
