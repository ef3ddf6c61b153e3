"""Loads equal a record-by-record upsert, are idempotent and count alike."""

from __future__ import annotations

import brute
import pyarrow.parquet as pq
import pytest
from datadirs import data_dir
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import upsert
from quire.plans import load_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore

CASES = [
    (load_jobs.SHOP, brute.normalize_shop, brute.shop_key, load_jobs.load_shop_books),
    (load_jobs.API, brute.normalize_api, brute.api_key, load_jobs.load_api_books),
]


@pytest.mark.parametrize("table,normalizer,key,job", CASES, ids=["shop", "api"])
def test_load_matches_record_by_record_upsert(spark, table, normalizer, key, job):
    tables = data_dir("sf0.01")
    log = pq.read_table(f"{tables}/message_log.parquet").to_pylist()
    stored = pq.read_table(f"{tables}/{table.name}.parquet").to_pylist()
    records, _ = brute.consume(log, table.topic, normalizer)
    expected, counts = brute.upsert(stored, records, table.fields, key, table.source)

    store = TableStore(spark, new_run_root(spark, "test-load"), tables)
    got = sorted((r.asDict() for r in job(spark, tables, store).collect()),
                 key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in expected]
    for g, e in zip(got, expected):
        assert all(g[f] == e[f] for f in table.fields), (g, e)

    again = sorted((r.asDict() for r in job(spark, tables, store).collect()),
                   key=lambda r: r["doc_id"])
    assert again == got

    reported = {r["table_name"]: r.asDict() for r in load_jobs.load_counts(spark, tables).collect()}
    row = reported[table.name]
    assert {k: row[k] for k in counts} == counts
    assert row["affected"] == row["upserted"] + row["modified"]


def _records(spark, rows):
    """Made-up accepted shop records (batch, partition, offset, title, price)."""
    data = [(b, p, o, t, price, "In stock", 3, "poetry") for b, p, o, t, price in rows]
    return spark.createDataFrame(
        data, "batch_id long, partition int, offset long, title string, price double, "
              "availability string, rating int, category string")


def _stored(spark, rows):
    data = [(d, t, price, "In stock", 3, "poetry", "books_to_scrape") for d, t, price in rows]
    return spark.createDataFrame(data, schemas.SHOP_BOOKS)


def _apply(spark, stored, records):
    table = load_jobs.SHOP
    out = load_jobs.new_table(table, upsert.with_bookkeeping(stored), records)
    return sorted((r["doc_id"], r["title"], r["price"]) for r in out.collect())


def test_last_arrival_wins_and_keyless_rows_stay_apart(spark):
    stored = _stored(spark, [(1, "x", 1.0), (2, "x", 2.0), (3, None, 3.0)])
    records = _records(spark, [(2, 0, 5, "x", 9.0), (1, 0, 1, "x", 8.0), (1, 1, 0, None, 4.0),
                               (1, 0, 2, None, 5.0), (3, 0, 9, "y", 7.0)])
    assert _apply(spark, stored, records) == [
        (1, "x", 9.0), (2, "x", 2.0), (3, None, 3.0), (4, None, 5.0), (5, None, 4.0),
        (6, "y", 7.0),
    ]


def test_counts_of_x_x_y_for_a_new_key(spark):
    stored = _stored(spark, [])
    records = _records(spark, [(1, 0, 0, "k", 1.0), (1, 0, 1, "k", 1.0), (1, 0, 2, "k", 2.0)])
    (row,) = upsert.load_counts(stored, records, schemas.SHOP_FIELDS,
                                load_jobs.SHOP.merge_key).collect()
    assert (row["records"], row["upserted"], row["matched"], row["modified"], row["affected"]) == (
        3, 1, 2, 1, 2
    )


def test_incoming_null_overwrites_stored_value(spark):
    stored = spark.createDataFrame(
        [(1, "t", "a", 1999, [], "/works/W1", "openlibrary")], schemas.API_BOOKS)
    records = spark.createDataFrame(
        [(1, 0, 0, "t", "a", None, [], "/works/W1")],
        "batch_id long, partition int, offset long, title string, author string, year int, "
        "subjects array<string>, ol_id string")
    out = load_jobs.new_table(load_jobs.API, upsert.with_bookkeeping(stored), records).collect()
    assert [(r["doc_id"], r["year"]) for r in out] == [(1, None)]


def test_work_id_key_never_matches_title_author_key(spark):
    stored = spark.createDataFrame(
        [(1, "t", "a", 2000, [], "/works/W1", "openlibrary")], schemas.API_BOOKS)
    records = spark.createDataFrame(
        [(1, 0, 0, "t", "a", 2001, [], None)],
        "batch_id long, partition int, offset long, title string, author string, year int, "
        "subjects array<string>, ol_id string")
    out = load_jobs.new_table(load_jobs.API, upsert.with_bookkeeping(stored), records).collect()
    assert sorted((r["doc_id"], r["ol_id"], r["year"]) for r in out) == [
        (1, "/works/W1", 2000), (2, None, 2001)
    ]


def test_failed_write_keeps_previous_version(spark, scratch):
    tables = data_dir("sf0.001")
    store = TableStore(spark, new_run_root(spark, "test-fail"), tables)
    first = load_jobs.load_shop_books(spark, tables, store).count()
    bad = spark.range(3).selectExpr("raise_error('boom') as doc_id")
    with pytest.raises(Exception):
        store.write("shop_books", bad)
    assert store.read("shop_books", schemas.SHOP_BOOKS).count() == first
    # A failed write does not block the next one.
    assert load_jobs.load_shop_books(spark, tables, store).count() == first


def test_failed_append_can_be_retried(spark):
    tables = data_dir("sf0.001")
    store = TableStore(spark, new_run_root(spark, "test-append"), tables)
    before = store.read_log().count()
    bad = store.read_log().limit(3).withColumn("offset", F.expr("raise_error('boom')"))
    with pytest.raises(Exception):
        store.append_log(bad, 999)
    assert store.read_log().count() == before
    good = store.read_log().limit(3).withColumn("batch_id", F.lit(999).cast("long"))
    store.append_log(good, 999)
    assert store.read_log().count() == before + 3
    with pytest.raises(ValueError):
        store.append_log(good, 999)
