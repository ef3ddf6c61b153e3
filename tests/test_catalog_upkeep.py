"""Undoing a batch, merging works, following prices and comparing shops."""

from __future__ import annotations

import collections
import json
import math
from datetime import datetime

import brute
import pytest
from datadirs import data_dir
from test_catalog_jobs import FEEDS, accepted, rows
from test_rebuild import page

from quire import schemas
from quire.operators.works import merge_works
from quire.plans import catalog_jobs, load_jobs, log_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore

ENTRY = "at long, title string, author string, year int, subjects array<string>, ol_id string"


def by_key(table_rows: list[dict], key) -> dict:
    """The row that each key updates (the lowest id), and the keyless rows by id."""
    found = {}
    for r in sorted(table_rows, key=lambda r: r["doc_id"]):
        found.setdefault(key(r), r)
    return found


@pytest.mark.parametrize("scale, back", [("sf0.001", 0), ("sf0.001", 2), ("odd", 0), ("odd", 1)])
def test_undone_batch_equals_two_loads(spark, scale, back):
    tables = data_dir(scale)
    log = rows(tables, "message_log")
    batch = sorted({r["batch_id"] for r in log})[-1 - back]
    store = TableStore(spark, new_run_root(spark, "test-undo"), tables)
    got = load_jobs.undo_batch(spark, tables, batch if back else None, store).collect()
    want = collections.Counter()
    for feed, (table, _, key) in FEEDS.items():
        records, stored = accepted(log, feed), rows(tables, table.name)
        rest = [r for r in records if r["batch_id"] != batch]
        whole, _ = brute.upsert(stored, records, table.fields, key, table.source)
        without, _ = brute.upsert(stored, rest, table.fields, key, table.source)
        written = store.read(table.name, table.schema).orderBy("doc_id").collect()
        assert [tuple(r[f] for f in ("doc_id", *table.fields)) for r in written] == [
            tuple(r[f] for f in ("doc_id", *table.fields)) for r in without
        ]
        before = by_key(without, key)
        for k, r in by_key(whole, key).items():
            if k is None:
                continue
            fields = [f for f in sorted(table.fields) if k in before and r[f] != before[k][f]]
            if k not in before or fields:
                kind, first, second = (*k, None)[:3]
                want[table.name, kind, first, second, "changed" if fields else "added", tuple(fields)] += 1
        keyless = sum(key(r) is None for r in records) - sum(key(r) is None for r in rest)
        want[table.name, "none", None, None, "added", ()] += keyless
    assert collections.Counter((*r[:5], tuple(r["fields"])) for r in got) == +want
    assert got
    kept = store.read("log_without_batch", schemas.MESSAGE_LOG)
    assert kept.count() == sum(r["batch_id"] != batch for r in log)
    assert store.read_log().count() == len(log)


def test_undoing_an_unknown_batch_changes_nothing(spark):
    assert load_jobs.undo_batch(spark, data_dir("odd"), -1).isEmpty()


def brute_works(entries: list[dict]) -> collections.Counter:
    """Works of ``entries`` in order, found by joining sets that share a key."""
    fold = lambda text: " ".join((text or "").split()).lower()
    groups: list[tuple[set, list[int]]] = []
    for i, r in enumerate(entries):
        keys = set()
        if (r["ol_id"] or "").strip():
            keys.add(r["ol_id"].strip())
        if fold(r["title"]) and fold(r["author"]):
            keys.add((fold(r["title"]), fold(r["author"])))
        met = [g for g in groups if g[0] & keys]
        groups = [g for g in groups if not g[0] & keys]
        groups.append((keys.union(*[g[0] for g in met]), sorted(sum([g[1] for g in met], [i]))))
    out = collections.Counter()
    for _, members in groups:
        last = {f: None for f in ("title", "author", "year", "subjects", "ol_id")}
        for r in (entries[i] for i in members):
            for f in last:
                if r[f] is not None and r[f] != [] and str(r[f]).strip():
                    last[f] = r[f]
        ids = sorted({i.strip() for m in members if (i := entries[m]["ol_id"] or "").strip()})
        out[last["title"], last["author"], last["year"], tuple(last["subjects"] or []),
            last["ol_id"] and last["ol_id"].strip(), tuple(ids), len(members)] += 1
    return out


def found_works(df) -> collections.Counter:
    return collections.Counter(
        (r.title, r.author, r.year, tuple(r.subjects), r.ol_id, tuple(r.ol_ids), r.entries) for r in df.collect()
    )


def test_works_are_merged_along_chains(spark):
    # made-up entries
    entries = [
        (1, "Dune", "F. Herbert", 1965, ["sand"], None),
        (2, " dune ", "f.  HERBERT", None, [], " W1 "),
        (3, "Dune (novel)", "Frank Herbert", None, [], "W1"),
        (4, "DUNE (Novel)", "frank herbert", 1966, [], "W2"),
        (5, "Dune", None, None, ["a"], None), (6, "Dune", None, None, ["a"], None),  # without a key
        (7, None, None, None, [], ""), (8, " ", "x", None, None, "W3"), (9, "Other", "F. Herbert", 1, [], None),
    ]
    assert found_works(merge_works(spark.createDataFrame(entries, ENTRY))) == {
        ("DUNE (Novel)", "frank herbert", 1966, ("sand",), "W2", ("W1", "W2"), 4): 1,
        ("Dune", None, None, ("a",), None, (), 1): 2,
        (None, None, None, (), None, (), 1): 1,
        (None, "x", None, (), "W3", ("W3",), 1): 1,
        ("Other", "F. Herbert", 1, (), None, (), 1): 1,
    }
    assert merge_works(spark.createDataFrame([], ENTRY)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_works_of_table_and_log(spark, scale):
    tables = data_dir(scale)
    entries = sorted(rows(tables, "api_books"), key=lambda r: r["doc_id"])
    entries += accepted(rows(tables, "message_log"), "api")
    assert found_works(catalog_jobs.merge_duplicate_works(spark, tables)) == brute_works(entries)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_index_equals_a_walk(spark, scale):
    log = rows(data_dir(scale), "message_log")
    records = [r for r in accepted(log, "shop") if r["title"] is not None and r["price"] > 0]
    prices, index, want = {}, 100.0, []
    for batch in sorted({r["batch_id"] for r in log}):
        after = prices | {r["title"]: r["price"] for r in records if r["batch_id"] == batch}
        moves = [after[t] / p for t, p in prices.items()]
        change = math.exp(sum(map(math.log, moves)) / len(moves)) if moves else 1.0
        index *= change
        want.append((batch, len(moves), sum(m > 1 for m in moves), sum(m < 1 for m in moves),
                     pytest.approx(change), pytest.approx(index)))
        prices = after
    got = log_jobs.price_index(spark, data_dir(scale)).orderBy("batch_id").collect()
    assert [tuple(r) for r in got] == want


def test_price_index_doubles_with_all_prices(spark, scratch):
    # made-up messages: joins, repeats, doubles, and a batch of another topic
    sent = [(1, "a", 2), (1, "b", 3), (2, "a", 2), (2, "c", 900), (3, "a", 4), (3, "b", 6), (3, "c", 1800), (4, "a", 0)]
    log = [(schemas.SHOP_TOPIC, b, i, json.dumps({"title": t, "price": p}).encode())
           for i, (b, t, p) in enumerate(sent)] + [("other", 5, 0, b"x")]
    messages = spark.createDataFrame(log, "topic string, batch_id long, offset long, value binary").selectExpr(
        "*", "0 AS partition", "timestamp'2026-01-01' AS timestamp", "cast(null AS binary) AS key")
    columns = [c for c in schemas.MESSAGE_LOG.fieldNames() if c in messages.columns]
    messages.select(*columns).write.parquet(f"{scratch}/message_log.parquet")
    got = log_jobs.price_index(spark, scratch).orderBy("batch_id").collect()
    assert [(r.books, r.up, r.down) for r in got] == [(0, 0, 0), (2, 0, 0), (3, 3, 0), (3, 0, 0), (3, 0, 0)]
    assert [r.price_index for r in got] == pytest.approx([100, 100, 200, 200, 200])


@pytest.fixture
def shops(spark, scratch):
    """Made-up crawls of two shops and a catalogue."""
    crawls = [
        page(1, 1, 200, {"old": 1, "x": 2}), page(1, 2, 404, {}),
        page(2, 1, 200, {"x": 5, "free": 0}), page(2, 2, 200, {"x": 6}), page(2, 3, 200, {}),
        page(3, 1, 200, {"x": 9}), page(3, 2, 500, {}),  # failed
        page(4, 1, 404, {}),  # complete, but nothing kept
        page(5, 1, 200, {"x": 4, "only": 7}, "b"), page(5, 2, 404, {}, "b"),
        page(6, 1, 200, {"x": 1}, "b"), page(6, 2, None, {}, "b"),  # broken off
    ]
    # the helper names a book after its crawl; here the same book keeps its title
    crawls = [(*p[:4], p[4].replace(f'{p[1]}">', ' ">'), p[5]) for p in crawls]
    spark.createDataFrame(crawls, schemas.SHOP_PAGES).write.parquet(f"{scratch}/shop_pages.parquet")
    books = [(1, "x", 3.0), (2, "old", 1.0), (3, "X", 1.0), (4, None, 1.0), (5, "x", 8.0), (6, "free", 0.0)]
    spark.createDataFrame(books, "doc_id long, title string, price double").selectExpr(
        "doc_id", "title", "price", "'yes' AS availability", "1 AS rating", "'c' AS category", "'s' AS source"
    ).write.parquet(f"{scratch}/shop_books.parquet")
    return scratch


def test_delisted_books(spark, shops):
    store = TableStore(spark, new_run_root(spark, "test-delisted"), shops)
    day = lambda n: datetime(2026, 1, n, 0, 1)
    assert {tuple(r) for r in catalog_jobs.mark_delisted_books(spark, shops, store).collect()} == {
        (1, "x", "listed", 2, day(5)), (5, "x", "listed", 2, day(5)), (2, "old", "delisted", 0, day(1)),
        (3, "X", "unseen", 0, None), (4, None, "unseen", 0, None), (6, "free", "listed", 1, day(2)),
    }
    active = store.read("active_shop_books", schemas.SHOP_BOOKS).collect()
    assert sorted(r.doc_id for r in active) == [1, 3, 4, 5, 6]
    assert store.read("shop_books", schemas.SHOP_BOOKS).count() == 6


def test_shop_offers(spark, shops):
    got = {tuple(r) for r in catalog_jobs.compare_shop_offers(spark, shops).collect()}
    assert got == {
        ("x", 2, 4.0, 6.0, "b.example", "unknown", 3.0), ("only", 1, 7.0, 7.0, "b.example", "unknown", None),
    }
