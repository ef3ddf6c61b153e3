"""Jobs across both feeds equal plain-Python walks over the same tables."""

from __future__ import annotations

import collections
import statistics
from types import SimpleNamespace

import brute
import pyarrow.parquet as pq
import pytest
from datadirs import data_dir

from quire.plans import catalog_jobs, load_jobs, table_jobs
from quire.session import checkpoint_dir, new_run_root, sized_partitions
from quire.sources.store import TableStore

SMALL = data_dir("sf0.001")
FEEDS = {
    "api": (load_jobs.API, brute.normalize_api, brute.api_key),
    "shop": (load_jobs.SHOP, brute.normalize_shop, brute.shop_key),
}


def rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def seq(r) -> tuple:
    return r["batch_id"], r["partition"], r["offset"]


def accepted(log: list[dict], feed: str) -> list[dict]:
    table, normalizer, _ = FEEDS[feed]
    return sorted(brute.consume(log, table.topic, normalizer)[0], key=seq)


def test_fill_shop_gaps(spark):
    gaps = {"price": (0.0,), "availability": ("unknown", ""), "rating": (0,), "category": ("unknown", "")}
    records, stored = accepted(rows(SMALL, "message_log"), "shop"), rows(SMALL, "shop_books")
    table = load_jobs.SHOP
    loaded, _ = brute.upsert(stored, records, table.fields, brute.shop_key, table.source)
    known = collections.defaultdict(dict)
    for r in sorted(stored, key=lambda r: -r["doc_id"]) + records:
        if r["title"] is not None:
            for f in gaps:
                if "offset" not in r:  # the stored row with the lowest id is the one updated
                    known[r["title"]].pop(f, None)
                if r[f] is not None and r[f] not in gaps[f]:
                    known[r["title"]][f] = r[f]
    updated, taken = {r["title"] for r in records if r["title"] is not None}, set()
    want = {}
    for r in loaded:
        filled = []
        if r["title"] in updated - taken:
            taken.add(r["title"])
            filled = sorted(f for f in gaps if r[f] in gaps[f] and f in known[r["title"]])
            r.update({f: known[r["title"]][f] for f in filled})
        want[r["doc_id"]] = ({f: r[f] for f in table.fields}, filled)
    assert any(filled for _, filled in want.values())
    got = catalog_jobs.fill_shop_gaps(spark, SMALL).collect()
    assert {r["doc_id"]: ({f: r[f] for f in table.fields}, r["filled"]) for r in got} == want


def test_compacted_log_keeps_what_decides_the_tables(spark):
    tables = data_dir("odd")
    log = rows(tables, "message_log")
    want = {(r["topic"], r["partition"], r["offset"]) for r in log
            if r["topic"] not in [t.topic for t, _, _ in FEEDS.values()]}
    for feed, (table, _, key) in FEEDS.items():
        last = {key(r) or seq(r): r for r in accepted(log, feed)}
        want |= {(table.topic, r["partition"], r["offset"]) for r in last.values()}
    got = catalog_jobs.compact_log(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r["topic"], r["partition"], r["offset"]) for r in got} == want


def test_stale_replays(spark):
    tables = data_dir("odd")
    log = rows(tables, "message_log")
    want = {r["batch_id"]: collections.Counter() for r in log}
    for feed, (table, _, key) in FEEDS.items():
        values = {(r["partition"], r["offset"]): r["value"] for r in log if r["topic"] == table.topic}
        first, previous = {}, {}
        for r in accepted(log, feed):
            began = first.setdefault(values[r["partition"], r["offset"]], seq(r))
            if began < seq(r):
                want[r["batch_id"]][f"{feed}_resent"] += 1
                before = previous.get(key(r)) if key(r) else None
                if before and before[1] > began and any(r[f] != before[0][f] for f in table.fields):
                    want[r["batch_id"]][f"{feed}_stale"] += 1
            previous[key(r)] = r, began
    got = catalog_jobs.stale_replays_by_batch(spark, tables).collect()
    assert len(got) == len(want)
    assert sum(r["api_stale"] + r["shop_stale"] for r in got)
    for r in got:
        for column in ("api_resent", "api_stale", "shop_resent", "shop_stale"):
            assert r[column] == want[r["batch_id"]][column], (r, column)


def test_content_digest_is_short_and_equal_for_equal_fields(spark):
    rows = [("a" * 900, 0.0, ["x"]), ("a" * 900, -0.0, ["x"]), (None, 0.0, None), ("", 0.0, None),
            (None, None, []), (None, None, [None]), (None, None, ["null"]), (None, float("nan"), None)]
    books = spark.createDataFrame(rows, "title string, price double, subjects array<string>")
    digest = catalog_jobs.content_digest(books.columns, books.schema)
    found = [bytes(r[0]) for r in books.select(digest).collect()]
    assert {len(d) for d in found} == {32}
    assert found[0] == found[1] and len(set(found)) == len(rows) - 1


def test_price_by_subject(spark):
    subjects = {r["title"]: r["subjects"] for r in sorted(rows(SMALL, "api_books"), key=lambda r: r["doc_id"])}
    books = collections.defaultdict(list)
    for r in rows(SMALL, "shop_books"):
        for s in set(subjects.get(r["title"], []) if r["title"] is not None else []):
            books[s].append(r)
    got = {r["subject"]: r for r in catalog_jobs.price_by_subject(spark, SMALL).collect()}
    assert got.keys() == books.keys()
    for subject, members in books.items():
        prices = [r["price"] for r in members if r["price"]]
        ratings = [r["rating"] for r in members if r["rating"]]
        r = got[subject]
        assert (r["books"], r["priced"], r["rated"]) == (len(members), len(prices), len(ratings))
        assert r["avg_price"] == (pytest.approx(statistics.mean(prices)) if prices else None)
        assert r["median_price"] == (pytest.approx(statistics.median(prices)) if prices else None)
        assert r["avg_rating"] == (pytest.approx(statistics.mean(ratings)) if ratings else None)


def test_author_candidates(spark):
    tables = data_dir("odd")
    fold = lambda title: " ".join(title.split()).lower()
    works = collections.defaultdict(collections.Counter)
    exact = {}
    for r in sorted(rows(tables, "api_books"), key=lambda r: r["doc_id"]):
        if r["title"] is not None:
            exact[r["title"]] = r["author"]
            if r["author"] is not None:
                works[fold(r["title"])][r["author"]] += 1
    want = collections.Counter()
    for r in rows(tables, "shop_books"):
        found = works.get(fold(r["title"]), {}) if r["title"] is not None else {}
        for author, n in found.items():
            chosen = (exact.get(r["title"]) or "-") == author
            want[r["doc_id"], r["title"], author, n, len(found), chosen] += 1
    assert collections.Counter(map(tuple, catalog_jobs.author_candidates(spark, tables).collect())) == want


def test_reports_show_what_was_loaded(spark):
    store = TableStore(spark, new_run_root(spark, "test-live"), SMALL)
    panels = catalog_jobs.live_dashboard(spark, SMALL, store).collect()
    by_panel = collections.defaultdict(dict)
    for r in panels:
        by_panel[r["panel"]][r["pos"]] = (r["label"], r["number"])
    loaded = store.read("shop_books", load_jobs.SHOP.schema).collect()
    assert len(loaded) > len(rows(SMALL, "shop_books"))
    assert by_panel["kpis"][2] == ("books_scraped", len(loaded))
    assert sum(n for _, n in by_panel["price_histogram"].values()) == len(loaded)
    ratings = collections.Counter(r["rating"] for r in loaded)
    assert [by_panel["ratings"][i] for i in range(1, len(ratings) + 1)] == [
        (str(k), ratings[k]) for k in sorted(ratings)
    ]
    top = sorted(loaded, key=lambda r: (-r["price"], r["doc_id"]))[:10]
    assert [by_panel["top_price"][i] for i in range(1, 11)] == [(r["title"], r["price"]) for r in top]
    kpis = table_jobs.kpis(spark, SMALL, store).first()
    assert kpis["books_scraped"] == len(loaded)
    assert table_jobs.snapshot_read(spark, SMALL, store).first()["totals"]["books_scraped"] == len(loaded)
    assert table_jobs.kpis(spark, SMALL).first()["books_scraped"] < len(loaded)


def test_partitions_grow_with_the_input(spark):
    log = spark.read.parquet(f"{SMALL}/message_log.parquet")
    assert sized_partitions(log) == 8
    assert sized_partitions(log, 1_000) > sized_partitions(log, 2_000) > 8


def test_cluster_needs_a_shared_checkpoint_folder():
    conf = SimpleNamespace(get=lambda name, default: default)
    context = SimpleNamespace(
        master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context))
