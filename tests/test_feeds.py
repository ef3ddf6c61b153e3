"""Search and shop extraction equal plain-Python walks of the landed data."""

from __future__ import annotations

import re
from datetime import datetime

import brute
import pyarrow.parquet as pq
import pytest
from datadirs import data_dir

from quire import schemas
from quire.operators import shop_feed
from quire.plans import search_jobs, shop_jobs


def _strings(x):
    return x if isinstance(x, list) and all(isinstance(s, str) for s in x) else None


def expected_search_feed(tables):
    rows = pq.read_table(f"{tables}/search_responses.parquet").to_pylist()
    responses = {}
    for r in rows:
        responses.setdefault(r["request_id"], r)
    out = []
    for rid, r in responses.items():
        if r["status"] is None or r["status"] >= 400 or r["body"] is None:
            continue
        try:
            body = brute.strict_loads(r["body"].encode("utf-8"))
        except brute.Reject:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("docs"), list):
            continue
        for pos, doc in enumerate(body["docs"][:50]):
            doc = doc if isinstance(doc, dict) else {}
            title = doc.get("title") if isinstance(doc.get("title"), str) else None
            if not title:
                continue
            authors = _strings(doc.get("author_name"))
            year = doc.get("first_publish_year")
            ok_year = isinstance(year, int) and not isinstance(year, bool) and -2**31 <= year < 2**31
            key = doc.get("key") if isinstance(doc.get("key"), str) else None
            out.append(dict(request_id=rid, run_id=r["run_id"], subject_pos=r["subject_pos"],
                            doc_pos=pos, title=title, author=", ".join(authors) if authors else None,
                            year=year if ok_year else None,
                            subjects=(_strings(doc.get("subject")) or [])[:10], ol_id=key))
    out.sort(key=lambda e: (e["run_id"], e["subject_pos"], e["request_id"], e["doc_pos"]))
    for i, e in enumerate(out):
        e["ord"] = i + 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_feed_matches_walk(spark, scale):
    tables = data_dir(scale)
    want = expected_search_feed(tables)
    got = sorted((r.asDict() for r in search_jobs.extract_search_feed(spark, tables).collect()),
                 key=lambda r: r["ord"])
    assert got == [{k: e[k] for k in got[0]} for e in want] if got else not want


def test_subject_doc_counts_laws(spark):
    rows = search_jobs.subject_doc_counts(spark, data_dir("sf0.01")).collect()
    assert rows and all(r["titled"] <= r["within_limit"] <= r["docs"] for r in rows)
    assert all(r["without_author"] <= r["titled"] for r in rows)


WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def _listing_number(url, host):
    if url == f"https://{host}/":
        return 1
    m = re.match(r"^https://" + re.escape(host) + r"/catalogue/page-([0-9]+)\.html$", url)
    if m and int(m.group(1)) >= 2 and url == f"https://{host}/catalogue/page-{int(m.group(1))}.html":
        return int(m.group(1))
    return None


def _price(text):
    kept = "".join(ch for ch in text or "" if ch in "0123456789.")
    try:
        return float(kept)
    except ValueError:
        return 0.0


def _pages(spark, specs):
    """Made-up crawl 1 of host s.example: (page_num, status, cards)."""
    card = ('<article class="product_pod"><h3><a href="b/index.html" title="B">B</a></h3>'
            '<p class="price_color">£1.00</p></article>')
    rows = []
    for i, (n, status, cards) in enumerate(specs):
        url = "https://s.example/" if n == 1 else f"https://s.example/catalogue/page-{n}.html"
        html = card * cards if status is not None else None
        rows.append((i, 1, url, status, html, datetime(2026, 1, 1, 0, 0, i)))
    return spark.createDataFrame(rows, schemas.SHOP_PAGES)


@pytest.mark.parametrize(
    "specs,kept,failed",
    [
        ([(1, 200, 2), (2, 200, 1), (3, 404, 0), (4, 200, 1)], [1, 2], False),
        ([(1, 200, 1), (2, 200, 0), (3, 500, 0)], [1], False),
        ([(1, 200, 1), (2, 500, 0)], [], True),
        ([(1, 200, 1), (3, 200, 1)], [1], False),
        ([(1, 200, 1), (3, 500, 1)], [1], False),
        ([(2, 200, 1), (3, 200, 1)], [], False),
        ([(1, 200, 1), (2, 200, 1), (4, 200, 1), (5, 404, 0), (2147483647, 404, 0)], [1, 2], False),
        ([(1, 200, 1), (2, 200, 1)], [1, 2], False),
    ],
)
def test_crawl_cutoff_rules(spark, specs, kept, failed):
    crawl = shop_jobs.Crawl.of(_pages(spark, specs))
    assert sorted(r["page_num"] for r in crawl.kept.collect()) == kept
    assert [r["failed"] for r in crawl.outcomes.collect()] == [failed]


def test_a_stray_page_number_changes_no_other_crawl(spark, scratch, sf001):
    """A made-up 404 for the highest possible page number, landed in one of the crawls."""
    pages = spark.read.parquet(f"{sf001}/shop_pages.parquet")
    hit = pages.where("url like 'https://%/'").orderBy("crawl_id").first()
    stray = {"page_id": 10**9, "status": 404, "html": None, "url": hit.url + "catalogue/page-2147483647.html"}
    row = spark.createDataFrame([{**hit.asDict(), **stray}], pages.schema)
    pages.union(row).write.parquet(f"{scratch}/shop_pages.parquet")
    for job in (shop_jobs.scrape_shop_feed, shop_jobs.crawl_report, shop_jobs.crawl_cutoff):
        others = lambda tables: sorted(
            tuple(r) for r in job(spark, tables).where(f"crawl_id != {hit.crawl_id}").collect()
        )
        assert others(scratch) == others(sf001) != []
    capped = shop_jobs.page_frontier(spark, scratch, max_pages=150_000)
    own = capped.where(f"crawl_id = {hit.crawl_id}")
    assert own.count() == own.select("page_num").distinct().count() == 150_000
    assert own.agg({"page_num": "max"}).first()[0] == 150_000


def test_page_cap(spark):
    crawl = shop_jobs.Crawl.of(_pages(spark, [(1, 200, 1), (2, 200, 1), (3, 500, 1)]), max_pages=2)
    assert sorted(r["page_num"] for r in crawl.kept.collect()) == [1, 2]
    assert [r["failed"] for r in crawl.outcomes.collect()] == [False]


def test_price_and_rating_parsing(spark):
    df = spark.createDataFrame(
        [("£51.77", ["star-rating", "Three"]), ("Â£51.77", ["Two", "Five"]),
         ("-1,234.50", ["three"]), ("1.2.3", []), ("free", None)],
        "t string, c array<string>")
    rows = df.select(shop_feed.parse_price(df.t).alias("p"),
                     shop_feed.parse_rating(df.c).alias("r")).collect()
    assert [(r["p"], r["r"]) for r in rows] == [
        (51.77, 3), (51.77, 2), (1234.5, 0), (0.0, 0), (0.0, 0)
    ]
