"""Raw search docs, per-request counts and category miss reasons equal
plain-Python walks of the landed data."""

from __future__ import annotations

import brute
import pyarrow as pa
import pyarrow.parquet as pq
from datadirs import data_dir
from pyspark.sql.types import StructType
from test_feeds import _strings
from quire.operators import shop_feed
from quire.plans import search_jobs


def _responses(tables):
    out = {}
    for r in pq.read_table(f"{tables}/search_responses.parquet").to_pylist():
        out.setdefault(r["request_id"], r)
    return out


def _docs(r):
    if r["status"] is None or r["status"] >= 400 or r["body"] is None:
        return None
    try:
        body = brute.strict_loads(r["body"].encode("utf-8"))
    except brute.Reject:
        return None
    if not isinstance(body, dict) or not isinstance(body.get("docs"), list):
        return None
    return body["docs"]


def test_api_search_scan_raw_fields(spark):
    tables = data_dir("odd")
    want = {}
    for rid, r in _responses(tables).items():
        for pos, doc in enumerate(_docs(r) or []):
            doc = doc if isinstance(doc, dict) else {}
            year = doc.get("first_publish_year")
            ok_year = isinstance(year, int) and not isinstance(year, bool) and -2**31 <= year < 2**31
            want[(rid, pos)] = (
                doc.get("title") if isinstance(doc.get("title"), str) else None,
                _strings(doc.get("author_name")),
                year if ok_year else None,
                _strings(doc.get("subject")),
                doc.get("key") if isinstance(doc.get("key"), str) else None,
            )
    got = {(r["request_id"], r["doc_pos"]): (r["title"], r["author_name"], r["first_publish_year"],
                                             r["subject_list"], r["key"])
           for r in search_jobs.api_search_scan(spark, tables).collect()}
    assert got == want


def test_subject_doc_counts(spark):
    tables = data_dir("odd")
    want = {}
    for rid, r in _responses(tables).items():
        docs = _docs(r)
        n = len(docs) if docs is not None else 0
        titled = [d for d in (docs or [])[:50]
                  if isinstance(d, dict) and isinstance(d.get("title"), str) and d["title"] != ""]
        no_author = sum(1 for d in titled if not _strings(d.get("author_name")))
        want[rid] = (r["status"], n, min(n, 50), len(titled), no_author)
    got = {r["request_id"]: (r["status"], r["docs"], r["within_limit"], r["titled"],
                             r["without_author"])
           for r in search_jobs.subject_doc_counts(spark, tables).collect()}
    assert got == want


def test_rows_are_handed_on_after_a_few_pages():
    read = []

    def rows_of(page, html):
        read.append(page)
        return [(page, len(html), None)] * 20

    schema = StructType.fromDDL("page long, links int, third_link string")
    pages = pa.RecordBatch.from_pydict({"page": list(range(1000)), "html": ["<p>"] * 1000})
    batches = shop_feed.page_reader(rows_of, schema)(iter([pages]))
    first = next(batches)
    assert len(read) == shop_feed.PAGES_AT_ONCE and first.num_rows == 20 * len(read)
    assert first.num_rows + sum(b.num_rows for b in batches) == 20_000 and read == list(range(1000))


def test_page_bodies_are_spread_over_every_core(spark):
    pages = spark.createDataFrame([(1, f"p{i}", "<p>") for i in range(50)], "crawl_id long, url string, html string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bodies = shop_feed.page_bodies(pages, pages.select("crawl_id", "url"))
        assert bodies.rdd.getNumPartitions() == shop_feed.cpu_partitions(pages)
        assert bodies.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
