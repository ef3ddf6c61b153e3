"""A catalogue rebuilt from landed data, and what changes between crawls."""

from __future__ import annotations

import json
import statistics
from datetime import datetime

import brute
import pyarrow.parquet as pq
import pytest

from quire import schemas
from quire.plans import  shop_jobs


def page(crawl: int, number: int, status: int | None, books: dict[str, float], host: str = "a"):
    """A made-up listing page with a card per book and price."""
    url = f"https://{host}.example/" + (f"catalogue/page-{number}.html" if number > 1 else "")
    cards = "".join(
        f'<article class="product_pod"><h3><a href="/{b}.html" title="{b}{crawl}">x</a></h3>'
        f'<p class="price_color">£{p}</p></article>' for b, p in books.items()
    )
    return crawl * 10 + number, crawl, url, status, cards, datetime(2026, 1, crawl, 0, number)


def test_changes_between_complete_crawls(spark, scratch):
    rows = [
        page(1, 1, 200, {"kept": 1, "dear": 2, "lost": 3}), page(1, 2, 404, {}),
        page(2, 1, 200, {"kept": 9}), page(2, 2, 500, {}),  # failed
        page(3, 1, 200, {"kept": 9}), page(3, 2, None, {}),  # broken off
        page(4, 1, 200, {"kept": 1, "dear": 7}), page(4, 2, 200, {"dear": 5, "fresh": 4}),
        page(4, 3, 200, {}),
        page(5, 1, 200, {"kept": 8}, "b"), page(5, 2, 404, {}, "b"),  # another shop's first
        page(6, 1, 404, {}),  # an empty shop
    ]
    spark.createDataFrame(rows, schemas.SHOP_PAGES).write.parquet(f"{scratch}/shop_pages.parquet")
    at = "https://a.example/{}.html".format
    assert {tuple(r) for r in shop_jobs.crawl_changes(spark, scratch).collect()} == {
        (4, 1, at("dear"), "repriced", "dear4", 2.0, 5.0),
        (4, 1, at("lost"), "gone", "lost1", 3.0, None),
        (4, 1, at("fresh"), "new", "fresh4", None, 4.0),
        (6, 4, at("kept"), "gone", "kept4", 1.0, None),
        (6, 4, at("dear"), "gone", "dear4", 5.0, None),
        (6, 4, at("fresh"), "gone", "fresh4", 4.0, None),
    }
