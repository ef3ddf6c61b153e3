"""Properties of the upsert and the reports on generated inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire import schemas
from quire.operators import metrics, reports, upsert
from quire.plans import load_jobs

# Made-up shop records: few titles (so keys repeat), some missing titles.
titles = st.sampled_from(["a", "b", "B", "c", None])
records_strategy = st.lists(
    st.tuples(titles, st.sampled_from([0.0, 1.5, 2.0, -3.0]), st.integers(0, 7)),
    min_size=1, max_size=25,
)

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _records(spark, rows, batch_of=lambda i: 1):
    data = [(batch_of(i), i % 3, i, t, p, "In stock", r, "poetry")
            for i, (t, p, r) in enumerate(rows)]
    return spark.createDataFrame(
        data, "batch_id long, partition int, offset long, title string, price double, "
              "availability string, rating int, category string")


def _stored(spark):
    data = [(1, "a", 9.0, "In stock", 1, "poetry", schemas.SHOP_SOURCE),
            (2, "a", 8.0, "In stock", 2, "poetry", schemas.SHOP_SOURCE),
            (3, None, 7.0, "In stock", 3, "", schemas.SHOP_SOURCE)]
    return upsert.with_bookkeeping(spark.createDataFrame(data, schemas.SHOP_BOOKS))


def _table(df):
    cols = ["doc_id", *schemas.SHOP_FIELDS]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@SLOW
@given(rows=records_strategy, cut=st.integers(0, 25))
def test_any_split_into_batches_gives_the_same_table(spark, rows, cut):
    table = load_jobs.SHOP
    cut = min(cut, len(rows))
    everything = _records(spark, rows, batch_of=lambda i: 1 if i < cut else 2)
    once = load_jobs.new_table(table, _stored(spark), everything)
    first = load_jobs.new_table(table, _stored(spark), everything.filter("batch_id = 1"))
    first = spark.createDataFrame(first.collect(), first.schema)
    twice = load_jobs.new_table(table, first, everything.filter("batch_id = 2"))
    assert _table(once) == _table(twice)
    again = load_jobs.new_table(table, spark.createDataFrame(once.collect(), once.schema),
                                everything)
    assert _table(again) == _table(once)


@SLOW
@given(rows=records_strategy)
def test_report_laws(spark, rows):
    shop = load_jobs.new_table(load_jobs.SHOP, _stored(spark), _records(spark, rows))
    shop = spark.createDataFrame(shop.collect(), shop.schema)
    api = spark.createDataFrame([(1, "a", "x", None, [], None, "openlibrary"),
                                 (2, "a", None, None, [], None, "openlibrary")],
                                schemas.API_BOOKS)
    total = shop.count()
    assert sum(r["books"] for r in metrics.category_counts(shop).collect()) == total
    assert sum(r["books"] for r in reports.price_histogram(shop).collect()) == total
    enriched = reports.enriched_catalog(shop, api).collect()
    assert len(enriched) == total
    assert all(r["author"] == "-" for r in enriched if r["title"] == "a")
    shares = [r["share"] for r in reports.rating_share(shop).collect()]
    assert sum(shares) == pytest.approx(1.0)
