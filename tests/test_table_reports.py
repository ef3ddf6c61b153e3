"""Reports over the stored tables agree with their SQL and with results worked out by hand."""

from __future__ import annotations

import pytest
from sqlcheck import assert_same

from quire import schemas
from quire.plans import table_jobs as tj

CASES = [
    (tj.totals, tj.TOTALS_SQL, False),
    (tj.price_stats, tj.PRICE_STATS_SQL, False),
    (tj.ratings_distribution, tj.RATINGS_DISTRIBUTION_SQL, False),
    (tj.category_counts, tj.CATEGORY_COUNTS_SQL, False),
    (tj.category_price_stats, tj.CATEGORY_PRICE_STATS_SQL, False),
    (tj.top_by_price, tj.TOP_BY_PRICE_SQL, False),
    (tj.top_by_rating, tj.TOP_BY_RATING_SQL, False),
    (tj.top_price_chart, tj.TOP_PRICE_CHART_SQL, False),
    (tj.top_rating_chart, tj.TOP_RATING_CHART_SQL, False),
    (tj.price_histogram, tj.PRICE_HISTOGRAM_SQL, False),
    (tj.category_frequency, tj.CATEGORY_FREQUENCY_SQL, False),
    (tj.rating_share, tj.RATING_SHARE_SQL, False),
    (tj.distinct_categories, tj.DISTINCT_CATEGORIES_SQL, False),
    (tj.enriched_catalog, tj.ENRICHED_CATALOG_SQL, False),
    (tj.catalog_search, tj.CATALOG_SEARCH_SQL, False),
    (tj.feed_overlap, tj.FEED_OVERLAP_SQL, False),
    (tj.kpis, tj.KPIS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, ordered, scale):
    from datadirs import data_dir

    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql, ordered)


@pytest.fixture(scope="module")
def bookshop(spark, tmp_path_factory):
    """A made-up catalogue, small enough to work out every report by hand."""
    folder = str(tmp_path_factory.mktemp("bookshop"))
    shop = [
        (1, "Sea", 10.0, "yes", 5, "fiction", "s"),
        (2, "sea", 40.0, "yes", 3, "Fiction", "s"),
        (3, None, 0.0, "yes", 0, None, "s"),
        (4, "Sea", 25.0, "yes", 5, "", "s"),
        (5, "Fog", None, "yes", 7, "unknown", "s"),
        (6, "Fog lantern", 10.0, "yes", None, "fiction", "s"),
    ]
    authors = [("Sea", "Ann"), ("Sea", "Van Bo"), (None, "Nob"), ("Fog lantern", "Vanna"), ("Lost", None), ("Fog", None)]
    api = [(i, title, author, None, [], None, "a") for i, (title, author) in enumerate(authors, 1)]
    spark.createDataFrame(shop, schemas.SHOP_BOOKS).write.parquet(f"{folder}/shop_books.parquet")
    spark.createDataFrame(api, schemas.API_BOOKS).write.parquet(f"{folder}/api_books.parquet")
    return folder


BY_HAND = {
    tj.totals: [(6, 6)],
    tj.price_stats: [(17.0, 40.0, 0.0, 5)],
    tj.ratings_distribution: [("1", 0), ("2", 0), ("3", 1), ("4", 0), ("5", 2)],
    tj.category_counts: [("Fiction", 1), ("fiction", 2), ("unknown", 3)],
    tj.category_price_stats: [
        ("Fiction", 1, 40.0, 40.0, 40.0), ("fiction", 2, 10.0, 10.0, 10.0), ("unknown", 3, 12.5, 0.0, 25.0),
    ],
    tj.category_frequency: [(1, "fiction", 2), (2, "", 1), (3, "Fiction", 1), (4, "unknown", 1)],
    tj.rating_share: [(0, 1, 0.2), (3, 1, 0.2), (5, 2, 0.4), (7, 1, 0.2)],
    tj.distinct_categories: [(1, ""), (2, "Fiction"), (3, "fiction"), (4, "unknown")],
    tj.top_by_price: [
        (1, "sea", 40.0, 3, "Fiction"), (2, "Sea", 25.0, 5, ""), (3, "Sea", 10.0, 5, "fiction"),
        (4, "Fog lantern", 10.0, None, "fiction"), (5, None, 0.0, 0, None),
    ],
    tj.top_by_rating: [
        (1, "Fog", None, 7, "unknown"), (2, "Sea", 10.0, 5, "fiction"), (3, "Sea", 25.0, 5, ""),
        (4, "sea", 40.0, 3, "Fiction"), (5, None, 0.0, 0, None),
    ],
    tj.feed_overlap: [(6, 5, 4, 1)],
    tj.kpis: [(6, 6, "£0.00", "£0.00", None)],
}


@pytest.mark.parametrize("job", BY_HAND, ids=lambda job: job.__name__)
def test_report_worked_out_by_hand(spark, bookshop, job):
    assert sorted(map(tuple, job(spark, bookshop).collect())) == BY_HAND[job]


def test_catalogue_and_charts_worked_out_by_hand(spark, bookshop):
    authors = {r.doc_id: r.author for r in tj.enriched_catalog(spark, bookshop).collect()}
    assert authors == {1: "Van Bo", 2: "-", 3: "Nob", 4: "Van Bo", 5: "-", 6: "Vanna"}
    assert [r.doc_id for r in tj.catalog_search(spark, bookshop).collect()] == [6]
    found = tj.catalog_search(spark, bookshop, "SEA|lantern", "", "(todas)").collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 4, 6]
    bins = tj.price_histogram(spark, bookshop).orderBy("bin").collect()
    assert {r.bin: r.books for r in bins if r.books} == {1: 1, 8: 2, 19: 1, 30: 1}
    assert len(bins) == 30 and bins[7].bin_lo == pytest.approx(28 / 3)
    chart = tj.top_price_chart(spark, bookshop).orderBy("chart_pos").collect()
    assert [(r.chart_pos, r.price) for r in chart] == [(1, 0.0), (2, 10.0), (3, 10.0), (4, 25.0), (5, 40.0)]
    chart = tj.top_rating_chart(spark, bookshop).orderBy("chart_pos").collect()
    assert [(r.chart_pos, r.rating) for r in chart] == [(1, 0), (2, 3), (3, 5), (4, 5), (5, 7)]
