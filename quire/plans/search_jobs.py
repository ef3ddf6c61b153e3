"""Jobs that turn landed search responses into API book messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import search_feed as S
from quire.session import new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_table

FEED_COLUMNS = [
    "request_id", "run_id", "subject_pos", "doc_pos", "ord",
    "title", "author", "year", "subjects", "ol_id",
]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses")


def api_search_scan(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Every doc of every successful landed search response, with its raw
    fields.  Bodies that are not JSON are written to the
    ``search_quarantine`` table of ``store``."""
    store = store or TableStore(spark, new_run_root(spark, "scan"), tables_dir)
    responses = _responses(spark, tables_dir)
    store.write("search_quarantine", S.search_quarantine(responses))
    return S.api_search_scan(responses)


def limit_per_subject(spark: SparkSession, tables_dir: str, n: int = S.DEFAULT_LIMIT) -> DataFrame:
    """At most ``n`` docs per response, before any title check."""
    return S.limit_per_subject(S.api_search_scan(_responses(spark, tables_dir)), n)


def api_titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docs within the limit whose title is present and non-empty."""
    return S.api_titled(limit_per_subject(spark, tables_dir))


def api_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned doc mapped to the API message fields (no filtering)."""
    return S.api_project(S.api_search_scan(_responses(spark, tables_dir)))


def extract_search_feed(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Ordered API book messages of all landed responses.  Bodies that are
    not JSON are written to the ``search_quarantine`` table of ``store``
    (by default a new folder below the checkpoint folder)."""
    store = store or TableStore(spark, new_run_root(spark, "extract"), tables_dir)
    responses = _responses(spark, tables_dir)
    store.write("search_quarantine", S.search_quarantine(responses))
    return S.extract_search_feed(responses).select(*FEED_COLUMNS)


def union_batches(
    spark: SparkSession, tables_dir: str, subjects: list[str] | None = None
) -> DataFrame:
    """API messages of the listed subjects (default: the five standard ones)
    in list order within each run, duplicates kept."""
    return S.union_batches(S.feed_messages(_responses(spark, tables_dir)), subjects)


def subject_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search request: status and doc counts at each extraction step."""
    return S.subject_doc_counts(_responses(spark, tables_dir))


def search_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose body is not JSON, kept aside with a reason
    rather than failing the extraction."""
    return S.search_quarantine(_responses(spark, tables_dir))
