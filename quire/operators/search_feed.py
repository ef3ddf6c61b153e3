"""Extraction of API book messages from landed search responses.

A landed response is one search request for one subject: its HTTP status and
JSON body.  Successful responses (status below 400) whose body is a JSON
object with a ``docs`` array contribute one row per doc, in order.  Bodies
that are not JSON are quarantined instead of failing the job.

The body is parsed once per response; each doc's fields are then read by JSON
type, so a field of the wrong type becomes null rather than being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import jsonvalue as J
from quire.operators.ordering import with_position
from quire.session import cpu_partitions

DEFAULT_SUBJECTS = ["fiction", "science", "history", "fantasy", "mystery"]
DEFAULT_LIMIT = 50
MAX_SUBJECTS = 10

RESPONSE_COLUMNS = ["request_id", "run_id", "subject", "subject_pos"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Rows with the same request_id are identical copies; keep one.

    Responses are hashed on request_id into an explicit number of partitions
    (kept by adaptive execution), so the JSON parsing of the bodies that
    follows runs on every core."""
    return responses.repartition(cpu_partitions(responses), "request_id").distinct()


def _succeeded() -> F.Column:
    return F.col("status").isNotNull() & (F.col("status") < 400)


def parsed_bodies(responses: DataFrame) -> DataFrame:
    """Successful responses with their body parsed (``v``, null if not JSON)."""
    ok = distinct_responses(responses).filter(_succeeded())
    return ok.withColumn("v", J.parse(F.col("body")))


def docs_array() -> F.Column:
    """The ``docs`` array of a parsed body that is a JSON object, else null."""
    return F.when(J.is_object(F.col("v")), F.try_variant_get("v", "$.docs", "array<variant>"))


def api_search_scan(responses: DataFrame) -> DataFrame:
    """One row per doc of every successful response, with its position and
    raw fields (null when missing or of another JSON type)."""
    exploded = parsed_bodies(responses).select(
        *RESPONSE_COLUMNS, F.posexplode(docs_array()).alias("doc_pos", "doc")
    )
    with_fields = exploded.select(
        "*", *[J.field(F.col("doc"), n).alias(f"f_{n}") for n in ["title", "author_name",
                                                                  "first_publish_year",
                                                                  "subject", "key"]]
    )
    typed = with_fields.select(
        "*", *[J.type_name(F.col(f"f_{n}")).alias(f"t_{n}") for n in ["title", "author_name",
                                                                        "first_publish_year",
                                                                        "subject", "key"]]
    )
    return typed.select(
        *RESPONSE_COLUMNS,
        F.col("doc_pos").cast("int").alias("doc_pos"),
        J.string_value(F.col("f_title"), F.col("t_title")).alias("title"),
        J.string_array(F.col("f_author_name"), F.col("t_author_name")).alias("author_name"),
        J.integer_value(F.col("f_first_publish_year"), F.col("t_first_publish_year")).alias(
            "first_publish_year"
        ),
        J.string_array(F.col("f_subject"), F.col("t_subject")).alias("subject_list"),
        J.string_value(F.col("f_key"), F.col("t_key")).alias("key"),
    )


def search_quarantine(responses: DataFrame) -> DataFrame:
    """Successful responses whose body is not JSON, with the reason."""
    return parsed_bodies(responses).filter(F.col("v").isNull()).select(
        *RESPONSE_COLUMNS, "status", "body", F.lit("body is not JSON").alias("reason")
    )


def limit_per_subject(scan: DataFrame, n: int = DEFAULT_LIMIT) -> DataFrame:
    """At most ``n`` docs per response, as the search service's limit would
    return them; applied before any title check."""
    return scan.filter(F.col("doc_pos") < n)


def api_titled(scan: DataFrame) -> DataFrame:
    """Docs whose title is present and not empty (blank titles stay)."""
    return scan.filter(F.col("title").isNotNull() & (F.col("title") != ""))


def join_authors() -> F.Column:
    a = F.col("author_name")
    return F.when(F.size(a) > 0, F.array_join(a, ", "))


def cap_subjects(n: int = MAX_SUBJECTS) -> F.Column:
    return F.coalesce(F.slice(F.col("subject_list"), 1, n), F.array().cast("array<string>"))


def api_project(scan: DataFrame) -> DataFrame:
    """Raw docs as API message fields: authors joined, subjects capped at ten,
    year and work id renamed."""
    return scan.select(
        "request_id",
        "doc_pos",
        "title",
        join_authors().alias("author"),
        F.col("first_publish_year").alias("year"),
        cap_subjects().alias("subjects"),
        F.col("key").alias("ol_id"),
    )


MESSAGE_FIELDS = ["title", "author", "year", "subjects", "ol_id"]


def feed_messages(responses: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """API messages of the landed responses in no order: unnest, limit, drop
    untitled docs, project.  Keeps ``subject`` for selection by subject."""
    docs = api_titled(limit_per_subject(api_search_scan(responses), limit))
    return docs.select(
        "request_id", "run_id", "subject", "subject_pos", "doc_pos",
        "title",
        join_authors().alias("author"),
        F.col("first_publish_year").alias("year"),
        cap_subjects().alias("subjects"),
        F.col("key").alias("ol_id"),
    )


def extract_search_feed(responses: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``feed_messages`` with ``ord``, which numbers them by run, subject
    position, request and doc position."""
    return with_position(
        feed_messages(responses, limit), ["run_id", "subject_pos", "request_id", "doc_pos"], "ord"
    )


def union_batches(feed: DataFrame, subjects: list[str] | None = None) -> DataFrame:
    """Messages of the listed subjects (exact match; None or [] means the
    five default subjects), ordered by run, the subject's first position in
    the list, subject position, request and doc; ``ord`` numbers them."""
    subjects = list(subjects) if subjects else list(DEFAULT_SUBJECTS)
    listed = F.array_position(F.array(*[F.lit(s) for s in subjects]), F.col("subject"))
    chosen = feed.withColumn("_list_pos", listed).filter(F.col("_list_pos") > 0)
    ranked = with_position(
        chosen, ["run_id", "_list_pos", "subject_pos", "request_id", "doc_pos"], "ord"
    )
    return ranked.select(
        "ord", "run_id", "subject", "subject_pos", "request_id", "doc_pos", *MESSAGE_FIELDS
    )


def subject_doc_counts(responses: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per request: status, docs returned, docs within the limit, titled docs
    and titled docs without author."""
    requests = distinct_responses(responses)
    docs = requests.select(
        "request_id",
        F.when(_succeeded(), J.parse(F.col("body"))).alias("v"),
    ).select(
        "request_id", F.coalesce(F.size(docs_array()), F.lit(0)).cast("long").alias("docs")
    )
    titled = api_titled(limit_per_subject(api_search_scan(responses), limit))
    per_request = titled.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("titled"),
        F.count_if(join_authors().isNull()).alias("without_author"),
    )
    base = requests.select("request_id", "run_id", "subject", "subject_pos", "status")
    return (
        base.join(docs, "request_id")
        .join(per_request, "request_id", "left")
        .select(
            "request_id", "run_id", "subject", "subject_pos", "status", "docs",
            F.least(F.col("docs"), F.lit(limit)).cast("long").alias("within_limit"),
            F.coalesce("titled", F.lit(0)).cast("long").alias("titled"),
            F.coalesce("without_author", F.lit(0)).cast("long").alias("without_author"),
        )
    )
