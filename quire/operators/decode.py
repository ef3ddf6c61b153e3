"""Decoding and normalising the message log.

The log holds keyless JSON messages on two topics.  A message is one distinct
``(topic, partition, offset)``; repeated rows are copies left by retried
appends.  Each topic has a normaliser that turns a message into a typed
record or rejects it with a reason.  Rejected messages are never fatal: they
go to the quarantine, so that accepted plus rejected always covers every
message.

All steps are narrow column expressions (no shuffle) except the copy removal,
which is one hash exchange on the message position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.functions import jsonvalue as J
from quire.session import cpu_partitions

POSITION_KEY = ["topic", "partition", "offset"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message.

    Rows with the same topic, partition and offset are copies, identical in
    every column, so a whole-row ``distinct`` removes them; it plans as a hash
    aggregate (keeping one of several differing rows per position would need
    a sort aggregate over the value bytes instead).  The rows are first hashed
    on their position into an explicit number of partitions, which satisfies
    the ``distinct`` without a second exchange and which adaptive execution
    does not coalesce: the JSON decoding that follows is CPU-bound, so it is
    spread over every core however few files the log has.
    """
    return log.repartition(cpu_partitions(log), *POSITION_KEY).distinct()


def barrier(df: DataFrame) -> DataFrame:
    """Stop filters from being pushed into ``df``'s projections.

    Filtering normalised rows on a derived column (the reject reason) would
    otherwise be pushed below the projections with every alias inlined, which
    re-evaluates the JSON parse and type checks many times per row.  A
    generator is a boundary the optimizer does not push such filters through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _parsed(messages: DataFrame) -> DataFrame:
    """Adds ``text`` (valid UTF-8 or null) and ``v`` (strict JSON or null).

    Each is its own projection so that the parse runs once per message.
    """
    with_text = messages.withColumn("text", J.decode_utf8(F.col("value")))
    return with_text.withColumn("v", J.parse(F.col("text")))


def topic_scan(log: DataFrame) -> DataFrame:
    """Every message of every topic with its value as JSON text and the JSON
    type of the top-level value ('invalid' when it does not decode, 'missing'
    for a null value)."""
    parsed = _parsed(distinct_messages(log))
    kind = (
        F.when(F.col("value").isNull(), F.lit("missing"))
        .when(F.col("v").isNull(), F.lit("invalid"))
        .otherwise(J.kind(F.col("v")))
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "batch_id",
        "timestamp",
        F.when(F.col("v").isNotNull(), F.col("text")).alias("json"),
        kind.alias("kind"),
    )


def _fields(parsed: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``f_<name>`` (the member as VARIANT), then ``t_<name>`` (its JSON type name),
    ``s_<name>`` (its string value) and ``e_<name>`` (whether it is falsy) for each field,
    plus ``t`` for the whole value.

    Kept as separate projections: the optimizer does not inline non-trivial
    expressions into later projections that reference them several times, so
    each is derived once per message.  The barriers cut the generated code into methods
    that are short enough for the JVM to compile."""
    with_fields = parsed.select(
        "*",
        J.type_name(F.col("v")).alias("t"),
        *[J.field(F.col("v"), name).alias(f"f_{name}") for name in names],
    )
    typed = with_fields.select(
        "*", *[J.type_name(F.col(f"f_{name}")).alias(f"t_{name}") for name in names]
    )
    texts = typed.select(
        "*", *[J.string_value(*_of(name, "ft")).alias(f"s_{name}") for name in names]
    )
    return barrier(
        barrier(texts).select("*", *[J.is_falsy(*_of(name, "fts")).alias(f"e_{name}") for name in names])
    )


def _of(name: str, parts: str) -> list[Column]:
    """The columns of a field whose first letters are ``parts``."""
    return [F.col(f"{part}_{name}") for part in parts]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for ok, reason in checks:
        out = F.when(~ok, F.lit(reason)) if out is None else out.when(~ok, F.lit(reason))
    return out


def _envelope_reason() -> Column:
    """Why a message is not a JSON object, or null when it is one."""
    return (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.col("text").isNull(), F.lit("not valid UTF-8"))
        .when(F.col("v").isNull(), F.lit("not strict JSON"))
        .when(~F.col("t").startswith("OBJECT"), F.lit("not a JSON object"))
    )


def normalize_api(messages: DataFrame) -> DataFrame:
    """Normalise API messages, keeping rejects with ``reject_reason``.

    title, author: falsy -> null; strings trimmed, blank -> null; other types
    reject.  year: see ``strict_year``.  subjects: an array of strings, else
    [].  ol_id: a string as is (untrimmed), else null.
    """
    typed = _fields(_parsed(messages), schemas.API_FIELDS)
    year_v, year_t, year_s, year_falsy = _of("year", "ftse")
    staged = typed.select(
        "*",
        J.number_as_int(year_v, year_t).alias("year_number"),
        J.integer_text(year_s).alias("year_text"),
    )
    title, title_ok = J.text_or_null(*_of("title", "tse"))
    author, author_ok = J.text_or_null(*_of("author", "tse"))
    year, year_ok = J.strict_year(year_t, year_falsy, F.col("year_number"), F.col("year_text"))
    subjects = F.coalesce(J.string_array(*_of("subjects", "ft")), F.array().cast("array<string>"))
    record = _first_failure(
        [(title_ok, "title is not text"), (author_ok, "author is not text"),
         (year_ok, "year is not an integer")]
    )
    return barrier(staged.select(
        "topic", "batch_id", "partition", "offset", "value",
        title.alias("title"),
        author.alias("author"),
        year.alias("year"),
        subjects.alias("subjects"),
        F.col("s_ol_id").alias("ol_id"),
        F.lit(schemas.API_SOURCE).alias("source"),
        F.coalesce(_envelope_reason(), record).alias("reject_reason"),
    ))


def normalize_shop(messages: DataFrame) -> DataFrame:
    """Normalise shop messages, keeping rejects with ``reject_reason``.

    title: as for API messages.  price: lenient, 0.0 fallback.  rating:
    lenient, 0 fallback, out of 32-bit range rejects.  availability and
    category: falsy -> 'unknown', strings trimmed (category lower-cased), other
    types reject.
    """
    typed = _fields(_parsed(messages), schemas.SHOP_FIELDS)
    rating_v, rating_t, rating_s = _of("rating", "fts")
    staged = typed.select(
        "*",
        J.price_number(*_of("price", "fts")).alias("price_number"),
        J.number_as_int(rating_v, rating_t).alias("rating_number"),
        J.is_integer_text(rating_s).alias("rating_is_text"),
        J.integer_text(rating_s).alias("rating_text"),
    )
    title, title_ok = J.text_or_null(*_of("title", "tse"))
    rating, rating_ok = J.lenient_rating(
        rating_v, rating_t, F.col("rating_number"), F.col("rating_is_text"), F.col("rating_text")
    )
    availability, availability_ok = J.text_or_unknown(*_of("availability", "tse"))
    category, category_ok = J.text_or_unknown(*_of("category", "tse"))
    record = _first_failure(
        [(title_ok, "title is not text"), (rating_ok, "rating out of range"),
         (availability_ok, "availability is not text"), (category_ok, "category is not text")]
    )
    return barrier(staged.select(
        "topic", "batch_id", "partition", "offset", "value",
        title.alias("title"),
        J.lenient_price(F.col("price_number")).alias("price"),
        availability.alias("availability"),
        rating.alias("rating"),
        F.lower(category).alias("category"),
        F.lit(schemas.SHOP_SOURCE).alias("source"),
        F.coalesce(_envelope_reason(), record).alias("reject_reason"),
    ))


API_COLUMNS = ["batch_id", "partition", "offset", *schemas.API_FIELDS, "source"]
SHOP_COLUMNS = ["batch_id", "partition", "offset", *schemas.SHOP_FIELDS, "source"]


def topic_messages(log: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of one topic, read from the earliest offset."""
    return distinct_messages(log.filter(F.col("topic") == topic))


def accepted(normalized: DataFrame, columns: list[str]) -> DataFrame:
    return normalized.filter(F.col("reject_reason").isNull()).select(*columns)


def consume_topic(
    log: DataFrame,
    topic: str,
    transform,
    columns: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``transform`` to every message of ``topic`` and split the result.

    ``transform`` maps a frame of messages (the log's columns) to a frame
    that keeps ``topic``, ``partition``, ``offset``, ``batch_id`` and
    ``value`` and adds ``reject_reason``: null for an accepted record, a short
    text otherwise.  Returns (accepted records, quarantine rows).  Works on
    batch and streaming frames alike.
    """
    normalized = topic_messages(log, topic).transform(transform)
    kept = normalized.filter(F.col("reject_reason").isNull())
    if columns is not None:
        kept = kept.select(*columns)
    return kept, rejects(normalized)


def consume_api(log: DataFrame) -> DataFrame:
    """Accepted API records of the whole log."""
    return consume_topic(log, schemas.API_TOPIC, normalize_api, API_COLUMNS)[0]


def consume_shop(log: DataFrame) -> DataFrame:
    """Accepted shop records of the whole log."""
    return consume_topic(log, schemas.SHOP_TOPIC, normalize_shop, SHOP_COLUMNS)[0]


def rejects(normalized: DataFrame) -> DataFrame:
    """Quarantine rows of one normalised topic: position, the value as text
    (invalid bytes replaced by U+FFFD) and the reason."""
    return normalized.filter(F.col("reject_reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "batch_id",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
        F.col("reject_reason").alias("reason"),
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Every rejected message of both topics.  Messages of other topics are
    ignored."""
    api = rejects(normalize_api(topic_messages(log, schemas.API_TOPIC)))
    shop = rejects(normalize_shop(topic_messages(log, schemas.SHOP_TOPIC)))
    return api.unionByName(shop)


def normalize_both(log: DataFrame) -> DataFrame:
    """Both topics normalised into one frame with a common shape.

    Used where accepted and rejected counts of both topics are needed in one
    pass (audits).  Record fields are dropped; only position, topic and the
    reject reason remain.
    """
    msgs = distinct_messages(
        log.filter(F.col("topic").isin(schemas.API_TOPIC, schemas.SHOP_TOPIC))
    )
    cols = ["topic", "batch_id", "partition", "offset", "reject_reason"]
    api = normalize_api(msgs.filter(F.col("topic") == schemas.API_TOPIC)).select(*cols)
    shop = normalize_shop(msgs.filter(F.col("topic") == schemas.SHOP_TOPIC)).select(*cols)
    return api.unionByName(shop)


__all__ = [
    "distinct_messages", "topic_scan", "normalize_api", "normalize_shop", "consume_api",
    "consume_topic",
    "consume_shop", "quarantine", "rejects", "accepted", "topic_messages", "normalize_both",
    "API_COLUMNS", "SHOP_COLUMNS",
]
