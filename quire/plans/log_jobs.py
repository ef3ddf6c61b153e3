"""Jobs over the message log alone.

Every function takes the session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import decode, history, keys, upsert
from quire.operators.ordering import with_group_first, with_position, with_previous
from quire.session import cut_lineage, new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_table

SHOP_LATEST_COLUMNS = [
    *schemas.SHOP_FIELDS, "records",
    "first_batch_id", "first_partition", "first_offset",
    "last_batch_id", "last_partition", "last_offset",
]
API_LATEST_COLUMNS = [
    "key_kind", *schemas.API_FIELDS, "records",
    "first_batch_id", "first_partition", "first_offset",
    "last_batch_id", "last_partition", "last_offset",
]


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_log")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the log from the earliest, decoded to JSON text, with
    the JSON type of its value ('invalid' / 'missing' when it has none)."""
    return decode.topic_scan(read_log(spark, tables_dir))


def consume_feed(
    spark: SparkSession, tables_dir: str, topic: str, store: TableStore | None = None
) -> DataFrame:
    """Read ``topic`` from its earliest message, normalise it, write the
    accepted records and the quarantine to ``store`` (by default a new folder
    below the checkpoint folder) and return the accepted records as written.

    The topic is decoded once: the normalised frame is kept for the two
    writes and released after them."""
    store = store or TableStore(spark, new_run_root(spark, "consume"), tables_dir)
    normalizer, columns = (
        (decode.normalize_api, decode.API_COLUMNS) if topic == schemas.API_TOPIC
        else (decode.normalize_shop, decode.SHOP_COLUMNS)
    )
    normalized = decode.topic_messages(store.read_log(), topic).transform(normalizer).persist()
    try:
        store.write(f"quarantine_{topic}", decode.rejects(normalized))
        return store.write(f"consumed_{topic}", decode.accepted(normalized, columns))
    finally:
        normalized.unpersist()


def consume_api_feed(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Accepted, normalised API records of the whole log; rejects go to the
    quarantine."""
    return consume_feed(spark, tables_dir, schemas.API_TOPIC, store)


def consume_shop_feed(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Accepted, normalised shop records of the whole log; rejects go to the
    quarantine."""
    return consume_feed(spark, tables_dir, schemas.SHOP_TOPIC, store)


def quarantine_rejects(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rejected messages of both topics with position, raw text and reason,
    written as the ``quarantine`` table of ``store`` (by default a new folder
    below the checkpoint folder) and returned as written."""
    store = store or TableStore(spark, new_run_root(spark, "quarantine"), tables_dir)
    return store.write("quarantine", decode.quarantine(store.read_log()))


def upsert_key_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert key of each accepted shop record: its title, or none."""
    return keys.with_shop_key(decode.consume_shop(read_log(spark, tables_dir)))


def upsert_key_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert key of each accepted API record: work id, else title and
    author, else none."""
    return keys.with_api_key(decode.consume_api(read_log(spark, tables_dir)))


def shop_latest(records: DataFrame) -> DataFrame:
    latest = upsert.latest_per_key(
        records, schemas.SHOP_FIELDS, keys.shop_merge_key(F.col("partition"), F.col("offset"))
    )
    return latest.select(*SHOP_LATEST_COLUMNS)


def api_latest(records: DataFrame) -> DataFrame:
    latest = upsert.latest_per_key(
        records, schemas.API_FIELDS, keys.api_merge_key(F.col("partition"), F.col("offset"))
    )
    return latest.withColumn("key_kind", keys.api_key_kind()).select(*API_LATEST_COLUMNS)


def latest_per_key_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted shop records collapsed to one row per title (keyless
    records stay single): last values, first and last positions, count."""
    return shop_latest(decode.consume_shop(read_log(spark, tables_dir)))


def latest_per_key_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted API records collapsed to one row per upsert key."""
    return api_latest(decode.consume_api(read_log(spark, tables_dir)))


def log_top_by_price(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most expensive books of the cleaned, deduplicated shop log:
    ties go to the earlier first arrival."""
    latest = latest_per_key_shop(spark, tables_dir)
    order = [
        F.col("price").desc(),
        F.col("first_batch_id").asc(),
        F.col("first_partition").asc(),
        F.col("first_offset").asc(),
    ]
    top = latest.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "title", "price", "rating", "category",
    )


# -- log audits ------------------------------------------------------------------


def log_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stored more than once (retried appends), with their copies."""
    log = read_log(spark, tables_dir)
    return (
        log.groupBy("topic", "partition", "offset")
        .agg(F.first("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose bytes repeat an earlier message of the same topic, with
    the position of the earliest one.

    Identical bytes form a group that may hold a large share of the log (a
    hot book re-sent again and again), so each message gets its group's first
    position through range slices rather than a join on the group alone.  Only
    a digest of the bytes is shuffled."""
    msgs = decode.distinct_messages(read_log(spark, tables_dir)).filter(
        F.col("value").isNotNull()
    ).select("topic", "partition", "offset", "batch_id", F.sha2("value", 256).alias("digest"))
    seq = ["batch_id", "partition", "offset"]
    marked = with_group_first(msgs, ["topic", "digest"], seq, name="first")
    return marked.filter(F.struct(*seq) > F.col("first")).select(
        "topic", "partition", "offset", "batch_id",
        F.col("first.batch_id").alias("first_batch_id"),
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def key_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records per upsert key and topic: hot keys and re-sends."""
    log = read_log(spark, tables_dir)
    shop = keys.with_shop_key(decode.consume_shop(log)).select(
        F.lit(schemas.SHOP_TOPIC).alias("topic"), "key_kind",
        F.col("key_title").alias("key_1"), F.lit(None).cast("string").alias("key_2"), "batch_id",
    )
    api = keys.with_api_key(decode.consume_api(log)).select(
        F.lit(schemas.API_TOPIC).alias("topic"), "key_kind",
        F.coalesce("key_ol_id", "key_title").alias("key_1"), F.col("key_author").alias("key_2"),
        "batch_id",
    )
    both = shop.unionByName(api)
    # Two-step count of distinct batches: (key, batch) pairs first, so a hot
    # key never funnels all its records into one task.  Keyless records form
    # one group per topic: they count towards the topic's total only.
    per_batch = both.groupBy("topic", "key_kind", "key_1", "key_2", "batch_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # Written once: the totals and the ranks both read it.
    per_key = cut_lineage(per_batch.groupBy("topic", "key_kind", "key_1", "key_2").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    ))
    # One row per topic: broadcasting it is bounded by the number of topics.
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_accepted"))
    shared = (
        per_key.filter(F.col("key_kind") != "none")
        .join(F.broadcast(totals), "topic")
        .withColumn("share", F.col("records") / F.col("_accepted"))
    )
    ranked = with_position(
        shared,
        [F.col("records").desc(), F.col("key_kind").asc_nulls_first(),
         F.col("key_1").asc_nulls_first(), F.col("key_2").asc_nulls_first()],
        "rank",
        group=["topic"],
    )
    return ranked.select(
        "topic", "key_kind", "key_1", "key_2",
        F.col("records").cast("long").alias("records"), "batches",
        "first_batch_id", "last_batch_id", "share", "rank",
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, accepted and rejected records per topic and batch."""
    both = decode.normalize_both(read_log(spark, tables_dir))
    return both.groupBy("topic", "batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price change of a shop title over the log, in arrival order; a
    title's first record always appears, with a null previous price."""
    records = decode.consume_shop(read_log(spark, tables_dir)).filter(F.col("title").isNotNull())
    records = records.select("title", "batch_id", "partition", "offset", "price")
    prev = with_previous(records, ["title"], ["batch_id", "partition", "offset"], ["price"])
    changed = prev.filter(
        F.col("previous").isNull() | ~F.col("price").eqNullSafe(F.col("previous.price"))
    )
    return changed.select(
        "title", "batch_id", "partition", "offset", "price",
        F.col("previous.price").alias("previous_price"),
    )


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, how the prices of books already known moved, and the index that results."""
    log = read_log(spark, tables_dir)
    return history.price_index(log.select("batch_id").distinct(), decode.consume_shop(log))


# -- the same results in SQL over the tables (DuckDB dialect) ------------------

LOG_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", min(batch_id) AS batch_id, count(*)::BIGINT AS copies
FROM message_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""
