"""Jobs that load the message log into the stored book tables.

A load reads the current version of a table and the whole retained log,
applies every accepted record with last-arrival-wins upserts, and writes the
result as a new table version (see ``quire.sources.store``).  Rejected
messages are written to the quarantine and the loader's counts to a
``load_counts`` table in the same store.

By default each call works in a new store folder below the session's
checkpoint folder, seeded from ``tables_dir``; pass ``store`` to load into a
long-lived catalogue instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.operators import decode, history, keys, upsert
from quire.session import cut_lineage, new_run_root, sized_partitions
from quire.sources.store import TableStore


PART_BYTES = 64 << 20  # of a split table's files, in one part


@dataclass(frozen=True)
class BookTable:
    """How one stored book table is fed from its topic."""

    name: str
    topic: str
    fields: list[str]
    source: str
    schema: T.StructType
    key_fn: object

    @property
    def stored_schema(self) -> T.StructType:
        """The table schema plus the position of the last applied record."""
        return T.StructType(
            self.schema.fields
            + [
                T.StructField("last_batch_id", T.LongType()),
                T.StructField("last_partition", T.IntegerType()),
                T.StructField("last_offset", T.LongType()),
            ]
        )

    def normalize(self, messages: DataFrame) -> DataFrame:
        if self.topic == schemas.SHOP_TOPIC:
            return decode.normalize_shop(messages)
        return decode.normalize_api(messages)

    def merge_key(self, partition: Column | None = None, offset: Column | None = None) -> Column:
        return self.key_fn(partition, offset)


SHOP = BookTable(
    "shop_books", schemas.SHOP_TOPIC, schemas.SHOP_FIELDS, schemas.SHOP_SOURCE,
    schemas.SHOP_BOOKS, keys.shop_merge_key,
)
API = BookTable(
    "api_books", schemas.API_TOPIC, schemas.API_FIELDS, schemas.API_SOURCE,
    schemas.API_BOOKS, keys.api_merge_key,
)

LOAD_COUNTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("matched", T.LongType()),
    T.StructField("modified", T.LongType()),
    T.StructField("upserted", T.LongType()),
    T.StructField("affected", T.LongType()),
])


def accepted_records(table: BookTable, log: DataFrame) -> DataFrame:
    normalized = table.normalize(decode.topic_messages(log, table.topic))
    columns = ["batch_id", "partition", "offset", *table.fields]
    return decode.accepted(normalized, columns)


def new_table(table: BookTable, stored: DataFrame, records: DataFrame) -> DataFrame:
    """The table after upserting ``records`` into ``stored`` (with
    bookkeeping columns)."""
    latest = upsert.latest_per_key(
        records, table.fields, table.merge_key(F.col("partition"), F.col("offset"))
    )
    return upsert.merge(stored, latest, table.fields, table.source, table.merge_key)


def upsert_parts(table: BookTable, store: TableStore, messages: DataFrame) -> None:
    """Upsert some messages into the stored table, writing only the parts that hold their keys.

    The first call splits the table.  A row's key never changes, so it stays in its part."""
    records = accepted_records(table, messages)
    latest = cut_lineage(upsert.latest_per_key(
        records, table.fields, table.merge_key(F.col("partition"), F.col("offset"))
    ))
    before = store.parts(table.name)
    stored = store.read(table.name, table.stored_schema)
    count = before.count if before else sized_partitions(stored, PART_BYTES)
    part = lambda key: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    if before:
        touched = [r[0] for r in latest.select(part(F.col("merge_key"))).distinct().collect()]
        if not touched:
            return
        stored = store.read_parts(table.name, table.stored_schema, before, touched)
    result = upsert.merge(
        stored, latest, table.fields, table.source, table.merge_key, before.last_id if before else None
    )
    own = part(table.merge_key(F.col("last_partition"), F.col("last_offset")))
    store.write_parts(table.name, result.withColumn("part", own), "part", count, before)


def counts(table: BookTable, stored: DataFrame, records: DataFrame) -> DataFrame:
    """The loader's matched / modified / upserted counts for ``records``."""
    out = upsert.load_counts(stored, records, table.fields, table.merge_key)
    return out.select(F.lit(table.name).alias("table_name"), *out.columns)


def load(spark: SparkSession, table: BookTable, store: TableStore) -> DataFrame:
    """Upsert the whole log of the store into ``table``; write the new
    version, its quarantine and counts; return the new table."""
    log = store.read_log()
    stored = store.read(table.name, table.stored_schema)
    # Decoded once, kept for the three outputs below; a lost block is simply
    # decoded again.
    normalized = table.normalize(decode.topic_messages(log, table.topic)).persist()
    try:
        records = decode.accepted(normalized, ["batch_id", "partition", "offset", *table.fields])
        store.write(f"quarantine_{table.topic}", decode.rejects(normalized))
        store.write(f"load_counts_{table.name}", counts(table, stored, records))
        written = store.write(table.name, new_table(table, stored, records))
    finally:
        normalized.unpersist()
    return written.select(*table.schema.fieldNames())


def _store(spark: SparkSession, tables_dir: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, new_run_root(spark, "load"), tables_dir)


def load_shop_books(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Upsert every accepted shop record of the log into the shop table, keyed
    by exact title, last arrival winning; returns the new table."""
    return load(spark, SHOP, _store(spark, tables_dir, store))


def load_api_books(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Upsert every accepted API record of the log into the API table, keyed
    by work id, else title and author; returns the new table."""
    return load(spark, API, _store(spark, tables_dir, store))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loading the whole log matches, modifies and inserts rows of each
    stored table, counted record by record in arrival order."""
    store = TableStore(spark, new_run_root(spark, "counts"), tables_dir)
    log = store.read_log()
    parts = []
    for table in (SHOP, API):
        stored = store.read(table.name, table.stored_schema)
        parts.append(counts(table, stored, accepted_records(table, log)))
    return parts[0].unionByName(parts[1])


def _effects(table: BookTable, without: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of ``table`` that a batch adds to or changes in the table loaded ``without`` it;
    ``latest`` holds the batch's last record of each key."""
    own_key = table.merge_key(F.col("last_partition"), F.col("last_offset"))
    position = F.struct("last_batch_id", "last_partition", "last_offset")
    before = (
        without.select(own_key.alias("merge_key"), "doc_id",
                       F.struct(*table.fields, position.alias("position")).alias("before"))
        .where("merge_key is not null")
        .groupBy("merge_key").agg(F.min_by("before", "doc_id").alias("before"))
    )
    differs = [
        F.when(~F.col(f).eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in sorted(table.fields)
    ]
    added = F.col("before").isNull()
    # A later batch has the last word on a key.
    decides = F.col("before.position.last_batch_id").isNull() | (position > F.col("before.position"))
    return (
        latest.join(before, "merge_key", "left")
        .where(added | decides)
        .select(
            F.lit(table.name).alias("table_name"),
            *keys.key_columns(table.topic == schemas.API_TOPIC),
            F.when(added, "added").otherwise("changed").alias("effect"),
            F.when(added, F.array().cast("array<string>"))
            .otherwise(F.array_compact(F.array(*differs))).alias("fields"),
        )
        .where((F.col("effect") == "added") | (F.size("fields") > 0))
    )


def undo_batch(
    spark: SparkSession, tables_dir: str, batch_id: int | None = None, store: TableStore | None = None
) -> DataFrame:
    """Rebuild both tables as if a batch (the last one by default) had never been published,
    and list every row that it had added or changed.

    The tables are loaded anew from what the store started with and the rest of the log,
    which is written as ``log_without_batch``; the log itself stays as it is."""
    store = _store(spark, tables_dir, store)
    log = store.read_log()
    if batch_id is None:
        batch_id = log.agg(F.max("batch_id")).first()[0]
    undone = F.col("batch_id").eqNullSafe(F.lit(batch_id))
    store.write("log_without_batch", log.where(~undone))
    effects = []
    for table in (SHOP, API):
        records = cut_lineage(accepted_records(table, log))
        without = store.write(
            table.name, new_table(table, store.read_seed(table.name, table.stored_schema), records.where(~undone))
        )
        latest = upsert.latest_per_key(
            records.where(undone), table.fields, table.merge_key(F.col("partition"), F.col("offset"))
        )
        effects.append(_effects(table, without, latest))
    return effects[0].unionByName(effects[1])


# -- replaying the log batch by batch -------------------------------------------


def _history_inputs(spark: SparkSession, tables_dir: str):
    store = TableStore(spark, new_run_root(spark, "history"), tables_dir)
    log = store.read_log()
    batches = history.batch_index(log)
    parts = {}
    for table in (API, SHOP):
        stored = store.read(table.name, table.stored_schema)
        parts[table.name] = (stored, accepted_records(table, log))
    return batches, parts


def daily_table_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of both stored tables after each daily batch of the log, and the
    rows each batch added, as loading the log up to that batch would leave
    them."""
    batches, parts = _history_inputs(spark, tables_dir)
    api = history.table_growth(batches, *parts["api_books"], API.merge_key, "api")
    shop = history.table_growth(batches, *parts["shop_books"], SHOP.merge_key, "shop")
    return api.join(shop.drop("idx"), "batch_id").select(
        "batch_id", "api_rows", "shop_rows", "api_new", "shop_new"
    )


def daily_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline metrics the tables would have had after each daily batch:
    counts, shop price statistics and rating counts."""
    batches, parts = _history_inputs(spark, tables_dir)
    batch_count = batches.count()
    api = history.table_growth(batches, *parts["api_books"], API.merge_key, "api")
    shop = history.metrics_history(
        batches, batch_count, *parts["shop_books"], SHOP.merge_key, ["price", "rating"]
    )
    return api.join(shop, "batch_id").select(
        "batch_id",
        F.col("api_rows").alias("books_api"),
        F.col("rows").alias("books_scraped"),
        "avg_price", "max_price", "min_price", "price_count",
        "rated_1", "rated_2", "rated_3", "rated_4", "rated_5",
    )
