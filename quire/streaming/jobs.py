"""Structured Streaming consumers of the message log.

The log is read as a file stream from its earliest message.  Each micro-batch
goes through the same normalisers and upserts as the batch jobs, inside
``foreachBatch``; no streaming state is kept, so nothing grows with the
length of the log:

* copies of a message (same topic, partition and offset) are removed inside
  each micro-batch; copies that land in different micro-batches are harmless
  to upserts (the merge is idempotent) and are removed when a consumer or
  quarantine sink is read;
* consumer and quarantine sinks are written per micro-batch into
  ``query=<id>/epoch=<number>/attempt-<uuid>`` folders; a retried micro-batch whose
  epoch already committed is skipped.  Each checkpoint has an id of its own, so
  a fresh one starts a new folder; what both have read counts once;
* upsert sinks write the touched parts of the stored table after each
  micro-batch; the merge ignores records not newer than a row's last applied
  record, so a replayed micro-batch leaves the table unchanged;
* batches appended to the store are streamed by their entries in the list of committed
  ones, so what a failed append has left is never read;
* progress lives in the query's checkpoint: restarting with the same
  checkpoint resumes after the last committed micro-batch, and a fresh
  checkpoint replays the log from the start.

Streams run with ``availableNow`` triggers: they drain what is there and stop.
No watermark is used - late or replayed messages are never dropped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import decode, metrics
from quire.plans import load_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore
from quire.sources.tables import read_paths, table_path

LOG_FILE = "message_log.parquet"


def log_stream(
    spark: SparkSession, log_dir: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The log folder as a stream of messages.  ``glob`` picks the log's
    files in a folder shared with other tables."""
    reader = spark.readStream.schema(schemas.MESSAGE_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(log_dir)


class EpochSink:
    """Append-only output of a stream, one folder per micro-batch."""

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.root = f"{store.root}/{name}"

    def _complete_attempts(self, epoch_dir: str) -> list[str]:
        return [
            f"{epoch_dir}/{a}"
            for a in self.store.children(epoch_dir)
            if a.startswith("attempt-") and self.store.exists(f"{epoch_dir}/{a}/_SUCCESS")
        ]

    def write(self, df: DataFrame, query: str, epoch: int) -> None:
        epoch_dir = f"{self.root}/query={query}/epoch={epoch:012d}"
        if self._complete_attempts(epoch_dir):
            return
        df.write.parquet(f"{epoch_dir}/attempt-{uuid.uuid4().hex}")

    def read(self, schema) -> DataFrame:
        """Everything written so far, one row per message: the same message
        can reach two micro-batches as a copy, and copies are identical."""
        paths = []
        for query in self.store.children(self.root):
            for epoch in self.store.children(f"{self.root}/{query}"):
                attempts = sorted(self._complete_attempts(f"{self.root}/{query}/{epoch}"))
                if attempts:
                    paths.append(attempts[0])
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths).distinct()


def drain(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Run ``handle`` on every micro-batch of what is available now, then
    stop.  Progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


# -- consumers -------------------------------------------------------------------


class StreamRun:
    """Where one streaming job keeps its checkpoint and outputs."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore | None,
                 checkpoint: str | None, name: str):
        self.store = store or TableStore(spark, new_run_root(spark, name), tables_dir)
        self.checkpoint = checkpoint or f"{self.store.root}/_checkpoints/{name}"
        self.tables_dir = tables_dir

    @cached_property
    def query(self) -> str:
        """The id that Spark gave the checkpoint; known once the stream has started."""
        saved = self.store.spark.read.text(f"{self.checkpoint}/metadata", wholetext=True)
        return json.loads(saved.first()[0])["id"]


APPENDED = "_appended"  # folder of an appended batch, in place of its messages


def _source(spark: SparkSession, run: StreamRun, log_dir: str | None,
            files_per_batch: int | None) -> DataFrame:
    """The log of ``log_dir``, or the seed log and every batch appended to the store.

    An appended batch is one row with its folder; ``_messages`` reads it."""
    none = F.lit(None).cast("string").alias(APPENDED)
    if log_dir:
        return log_stream(spark, log_dir, None, files_per_batch).select("*", none)
    seed = table_path(run.tables_dir, "message_log")
    if run.store.is_folder(seed):
        first = log_stream(spark, seed, None, files_per_batch)
    else:
        first = log_stream(spark, run.tables_dir, LOG_FILE, files_per_batch)
    run.store.make_folder(run.store.committed_dir)
    reader = spark.readStream.option("wholetext", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.MESSAGE_LOG.fields]
    appended = reader.text(run.store.committed_dir).select(*fields, F.col("value").alias(APPENDED))
    return first.select("*", none).union(appended)


def _messages(batch: DataFrame) -> DataFrame:
    """The messages of a micro-batch from ``_source``."""
    folders = [r[0] for r in batch.where(F.col(APPENDED).isNotNull()).select(APPENDED).distinct().collect()]
    messages = batch.where(F.col(APPENDED).isNull()).drop(APPENDED)
    if folders:
        messages = messages.union(read_paths(batch.sparkSession, folders, schemas.MESSAGE_LOG))
    return messages


def consume_stream(
    spark: SparkSession,
    tables_dir: str,
    table: load_jobs.BookTable,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    log_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drain one topic through its normaliser; accepted records and rejects
    go to two epoch sinks.  Returns all accepted records so far."""
    run = StreamRun(spark, tables_dir, store, checkpoint, f"consume_{table.topic}")
    accepted_sink = EpochSink(run.store, f"stream_{table.topic}")
    rejected_sink = EpochSink(run.store, f"stream_quarantine_{table.topic}")
    columns = ["batch_id", "partition", "offset", *table.fields, "source"]

    def handle(batch: DataFrame, epoch: int) -> None:
        # The micro-batch feeds two sinks; keep it in memory for both writes.
        batch = _messages(batch).persist()
        try:
            messages = decode.topic_messages(batch, table.topic)
            normalized = table.normalize(messages)
            accepted_sink.write(decode.accepted(normalized, columns), run.query, epoch)
            rejected_sink.write(decode.rejects(normalized), run.query, epoch)
        finally:
            batch.unpersist()

    drain(_source(spark, run, log_dir, files_per_batch), handle, run.checkpoint)
    schema = schemas.API_FEED if table is load_jobs.API else schemas.SHOP_FEED
    return accepted_sink.read(schema)


def stream_consume_api(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Drain topic books_api as a stream through the API normaliser."""
    return consume_stream(spark, tables_dir, load_jobs.API, **kw)


def stream_consume_shop(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Drain topic books_scraping as a stream through the shop normaliser."""
    return consume_stream(spark, tables_dir, load_jobs.SHOP, **kw)


def stream_quarantine(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    log_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the quarantine of rejected messages of both topics as the log
    streams in.  Returns the quarantine so far."""
    run = StreamRun(spark, tables_dir, store, checkpoint, "quarantine")
    sink = EpochSink(run.store, "stream_quarantine")

    def handle(batch: DataFrame, epoch: int) -> None:
        # quarantine() removes copies inside the micro-batch.
        sink.write(decode.quarantine(_messages(batch)), run.query, epoch)

    drain(_source(spark, run, log_dir, files_per_batch), handle, run.checkpoint)
    return sink.read(decode.QUARANTINE_SCHEMA)


# -- upserts and metrics -----------------------------------------------------------------


def _upsert_batch(store: TableStore, table: load_jobs.BookTable, messages: DataFrame) -> None:
    """Upsert a micro-batch and remove the files of this run that it made obsolete."""
    own = messages.filter(F.col("topic") == table.topic)
    if not own.isEmpty():
        load_jobs.upsert_parts(table, store, own)
        store.drop_superseded(table.name)


def upsert_stream(
    spark: SparkSession,
    tables_dir: str,
    table: load_jobs.BookTable,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    log_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert one topic's stream into its stored table micro-batch by
    micro-batch; returns the current table."""
    run = StreamRun(spark, tables_dir, store, checkpoint, f"upsert_{table.name}")

    def handle(batch: DataFrame, epoch: int) -> None:
        _upsert_batch(run.store, table, _messages(batch))

    drain(_source(spark, run, log_dir, files_per_batch), handle, run.checkpoint)
    return run.store.read(table.name, table.schema)


def stream_upsert_shop(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Upsert the shop stream into the stored shop table."""
    return upsert_stream(spark, tables_dir, load_jobs.SHOP, **kw)


def stream_upsert_api(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Upsert the API stream into the stored API table."""
    return upsert_stream(spark, tables_dir, load_jobs.API, **kw)


def stream_metrics(
    spark: SparkSession,
    tables_dir: str,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    log_dir: str | None = None,
    files_per_batch: int | None = None,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Stream both topics into their tables and recompute the metrics
    snapshot after every micro-batch; returns the last snapshot."""
    run = StreamRun(spark, tables_dir, store, checkpoint, "metrics")

    def handle(batch: DataFrame, epoch: int) -> None:
        messages = _messages(batch)
        for table in (load_jobs.API, load_jobs.SHOP):
            _upsert_batch(run.store, table, messages)
        api, shop = (run.store.read(t.name, t.schema) for t in (load_jobs.API, load_jobs.SHOP))
        run_time = clock() if clock else None
        document = metrics.metrics_document(spark, api, shop, run_time)
        run.store.replace_document("metric_snapshots", document)

    drain(_source(spark, run, log_dir, files_per_batch), handle, run.checkpoint)
    return run.store.read_document("metric_snapshots", schemas.METRICS)
