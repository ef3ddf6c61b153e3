"""Streams equal their batch jobs, also across stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from datadirs import data_dir

from quire.plans import load_jobs, log_jobs
from quire.session import new_run_root
from quire.sources.store import TableStore
from quire.streaming import jobs as streams


def _split_log(tables: str, folder: str, parts: int) -> list[str]:
    """Write the log as ``parts`` files ordered by batch, returning their
    paths; the files are moved into the stream folder one group at a time."""
    table = pq.read_table(os.path.join(tables, "message_log.parquet"))
    batches = sorted(set(table.column("batch_id").to_pylist()))
    step = max(1, len(batches) // parts)
    paths = []
    for i in range(0, len(batches), step):
        chosen = set(batches[i:i + step])
        mask = [b in chosen for b in table.column("batch_id").to_pylist()]
        part = table.filter(mask)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _rows(df, *key):
    """Rows as tuples, sorted by the columns at positions ``key``."""
    return sorted(
        (tuple(r) for r in df.collect()), key=lambda r: tuple(str(r[i]) for i in key)
    )


@pytest.fixture
def staged(scratch):
    """A staging folder with the split log and an empty stream folder."""
    staging = os.path.join(scratch, "staging")
    live = os.path.join(scratch, "live")
    os.makedirs(staging)
    os.makedirs(live)
    return staging, live


def _release(paths, live):
    for p in paths:
        os.link(p, os.path.join(live, os.path.basename(p)))


def test_stream_consume_resumes_without_loss_or_repeat(spark, staged):
    tables = data_dir("sf0.01")
    staging, live = staged
    paths = _split_log(tables, staging, 6)
    store = TableStore(spark, new_run_root(spark, "stream-test"), tables)
    checkpoint = f"{store.root}/_checkpoints/consume"
    _release(paths[:3], live)
    first = streams.stream_consume_shop(
        spark, tables, store=store, checkpoint=checkpoint, log_dir=live, files_per_batch=1
    ).count()
    _release(paths[3:], live)
    final = streams.stream_consume_shop(
        spark, tables, store=store, checkpoint=checkpoint, log_dir=live, files_per_batch=2
    )
    batch = log_jobs.consume_shop_feed(spark, tables)
    assert 0 < first < batch.count()
    assert _rows(final, 1, 2) == _rows(batch, 1, 2)


def test_stream_upsert_equals_batch_load(spark, staged):
    tables = data_dir("sf0.01")
    staging, live = staged
    paths = _split_log(tables, staging, 5)
    _release(paths, live)
    store = TableStore(spark, new_run_root(spark, "stream-upsert"), tables)
    streamed = streams.stream_upsert_api(
        spark, tables, store=store, log_dir=live, files_per_batch=2
    )
    batch = load_jobs.load_api_books(spark, tables)
    assert _rows(streamed, 0) == _rows(batch, 0)


def test_stream_quarantine_equals_batch(spark, staged):
    tables = data_dir("odd")
    staging, live = staged
    _release(_split_log(tables, staging, 4), live)
    streamed = streams.stream_quarantine(spark, tables, log_dir=live, files_per_batch=1)
    batch = log_jobs.quarantine_rejects(spark, tables)
    cols = ["topic", "partition", "offset", "batch_id", "raw"]
    assert _rows(streamed.select(*cols), 0, 1, 2) == _rows(batch.select(*cols), 0, 1, 2)


def test_stream_metrics_ends_at_batch_metrics(spark, staged):
    from datetime import datetime, timezone

    from quire.operators import metrics

    tables = data_dir("sf0.01")
    staging, live = staged
    _release(_split_log(tables, staging, 3), live)
    at = datetime(2026, 6, 1, tzinfo=timezone.utc)
    (streamed,) = streams.stream_metrics(
        spark, tables, log_dir=live, files_per_batch=1, clock=lambda: at
    ).collect()
    api = load_jobs.load_api_books(spark, tables)
    shop = load_jobs.load_shop_books(spark, tables)
    (batch,) = metrics.metrics_document(spark, api, shop, at).collect()
    assert streamed.asDict(recursive=True) == batch.asDict(recursive=True)


def _shop_messages(spark, titles, batch_id):
    """Made-up shop messages, one per title."""
    from datetime import datetime

    from quire import schemas

    value = '{{"title": "{}", "price": {}, "rating": 1, "availability": "x", "category": "y"}}'
    rows = [(schemas.SHOP_TOPIC, 0, batch_id * 1000 + i, batch_id, datetime(2026, 1, 1),
             value.format(t, batch_id).encode()) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, batch_id long, "
                                       "timestamp timestamp, value binary").select(*schemas.MESSAGE_LOG.fieldNames())


def test_an_upsert_writes_only_the_parts_it_touches(spark, scratch):
    books = [f"book {i}" for i in range(200)]
    _shop_messages(spark, books, 1).write.parquet(f"{scratch}/message_log.parquet")
    store = TableStore(spark, new_run_root(spark, "parts-test"), scratch)
    assert streams.stream_upsert_shop(spark, scratch, store=store).count() == 200
    before = store.parts("shop_books")
    assert len(before.paths) > 4
    store.append_log(_shop_messages(spark, ["book 7", "a new one"], 2), 2)
    table = {r.title: (r.doc_id, r.price) for r in streams.stream_upsert_shop(spark, scratch, store=store).collect()}
    after = store.parts("shop_books")
    changed = [k for k in after.paths if after.paths[k] != before.paths.get(k)]
    assert 1 <= len(changed) <= 2
    assert table["a new one"] == (201, 2.0) and table["book 7"][1] == 2.0 and table["book 8"][1] == 1.0
    # of this run only what the table still needs is left
    kept = {p.split("/")[0] for p in after.paths.values()}
    assert {c for c in store.children(f"{store.root}/shop_books") if c.startswith("parts-")} == kept
    assert len([c for c in store.children(f"{store.root}/shop_books") if c.startswith("s0")]) == 1


def test_a_failed_append_is_read_by_neither_stream_nor_batch(spark, scratch):
    _shop_messages(spark, ["one"], 1).write.parquet(f"{scratch}/message_log.parquet")
    store = TableStore(spark, new_run_root(spark, "append-test"), scratch)
    # what an append leaves that fails after writing its files
    lost = f"{store.root}/message_log/batch-{2:012d}/attempt-{'0' * 32}"
    _shop_messages(spark, ["lost"], 2).write.parquet(lost)
    read = lambda: sorted(r.title for r in streams.stream_consume_shop(spark, scratch, store=store).collect())
    assert read() == ["one"] and store.read_log().count() == 1
    store.append_log(_shop_messages(spark, ["two", "three"], 2), 2)
    assert read() == ["one", "three", "two"] and store.read_log().count() == 3
    with pytest.raises(ValueError):
        store.append_log(_shop_messages(spark, ["again"], 2), 2)


def test_one_snapshot_remains(spark, scratch):
    store = TableStore(spark, new_run_root(spark, "snapshot-test"), scratch)
    from quire.plans import table_jobs

    first = table_jobs.compute_metrics(spark, scratch, store=store)
    second = table_jobs.compute_metrics(spark, scratch, store=store)
    assert len(store.children(f"{store.root}/metric_snapshots")) == 1
    assert first.count() == 1  # still readable
    assert table_jobs.snapshot_read(spark, scratch, store=store).collect() == second.collect()
