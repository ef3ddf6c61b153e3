"""Log audits equal plain-Python counts over the log."""

from __future__ import annotations

import collections

import brute
import pyarrow.parquet as pq
import pytest
from datadirs import data_dir

from quire import schemas
from quire.plans import log_jobs


@pytest.fixture(scope="module")
def odd_log():
    return pq.read_table(f"{data_dir('odd')}/message_log.parquet").to_pylist()


def _seq(r):
    return (r["batch_id"], r["partition"], r["offset"])


def test_log_duplicates(spark, odd_log):
    copies = collections.Counter((r["topic"], r["partition"], r["offset"]) for r in odd_log)
    want = {k: n for k, n in copies.items() if n > 1}
    got = {(r["topic"], r["partition"], r["offset"]): r["copies"]
           for r in log_jobs.log_duplicates(spark, data_dir("odd")).collect()}
    assert got == want


def test_replay_audit(spark, odd_log):
    messages = {}
    for r in odd_log:
        messages.setdefault((r["topic"], r["partition"], r["offset"]), r)
    first = {}
    for r in sorted(messages.values(), key=_seq):
        if r["value"] is not None:
            first.setdefault((r["topic"], r["value"]), r)
    want = {(r["topic"], r["partition"], r["offset"]): _seq(first[(r["topic"], r["value"])])
            for r in messages.values()
            if r["value"] is not None and first[(r["topic"], r["value"])] is not r}
    got = {(r["topic"], r["partition"], r["offset"]):
           (r["first_batch_id"], r["first_partition"], r["first_offset"])
           for r in log_jobs.replay_audit(spark, data_dir("odd")).collect()}
    assert got == want


def test_key_version_counts(spark, odd_log):
    shop, _ = brute.consume(odd_log, schemas.SHOP_TOPIC, brute.normalize_shop)
    api, _ = brute.consume(odd_log, schemas.API_TOPIC, brute.normalize_api)
    want = {}
    for topic, records, key_fn in ((schemas.SHOP_TOPIC, shop, brute.shop_key),
                                   (schemas.API_TOPIC, api, brute.api_key)):
        groups = collections.defaultdict(list)
        for r in records:
            k = key_fn(r)
            if k is not None:
                groups[k].append(r["batch_id"])
        ranked = sorted(groups.items(), key=lambda kv: (
            -len(kv[1]), kv[0][0], kv[0][1], kv[0][2] if len(kv[0]) > 2 else ""))
        for rank, (k, batches) in enumerate(ranked, 1):
            want[(topic, k[0], k[1], k[2] if len(k) > 2 else None)] = (
                len(batches), len(set(batches)), min(batches), max(batches),
                round(len(batches) / len(records), 12), rank)
    got = {(r["topic"], r["key_kind"], r["key_1"], r["key_2"]):
           (r["records"], r["batches"], r["first_batch_id"], r["last_batch_id"],
            round(r["share"], 12), r["rank"])
           for r in log_jobs.key_version_counts(spark, data_dir("odd")).collect()}
    assert got == want


def test_price_history(spark, odd_log):
    shop, _ = brute.consume(odd_log, schemas.SHOP_TOPIC, brute.normalize_shop)
    last, want = {}, {}
    for r in sorted(shop, key=_seq):
        if r["title"] is None:
            continue
        if r["title"] not in last or last[r["title"]] != r["price"]:
            want[(r["partition"], r["offset"])] = (r["title"], r["price"], last.get(r["title"]))
        last[r["title"]] = r["price"]
    got = {(r["partition"], r["offset"]): (r["title"], r["price"], r["previous_price"])
           for r in log_jobs.price_history(spark, data_dir("odd")).collect()}
    assert got == want


def test_latest_per_key_shop(spark, odd_log):
    shop, _ = brute.consume(odd_log, schemas.SHOP_TOPIC, brute.normalize_shop)
    want = {}
    for r in sorted(shop, key=_seq):
        k = r["title"] if r["title"] is not None else ("none", r["partition"], r["offset"])
        entry = want.setdefault(k, {"records": 0, "first": _seq(r)})
        entry["records"] += 1
        entry["last"] = _seq(r)
        entry["values"] = tuple(r[f] for f in schemas.SHOP_FIELDS)
    got = log_jobs.latest_per_key_shop(spark, data_dir("odd")).collect()
    assert len(got) == len(want)
    by_first = {(r["first_batch_id"], r["first_partition"], r["first_offset"]): r for r in got}
    for entry in want.values():
        row = by_first[entry["first"]]
        assert row["records"] == entry["records"]
        assert (row["last_batch_id"], row["last_partition"], row["last_offset"]) == entry["last"]
        assert tuple(row[f] for f in schemas.SHOP_FIELDS) == entry["values"]


def test_log_duplicates_matches_sql(spark):
    from sqlcheck import assert_same

    tables = data_dir("sf0.01")
    assert_same(log_jobs.log_duplicates(spark, tables), tables, log_jobs.LOG_DUPLICATES_SQL)
