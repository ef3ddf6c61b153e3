"""Message decoding and normalising agree with the plain-Python rules."""

from __future__ import annotations

import math
import re
from datetime import datetime

import brute
import pyarrow.parquet as pq
import pytest
from datadirs import data_dir

from quire import schemas
from quire.operators import decode
from quire.plans import log_jobs


def _log_rows(tables):
    return pq.read_table(f"{tables}/message_log.parquet").to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "topic,normalizer,job,fields",
    [
        (schemas.API_TOPIC, brute.normalize_api, log_jobs.consume_api_feed, schemas.API_FIELDS),
        (schemas.SHOP_TOPIC, brute.normalize_shop, log_jobs.consume_shop_feed, schemas.SHOP_FIELDS),
    ],
    ids=["api", "shop"],
)
def test_consumers_match_plain_rules(spark, scale, topic, normalizer, job, fields):
    tables = data_dir(scale)
    expected, rejected = brute.consume(_log_rows(tables), topic, normalizer)
    got = {(r["partition"], r["offset"]): r.asDict() for r in job(spark, tables).collect()}
    want = {(r["partition"], r["offset"]): r for r in expected}
    assert got.keys() == want.keys()
    for k, row in want.items():
        for f in [*fields, "source", "batch_id"]:
            assert _same(got[k][f], row[f]), (k, f, got[k][f], row[f])
    quarantined = log_jobs.quarantine_rejects(spark, tables).filter(f"topic = '{topic}'")
    assert quarantined.count() == len(rejected)


def test_accepted_plus_rejected_cover_every_message(spark):
    tables = data_dir("odd")
    rows = log_jobs.reject_summary(spark, tables).collect()
    assert all(r["messages"] == r["accepted"] + r["rejected"] for r in rows)
    distinct = {(r["topic"], r["partition"], r["offset"]) for r in _log_rows(tables)
                if r["topic"] in (schemas.API_TOPIC, schemas.SHOP_TOPIC)}
    assert sum(r["messages"] for r in rows) == len(distinct)


def _messages(spark, topic, values):
    """A made-up log: one message per value, in order, on one partition."""
    ts = datetime(2026, 1, 1)
    data = [(topic, 0, i, 1, ts, v if v is None or isinstance(v, bytes) else v.encode("utf-8"))
            for i, v in enumerate(values)]
    return spark.createDataFrame(data, schemas.MESSAGE_LOG)


def _normalized(spark, topic, values):
    df = _messages(spark, topic, values)
    norm = decode.normalize_api(df) if topic == schemas.API_TOPIC else decode.normalize_shop(df)
    return [r.asDict() for r in norm.orderBy("offset").collect()]


def test_year_rules(spark):
    values = ['{"title": "t", "year": 0}', '{"title": "t", "year": "0"}',
              '{"title": "t", "year": "1999"}', '{"title": "t", "year": 1999.7}',
              '{"title": "t", "year": "n/a"}', '{"title": "t", "year": true}',
              '{"title": "t", "year": -3.9}', '{"title": "t", "year": " +12 "}',
              '{"title": "t", "year": 3000000000}', '{"title": "t", "year": "1999.5"}']
    rows = _normalized(spark, schemas.API_TOPIC, values)
    got = [(r["year"], r["reject_reason"] is None) for r in rows]
    assert got == [(None, True), (0, True), (1999, True), (1999, True), (None, False),
                   (1, True), (-3, True), (12, True), (None, False), (None, False)]


def test_price_rating_and_text_rules(spark):
    values = ['{"price": "12.5", "rating": 4.7}', '{"price": "£5", "rating": "4.7"}',
              '{"price": null, "rating": "4"}', '{"price": -3, "rating": true}',
              '{"price": [1], "rating": 7}', '{"price": "nan", "rating": 1e400}',
              '{"price": "1e3", "rating": false}', '{"price": true, "rating": [3]}']
    rows = _normalized(spark, schemas.SHOP_TOPIC, values)
    assert [r["price"] for r in rows] == [12.5, 0.0, 0.0, -3.0, 0.0, 0.0, 1000.0, 1.0]
    assert [r["rating"] for r in rows[:5]] == [4, 0, 4, 1, 7]
    assert rows[5]["reject_reason"] is not None
    assert [r["rating"] for r in rows[6:]] == [0, 0]
    cats = ['{"category": null}', '{"category": ""}', '{"category": "  "}',
            '{"category": " Poetry "}', '{"category": "\\u00a0Self Help\\u3000"}',
            '{"category": 5}']
    rows = _normalized(spark, schemas.SHOP_TOPIC, cats)
    assert [r["category"] for r in rows[:5]] == ["unknown", "unknown", "", "poetry", "self help"]
    assert rows[5]["reject_reason"] is not None


def test_rejects_bad_messages(spark):
    values = ['{"title": 1984}', "[1]", "{bad", None, b'{"title": "\xff\xfe broken"}',
              '{"title": "a", "title": "b"}', '{"title": NaN}', '{"title": "ok", "author": 0}']
    rows = _normalized(spark, schemas.API_TOPIC, values)
    assert [r["reject_reason"] is not None for r in rows] == [True] * 7 + [False]
    assert rows[-1]["author"] is None


def test_rejects_text_after_the_message(spark):
    values = ['{"title": "a"} {"title": "b"}', '{"title": "a"}x', '{"title": "a"}]',
              '{"title": "a"},0', ' {"title": "a"}\n', '{"title": "a ] , x"}']
    rows = _normalized(spark, schemas.API_TOPIC, values)
    assert [r["reject_reason"] is not None for r in rows] == [True] * 4 + [False] * 2
    assert [r["title"] for r in rows[4:]] == ["a", "a ] , x"]
    kinds = [r["kind"] for r in decode.topic_scan(_messages(spark, schemas.API_TOPIC, values))
             .orderBy("offset").collect()]
    assert kinds == ["invalid"] * 4 + ["object"] * 2


def test_test_record_gains_defaults(spark):
    rows = _normalized(
        spark, schemas.API_TOPIC, ['{"title": "Test Book", "author": "Test Author", "year": 2024}']
    )
    assert rows[0]["subjects"] == [] and rows[0]["ol_id"] is None
    assert rows[0]["source"] == "openlibrary" and rows[0]["year"] == 2024


def test_topic_scan_kinds(spark):
    values = ['{"a": 1}', "[1]", '"s"', "1.5", "true", "null", "{bad", None]
    df = _messages(spark, schemas.API_TOPIC, values)
    rows = decode.topic_scan(df).orderBy("offset").collect()
    assert [r["kind"] for r in rows] == [
        "object", "array", "string", "number", "boolean", "null", "invalid", "missing"
    ]
    assert rows[0]["json"] == '{"a": 1}' and rows[6]["json"] is None


def test_caller_supplied_transform_splits_messages(spark):
    """A made-up transform that accepts only messages mentioning 'keep'."""
    from pyspark.sql import functions as F

    def keep_marked(messages):
        text = F.col("value").cast("string")
        return messages.withColumn(
            "reject_reason",
            F.when(~F.coalesce(text.contains("keep"), F.lit(False)), F.lit("not marked")),
        )

    df = _messages(spark, schemas.SHOP_TOPIC, ['{"t": "keep"}', '{"t": "drop"}', None])
    kept, rejected = decode.consume_topic(df, schemas.SHOP_TOPIC, keep_marked, ["offset"])
    assert [r["offset"] for r in kept.collect()] == [0]
    assert sorted(r["offset"] for r in rejected.collect()) == [1, 2]


@pytest.mark.parametrize("normalizer", [decode.normalize_api, decode.normalize_shop])
def test_generated_methods_are_short_enough_to_be_compiled(spark, capsys, normalizer):
    log = spark.createDataFrame(spark.sparkContext.emptyRDD(), schemas.MESSAGE_LOG)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only a final plan shows its code
    try:
        normalizer(decode.topic_messages(log, "books")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer ones
