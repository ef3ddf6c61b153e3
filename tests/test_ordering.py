"""Distributed positions and predecessors equal a plain sort, hot keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quire.operators.ordering import with_position, with_previous


def _rows(n=3000, seed=7):
    """Made-up rows: key 'hot' holds a third of them."""
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{rnd.randrange(200)}" for _ in range(n - n // 3)]
    rnd.shuffle(keys)
    return [(k, i, rnd.randrange(5)) for i, k in enumerate(keys)]


def test_with_position_is_a_dense_rank(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, v int")
    got = {r["seq"]: r["pos"] for r in with_position(df, ["key", "seq"], "pos", start=10).collect()}
    want = {seq: i + 11 for i, (_, seq, _) in enumerate(sorted(rows))}
    assert got == want


def test_with_position_restarts_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, v int")
    got = {r["seq"]: r["pos"] for r in
           with_position(df, [F.col("seq").desc()], "pos", group=["key"]).collect()}
    want = {}
    for key in {k for k, _, _ in rows}:
        seqs = sorted((s for k, s, _ in rows if k == key), reverse=True)
        want.update({s: i + 1 for i, s in enumerate(seqs)})
    assert got == want


def test_with_previous_equals_lag_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, v int").repartition(5)
    got = {r["seq"]: (r["previous"]["v"] if r["previous"] else None)
           for r in with_previous(df, ["key"], ["seq"], ["v"]).collect()}
    want, last = {}, {}
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        want[seq] = last.get(key)
        last[key] = v
    assert got == want


def test_with_group_first_equals_min_per_key(spark):
    from quire.operators.ordering import with_group_first

    rows = _rows()
    df = spark.createDataFrame(rows, "key string, seq long, v int").repartition(3)
    got = {r["seq"]: r["first"]["seq"] for r in with_group_first(df, ["key"], ["seq"]).collect()}
    firsts = {}
    for key, seq, _ in rows:
        firsts[key] = min(firsts.get(key, seq), seq)
    assert got == {seq: firsts[key] for key, seq, _ in rows}


def test_expensive_rows_are_computed_once(spark):
    """Dealing rows by range reads them twice, but must not compute them twice."""
    from pyspark.sql.functions import udf

    from quire.operators.ordering import with_group_first

    seen = spark.sparkContext.accumulator(0)

    @udf("long")
    def costly(x):
        seen.add(1)
        return x

    rows = spark.range(500).repartition(3).select(costly("id").alias("seq"), (F.col("id") % 7).alias("key"))
    helpers = (
        lambda: with_position(rows, ["seq"], "pos"),
        lambda: with_previous(rows, ["key"], ["seq"], ["seq"]),
        lambda: with_group_first(rows, ["key"], ["seq"]),
    )
    for number, helper in enumerate(helpers, 1):
        assert helper().count() == 500
        assert seen.value == 500 * number
