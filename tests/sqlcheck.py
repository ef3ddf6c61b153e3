"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got_cols, got = spark_rows(df)
    exp_cols, exp = duckdb_rows(tables_dir, sql)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    got_n = [tuple(_norm(v) for v in r) for r in got]
    exp_n = [tuple(_norm(v) for v in r) for r in exp]
    if not ordered:
        got_n, exp_n = sorted(got_n, key=repr), sorted(exp_n, key=repr)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    diffs = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not diffs, diffs[:5]
