"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "order_item_feed", "return_feed", "shipment_feed", "delivery_feed", "landed_file", "customer_master", "product_master",
    "brand_master", "category_master",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return (3, str(v))


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(d[c] for c in columns))
    return names, out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, con, sql, ignore=()):
    columns = [c for c in spark_df.columns if c not in ignore]
    names, expected = rows_of_duck(con, sql, columns)
    assert [c for c in names if c not in ignore] == columns, (names, columns)
    got = rows_of_spark(spark_df, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    def key(r):
        return tuple(_norm(v) for v in r)

    got.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            raise AssertionError(f"row differs:\n spark {g}\n duckdb {e}")
