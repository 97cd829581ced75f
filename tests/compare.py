"""Helpers that run a DuckDB statement over the same tables and compare results as multisets."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os

import duckdb

TABLES = [
    "tracking",
    "tracking_feed",
    "history_search",
    "keywords",
    "keyword_changes",
    "merchant_products",
]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return ("ts", calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("n", None)
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, folder: str, drop: tuple[str, ...] = ()) -> int:
    """Assert the Spark result equals the DuckDB statement's, column names and multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    assert [c for c in spark_df.columns if c not in drop] == [cols[i] for i in keep]
    got = spark_rows(spark_df.drop(*drop)) if drop else spark_rows(spark_df)
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = normalized(got), normalized(exp)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )
    return len(g)
