"""Helpers shared by the tests: result normalisation and the DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from shoplens.sources.tables import table_path

PROJECT_TABLES = [
    "user_visit_action",
    "user_info",
    "product_info",
    "ad_click_log",
    "ad_blacklist",
    "person",
    "profile_records",
]


def norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = normalized_rows(got), normalized_rows(expected)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )
