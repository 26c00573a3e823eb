"""Run a plain-SQL statement in DuckDB over a table folder and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("inventory_files", "statement_units", "listing_changes", "crawl_runs", "kind_rules")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect through Arrow, which keeps timestamps in UTC and allows year 1."""
    table = df.toArrow()
    return df.columns, [tuple(r.values()) for r in table.to_pylist()]


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    assert a == b, f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
