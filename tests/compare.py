"""Comparing a Spark result with rows from DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ["activity_messages", "shopper_actions", "product_catalog", "offset_ledger",
          "activity_store", "activity_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5):
    """(spark_rows, duck_rows, examples of rows only on one side)."""
    cols = spark_df.columns
    got = normalise(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    dcols = [c.lower() for c in rel.columns]
    order = [dcols.index(c.lower()) for c in cols]
    want = normalise(tuple(r[i] for i in order) for r in rel.fetchall())
    from collections import Counter
    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())[:limit]
    only_duck = list((w - g).elements())[:limit]
    return len(got), len(want), only_spark, only_duck
