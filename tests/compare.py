"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from ledgerworks.schemas import BASE_TABLES

VIEW_TABLES = list(BASE_TABLES) + ["landing_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in VIEW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str:
    """Empty string when the results agree; otherwise a short description."""
    got = normalize(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want = normalize(rel.fetchall())
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"spark rows={sum(got.values())} reference rows={sum(want.values())}\n"
        f"only in spark: {extra}\nonly in reference: {missing}"
    )
