"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["fo_reports", "premium_db", "report_files", "landed_archives", "stored_picks", "scanner_days"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    try:
        rows = con.execute(sql).fetchall()
    finally:
        con.close()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, folder: str, sql: str):
    got = spark_rows(df)
    want = sql_rows(folder, sql)
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = sorted(gs - ws, key=_key)[:5]
        only_sql = sorted(ws - gs, key=_key)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)}, sql {len(want)}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
