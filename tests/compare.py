"""Comparing a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["answer_log", "upload_files", "upload_lines", "cleaning_steps", "training_configs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    def k(x):
        if isinstance(x, float):
            return (x is None, "float", round(x, 3))
        return (x is None, str(type(x)), x if x is not None else 0)
    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_rows, sql_rows, name: str):
    assert len(spark_rows) == len(sql_rows), f"{name}: {len(spark_rows)} rows vs {len(sql_rows)} expected"
    for a, b in zip(spark_rows, sql_rows):
        assert _close(a, b), f"{name}: first difference\n spark {a}\n sql   {b}"
