"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for entry in os.listdir(tables_dir):
        name, kind = os.path.splitext(entry)
        if kind == ".parquet":
            path = os.path.join(tables_dir, entry, "*.parquet" if os.path.isdir(os.path.join(tables_dir, entry)) else "")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path.rstrip('/')}')")
    return con


def norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple((k, norm(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, digits: int = 9):
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=repr)


def rows_of_duck(tables_dir: str, sql: str, digits: int = 9):
    con = duck(tables_dir)
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        out.append(norm(tuple(_struct_values(v) for v in r), digits))
    return sorted(out, key=repr)


def _struct_values(v):
    if isinstance(v, dict):
        return tuple(_struct_values(x) for x in v.values())
    if isinstance(v, list):
        return [_struct_values(x) for x in v]
    return v


def assert_same(df, tables_dir: str, sql: str, digits: int = 9):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(tables_dir, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
