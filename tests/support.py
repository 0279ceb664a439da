"""Helpers shared by the tests: a DuckDB connection over the input tables and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ("payment_messages", "settled_transactions", "merchant_directory", "fault_log")
IGNORED_COLUMNS = ("ingested_at",)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff_rows(left, right, limit: int = 5) -> list[str]:
    """Differences between two row multisets, empty when they match."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    problems = []
    for a, b in zip(sorted(left, key=_sort_key), sorted(right, key=_sort_key)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"{a!r}\n  != {b!r}")
            if len(problems) >= limit:
                break
    return problems


def compared_columns(df) -> list[str]:
    return [c for c in df.columns if c not in IGNORED_COLUMNS]
