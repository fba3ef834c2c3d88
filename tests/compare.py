"""Order-free comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["pulls", "market_rows", "coin_docs", "market_daily", "coin_versions", "answers"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the warehouse tables as views (UTC session)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duck_rows(root: str, sql: str):
    return duck(root).execute(sql).fetchall()


def assert_same(spark_rows, reference_rows, digits: int = 9) -> None:
    got, want = normalize(spark_rows, digits), normalize(reference_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
