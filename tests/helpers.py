"""Shared test helpers: a local session, test-data paths and DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("legacy_records", "branches", "insurers", "scored_log", "other_sets", "branches_next", "insurers_next",
          "lineitem", "orders", "customer", "part", "supplier")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def normalize(v):
    """A hashable, order-stable form of a Spark or DuckDB value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(normalize(r) for r in df.collect())


def duck_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(normalize(r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, sql: str, folder: str) -> None:
    got, want = spark_rows(df), duck_rows(sql, folder)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")
