"""Helpers shared by the tests: table folders, DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "user_behavior", "access_log", "span_messages", "archived_spans", "search_responses",
    "log_messages", "capital_accounts", "score_lines", "trades", "keyed_lines",
    "pattern_events", "session_events", "access_arrivals", "key_directory",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, places: int = 6):
    """A hashable, order-free canonical form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return ("map", tuple(sorted((canon(k), canon(v)) for k, v in value.items())))
    if hasattr(value, "asDict") and callable(value.asDict):
        # Structs compare by field name, like DuckDB structs fetched as dicts.
        return ("map", tuple(sorted((k, canon(v)) for k, v in value.asDict().items())))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = Counter(tuple(canon(v) for v in row) for row in cur.fetchall())
    return names, rows


def assert_same(df, sql: str, folder: str) -> None:
    """The DataFrame and the DuckDB query give the same columns and multiset of rows."""
    con = duck(folder)
    names, expected = duck_rows(con, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
            f"missing {missing}; extra {extra}")
