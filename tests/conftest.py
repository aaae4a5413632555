"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and a comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from tideline.session import build_session, checkpoint_root
from tideline.sources.tables import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tideline-tests", shuffle_partitions=8)
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables_dir``."""
    if tables_dir not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLE_NAMES:
            path = os.path.join(tables_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[tables_dir] = con
    return _CONNECTIONS[tables_dir]


def _norm(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, tables_dir: str, sql: str):
    """The Spark result equals the SQL result as a multiset of rows, by column name."""
    con = duck(tables_dir)
    sql_cols = con.sql(sql).columns
    assert sorted(df.columns) == sorted(sql_cols), (df.columns, sql_cols)
    got = rows_of_spark(df, df.columns)
    want = rows_of_sql(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
