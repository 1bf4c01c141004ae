"""Shared fixtures: one local Spark session, the test warehouses and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from wxlake.session import build_session

TABLES = ("city_dim", "city_file", "weather_obs", "history_payloads", "current_payloads",
          "realtime_obs", "trend_history")


def data_root(sf: str) -> str:
    """Folder of one test warehouse; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="wxlake-test-")
    session = build_session("local[*]", "wxlake-tests", 8,
                            {"spark.checkpoint.dir": checkpoints,
                             "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="wxlake-case-")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 3)
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    return v


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=10 ** -digits, abs_tol=10 ** -digits)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=10 ** -digits, abs_tol=10 ** -digits)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9):
    """Multiset equality; doubles equal within a relative/absolute tolerance of 10^-digits."""
    a = sorted((tuple(r) for r in actual), key=lambda r: repr(_key(r)))
    e = sorted((tuple(r) for r in expected), key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    mismatches = [(x, y) for x, y in zip(a, e) if not _close(x, y, digits)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def assert_matches_sql(df, root: str, sql: str, digits: int = 9):
    expected = duck_for(root).execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), expected, digits)
