"""Shared fixtures: one local Spark session, the test table folders, comparers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from shelfwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = build_session(
        "local[*]",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
           "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
           "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_rows_equal(actual, expected, columns=None):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            same = all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-6))
                or p == q for p, q in zip(x, y))
            assert same, f"row {i} differs ({columns}):\n  spark  {x}\n  duckdb {y}"


def assert_matches_reference(df, name: str, source_dir: str):
    """The Spark result equals the reference SQL's on DuckDB (names and rows)."""
    from shelfwise.oracle import run_reference

    cols, expected = run_reference(name, source_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_rows_equal(df.collect(), expected, cols)
