"""Shared fixtures: one local Spark session, the data folders, DuckDB comparison."""

from __future__ import annotations

import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from stowage.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="stowage-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL on DuckDB with every Parquet table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v.__class__.__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6) -> None:
    """Rows match as multisets; floats within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"width {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va == ve, f"{ra} != {re_}"
                    continue
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-6), f"{ra} != {re_}"
            else:
                assert va == ve, f"{ra} != {re_}"


def compare_with_sql(df, sql: str, data_dir: str) -> None:
    """The Spark result and the DuckDB statement give the same columns and rows."""
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"{df.columns} vs {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
