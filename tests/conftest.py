"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from anomark.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="anomark-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="anomark-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(folder: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _plain(v):
    """Nested Spark rows and lists as plain dicts and lists, for comparison."""
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def same_rows(spark_rows, duck_rows, cols, tol=1e-9):
    """Compare two row sets as multisets after ordering by all columns."""
    spark_rows = [{c: _plain(r[c]) for c in cols} for r in spark_rows]

    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)
    a = sorted([tuple(r[c] for c in cols) for r in spark_rows], key=key)
    b = sorted([tuple(r) for r in duck_rows], key=key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} reference rows"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert abs(float(u) - float(v)) <= tol * max(1.0, abs(float(v))), (x, y)
            else:
                assert u == v, (x, y)
