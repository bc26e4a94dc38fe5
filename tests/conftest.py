"""Shared fixtures: a local Spark session, the test table folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("exit_log_lines", "distance_lines", "tariff_scenarios", "documents")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tollway-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tollway-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tollway-run-")


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _norm(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    from decimal import Decimal

    if isinstance(v, Decimal):
        return float(v)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], key, rel=1e-9, abs_tol=1e-6):
    """Rows match one to one by their key columns, numbers within tolerance.

    ``key`` is a number of leading columns or a sequence of column positions.
    """
    idx = list(range(key)) if isinstance(key, int) else list(key)
    act = {tuple(_norm(r[i]) for i in idx): [_norm(v) for v in r] for r in actual}
    exp = {tuple(_norm(r[i]) for i in idx): [_norm(v) for v in r] for r in expected}
    assert len(act) == len(actual), "duplicate keys in the result"
    missing = sorted(set(exp) - set(act), key=repr)[:5]
    extra = sorted(set(act) - set(exp), key=repr)[:5]
    assert not missing and not extra, f"missing {missing}, extra {extra}"
    for k, row in exp.items():
        got = act[k]
        assert len(got) == len(row)
        for a, b in zip(got, row):
            if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                assert _close(float(a), float(b), rel, abs_tol), f"{k}: {got} != {row}"
            else:
                assert a == b, f"{k}: {got} != {row}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
