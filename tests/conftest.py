"""Shared fixtures: one local Spark session, the test-data folders, and a
comparison of a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("voice", "sms", "wa", "subscribers", "risk_matrix")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.legacy.javaCharsets", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="riskloom-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame,
                        keys: list[str] | None = None, rel: float = 1e-9,
                        abs_tol: float = 1e-9, check_names: bool = True):
    """Same rows (as multisets, ordered by ``keys`` or all columns) and the
    same values, floats within a tolerance and nulls equal to nulls."""
    if check_names:
        assert sorted(got.columns) == sorted(want.columns), (
            f"columns differ: {sorted(got.columns)} vs {sorted(want.columns)}")
    cols = list(want.columns)
    got = got[cols]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    order = keys or cols
    g = got.astype(object).where(got.notna(), None)
    w = want.astype(object).where(want.notna(), None)
    g = g.sort_values(order, key=lambda s: s.map(lambda x: (x is None, str(x) if not isinstance(x, (int, float)) else x)), kind="mergesort").reset_index(drop=True)
    w = w.sort_values(order, key=lambda s: s.map(lambda x: (x is None, str(x) if not isinstance(x, (int, float)) else x)), kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c], w[c])):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, f"{c} row {i}: {a!r} vs {b!r} ({dict(w.iloc[i])})"
            elif isinstance(a, (float, int)) and isinstance(b, (float, int)):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), \
                    f"{c} row {i}: {a!r} vs {b!r} ({dict(w.iloc[i])})"
            else:
                assert a == b, f"{c} row {i}: {a!r} vs {b!r}"
