"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ["claims", "claim_scores", "claim_updates", "model_runs", "model_versions"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("claimrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimrisk-test-ckpt-"))
    yield session
    session.stop()


def duck_for(tables_dir: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.3g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b, strict=True))
    return a == b


def assert_same_rows(got, expected):
    """Multiset equality of row lists, floats compared with a relative tolerance."""

    def key(r):
        return repr(tuple(_norm(x) for x in r))

    g = sorted((tuple(r) for r in got), key=key)
    e = sorted((tuple(r) for r in expected), key=key)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(g, e, strict=True) if not _close(list(x), list(y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def compare_with_sql(spark, job, sql: str, tables_dir: str):
    """Run ``job`` and the DuckDB ``sql`` over the same tables; compare columns and rows."""
    df = job(spark, tables_dir)
    got = [list(r) for r in df.collect()]
    res = duck_for(tables_dir).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert_same_rows(got, [list(r) for r in res.fetchall()])
