"""Shared fixtures: one local Spark session and a DuckDB runner for SQL statements."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from landframe.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("landframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landframe-test-ckpt-"))
    yield s
    s.stop()


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run a statement in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con.execute(sql).df()


def _norm(v):
    """Comparable form of a cell: None for null/NaN, ints for integral numbers, tuples for lists."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, str):
        return v
    try:
        f = float(v)
    except (TypeError, ValueError):
        return v
    if math.isnan(f):
        return None
    if f.is_integer() and abs(f) < 2**53:
        return int(f)
    return f


def _sort_key(t):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in t)


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf[list(cols)].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, got.columns), rows_of(expected, expected.columns)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert _close(ra, rb, rel), (ra, rb)


def _close(x, y, rel) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6)
    return x == y


__all__ = ["DATA_DIR", "SF", "SMALL", "ODD", "SCHEMAS", "duck", "assert_same", "rows_of"]
