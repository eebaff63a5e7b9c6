"""Shared fixtures: one local Spark session, the table folders, DuckDB views.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = (
    "person_lines", "number_lines", "measurement_lines", "point_lines", "sentences",
    "mixed_records", "observations",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder next to the scale folders")
    return folder


def duckdb_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalised_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, con, sql: str, digits: int = 6):
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    exp_n = normalised_rows(expected, digits)
    got_n = normalised_rows(got, digits)
    assert len(got_n) == len(exp_n), f"row counts differ: spark {len(got_n)} vs sql {len(exp_n)}"
    diffs = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: spark={diffs[0][0]} sql={diffs[0][1]}"
