"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("osm_elements", "poi_extract", "region_shapes", "places")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="chargeatlas-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chargeatlas-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chargeatlas-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir: str, sql: str, places=6):
    con = duck(tables_dir)
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, tables_dir, sql, places=6):
    got = rows_of(df, places)
    want = sql_rows(tables_dir, sql, places)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
