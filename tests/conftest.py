"""Shared fixtures: a local Spark session, the test data folders and a
DuckDB connection over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from patrolbook.session import build_session

TABLES = ["stop_records", "make_aliases", "color_aliases", "filter_sets", "export_files",
          "patrol_shifts", "stop_units"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("patrolbook-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_factory():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]
    return get
