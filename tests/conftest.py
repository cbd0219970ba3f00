"""Shared fixtures: one local Spark session, the data folders and DuckDB over the raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from sheetfold.session import build_session

TABLES = ("drop_files", "pivot_defs", "cache_fields", "cache_items", "cache_cells",
          "wide_reports", "announcements", "load_ledger")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="sheetfold-tests", master="local[8]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sheetfold-tests-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
