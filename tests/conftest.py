"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from skyledger.session import local_session

INPUT_TABLES = ["weather_obs", "holiday_obs", "locations", "weather_landing", "holiday_landing"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="skyledger-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-test-ckpt-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Comparable form of one result value: -0.0 becomes 0.0, containers are normalised inside."""
    if isinstance(value, float):
        return value + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (decimal.Decimal, dt.date, dt.datetime, str, int, bool)) or value is None:
        return value
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    return value


def rows_of(result) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in result), key=repr)
