"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("ad_messages", "flume_lines", "warehouse_adlog", "profile_messages", "sdk_beacons", "user_accounts")


def data_dir(name: str) -> str:
    """A test-table folder (sf0.001, sf0.01, sf0.1) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("adpulse-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_dir("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as comparable text, sorted, so row order and float noise do not matter."""
    out = df.copy()

    def cell(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, float):
            return repr(round(v, 9))
        if type(v) is dt.date:  # DuckDB hands dates over as times at midnight
            return str(pd.Timestamp(v))
        return str(v)

    for c in out.columns:
        out[c] = out[c].map(cell)
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    if not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True)
        raise AssertionError(diff[diff["_merge"] != "both"].head(10).to_string())
