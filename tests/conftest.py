"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB helper."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from silverline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    scratch = tmp_path_factory.mktemp("scratch")
    session = build_session("silverline-tests", master="local[4]", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": str(checkpoints),
                               "spark.sql.warehouse.dir": str(scratch / "warehouse"),
                               "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch}/derby.log"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` as a view under its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def rows_of(records) -> list[tuple]:
    """Rows as comparable tuples (exact values; NaN comparable; timestamps naive)."""
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_bag(df, con, sql: str) -> None:
    """The DataFrame equals the SQL result as a bag of rows, with the same column names."""
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert rows_of(df.collect()) == rows_of(expected.fetchall())
