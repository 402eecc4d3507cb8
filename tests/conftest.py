import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from freshcast.session import build_session

TABLES = ("deliveries", "forecast_requests", "sales_text", "legacy_outputs", "scored_holdout")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted(tuple(r) for r in df.select(*columns).collect())


def sql_rows(con, sql):
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


def rounded(rows, digits=9):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]
