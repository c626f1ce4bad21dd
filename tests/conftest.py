"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ("order_products", "order_lines", "pair_reports", "report_runs", "run_report_lines", "orders", "lineitem")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cobasket-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def work_dir(tmp_path) -> str:
    return str(tmp_path)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` in DuckDB over the tables of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return [normalize(r) for r in con.execute(sql).fetchall()]


def normalize(row) -> tuple:
    def one(v):
        if isinstance(v, (list, tuple)):
            return tuple(one(x) for x in v)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            import datetime

            return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v

    return tuple(one(v) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def same_bag(got: list[tuple], want: list[tuple]) -> bool:
    return sorted(got, key=repr) == sorted(want, key=repr)
