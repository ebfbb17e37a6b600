"""Shared fixtures: one local Spark session per test run, the test tables, DuckDB.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable. The session writes its checkpoints and
catalog into a fresh scratch folder of its own.
"""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLE_NAMES = ("customers", "loans", "loans_defaulters", "loans_repayments",
               "landing_lines", "env_locations", "loan_ledger")


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'
    (a small copy with extra nulls, repeated rows and repeated keys)."""
    return str(Path(DATA_DIR) / name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="loanbook-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession
    session = (SparkSession.builder.master("local[8]")
               .appName("loanbook-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def duck(tables_dir: str):
    """A DuckDB connection with every loan table of ``tables_dir`` as a view of its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, float(f"{value:.6g}"))
    if value is None:
        return (3, "")
    return (1, value)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as bags of rows; floats compared to nine significant digits."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=lambda r: tuple(_norm(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_norm(v) for v in r))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y) for x, y in zip(ra, re_)), (ra, re_)


def _naive_utc(value):
    """DuckDB returns zoned timestamps; Spark (session time zone UTC) returns naive UTC ones."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def assert_matches_sql(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result of ``sql``, columns by name and order."""
    rel = con.sql(sql)
    assert df.columns == list(rel.columns), (df.columns, rel.columns)
    expected = [tuple(_naive_utc(v) for v in r) for r in rel.fetchall()]
    assert_same_bag(rows_of(df), expected)
