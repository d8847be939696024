"""Shared fixtures: a local session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from yardline.session import build_session

LANDED_TABLES = ("stat_lines", "roster_seasons", "projection_pages",
                 "adp_responses", "league_responses", "directory_pages")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="yardline-tests-")
    session = build_session("local[4]", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables registered as views."""
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
