"""Weekly ingest, season totals and season VOR against the DuckDB statements."""

from __future__ import annotations
from pathlib import Path

import pytest

import yardline.plans as plans_pkg
from yardline.plans.season import calc_season_totals, calc_season_vor
from yardline.plans.weekly import weekly_stats
from yardline.sources.landed import Landed

from .conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

SQL_DIR = Path(plans_pkg.__file__).parent


def _sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def test_weekly_stats_matches_sql(spark, sf001):
    landed = Landed(spark, sf001)
    df = weekly_stats(landed.stat_lines, landed.roster_seasons)
    assert [f.dataType.simpleString() for f in df.schema.fields[:3]] == ["string", "smallint", "tinyint"]
    con = duck(sf001)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, _sql("weekly_stats"), df.columns))


def _cell(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(value)
    return value
