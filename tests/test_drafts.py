"""Forecasts and draft simulations against plain Python."""

from __future__ import annotations
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from yardline.config import DEFAULT_STARTERS
from yardline.operators import drafts, forecast
from yardline.plans import adp, season, valuation
from yardline.plans import drafts as plans


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def totals(spark, tables):
    return season.calc_season_totals(spark, tables).cache()


def test_forecasts_miss_less_than_repeating_the_last_season(totals):
    seasons = sorted(r.season for r in totals.select("season").distinct().collect())
    known = {(r.season, r.player_id): r.fantasy_pts_season for r in totals.collect()}
    rows = forecast.forecast_totals(totals).collect()
    assert {(r.season, r.player_id) for r in rows} == {(s + 1, p) for s, p in known if s >= seasons[1]}
    assert all(r.last_pts == known[r.season - 1, r.player_id] for r in rows)
    met = [(r.predicted_pts, r.last_pts, known[r.season, r.player_id]) for r in rows if (r.season, r.player_id) in known]
    assert sum(abs(p - y) for p, _, y in met) <= 0.95 * sum(abs(x - y) for _, x, y in met)


def test_later_seasons_change_no_forecast(totals):
    rows = lambda df: {(r.season, r.player_id): r.predicted_pts for r in forecast.forecast_totals(df).collect()}
    whole = rows(totals)
    changed = rows(totals.withColumn("fantasy_pts_season", F.when(F.col("season") < 2021, F.col("fantasy_pts_season"))
                                     .otherwise(F.hash("player_id") % 500)))
    assert {k: v for k, v in whole.items() if k[0] <= 2021} == {k: v for k, v in changed.items() if k[0] <= 2021}
    assert rows(totals.where("season < 2021")) == {k: v for k, v in whole.items() if k[0] <= 2021}


def test_positions_are_those_of_the_last_season(spark, tables):
    before = {(r.season + 1, r.player_id): r.position for r in valuation.attach_position(spark, tables).collect()}
    got = plans.next_season_projection(spark, tables).collect()
    assert got and all(before[r.season, r.player_id] == r.position for r in got)


def replay(slot, values, market, position):
    """One draft from ``slot``, pick by pick."""
    taken, picks = set(), []
    room = {t: dict(DEFAULT_STARTERS) for t in range(1, 13)}
    for number in range(1, 7):
        for team in sorted(room, reverse=number % 2 == 0):
            ranking = {p: -v for p, v in values.items()} if team == slot else market
            free = [(v, p) for p, v in ranking.items() if p not in taken and room[team].get(position.get(p))]
            if free:
                player = min(free)[1]
                taken.add(player)
                room[team][position[player]] -= 1
                picks.append((slot, number, team, player))
    return picks


def test_raw_tables_are_read_once_and_namesakes_have_one_draft_position_each(spark, tmp_path, monkeypatch):
    # Players, figures and responses are made up for this test.
    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    store("roster_seasons", [(s, f"00-{p}", str(p), "Sam Doe", "QB") for s in (2020, 2021) for p in (1, 2)],
          "season int, gsis_id string, sleeper_id string, display_name string, position string")
    store("stat_lines", [(i, f"00-{p}", s, 1, yards) for i, (s, p, yards) in enumerate(
        [(2020, 1, 100), (2020, 2, 300), (2021, 1, 100), (2021, 2, 200)])],
          "line_id long, gsis_id string, season int, week int, rushing_yards long")
    store("adp_responses", [(page, "ffc", 2021, page, datetime(2021, 8, 1), "application/json",
                             f'[{{"name": "Sam Doe", "pos": "QB", "adp": {place}}}]') for page, place in enumerate((5.5, 3.5, 0, 9.5))],
          "response_id long, source string, season int, page int, fetched_at timestamp, content_type string, payload string")
    given, draft_pool = [], drafts.draft_pool
    monkeypatch.setattr(drafts, "draft_pool", lambda *parts: given.extend(parts) or draft_pool(*parts))
    result = plans.draft_backtest(spark, str(tmp_path))
    want = {1: (20, 10 / 11), 2: (20, 10 / 11)} | {slot: (0, 30 / 11) for slot in range(3, 13)}
    got = {r.draft_slot: (r.value_pts, r.adp_pts) for r in result.collect()}
    assert set(got) == set(want) and all(got[slot] == pytest.approx(want[slot]) for slot in want)
    values, market, positions = given
    assert sorted((r.player_id, r.adp) for r in market.collect()) == [("1", 3.5), ("2", 3.5)]
    raw = [file for part in (values, market, positions, result) for file in part.inputFiles() if str(tmp_path) in file]
    assert raw == []


def test_no_totals(spark, totals):
    none = totals.where("false")
    assert forecast.forecast_totals(none).count() == 0
    empty = spark.createDataFrame([], "season smallint, player_id string, vor double, adp double, position string")
    assert drafts.simulate_drafts(drafts.draft_pool(empty, empty, empty)).count() == 0
