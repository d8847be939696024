"""Operator behaviour on small frames built in the tests, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yardline.functions.ids import full_name, normalize_id
from yardline.functions.numbers import round_half_even_tenth, safe_ratio
from yardline.operators import identity, scoring, valuation
from yardline.sources.feeds import flatten_stat_maps


def test_scores_are_weighted_sums_with_nulls_as_zero(spark):
    rows = [("a", 271, None, -4), ("b", None, 2, 88), ("c", -3, 0, None)]
    df = spark.createDataFrame(rows, "player_id string, pass_yds bigint, pass_tds bigint, rush_yds bigint")
    weights = {"pass_yds": 0.05, "pass_tds": 6, "rush_yds": 0.2}
    out = {r["player_id"]: r["fantasy_pts"] for r in scoring.score_weekly(df, weights).collect()}
    assert out == {"a": 12.75, "b": 29.6, "c": -0.15}


def test_all_null_stats_score_zero(spark):
    df = spark.createDataFrame([("x", None, None)], "player_id string, pass_yds bigint, rush_yds bigint")
    assert scoring.score_weekly(df).first()["fantasy_pts"] == 0.0


def test_season_totals_keep_players_and_seasons_apart(spark):
    rows = [(p, s, w, w * 0.1 + s - 2020) for p in ("a", "b", None) for s in (2021, 2022) for w in range(1, 18)]
    df = spark.createDataFrame(rows, "player_id string, season bigint, week bigint, fantasy_pts double")
    out = {(r["player_id"], r["season"]): r["fantasy_pts_season"] for r in scoring.season_totals(df).collect()}
    assert out == {(p, s): pytest.approx(15.3 + 17 * (s - 2020)) for p in ("a", "b") for s in (2021, 2022)}


def test_partial_rules_back_fill_and_drop(spark):
    df = spark.createDataFrame([("x", 100, 5)], "player_id string, a bigint, c bigint")
    out = scoring.score_weekly(df, {"a": 0.5, "b": 3}, drop_stat_cols=True)
    assert out.columns == ["player_id", "c", "b", "fantasy_pts"]
    assert out.first()["b"] == 0 and out.first()["fantasy_pts"] == 50.0
    with pytest.raises(ValueError):
        scoring.score_weekly(df, {"nothing": 1})


def test_values_and_quantile_tiers_of_a_whole_pool(spark):
    points = [float(300 - 7 * i - i * i % 5) for i in range(40)]
    df = spark.createDataFrame([(f"p{i:02}", "TE", p) for i, p in enumerate(points)],
                               "player_id string, position string, fantasy_pts_season double")
    out = sorted(valuation.compute_vor(df, {"te": 1}, 12, q=0.25, by=()).collect(), key=lambda r: -r["vor"])
    level = sorted(points, reverse=True)[12]
    assert [r["vor"] for r in out] == [p - level for p in sorted(points, reverse=True)]
    assert [r["tier"] for r in out] == [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3 + [99] * 28


def test_replacement_level_edges(spark):
    rows = [("a", "QB", 9.0), ("b", "QB", 7.0), ("c", "QB", 7.0), ("d", "QB", 1.0),
            ("e", "RB", 9.0), ("f", "RB", 5.0), ("g", "RB", None), ("h", "wr", 3.0)]
    df = spark.createDataFrame(rows, "player_id string, position string, fantasy_pts_season double") \
        .withColumn("season", F.lit(2024))
    out = {r["position"]: r["replacement_pts"]
           for r in valuation.replacement_level(df, {"QB": 2, "RB": 2, "WR": 2}, 1).collect()}
    assert out == {"QB": 7.0, "RB": 5.0, "WR": None}
    with pytest.raises(ValueError):
        valuation.replacement_level(df, {"qb": 1, "QB": 1}, 1)


def _tiers(spark, vors, q=0.2):
    rows = [(f"p{i:02d}", "WR", float(v)) for i, v in enumerate(vors)]
    df = spark.createDataFrame(rows, "player_id string, position string, vor double").withColumn("season", F.lit(1))
    return [r["tier"] for r in valuation.tier_quantile(df, q).orderBy("player_id").collect()]


def test_quantile_tiers(spark):
    assert _tiers(spark, range(7, 0, -1)) == [1, 1, 2, 3, 4, 5, 5]
    twelve = _tiers(spark, range(12, 0, -1))
    assert [twelve.count(t) for t in range(1, 6)] == [3, 2, 2, 2, 3]
    assert _tiers(spark, [4, 3, 2, 1]) == [1, 1, 1, 1]
    assert _tiers(spark, [5], q=1) == [1]


def test_quantile_tier_others(spark):
    rows = [("a", "WR", 0.0), ("b", "WR", -3.0), ("c", "WR", None), ("d", None, 5.0)]
    df = spark.createDataFrame(rows, "player_id string, position string, vor double").withColumn("season", F.lit(1))
    out = {r["player_id"]: r["tier"] for r in valuation.tier_quantile(df).collect()}
    assert out == {"a": 99, "b": 99, "c": 99, "d": None}


def test_fixed_tiers(spark):
    df = spark.createDataFrame([(v,) for v in (50.0, 0.0, -39.0, -40.0, -100.0, None)], "vor double")
    assert [r["tier"] for r in valuation.tier_fixed(df, 20).collect()] == [1, 1, 1, 2, 5, None]
    with pytest.raises(ValueError):
        valuation.tier_fixed(df, 0)


def test_normalize_id(spark):
    df = spark.createDataFrame([("00-0033873",), (" 00-01",), ("00-00",), (None,)], "g string")
    assert [r[0] for r in df.select(normalize_id("g")).collect()] == ["33873", "0001", "", None]


def test_full_name_by_table(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Kim")], "first_name string, last_name string")
    assert [r[0] for r in df.select(full_name(df.columns)).collect()] == ["Ann Lee", None]


def test_stat_map_missing_group(spark):
    # Made-up projection entry for the test.
    df = spark.createDataFrame([('{"Passing": {"passYds": "250.5", "int": "x"}}',)], "p string")
    out = df.select(flatten_stat_maps(F.parse_json("p")).alias("m")).first()["m"]
    assert out == {"pass_passyds": 250.5, "pass_int": None}


def test_value_vs_adp_and_rounding(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (10.0, 4.0), (None, 2.0)], "vor double, adp double")
    assert [r[0] for r in df.select(safe_ratio("vor", "adp")).collect()] == [None, None, 2.5, None]
    pts = spark.createDataFrame([(0.25,), (12.25,), (None,)], "x double")
    assert [r[0] for r in pts.select(round_half_even_tenth("x")).collect()] == [0.2, 12.2, None]


def test_crosswalk_keeps_first_row(spark):
    rows = [(2024, "00-1", "9", "Zed", "Zed", "Q", "WR", "A"), (2024, "00-1", "3", "Amy", "Amy", "Q", "RB", "B"),
            (2024, "00-2", None, "No", "No", "Q", "TE", "C")]
    roster = spark.createDataFrame(
        rows, "season int, gsis_id string, sleeper_id string, display_name string, first_name string, "
              "last_name string, position string, team string")
    out = identity.build_crosswalk(roster).collect()
    assert [(r["gsis_id"], r["sleeper_id"], r["position"]) for r in out] == [("00-1", "3", "RB")]


def test_name_match_fans_out_namesakes(spark):
    from yardline.plans.adp import match_by_name

    xw = spark.createDataFrame([(2024, "Sam Lee", "1"), (2024, "Sam Lee", "2"), (2024, "Bo", "3")],
                               "season int, full_name string, sleeper_id string")
    entries = spark.createDataFrame([(2024, "Sam Lee", 1.5), (2024, "Nobody", 2.0), (2024, "bo", 3.0)],
                                    "season int, full_name string, adp double")
    out = sorted(r["player_id"] for r in match_by_name(entries, xw).collect())
    assert out == ["1", "2"]


def test_csv_payload_with_byte_order_mark(spark):
    from yardline.sources.feeds import adp_from_csv

    # Made-up draft-position response for the test.
    payload = '\ufeffPlayer,Pos,ADP\r\n"Lee, Sam",WR,1.5\r\nBo,QB,\r\n'
    df = spark.createDataFrame([(1, "fantasypros", 2024, 1, None, "text/csv", payload)],
                               "response_id bigint, source string, season int, page int, fetched_at timestamp, "
                               "content_type string, payload string")
    rows = sorted((r["full_name"], r["position"], r["adp"]) for r in adp_from_csv(df).collect())
    assert rows == [("Bo", "QB", None), ("Lee, Sam", "WR", 1.5)]
