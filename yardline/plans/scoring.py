"""Scoring jobs over the weekly actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import scoring as ops
from yardline.plans.weekly import weekly_stats
from yardline.schemas import conform_types
from yardline.sources.landed import Landed

# Rules naming a stat the weekly table lacks (two-point conversions).
PARTIAL_RULES = {"pass_yds": 0.04, "pass_tds": 4, "two_pt_conversions": 2}


def _weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return weekly_stats(landed.stat_lines, landed.roster_seasons)


def score_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actual player-week scored under half-PPR."""
    return ops.score_weekly(_weekly(spark, data_dir))


def score_partial_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring with a rule for an absent stat (kept as zeros) and the scored stats dropped."""
    return ops.score_weekly(_weekly(spark, data_dir), PARTIAL_RULES, drop_stat_cols=True)


def season_custom_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-ball style season aggregation: mean points, summed rush yards, best receptions."""
    scored = ops.score_weekly(_weekly(spark, data_dir))
    out = ops.season_custom_agg(scored, {"fantasy_pts": "mean", "rush_yds": "sum", "rec_rec": "max"})
    return conform_types(out.select("player_id", "season", "fantasy_pts_season", "rush_yds", "rec_rec"))


def scoring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: rows, distinct players and the points range of the scored weeks."""
    return ops.scoring_profile(ops.score_weekly(_weekly(spark, data_dir)))
