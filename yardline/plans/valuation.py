"""Valuation jobs: positions, replacement levels, VOR and tiers of season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.config import DEFAULT_STARTERS, DEFAULT_TEAMS
from yardline.operators import identity, valuation
from yardline.plans.season import season_totals_for
from yardline.sources.landed import Landed


def _positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed(spark, data_dir)
    return identity.attach_position(season_totals_for(landed), identity.build_crosswalk(landed.roster_seasons))


def _valued(spark: SparkSession, data_dir: str) -> DataFrame:
    positioned = _positioned(spark, data_dir)
    rep = valuation.replacement_level(positioned, DEFAULT_STARTERS, DEFAULT_TEAMS)
    return valuation.value_over_replacement(positioned, rep)


def attach_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals with each player's crosswalk position."""
    return _positioned(spark, data_dir).select("player_id", "season", "fantasy_pts_season", "position")


def replacement_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacement points per season and settings position (12 teams, QB1 RB2 WR2 TE1)."""
    return valuation.replacement_level(_positioned(spark, data_dir), DEFAULT_STARTERS, DEFAULT_TEAMS)


def value_over_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points above positional replacement level for every player-season."""
    return _valued(spark, data_dir).select(
        "player_id", "season", "position", "fantasy_pts_season", "replacement_pts", "vor")


def tier_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile tiers (q = 0.2) of the players above replacement; others tier 99."""
    return valuation.tier_quantile(_valued(spark, data_dir)).select(
        "player_id", "season", "position", "vor", "tier")


def tier_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width tiers, 20 points wide, by points below replacement."""
    return valuation.tier_fixed(_valued(spark, data_dir), 20).select("player_id", "season", "vor", "tier")
