"""Form jobs: the history of season totals, changes of role and teammates who score together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.numbers import POINTS_DECIMAL
from yardline.operators import form
from yardline.operators.identity import attach_position, build_crosswalk
from yardline.operators.scoring import score_weekly_exact
from yardline.plans.weekly import weekly_stats
from yardline.sources.landed import Landed


def _scored_lines(landed: Landed, keep: Sequence[str] = ()) -> DataFrame:
    weekly = weekly_stats(landed.stat_lines, landed.roster_seasons, keep=keep)
    return score_weekly_exact(weekly.where(F.col("player_id").isNotNull()))


def totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every season total a player ever had, with the time it was valid.

    ``operators.form.totals_known_at`` looks up all totals of one moment.
    """
    return form.totals_history(_scored_lines(Landed(spark, data_dir), ["landed_at"]))


def _points(lines: DataFrame, *by: str) -> DataFrame:
    return lines.groupBy("player_id", "season", "week", *by).agg(
        F.sum("fantasy_pts").cast(POINTS_DECIMAL).alias("fantasy_pts"))


def role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week in which each player's scoring level changed most within a season."""
    landed = Landed(spark, data_dir)
    weekly = attach_position(_points(_scored_lines(landed)), build_crosswalk(landed.roster_seasons))
    return form.role_changes(weekly)


def teammate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which positions of the same team have their good weeks together."""
    landed = Landed(spark, data_dir)
    points = _points(_scored_lines(landed, ["recent_team"]), "recent_team").withColumnRenamed("recent_team", "team")
    return form.teammate_correlation(attach_position(points, build_crosswalk(landed.roster_seasons)))
