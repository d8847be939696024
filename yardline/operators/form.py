"""Player form: how totals grew as lines landed, when roles changed, and who scores together."""

from __future__ import annotations

from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.config import DEFAULT_WEEKS
from yardline.functions.numbers import POINTS_DECIMAL

_WHOLE = "decimal(38,0)"


def totals_history(points: DataFrame) -> DataFrame:
    """Every state a player's season total was in, with the time it held.

    ``points``: player_id, season, landed_at, fantasy_pts, one row per line. A state begins at
    each time lines landed and ends at the next; the last has a null valid_to.
    """
    landings = points.where(F.col("player_id").isNotNull()).groupBy("player_id", "season", "landed_at").agg(
        F.sum(F.col("fantasy_pts").cast(POINTS_DECIMAL)).cast(POINTS_DECIMAL).alias("landed_pts"))
    # A player's season has few landings, so its sequence is short.
    by_time = Window.partitionBy("player_id", "season").orderBy("landed_at")
    return landings.select(
        "player_id", "season", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"),
        F.sum("landed_pts").over(by_time).cast("double").alias("fantasy_pts_season"))


def totals_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The season totals that were known at ``moment``: player_id, season, fantasy_pts_season."""
    known = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(known).select("player_id", "season", "fantasy_pts_season")


def role_changes(weekly: DataFrame, least_weeks: int = 3) -> DataFrame:
    """The week that splits each player's season into its two most even parts.

    ``weekly``: player_id, season, week, position, fantasy_pts, one row per player-week. The
    split with the least squared differences from both sides' means wins, ties go to the
    earlier week; each side has ``least_weeks`` or more. Shorter seasons have no row.
    """
    # The least squared differences are where (sum of a side)^2 / weeks is largest over both
    # sides. Whole millionths times a common multiple of all numbers of weeks keep that exact.
    multiple = F.lit(str(lcm(*range(1, len(DEFAULT_WEEKS) + 1)))).cast("decimal(18,0)")
    points = (F.col("fantasy_pts").cast(POINTS_DECIMAL) * 1_000_000).cast("decimal(14,0)")
    season = Window.partitionBy("player_id", "season")
    before = season.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    split = weekly.select(
        "player_id", "season", "week", "position",
        F.sum(points).over(before).cast("decimal(14,0)").alias("early"), F.count("*").over(before).alias("n_early"),
        F.sum(points).over(season).cast("decimal(14,0)").alias("whole"), F.count("*").over(season).alias("n"))
    late, n_late = (F.col("whole") - F.col("early")).cast("decimal(14,0)"), F.col("n") - F.col("n_early")

    def side(total: Column, weeks: Column) -> Column:
        return ((total * total).cast("decimal(28,0)") * (multiple / weeks).cast("decimal(10,0)")).cast(_WHOLE)

    fits = (F.col("n_early") >= least_weeks) & (n_late >= least_weeks)
    mean = lambda total, weeks: (total.cast("double") / 1_000_000 / weeks)
    return split.where(fits).groupBy("player_id", "season").agg(
        F.max(F.struct((side(F.col("early"), F.col("n_early")) + side(late, n_late)).alias("evenness"),
                       (-F.col("week")).alias("order"), "week", "position",
                       mean(F.col("early"), F.col("n_early")).alias("pts_before"),
                       mean(late, n_late).alias("pts_after"))).alias("s")).select(
        "player_id", "season", "s.position", F.col("s.week").alias("change_week"), "s.pts_before", "s.pts_after")


def teammate_correlation(points: DataFrame) -> DataFrame:
    """How points of teammates' positions move together within a week, per season.

    ``points``: player_id, season, week, team, position, fantasy_pts, one row per player, week
    and team. Each ordered pair of teammates in a week is one observation of how far both are
    from their season's mean. The sums over pairs follow from the sums per position of a
    team's week, so no pair is ever built.
    """
    season = Window.partitionBy("player_id", "season")
    exact = F.col("fantasy_pts").cast("decimal(18,6)")
    n = F.count("*").over(season)
    distance = ((exact * n).cast("decimal(24,6)") - F.sum(exact).over(season)).cast("decimal(24,6)") / n
    groups = points.withColumn("dev", distance.cast("decimal(30,12)")).where(F.col("position").isNotNull()).groupBy(
        "season", "week", "team", "position").agg(
        F.count("*").alias("n"), F.sum(F.col("dev").cast("double")).alias("s"),
        F.sum(F.col("dev").cast("double") * F.col("dev").cast("double")).alias("q"),
        F.min("dev").alias("low"), F.max("dev").alias("high"))
    side = lambda name: groups.select("season", "week", "team", *[F.col(c).alias(f"{c}_{name}") for c in groups.columns[3:]])
    same = F.col("position_a") == F.col("position_b")
    met = side("a").join(side("b"), ["season", "week", "team"]).where(~same | (F.col("n_a") > 1))
    # Within one position a player is not paired with itself.
    others = lambda pairs, own: F.when(same, pairs - own).otherwise(pairs)
    sums = met.groupBy("season", "position_a", "position_b").agg(
        F.sum(others(F.col("n_a") * F.col("n_b"), F.col("n_a"))).alias("pairs"),
        F.sum(others(F.col("s_a") * F.col("n_b"), F.col("s_a"))).alias("x"),
        F.sum(others(F.col("s_b") * F.col("n_a"), F.col("s_b"))).alias("y"),
        F.sum(others(F.col("q_a") * F.col("n_b"), F.col("q_a"))).alias("xx"),
        F.sum(others(F.col("q_b") * F.col("n_a"), F.col("q_b"))).alias("yy"),
        F.sum(others(F.col("s_a") * F.col("s_b"), F.col("q_a"))).alias("xy"),
        *[F.min(f"low_{i}").alias(f"low_{i}") for i in "ab"], *[F.max(f"high_{i}").alias(f"high_{i}") for i in "ab"])
    pairs = F.col("pairs").cast("double")
    spread = lambda squares, total: F.sqrt(F.greatest(pairs * squares - total * total, F.lit(0.0)))
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    correlation = F.try_divide(pairs * F.col("xy") - F.col("x") * F.col("y"),
                               spread(F.col("xx"), F.col("x")) * spread(F.col("yy"), F.col("y")))
    return sums.select("season", "position_a", "position_b", "pairs", F.when(varies, correlation).alias("correlation"))
