"""League jobs: settings, owners and weekly matchups, and the analytics built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import leagues as ops
from yardline.operators.curves import power_ratings
from yardline.operators.identity import build_crosswalk, crosswalk_by_sleeper_id
from yardline.operators.sketches import top_started
from yardline.plans.weekly import weekly_stats
from yardline.sources import feeds
from yardline.sources.landed import Landed

# The league host lists a team's defense under the team's code.
TEAM_CODE = "^[A-Z]{2,3}$"


def ingest_league_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settings row per league with its scoring weights as a map."""
    return feeds.league_settings(Landed(spark, data_dir).league_responses)


def ingest_league_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of each league as team rows with flattened user fields."""
    return feeds.league_teams(Landed(spark, data_dir).league_responses)


def ingest_league_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster_weekly rows: each league-week's latest matchup entries."""
    return feeds.league_matchups(Landed(spark, data_dir).league_responses)


def union_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matchup element of every fetch of every league-week, stacked by name."""
    elements = feeds.matchup_elements(Landed(spark, data_dir).league_responses)
    return elements.select("response_id", "league_id", "week", *feeds.matchup_fields(F.col("m")))


def matchup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head result of every matchup of every week."""
    return ops.matchup_results(ingest_league_matchups(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings per league roster."""
    return ops.league_standings(matchup_results(spark, data_dir))


def league_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of every league's rosters by winning margins, corrected for their opponents."""
    results = matchup_results(spark, data_dir)
    return power_ratings(results, ops.league_standings(results))


def player_start_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leagues roster and start each player, per week."""
    return ops.player_start_share(ingest_league_matchups(spark, data_dir))


def league_rostered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season points of every rostered player under its league's own scoring weights."""
    landed = Landed(spark, data_dir)
    return ops.league_rostered_points(
        feeds.league_settings(landed.league_responses),
        feeds.league_matchups(landed.league_responses),
        weekly_stats(landed.stat_lines, landed.roster_seasons))


def league_rostered_vor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every rostered player above replacement under its league's own rules.

    Points use the league's scoring weights (as league_rostered_points);
    positions come from the season's crosswalk; replacement level uses the
    default starting slots times the league's number of rosters, within the
    league's rostered players. Pools are (league, season, position). A league
    whose settings give no number of rosters has as many as its matchups show.
    """
    from pyspark.sql import functions as F

    from yardline.config import DEFAULT_STARTERS
    from yardline.operators.valuation import compute_vor

    landed = Landed(spark, data_dir)
    points = league_rostered_points(spark, data_dir)
    positions = crosswalk_by_sleeper_id(build_crosswalk(landed.roster_seasons)).select(
        F.col("season").cast("smallint").alias("season"), F.col("sleeper_id").alias("player_id"), "position")
    seen = feeds.league_matchups(landed.league_responses).groupBy("league_id").agg(
        F.count_distinct("roster_id").alias("seen"))
    stated = F.when(F.col("total_rosters") > 0, F.col("total_rosters"))
    sizes = seen.join(feeds.league_sizes(landed.league_responses), "league_id", "left").select(
        "league_id", F.greatest(F.coalesce(stated, "seen"), F.lit(1)).cast("int").alias("teams"))
    max_teams = sizes.agg(F.max("teams")).first()[0] or 1
    pooled = points.join(positions, ["season", "player_id"], "left").join(sizes, "league_id", "inner")
    valued = compute_vor(pooled, DEFAULT_STARTERS, "teams", by=("league_id", "season", "teams"),
                         max_teams=max_teams, broadcast_levels=False)
    return valued.select("league_id", "season", "teams", "player_id", "position", "fantasy_pts_season",
                         "replacement_pts", "vor", "tier")


def league_scored_vor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and tier of every player under each league's own weights, slots and team count.

    Leagues without a positive team count or without slots are left out;
    ``leagues_without_rules`` lists them.
    """
    landed = Landed(spark, data_dir)
    positions = crosswalk_by_sleeper_id(build_crosswalk(landed.roster_seasons)).select(
        F.col("season").cast("smallint").alias("season"), F.col("sleeper_id").alias("player_id"), "position")
    rules = feeds.league_rules(landed.league_responses).where((F.col("teams") > 0) & (F.size("slots") > 0))
    return ops.league_scored_values(rules, weekly_stats(landed.stat_lines, landed.roster_seasons), positions)


def leagues_without_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leagues whose players cannot be valued, with what their settings lack."""
    reason = (F.when(F.coalesce("teams", F.lit(0)) <= 0, F.lit("no team count"))
              .when(F.coalesce(F.size("slots"), F.lit(0)) <= 0, F.lit("no roster slots")))
    rules = feeds.league_rules(Landed(spark, data_dir).league_responses)
    return rules.select("league_id", "season", reason.alias("reason")).where(F.col("reason").isNotNull())


def approx_top_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most-started players per season across all leagues."""
    return top_started(ingest_league_matchups(spark, data_dir), 50)


def lineup_candidates(landed: Landed, *, team_defenses: bool = False) -> DataFrame:
    """Rostered players of every league roster and week with position and projected points.

    Positions come from the season's crosswalk (players without one are not
    candidates). With ``team_defenses`` the team codes on a roster, which stand
    for a whole defense, are candidates at ``DEF``. Projected points are
    from the newest projection of the week for the provider ids that map to the player, 0 when there is none.
    """
    matchups = feeds.league_matchups(landed.league_responses)
    candidates = matchups.select(
        "league_id", "season", "week", "roster_id",
        F.explode(F.array_distinct(F.filter("players", lambda x: x.isNotNull() & (x != "0"))))
        .alias("player_id"))
    positions = crosswalk_by_sleeper_id(build_crosswalk(landed.roster_seasons)).select(
        F.col("season").cast("smallint").alias("season"),
        F.col("sleeper_id").alias("player_id"), "position")
    directory = feeds.player_directory(landed.directory_pages).where(F.col("sleeper_id").isNotNull()) \
        .select(F.col("player_id").alias("tank_id"), "sleeper_id")
    projected = feeds.projections_weekly(landed.projection_pages) \
        .join(directory, F.col("player_id") == F.col("tank_id"), "inner") \
        .groupBy("season", "week", F.col("sleeper_id").alias("player_id")) \
        .agg(F.max("fantasy_pts").alias("projected_pts"))
    placed = candidates.join(positions, ["season", "player_id"], "left" if team_defenses else "inner")
    if team_defenses:
        placed = placed.withColumn("position", F.when(F.col("player_id").rlike(TEAM_CODE), F.lit("DEF"))
                                   .otherwise(F.col("position"))).where(F.col("position").isNotNull())
    pooled = placed \
        .join(projected, ["season", "week", "player_id"], "left") \
        .withColumn("projected_pts", F.coalesce("projected_pts", F.lit(0.0)))
    return pooled


def weekly_optimal_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every league roster and week, the starters that maximise projected points."""
    return ops.optimal_lineups(lineup_candidates(Landed(spark, data_dir)))


def weekly_league_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start/sit advice under each league's own starting slots, flex slots included."""
    landed = Landed(spark, data_dir)
    return ops.league_lineups(lineup_candidates(landed, team_defenses=True), feeds.league_slots(landed.league_responses))
