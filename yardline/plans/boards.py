"""Board jobs: draft boards, weekly start/sit boards and season boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.config import ADP_SOURCES, DEFAULT_STARTERS, DEFAULT_TEAMS, DRAFT_BOARD_LIMIT
from yardline.functions.numbers import round_half_even_tenth
from yardline.operators import boards as ops
from yardline.operators import scoring
from yardline.operators.identity import attach_crosswalk_name, attach_position, build_crosswalk
from yardline.operators.selection import asc, desc, pick_first
from yardline.operators.valuation import compute_vor
from yardline.plans.adp import adp_from_file, adp_table, attach_adp_rows
from yardline.plans.season import VOR_COLUMNS, season_vor_for
from yardline.plans.weekly import weekly_stats
from yardline.schemas import ADP, conform_types
from yardline.sources.tables import path_exists
from yardline.sources import feeds
from yardline.sources.landed import Landed

DRAFT_COLUMNS = ("season", "board_rank", "player_id", "position", "fantasy_pts_season",
                 "vor", "tier", "adp", "value_vs_adp")


def draft_board_rows(valued: DataFrame, adp: DataFrame | None, crosswalk: DataFrame,
                     limit: int = DRAFT_BOARD_LIMIT) -> DataFrame:
    """Draft board: values + ADP, no defensive/punter rows, names, top ``limit`` per season.

    With no ADP at all the ADP columns are null rather than an error.
    """
    if adp is None:
        with_adp = valued.withColumn("adp", F.lit(None).cast("double")) \
            .withColumn("adp_stdev", F.lit(None).cast("double")) \
            .withColumn("value_vs_adp", F.lit(None).cast("double"))
    else:
        with_adp = ops.attach_adp(valued, adp)
    kept = ops.exclude_positions(with_adp)
    named = attach_crosswalk_name(kept, crosswalk, "player_name")
    ranked = ops.rank_within(named, ["season"], ops.draft_order(), limit=limit)
    return ranked.select("season", "board_rank", "player_id", "player_name", *DRAFT_COLUMNS[3:])


def draft_board(spark: SparkSession, data_dir: str, source: str = "ffc",
                teams: int = DEFAULT_TEAMS, limit: int = DRAFT_BOARD_LIMIT,
                adp_path: str | None = None, season: int | None = None,
                adp_file: str | None = None) -> DataFrame:
    """Each season's draft board: 150 players by tier and value against ADP, with names.

    ``season`` limits the board to one season. ``adp_file`` names a local
    draft-position file for that season, which then replaces every source.
    ADP comes from the stored adp table at ``adp_path`` when it holds rows of
    ``source``, else from the landed responses; with no ADP at all the ADP
    columns are null.
    """
    if source not in ADP_SOURCES:
        raise ValueError(f"unknown draft-position source {source!r}; expected one of {list(ADP_SOURCES)}")
    if adp_file is not None and season is None:
        raise ValueError("a draft-position file holds one season; name it")
    landed = Landed(spark, data_dir)
    valued = season_vor_for(landed, teams=teams, season=season)
    if adp_file is not None:
        adp = adp_from_file(spark, adp_file, season, landed.roster_seasons)
        return draft_board_rows(valued, adp, build_crosswalk(landed.roster_seasons), limit)
    adp = None
    if adp_path is not None and path_exists(spark, adp_path):
        stored = spark.read.schema(ADP).parquet(adp_path).where(F.col("source") == source)
        if not stored.isEmpty():
            adp = stored
    if adp is None and landed.adp_responses.where(F.col("source") == source).limit(1).count() > 0:
        adp = adp_table(landed.adp_responses, landed.roster_seasons, [source])
    if adp is not None:
        adp = adp.drop("position", "source")
    return draft_board_rows(valued, adp, build_crosswalk(landed.roster_seasons), limit)


def draft_order_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued players with ffc ADP ranked for a draft, first 150 per season."""
    rows = attach_adp_rows(Landed(spark, data_dir))
    return ops.rank_within(rows, ["season"], ops.draft_order(), limit=DRAFT_BOARD_LIMIT) \
        .select(*DRAFT_COLUMNS)


def exclude_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued players without defensive and punter positions."""
    return ops.exclude_positions(season_vor_for(Landed(spark, data_dir))).select("player_id", "season", "position")


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued players with crosswalk names and provider-directory names and teams."""
    landed = Landed(spark, data_dir)
    valued = season_vor_for(landed)
    named = ops.attach_names(valued, build_crosswalk(landed.roster_seasons),
                             feeds.player_directory(landed.directory_pages))
    return named.select("player_name", "player_id", "season", "full_name", "team")


def positional_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued players listed position by position, best tier and value first."""
    valued = season_vor_for(Landed(spark, data_dir))
    ranked = ops.rank_by_global_sort(valued, ["season", "position"], ops.positional_order_cols(),
                                     rank_col="pos_rank")
    return ranked.select("season", "position", "pos_rank", "player_id", "tier", "vor")


def season_board(spark: SparkSession, data_dir: str, teams: int = DEFAULT_TEAMS,
                 season: int | None = None) -> DataFrame:
    """Season values for a league size with provider names and teams, unsorted."""
    landed = Landed(spark, data_dir)
    valued = season_vor_for(landed, teams=teams, season=season)
    if landed.stat_lines.isEmpty():
        raise ValueError("no season totals: no stat lines have landed")
    named = ops.attach_directory_names(valued, feeds.player_directory(landed.directory_pages))
    return named.select(*VOR_COLUMNS, "full_name", "team")


def weekly_values(projections: DataFrame, teams: int = DEFAULT_TEAMS) -> DataFrame:
    """Projected weekly points valued above weekly replacement, pools per (season, week, position)."""
    return compute_vor(projections, DEFAULT_STARTERS, teams, by=("season", "week"), points_col="fantasy_pts")


def weekly_board_rows(projections: DataFrame, limit: int | None = None) -> DataFrame:
    """Ranked weekly boards: a per-group limit keeps the top rows; no limit ranks all rows
    with a global sort so a large week is spread over many tasks."""
    valued = weekly_values(projections)
    if limit is None:
        return ops.rank_by_global_sort(valued, ["season", "week"], ops.weekly_order())
    return ops.rank_within(valued, ["season", "week"], ops.weekly_order(), limit=limit)


def weekly_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start/sit board of every projected week: value, tier and rank, figures rounded."""
    ranked = weekly_board_rows(feeds.projections_weekly(Landed(spark, data_dir).projection_pages))
    return ranked.select(
        "season", "week", "board_rank", "player_id", "full_name", "position",
        round_half_even_tenth("fantasy_pts").alias("pts"),
        round_half_even_tenth("vor").alias("vor_f"), "tier")


def weekly_order_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command-line start/sit board: first 150 per week, unrounded."""
    ranked = weekly_board_rows(feeds.projections_weekly(Landed(spark, data_dir).projection_pages),
                               limit=DRAFT_BOARD_LIMIT)
    return ranked.select("season", "week", "board_rank", "player_id", "full_name", "position",
                         "fantasy_pts", "vor", "tier")


def round_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board rounding (one decimal, halves to even) of every distinct projected figure."""
    pts = feeds.projections_weekly(Landed(spark, data_dir).projection_pages).select("fantasy_pts").distinct()
    return pts.select("fantasy_pts", round_half_even_tenth("fantasy_pts").alias("pts"))


def projected_vor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preseason values from projected season totals, positions from the projections."""
    weekly = feeds.projections_weekly(Landed(spark, data_dir).projection_pages)
    totals = conform_types(scoring.season_totals(weekly))
    positions = pick_first(
        weekly.where(F.col("player_id").isNotNull()).select("player_id", "season", "week", "position"),
        ["player_id", "season"], [desc("week"), asc("position")]).drop("week")
    valued = compute_vor(totals.join(positions, ["player_id", "season"], "left"),
                         DEFAULT_STARTERS, DEFAULT_TEAMS)
    return valued.select("player_id", "season", "position", "fantasy_pts_season",
                         "replacement_pts", "vor", "tier")


def weekly_actual_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual weekly points valued above weekly replacement level and tiered."""
    landed = Landed(spark, data_dir)
    scored = scoring.score_weekly_exact(weekly_stats(landed.stat_lines, landed.roster_seasons))
    weekly = scored.where(F.col("player_id").isNotNull()).groupBy("player_id", "season", "week") \
        .agg(F.sum("fantasy_pts").cast("double").alias("fantasy_pts"))
    positioned = attach_position(weekly, build_crosswalk(landed.roster_seasons))
    valued = compute_vor(positioned, DEFAULT_STARTERS, DEFAULT_TEAMS,
                         by=("season", "week"), points_col="fantasy_pts")
    return valued.select("player_id", "season", "week", "position", "fantasy_pts",
                         "replacement_pts", "vor", "tier")
