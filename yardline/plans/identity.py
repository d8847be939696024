"""Identity jobs: id spellings, id columns, names, the crosswalk and id monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.config import ROSTER_ID_PREFERENCE, STATS_ID_PREFERENCE
from yardline.functions import ids
from yardline.operators import identity as ops
from yardline.operators.players import link_players
from yardline.plans.weekly import distinct_lines, regular_season_lines, weekly_stats
from yardline.schemas import conform_types as conform
from yardline.sources import feeds
from yardline.sources.landed import Landed


def ingest_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The actual_weekly rows: weeks 1-18, canonical stats, league-host ids."""
    landed = Landed(spark, data_dir)
    return weekly_stats(landed.stat_lines, landed.roster_seasons)


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stats-feed id spelling of stats and rosters with its normalized form."""
    landed = Landed(spark, data_dir)
    spellings = landed.stat_lines.select("gsis_id").union(landed.roster_seasons.select("gsis_id")).distinct()
    return spellings.select("gsis_id", ids.normalize_id("gsis_id").alias("normalized_id"))


def resolve_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen player id column of each feed, exposed as gsis_id, tagged by table."""
    landed = Landed(spark, data_dir)
    stats = ops.resolve_id_column(landed.stat_lines, STATS_ID_PREFERENCE) \
        .select("line_id", "season", "gsis_id").distinct()
    roster = ops.resolve_id_column(landed.roster_seasons, ROSTER_ID_PREFERENCE) \
        .select("season", "gsis_id").distinct()
    return stats.select(F.lit("stat_lines").alias("source_table"), "line_id", "season", "gsis_id").unionByName(
        roster.select(F.lit("roster_seasons").alias("source_table"),
                      F.lit(None).cast("bigint").alias("line_id"), "season", "gsis_id"))


def canonical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line with the nine canonical stat columns."""
    lines = distinct_lines(Landed(spark, data_dir).stat_lines)
    return ops.canonical_stats(lines).select(
        "line_id", *[c for c in ("pass_yds", "pass_tds", "pass_ints", "rush_yds", "rush_tds",
                                 "rec_rec", "rec_yds", "rec_tds", "fumbles_lost")])


def filter_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines of the regular season (weeks 1-18), replays included."""
    return ops.filter_weeks(Landed(spark, data_dir).stat_lines).select("line_id", "gsis_id", "season", "week")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster row's full name, chosen by the name columns the roster has."""
    return ops.roster_names(Landed(spark, data_dir).roster_seasons).select("season", "gsis_id", "full_name")


def build_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal id crosswalk: one row per (season, gsis_id)."""
    return ops.build_crosswalk(Landed(spark, data_dir).roster_seasons)


def join_stats_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stat line (all weeks) with its normalized id and league-host id."""
    landed = Landed(spark, data_dir)
    lines = distinct_lines(landed.stat_lines.select("line_id", "gsis_id", "season", "week"))
    joined = ops.join_stats_crosswalk(lines, ops.build_crosswalk(landed.roster_seasons))
    return joined.select("line_id", "season", "week", "normalized_id", "player_id")


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: normalized ids present in both the regular-season stats and the crosswalk."""
    landed = Landed(spark, data_dir)
    return ops.id_overlap(landed.stat_lines, ops.build_crosswalk(landed.roster_seasons))


def unmatched_stat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season stats ids with no crosswalk entry, with line counts and raw spellings."""
    landed = Landed(spark, data_dir)
    lines = regular_season_lines(landed.stat_lines.select("line_id", "gsis_id", "season", "week"))
    return ops.unmatched_stat_ids(lines, ops.build_crosswalk(landed.roster_seasons))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats feed with the pinned columns cast (season smallint, week tinyint)."""
    return conform(Landed(spark, data_dir).stat_lines)


def player_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of all feeds and seasons linked into one record per player."""
    landed = Landed(spark, data_dir)
    rosters = landed.roster_seasons.select(ids.normalize_id("gsis_id").alias("gsis"), F.col("sleeper_id").alias("sleeper"))
    provided = feeds.provider_ids(landed.projection_pages, landed.directory_pages)
    return link_players(rosters.unionByName(provided, allowMissingColumns=True))
