"""Batch jobs that store tables: every landed feed to its partitioned table.

``store_all`` writes, under one root folder:

=================  ==========================  =========================
table              partitioned by              built from
=================  ==========================  =========================
actual_weekly      season, week                stat_lines, roster_seasons
totals             season                      actual_weekly
vor                season                      totals, roster_seasons
adp                season, source              adp_responses, roster_seasons
projection_weekly  season, week                projection_pages
league             season, league_id           league_responses
team               league_id                   league_responses
roster_weekly      season, week                league_responses
directory          (none)                      directory_pages
rejects            (none)                      all payload tables
=================  ==========================  =========================

Rewriting a partition replaces it, so rerunning a job never duplicates rows
and leaves other partitions alone. Stored tables are read back where a later
stage needs them, which cuts lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.config import DEFAULT_TEAMS
from yardline.operators.identity import build_crosswalk
from yardline.plans.adp import adp_table
from yardline.plans.season import season_totals_for, totals_from_weekly, value_totals
from yardline.plans.weekly import weekly_stats
from yardline.schemas import ACTUAL_WEEKLY, TOTALS
from yardline.sources import feeds
from yardline.sources.landed import Landed
from yardline.sources.tables import scan_partitioned, write_partitioned


def store_all(spark: SparkSession, data_dir: str, out_root: str, *, teams: int = DEFAULT_TEAMS,
              strict: bool = False) -> dict[str, str]:
    """Write every stored table under ``out_root``; returns table name -> path.

    With ``strict`` the job fails on the first unparseable response instead
    of quarantining it in ``rejects``.
    """
    landed = Landed(spark, data_dir)
    root = out_root.rstrip("/")
    rejects = feeds.payload_rejects(landed.projection_pages, landed.adp_responses,
                                    landed.league_responses, landed.directory_pages)
    if strict:
        feeds.fail_on_rejects(rejects)
    # Written whole, so that a feed without rejects loses its old ones.
    paths = {"rejects": write_partitioned(rejects, f"{root}/rejects")}

    paths["actual_weekly"] = write_partitioned(
        weekly_stats(landed.stat_lines, landed.roster_seasons), f"{root}/actual_weekly", ["season", "week"])
    weekly = spark.read.schema(ACTUAL_WEEKLY).parquet(paths["actual_weekly"])
    paths |= store_values(totals_from_weekly(weekly), landed.roster_seasons, root, teams=teams)

    paths["adp"] = write_partitioned(adp_table(landed.adp_responses, landed.roster_seasons),
                                     f"{root}/adp", ["season", "source"])
    paths["projection_weekly"] = write_partitioned(feeds.projections_weekly(landed.projection_pages),
                                                   f"{root}/projection_weekly", ["season", "week"])
    paths["league"] = write_partitioned(feeds.league_settings(landed.league_responses),
                                        f"{root}/league", ["season", "league_id"])
    paths["team"] = write_partitioned(feeds.league_teams(landed.league_responses), f"{root}/team", ["league_id"])
    paths["roster_weekly"] = write_partitioned(feeds.league_matchups(landed.league_responses),
                                               f"{root}/roster_weekly", ["season", "week"])
    paths["directory"] = write_partitioned(feeds.player_directory(landed.directory_pages), f"{root}/directory")
    return paths


def store_values(totals: DataFrame, roster_seasons: DataFrame, root: str, *, teams: int = DEFAULT_TEAMS,
                 season: int | None = None) -> dict[str, str]:
    """Write the totals and vor tables, replacing only the seasons that ``totals`` holds."""
    spark = totals.sparkSession
    paths = {"totals": write_partitioned(totals, f"{root}/totals", ["season"])}
    stored = scan_partitioned(spark, paths["totals"], TOTALS, season=season)
    paths["vor"] = write_partitioned(
        value_totals(stored, build_crosswalk(roster_seasons), teams=teams), f"{root}/vor", ["season"])
    return paths


def refresh_season(spark: SparkSession, data_dir: str, out_root: str, season: int, *,
                   teams: int = DEFAULT_TEAMS) -> dict[str, str]:
    """Run one season's stored totals and values again, for lines that landed late.

    Other stored seasons stay as they are. A season without totals is an error and
    leaves the store unchanged.
    """
    landed = Landed(spark, data_dir)
    totals = season_totals_for(landed, season=season)
    if totals.isEmpty():
        raise ValueError(f"season {season} has no stat lines of known players; nothing was stored")
    return store_values(totals, landed.roster_seasons, out_root.rstrip("/"), teams=teams, season=season)


def season_board_from_store(spark: SparkSession, out_root: str, directory: DataFrame,
                            season: int | None = None) -> DataFrame:
    """The season board from stored vor rows; no stored totals is an error."""
    from yardline.operators.boards import attach_directory_names
    from yardline.schemas import VOR

    vor = scan_partitioned(spark, f"{out_root.rstrip('/')}/vor", VOR, season=season)
    if vor.isEmpty():
        raise ValueError("no season totals are stored; run the season job first")
    return attach_directory_names(vor, directory)


__all__ = ["store_all", "store_values", "refresh_season", "season_board_from_store"]
