"""Season valuation: totals, value over replacement and tiers for every season at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.config import DEFAULT_STARTERS, DEFAULT_TEAMS, DEFAULT_TIER_Q, DEFAULT_WEIGHTS
from yardline.operators.identity import attach_position, build_crosswalk
from yardline.operators.scoring import score_weekly_exact, season_totals
from yardline.operators.valuation import compute_vor
from yardline.plans.weekly import weekly_stats
from yardline.schemas import conform_types
from yardline.sources.landed import Landed

VOR_COLUMNS = ("player_id", "season", "fantasy_pts_season", "position",
               "replacement_pts", "vor", "tier")


def totals_from_weekly(weekly: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Season totals per (player_id, season) from weekly rows.

    Rows are scored with ``weights`` only when they carry no ``fantasy_pts``
    yet; the sum is exact and null player ids are dropped.
    """
    scored = weekly if "fantasy_pts" in weekly.columns else score_weekly_exact(weekly, weights or DEFAULT_WEIGHTS)
    return conform_types(season_totals(scored))


def value_totals(totals: DataFrame, crosswalk: DataFrame, *,
                 starters: Mapping[str, int] | None = None, teams: int = DEFAULT_TEAMS,
                 q: float = DEFAULT_TIER_Q, tier_method: str = "quantile") -> DataFrame:
    """The vor rows: totals with crosswalk position, replacement level, VOR and tier."""
    positioned = attach_position(totals, crosswalk)
    valued = compute_vor(positioned, starters or DEFAULT_STARTERS, teams,
                         tier_method=tier_method, q=q, by=("season",))
    return valued.select(*VOR_COLUMNS)


def season_totals_for(landed: Landed, weeks: Iterable[int] | None = None, season: int | None = None) -> DataFrame:
    """Totals of all seasons, or of the given one; the filter reaches the scan."""
    lines = landed.stat_lines
    if season is not None:
        lines = lines.where(F.col("season") == season)
    return totals_from_weekly(weekly_stats(lines, landed.roster_seasons, weeks))


def season_vor_for(landed: Landed, teams: int = DEFAULT_TEAMS, season: int | None = None, **kwargs) -> DataFrame:
    totals = season_totals_for(landed, season=season)
    return value_totals(totals, build_crosswalk(landed.roster_seasons), teams=teams, **kwargs)


def calc_season_totals(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Score every player-week under half-PPR and total it per player and season."""
    return season_totals_for(Landed(spark, data_dir), season=season)


def calc_season_vor(spark: SparkSession, data_dir: str, teams: int = DEFAULT_TEAMS,
                    season: int | None = None) -> DataFrame:
    """Value every player-season above positional replacement and assign quantile tiers."""
    return season_vor_for(Landed(spark, data_dir), teams=teams, season=season)


def vor_league_size_sweep(spark: SparkSession, data_dir: str,
                          team_counts: Sequence[int] = (8, 10, 12, 14)) -> DataFrame:
    """Replacement level, VOR and tier for several league sizes in one job.

    Each player-season is repeated once per league size and the size becomes
    part of every ranking pool, so all sizes share one scan, one aggregation
    and one set of small replacement and tier tables.
    """
    landed = Landed(spark, data_dir)
    totals = season_totals_for(landed)
    positioned = attach_position(totals, build_crosswalk(landed.roster_seasons))
    sizes = sorted({int(t) for t in team_counts})
    per_size = positioned.select("*", F.explode(F.array(*[F.lit(t) for t in sizes])).alias("teams"))
    valued = compute_vor(per_size, DEFAULT_STARTERS, "teams", by=("teams", "season"), max_teams=sizes[-1])
    return valued.select("teams", "player_id", "season", "position",
                         "fantasy_pts_season", "replacement_pts", "vor", "tier")
