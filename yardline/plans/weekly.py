"""Weekly stats: from the raw stats feed to the actual_weekly table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from yardline.config import CANONICAL_STATS, FEED_STAT_COLUMNS, STATS_ID_PREFERENCE
from yardline.operators.identity import (
    canonical_stats,
    filter_weeks,
    join_stats_crosswalk,
    resolve_id_column,
    stats_id_map,
)
from yardline.schemas import conform_types

ACTUAL_WEEKLY_COLUMNS = ("player_id", "season", "week", *CANONICAL_STATS)


def distinct_lines(stat_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    A replayed line repeats the whole row, id included, so whole-row
    ``distinct`` removes replays. It runs as a hash aggregate with map-side
    combining over only the columns the caller kept, where a per-key
    ``dropDuplicates`` would fall back to a sort-based aggregate.
    """
    return stat_lines.distinct()


def weekly_stats(stat_lines: DataFrame, roster_seasons: DataFrame,
                 weeks: Iterable[int] | None = None, *, keep_line_id: bool = False,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The actual_weekly rows: listed weeks, canonical stats, league-host ids.

    One row per distinct line_id of the listed weeks (default 1-18); a
    correction of a player-week is its own row. ``player_id`` comes from the
    season's crosswalk by normalized id, null when nothing matches. Filters
    run first so they reach the scan; the crosswalk join is planned by
    adaptive execution (broadcast while the crosswalk is small). ``keep`` names
    further feed columns to pass through.
    """
    feed = resolve_id_column(stat_lines, STATS_ID_PREFERENCE)
    wanted = ["line_id", "gsis_id", "season", "week", *keep,
              *[c for c in FEED_STAT_COLUMNS if c in feed.columns]]
    lines = distinct_lines(filter_weeks(feed.select(*wanted), weeks))
    lines = canonical_stats(resolve_id_column(lines, STATS_ID_PREFERENCE))
    joined = join_stats_crosswalk(lines, id_map=stats_id_map(roster_seasons))
    cols = (["line_id"] if keep_line_id else []) + list(ACTUAL_WEEKLY_COLUMNS) + list(keep)
    return conform_types(joined.select(*cols))


def write_actual_weekly(df: DataFrame, path: str) -> str:
    """Store actual_weekly partitioned by season and week; reruns replace their partitions."""
    from yardline.sources.tables import write_partitioned

    return write_partitioned(df.select(*ACTUAL_WEEKLY_COLUMNS), path, ["season", "week"])


def regular_season_lines(stat_lines: DataFrame, weeks: Iterable[int] | None = None) -> DataFrame:
    """Distinct lines of the listed weeks, with the id column resolved."""
    return resolve_id_column(distinct_lines(filter_weeks(stat_lines, weeks)), STATS_ID_PREFERENCE)



