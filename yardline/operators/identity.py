"""Player identity: id columns, canonical stat names and the id crosswalk.

The stats feed keys players by GSIS id; leagues key them by the league host's
id. The crosswalk maps one to the other per season, built from seasonal
rosters. Every join here is keyed by season, and the crosswalk side is reduced
to one row per join key first, so a stat line never fans out.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.config import (
    DEFAULT_WEEKS,
    FEED_STAT_COLUMNS,
    ROSTER_ID_PREFERENCE,
    STATS_ID_PREFERENCE,
)
from yardline.functions.ids import full_name, normalize_id
from yardline.operators.selection import asc, pick_first

CROSSWALK_COLUMNS = ("season", "gsis_id", "sleeper_id", "full_name", "position")
# Order that decides which crosswalk row wins when several share a join key.
CROSSWALK_ORDER = ("gsis_id", "sleeper_id", "full_name", "position")


def filter_weeks(df: DataFrame, weeks: Iterable[int] | None = None) -> DataFrame:
    """Keep rows whose ``week`` is listed (default: regular season, weeks 1-18)."""
    wanted = sorted(set(weeks if weeks is not None else DEFAULT_WEEKS))
    return df.where(F.col("week").isin(wanted))


def resolve_id_column(df: DataFrame, preference: Sequence[str] = STATS_ID_PREFERENCE) -> DataFrame:
    """Expose the first present id column of ``preference`` as ``gsis_id``.

    The choice is made from the schema, never per row; values are untouched.
    No candidate column is an error.
    """
    chosen = next((c for c in preference if c in df.columns), None)
    if chosen is None:
        raise ValueError(f"no player id column; expected one of {list(preference)}")
    if chosen == "gsis_id":
        return df
    return df.select(*[F.col(c).alias("gsis_id") if c == chosen else F.col(c)
                       for c in df.columns if c != "gsis_id"])


def canonical_stats(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename feed stat columns to the canonical scoring names.

    A canonical stat whose feed column is absent becomes 0 in every row; a
    null cell of a present column stays null. Other columns pass through.
    """
    mapping = mapping or FEED_STAT_COLUMNS
    feed_cols = set(mapping)
    keep = [F.col(c) for c in df.columns if c not in feed_cols and c not in mapping.values()]
    stats = [
        (F.col(feed) if feed in df.columns else F.lit(0).cast("bigint")).alias(canonical)
        for feed, canonical in mapping.items()
    ]
    return df.select(*keep, *stats)


def roster_names(roster: DataFrame) -> DataFrame:
    """Roster rows with the player id resolved and ``full_name`` derived."""
    named = resolve_id_column(roster, ROSTER_ID_PREFERENCE)
    return named.withColumn("full_name", full_name(roster.columns))


def _crosswalk_rows(roster: DataFrame) -> DataFrame:
    return roster_names(roster).select(
        F.col("season"),
        F.col("gsis_id").cast("string").alias("gsis_id"),
        F.col("sleeper_id").cast("string").alias("sleeper_id"),
        F.col("full_name"),
        F.col("position"),
    ).where(F.col("gsis_id").isNotNull() & F.col("sleeper_id").isNotNull())


def build_crosswalk(roster: DataFrame) -> DataFrame:
    """Map stats-feed ids to league-host ids per season, with name and position.

    Rows missing either id are dropped; ids are kept as stored (as strings).
    One row per (season, gsis_id): the first by (sleeper_id, full_name,
    position) ascending, nulls last, so a traded player's two rows collapse.
    """
    return pick_first(_crosswalk_rows(roster), ["season", "gsis_id"],
                      [asc("sleeper_id"), asc("full_name"), asc("position")])


def crosswalk_by_normalized_id(crosswalk: DataFrame) -> DataFrame:
    """One crosswalk row per (season, normalized gsis_id), adding ``normalized_id``."""
    keyed = crosswalk.withColumn("normalized_id", normalize_id("gsis_id"))
    return pick_first(keyed.where(F.col("normalized_id").isNotNull()),
                      ["season", "normalized_id"], [asc(c) for c in CROSSWALK_ORDER])


def stats_id_map(roster: DataFrame) -> DataFrame:
    """The crosswalk keyed by (season, normalized gsis_id), built in one aggregation.

    Equal to ``crosswalk_by_normalized_id(build_crosswalk(roster))``: the
    winner there has the smallest gsis_id of its normalized id, and among that
    id's roster rows the crosswalk keeps the first by (sleeper_id, full_name,
    position) - the same order that breaks ties here.
    """
    keyed = _crosswalk_rows(roster).withColumn("normalized_id", normalize_id("gsis_id"))
    return pick_first(keyed.where(F.col("normalized_id").isNotNull()),
                      ["season", "normalized_id"], [asc(c) for c in CROSSWALK_ORDER])


def crosswalk_by_sleeper_id(crosswalk: DataFrame) -> DataFrame:
    """One crosswalk row per (season, sleeper_id)."""
    return pick_first(crosswalk, ["season", "sleeper_id"], [asc(c) for c in CROSSWALK_ORDER])


def join_stats_crosswalk(lines: DataFrame, crosswalk: DataFrame | None = None, *,
                         id_map: DataFrame | None = None) -> DataFrame:
    """Attach ``player_id`` (league-host id) to stat lines by season and normalized id.

    Pass the ``crosswalk``, or the ``id_map`` from ``stats_id_map`` (one
    aggregation fewer). Adds ``normalized_id``. Unmatched lines keep a null
    ``player_id``. The right side holds one row per key, so no line fans out;
    when it is small, adaptive execution turns this into a broadcast join.
    """
    keyed = lines.withColumn("normalized_id", normalize_id("gsis_id"))
    by_id = id_map if id_map is not None else crosswalk_by_normalized_id(crosswalk)
    xw = by_id.select("season", "normalized_id", F.col("sleeper_id").alias("player_id"))
    return keyed.join(xw, ["season", "normalized_id"], "left")


def attach_position(totals: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the crosswalk's position to season totals, by season and league-host id.

    The position is kept as stored, case included; no match gives null.
    """
    xw = crosswalk_by_sleeper_id(crosswalk).select(
        F.col("season").cast(totals.schema["season"].dataType).alias("season"),
        F.col("sleeper_id").alias("player_id"),
        "position",
    )
    base = totals.drop("position") if "position" in totals.columns else totals
    return base.join(xw, ["season", "player_id"], "left")


def attach_crosswalk_name(df: DataFrame, crosswalk: DataFrame, name_col: str = "player_name") -> DataFrame:
    """Add the crosswalk's full name for each (season, player_id) as ``name_col``."""
    xw = crosswalk_by_sleeper_id(crosswalk).select(
        F.col("season").cast(df.schema["season"].dataType).alias("season"),
        F.col("sleeper_id").alias("player_id"),
        F.col("full_name").alias(name_col),
    )
    return df.join(xw, ["season", "player_id"], "left")


def id_overlap(lines: DataFrame, crosswalk: DataFrame,
               weeks: Iterable[int] | None = None) -> DataFrame:
    """Per season of the stats: distinct normalized ids present in both stats and crosswalk.

    Only lines of ``weeks`` (default 1-18) contribute ids; every season of
    ``lines`` gets a row, 0 when nothing overlaps.
    """
    stat_ids = filter_weeks(lines, weeks).select("season", normalize_id("gsis_id").alias("nid")).where(F.col("nid").isNotNull())
    xw_ids = crosswalk.select("season", normalize_id("gsis_id").alias("nid")).where(F.col("nid").isNotNull())
    common = stat_ids.intersect(xw_ids).groupBy("season").agg(F.count("*").alias("common_ids"))
    seasons = lines.select("season").distinct()
    return seasons.join(common, "season", "left").select(
        "season", F.coalesce("common_ids", F.lit(0)).cast("bigint").alias("common_ids"))


def unmatched_stat_ids(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Stats-feed ids that find no crosswalk entry, with line counts and raw spellings.

    ``lines`` should be distinct lines of the weeks of interest. One row per
    (season, normalized_id) with ``n_lines`` and the sorted distinct raw ids.
    """
    keyed = lines.withColumn("normalized_id", normalize_id("gsis_id"))
    xw = crosswalk.select("season", normalize_id("gsis_id").alias("normalized_id")).distinct()
    missing = keyed.join(xw, ["season", "normalized_id"], "left_anti")
    return missing.groupBy("season", "normalized_id").agg(
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_set("gsis_id")).alias("raw_ids"),
    )
