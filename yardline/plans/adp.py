"""Draft-position jobs: parse the three feeds, match names to ids, store and compare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.numbers import POINTS_DECIMAL
from yardline.operators import boards
from yardline.operators.curves import value_curve
from yardline.operators.identity import build_crosswalk
from yardline.operators.names import name_candidates
from yardline.plans.season import season_totals_for, season_vor_for
from yardline.sources import feeds
from yardline.sources.landed import Landed
from yardline.sources.tables import read_adp_file

ENTRY_COLUMNS = ("response_id", "season", "full_name", "position", "adp")


def _parseable(responses: DataFrame) -> DataFrame:
    return responses.where(feeds.adp_valid())


def adp_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every CSV draft-position response."""
    responses = Landed(spark, data_dir).adp_responses.where(F.col("source") == "fantasypros")
    return feeds.adp_from_csv(responses).select(*ENTRY_COLUMNS)


def adp_from_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every keyed JSON draft-position response."""
    return feeds.adp_from_keyed_json(Landed(spark, data_dir).adp_responses).select(*ENTRY_COLUMNS)


def adp_from_grouped_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every grouped JSON draft-position response."""
    return feeds.adp_from_grouped_json(Landed(spark, data_dir).adp_responses).select(*ENTRY_COLUMNS)


def crosswalk_names(crosswalk: DataFrame) -> DataFrame:
    """Distinct (season, full_name, sleeper_id) of the crosswalk, for name matching."""
    return crosswalk.select("season", "full_name", "sleeper_id").where(F.col("full_name").isNotNull()).distinct()


def match_by_name(entries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Exact, case-sensitive name match within the season; namesakes fan out, unknowns drop."""
    names = crosswalk_names(crosswalk)
    return entries.join(names, ["season", "full_name"], "inner").withColumnRenamed("sleeper_id", "player_id")


def match_adp_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed entry of every parseable response matched to league-host ids by name."""
    landed = Landed(spark, data_dir)
    entries = feeds.adp_entries(landed.adp_responses, latest_only=False)
    matched = match_by_name(entries, build_crosswalk(landed.roster_seasons))
    return matched.select("response_id", "season", "full_name", "player_id", "position", "adp")


def adp_table(adp_responses: DataFrame, roster_seasons: DataFrame,
              sources: Sequence[str] | None = None) -> DataFrame:
    """The adp rows: latest parseable response per (source, season, page), matched by name."""
    return _adp_rows(feeds.adp_entries(adp_responses, sources), build_crosswalk(roster_seasons))


def lowest_adp(adp_responses: DataFrame, crosswalk: DataFrame, source: str) -> DataFrame:
    """The adp rows of ``source``, only the lowest above 0 of each season, name and feed position.

    Entries are reduced before they are matched: a name listed on many pages would otherwise
    multiply with all its namesakes.
    """
    keys = ["source", "season", "full_name", "position"]
    entries = feeds.adp_entries(adp_responses, [source]).where(F.col("adp") > 0)
    return _adp_rows(entries.groupBy(*keys).agg(F.min("adp").alias("adp")), crosswalk)


def _adp_rows(entries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return match_by_name(entries, crosswalk).select(
        "player_id", "position", "adp",
        F.col("season").cast("smallint").alias("season"), "source")


def adp_from_file(spark: SparkSession, path: str, season: int, roster_seasons: DataFrame) -> DataFrame:
    """The adp rows of one season from a local draft-position file, matched by name."""
    entries = read_adp_file(spark, path).withColumn("season", F.lit(season))
    matched = match_by_name(entries, build_crosswalk(roster_seasons))
    return matched.select("player_id", "adp", F.col("season").cast("smallint").alias("season"))


def ingest_adp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adp table for all three sources and every season."""
    landed = Landed(spark, data_dir)
    return adp_table(landed.adp_responses, landed.roster_seasons)


def attach_adp_rows(landed: Landed, source: str = "ffc", teams: int = 12) -> DataFrame:
    valued = season_vor_for(landed, teams=teams)
    adp = adp_table(landed.adp_responses, landed.roster_seasons, [source]).drop("position", "source")
    return boards.attach_adp(valued, adp)


def attach_adp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season values joined to ffc draft positions, with value per pick."""
    return attach_adp_rows(Landed(spark, data_dir)).select(
        "player_id", "season", "position", "fantasy_pts_season", "vor", "tier",
        "adp", "adp_stdev", "value_vs_adp")


def value_vs_adp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value per draft pick over the distinct (vor, adp) pairs of the valued players."""
    pairs = attach_adp_rows(Landed(spark, data_dir)).select("vor", "adp").distinct()
    return pairs.withColumn("value_vs_adp", boards.value_vs_adp("vor", "adp"))


def adp_source_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: how many sources rank them and their mean, best and worst ADP."""
    adp = ingest_adp(spark, data_dir).where(F.col("adp") > 0)
    return adp.groupBy("season", "player_id").agg(
        F.count_distinct("source").alias("n_sources"),
        F.avg("adp").alias("adp_mean"),
        F.min("adp").alias("adp_min"),
        F.max("adp").alias("adp_max"),
    )


def adp_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, season and player: ADP at the first and the latest fetch, and the change.

    Every parseable fetch counts (refetches are what show movement). Entries
    with no ADP or ADP 0 are left out. First and latest are by fetch time,
    then response id; the choice is an aggregate, so no player's fetches are
    gathered in a list.
    """
    landed = Landed(spark, data_dir)
    entries = feeds.adp_entries(landed.adp_responses, latest_only=False).where(F.col("adp") > 0)
    matched = match_by_name(entries, build_crosswalk(landed.roster_seasons))
    order = F.struct(F.unix_micros("fetched_at"), F.col("response_id"))
    moved = matched.groupBy("source", "season", "player_id").agg(
        F.count_distinct("response_id").alias("fetches"),
        F.min_by("adp", order).alias("first_adp"),
        F.max_by("adp", order).alias("latest_adp"),
    )
    return moved.select(
        "source", F.col("season").cast("smallint").alias("season"), "player_id", "fetches",
        "first_adp", "latest_adp", (F.col("latest_adp") - F.col("first_adp")).alias("adp_change"))


def adp_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players that draft-position names without an exact match probably mean."""
    landed = Landed(spark, data_dir)
    names = feeds.adp_entries(landed.adp_responses).select("season", F.col("full_name").alias("adp_name"))
    return name_candidates(names, build_crosswalk(landed.roster_seasons))


def adp_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season points that each position returned by draft position, over all seasons with totals."""
    landed = Landed(spark, data_dir)
    totals = season_totals_for(landed)
    usable = (F.col("adp") > 0) & (F.col("adp") < float("inf"))
    picks = (adp_table(landed.adp_responses, landed.roster_seasons).where(usable)
             .join(F.broadcast(totals.select("season").distinct()), "season")
             .join(totals, ["season", "player_id"], "left"))
    return value_curve(picks.select("source", "position", "adp", F.coalesce(
        F.col("fantasy_pts_season").cast(POINTS_DECIMAL), F.lit(0)).cast(POINTS_DECIMAL).alias("pts")))
