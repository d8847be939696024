"""Player directory jobs from the projection provider's team rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.sources import feeds
from yardline.sources.landed import Landed


def ingest_player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directory row per provider id, with league-host ids for name lookups."""
    return feeds.player_directory(Landed(spark, data_dir).directory_pages)


def dedup_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per provider id over every roster page fetched: newest fetch wins."""
    return feeds.dedup_players(feeds.directory_rows(Landed(spark, data_dir).directory_pages))
