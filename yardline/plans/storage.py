"""Storage round trips: partitioned writes that replace, and partition-pruned reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.schemas import ACTUAL_WEEKLY, STAT_LINES
from yardline.session import scratch_folder
from yardline.sources.landed import Landed
from yardline.sources.tables import scan_partitioned as scan
from yardline.sources.tables import write_partitioned as write
from yardline.plans.weekly import weekly_stats, write_actual_weekly


def write_partitioned(spark: SparkSession, data_dir: str, season: int = 2024) -> DataFrame:
    """Write the stats feed by season and week, rewrite one season, and read the table back.

    The rewrite replaces that season's partitions, so no row is doubled.
    """
    lines = Landed(spark, data_dir).stat_lines
    path = scratch_folder(spark, "stat_lines")
    write(lines, path, ["season", "week"])
    write(lines.where(F.col("season") == season), path, ["season", "week"])
    stored = spark.read.schema(STAT_LINES).parquet(path)
    return stored.select(*STAT_LINES.fieldNames())


def scan_partitioned(spark: SparkSession, data_dir: str, season: int = 2024) -> DataFrame:
    """Store actual_weekly, then read one season of it back with season restored."""
    landed = Landed(spark, data_dir)
    path = scratch_folder(spark, "actual_weekly")
    write_actual_weekly(weekly_stats(landed.stat_lines, landed.roster_seasons), path)
    return scan(spark, path, ACTUAL_WEEKLY, season=season)
