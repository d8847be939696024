"""Results that must not depend on how rows are partitioned, when they land, or which columns a feed sends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from yardline.plans.boards import weekly_board
from yardline.plans.identity import canonical_stats, full_name, ingest_weekly_stats
from yardline.plans.leagues import league_rostered_vor
from yardline.sources.landed import Landed
from yardline.streaming.jobs import stream_weekly_stats

SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def _without(spark, source: str, target, table: str, column: str) -> str:
    for name in ("stat_lines", "roster_seasons"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        (df.drop(column) if name == table else df).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_a_feed_without_player_ids_is_an_error(spark, sf0001, tmp_path):
    folder = _without(spark, sf0001, tmp_path, "stat_lines", "gsis_id")
    with pytest.raises(ValueError):
        ingest_weekly_stats(spark, folder).collect()


def test_an_absent_stat_counts_as_zero(spark, sf0001, tmp_path):
    folder = _without(spark, sf0001, tmp_path, "stat_lines", "fumbles_lost")
    assert canonical_stats(spark, folder).agg(F.count_distinct("fumbles_lost"), F.max("fumbles_lost")).first()[:] == (1, 0)


def test_names_come_from_the_columns_a_roster_has(spark, sf0001, tmp_path):
    folder = _without(spark, sf0001, tmp_path, "roster_seasons", "display_name")
    assert full_name(spark, folder).where("full_name is not null").count() > 0


def test_lines_whose_file_lands_late_are_stored(spark, sf0001, tmp_path):
    landed = Landed(spark, sf0001)
    middle = landed.stat_lines.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part in (landed.stat_lines.where(F.col("landed_at") > middle), landed.stat_lines.where(F.col("landed_at") <= middle),
                 landed.stat_lines):  # the last one repeats every line
        part.write.mode("append").parquet(landing)
        stream_weekly_stats(spark, landing, landed.roster_seasons, out, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(out).count() == ingest_weekly_stats(spark, sf0001).count()


def test_every_league_is_valued_whatever_its_size(spark, sf0001, tmp_path):
    """One league claims 40 rosters and another none; the responses are altered for this test."""
    for name in ("stat_lines", "roster_seasons"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    responses = spark.read.parquet(f"{sf0001}/league_responses.parquet")
    leagues = [r[0] for r in responses.select("league_id").distinct().orderBy("league_id").limit(2).collect()]
    size = F.when(F.col("league_id") == leagues[0], '"total_rosters": 40').otherwise('"no_rosters": 0')
    altered = F.when((F.col("endpoint") == "league") & F.col("league_id").isin(leagues),
                     F.regexp_replace(F.col("payload"), F.lit(r'"total_rosters":\s*\d+'), size)).otherwise(F.col("payload"))
    responses.withColumn("payload", altered).write.parquet(f"{tmp_path}/league_responses.parquet")
    before = {r[0] for r in league_rostered_vor(spark, sf0001).select("league_id").distinct().collect()}
    after = {r[0]: r[1] for r in league_rostered_vor(spark, str(tmp_path)).groupBy("league_id").agg(F.max("teams")).collect()}
    assert set(after) == before
    assert after.get(leagues[0], 40) == 40
