"""Draft jobs: own forecasts for the coming season, and value drafting put to the test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import drafts, forecast
from yardline.operators.identity import attach_position, build_crosswalk
from yardline.plans.adp import lowest_adp
from yardline.plans.rosters import host_positions
from yardline.plans.season import season_totals_for, value_totals
from yardline.session import cut_lineage, scratch_folder
from yardline.sources.landed import Landed


def next_season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast points of every player for each season that follows at least two with totals."""
    landed = Landed(spark, data_dir)
    coming = forecast.forecast_totals(season_totals_for(landed))
    last = coming.withColumn("season", (F.col("season") - 1).cast("smallint"))
    placed = attach_position(last, build_crosswalk(landed.roster_seasons))
    return placed.select((F.col("season") + 1).cast("smallint").alias("season"), "player_id", "position", "predicted_pts")


def draft_picks(pool: DataFrame, out: str) -> DataFrame:
    """Draft every season of ``pool`` from every slot, store all picks in the new folder ``out`` and read them back."""
    drafts.simulate_drafts(pool).write.parquet(out)
    return pool.sparkSession.read.schema(drafts.PICKS).parquet(out)


def draft_backtest(spark: SparkSession, data_dir: str, source: str = "ffc", picks_path: str | None = None) -> DataFrame:
    """Points won by drafting on last season's value against drafting on average draft position.

    Every pick is kept under ``picks_path``, by default a new folder of the shared checkpoint folder.
    """
    landed = Landed(spark, data_dir)
    # Each of these is used several times below and would be worked out from the raw tables every time.
    crosswalk = cut_lineage(build_crosswalk(landed.roster_seasons))
    totals = cut_lineage(season_totals_for(landed))
    values = cut_lineage(value_totals(totals, crosswalk).select("season", "player_id", "vor"))
    adp = cut_lineage(lowest_adp(landed.adp_responses, crosswalk, source))
    pool = drafts.draft_pool(values, adp, host_positions(crosswalk))
    picks = draft_picks(pool, picks_path or scratch_folder(spark, "draft-picks"))
    return drafts.compare_drafts(picks, totals, drafts.drafted_seasons(values, adp))
