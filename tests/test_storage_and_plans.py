"""Stored tables, properties of the valuation, and physical-plan checks."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from yardline.config import DEFAULT_STARTERS, DEFAULT_TEAMS
from yardline.plans import boards, identity, season, storage, valuation
from yardline.session import checkpoint_root
from yardline.sources.landed import Landed


def _fresh(spark, label):
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def test_rewrite_replaces_partitions(spark, sf0001):
    lines = Landed(spark, sf0001).stat_lines
    out = storage.write_partitioned(spark, sf0001)
    assert out.count() == lines.count()
    assert out.exceptAll(lines).count() == 0 and lines.exceptAll(out).count() == 0


def test_conform_types_rejects_overflow(spark):
    from yardline.schemas import conform_types

    df = spark.createDataFrame([(2024, 300)], "season int, week int")
    with pytest.raises(Exception):
        conform_types(df).collect()


def test_vor_laws(spark, sf001):
    vor = season.calc_season_vor(spark, sf001).cache()
    k = {p: n * DEFAULT_TEAMS for p, n in DEFAULT_STARTERS.items()}
    positives = vor.where(F.col("vor") > 0).groupBy("season", "position").count().collect()
    assert all(r["count"] <= k[r["position"]] for r in positives)
    rows = vor.where(F.col("vor").isNotNull()).orderBy("season", "position", F.col("vor").desc(), "player_id").collect()
    for a, b in zip(rows, rows[1:]):
        if (a["season"], a["position"]) == (b["season"], b["position"]):
            assert a["tier"] <= b["tier"]
    vor.unpersist()


def test_results_ignore_partitioning(spark, sf001):
    landed = Landed(spark, sf001)
    from yardline.plans.season import totals_from_weekly, value_totals
    from yardline.plans.weekly import weekly_stats
    from yardline.operators.identity import build_crosswalk

    shuffled = landed.stat_lines.repartition(13, "week")
    a = season.calc_season_vor(spark, sf001)
    b = value_totals(totals_from_weekly(weekly_stats(shuffled, landed.roster_seasons)),
                     build_crosswalk(landed.roster_seasons.repartition(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [season.calc_season_vor, boards.draft_board, boards.weekly_board,
                                   identity.ingest_weekly_stats])
def test_no_python_udfs(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_week_filter_reaches_scan(spark, sf0001):
    plan = identity.ingest_weekly_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(week" in plan or "PushedFilters: [IsNotNull(week), In(week" in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(season.calc_season_totals(spark, sf0001))
    stat_scan = [line for line in plan.splitlines() if "stat_lines" in line and "ReadSchema" in line][0]
    assert "player_display_name" not in stat_scan and "landed_at" not in stat_scan


def test_store_all_rerun_strict_and_season_board(spark, sf0001):
    from yardline.plans.jobs import season_board_from_store, store_all
    from yardline.schemas import LANDED
    from yardline.sources import feeds

    root = _fresh(spark, "store")
    first = store_all(spark, sf0001, root)
    counts = {t: spark.read.parquet(p).count() for t, p in first.items()}
    # Rejects of a feed that has none any more go with the next run.
    (spark.read.parquet(first["rejects"]).withColumn("table_name", F.lit("retired_feed"))
     .write.mode("append").parquet(first["rejects"]))
    store_all(spark, sf0001, root)
    assert {t: spark.read.parquet(p).count() for t, p in first.items()} == counts
    assert counts["actual_weekly"] == identity.ingest_weekly_stats(spark, sf0001).count()

    landed = Landed(spark, sf0001)
    board = season_board_from_store(spark, root, feeds.player_directory(landed.directory_pages))
    assert board.count() == counts["vor"]
    with pytest.raises(ValueError):
        season_board_from_store(spark, f"{root}-empty", feeds.player_directory(landed.directory_pages))
    if counts["rejects"]:
        with pytest.raises(ValueError):
            store_all(spark, sf0001, _fresh(spark, "strict"), strict=True)
    assert set(LANDED) == {"stat_lines", "roster_seasons", "projection_pages", "adp_responses",
                           "league_responses", "directory_pages"}


@pytest.mark.parametrize("query", [boards.draft_board, boards.weekly_order_topk, valuation.replacement_level])
def test_top_rows_limited_before_shuffle(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2
