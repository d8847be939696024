"""Approximate summaries checked against exact computations within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from yardline.plans import leagues, season
from yardline.plans.identity import ingest_weekly_stats


def test_top_started_within_bound(spark, sf001):
    matchups = leagues.ingest_league_matchups(spark, sf001).collect()
    starts = defaultdict(Counter)
    for m in matchups:
        for pid in set(m["starters"] or []):
            if pid and pid != "0":
                starts[m["season"]][pid] += 1
    top = defaultdict(list)
    for r in leagues.approx_top_started(spark, sf001).collect():
        top[r["season"]].append(r)
    for season_key, counts in starts.items():
        total = sum(counts.values())
        margin = 0.01 * total
        kth = sorted(counts.values(), reverse=True)[min(49, len(counts) - 1)]
        assert len(top[season_key]) == min(50, len(counts))
        for r in top[season_key]:
            assert abs(r["starts_approx"] - counts[r["player_id"]]) <= margin
            assert counts[r["player_id"]] >= kth - margin


def test_league_rostered_vor_equals_per_league_valuation(spark, sf001):
    from yardline.config import DEFAULT_STARTERS
    from yardline.operators.valuation import compute_vor

    out = leagues.league_rostered_vor(spark, sf001).cache()
    for row in out.select("league_id", "teams").distinct().collect():
        mine = out.where(F.col("league_id") == row["league_id"]).drop("teams")
        base = mine.select("league_id", "season", "player_id", "position", "fantasy_pts_season")
        alone = compute_vor(base, DEFAULT_STARTERS, row["teams"], by=("league_id", "season")).select(*mine.columns)
        assert mine.exceptAll(alone).count() == 0 and alone.exceptAll(mine).count() == 0
    out.unpersist()
