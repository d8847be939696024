"""Jobs on one season, league values and rest-of-season points, against plain Python and their own laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from yardline.__main__ import main
from yardline.plans import leagues as league_plans
from yardline.plans import boards, season
from yardline.sources import feeds
from yardline.sources.landed import Landed


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_a_file_gives_the_board_of_the_source_it_holds(spark, sf001, tmp_path):
    responses = Landed(spark, sf001).adp_responses.where(F.col("season") == 2025)
    path = str(tmp_path / "picks.NDJSON")
    feeds.adp_entries(responses, ["underdog"]).select("full_name", "position", "adp").write.json(path)
    from_file = boards.draft_board(spark, sf001, season=2025, adp_file=path)
    assert _rows(from_file) == _rows(boards.draft_board(spark, sf001, source="underdog").where(F.col("season") == 2025))
    with pytest.raises(ValueError):
        boards.draft_board(spark, sf001, adp_file=path)


def _league_values(points, slots, teams):
    """Replacement points, value and tier per player of one league, step by step."""
    order = sorted(points, key=lambda p: (-p[2], p[0]))
    starts = set()
    for position in {p[1] for p in order}:
        starts |= {p[0] for p in [p for p in order if p[1] == position][:slots.count(position) * teams]}
    rest = [p for p in order if p[1] in ("RB", "WR", "TE") and p[0] not in starts]
    starts |= {p[0] for p in rest[:slots.count("FLEX") * teams]}
    out = {}
    for position in {p[1] for p in order}:
        pool = [p for p in order if p[1] == position]
        takes = position in slots or ("FLEX" in slots and position in ("RB", "WR", "TE"))
        level = max([p[2] for p in pool if p[0] not in starts], default=min(p[2] for p in pool))
        above = [p for p in pool if takes and position and p[2] > level]
        for rank, p in enumerate(pool, 1):
            tier = None if position is None else 99
            if p in above:
                n = len(above)
                tier = 1 if n < 5 else max(1, math.ceil((rank - 1) * 5 / (n - 1)))
            out[p[0]] = (level, p[2] - level, tier) if takes and position else (None, None, tier)
    return out


def test_options_reach_only_queries_that_take_them(capsys):
    with pytest.raises(SystemExit):
        main(["query", "ingest_adp", "--data", "nowhere", "--season", "2024"])
    assert "does not take season" in capsys.readouterr().err


def test_the_values_of_all_leagues_are_never_shuffled(spark, sf001, capsys):
    """Leagues times players is the largest table of the job: it is worked out where the players lie."""
    league_plans.league_scored_vor(spark, sf001).explain()
    assert "hashpartitioning(league_id" not in capsys.readouterr().out
