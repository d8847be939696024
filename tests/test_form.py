"""Totals history, role changes and teammate correlation against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from yardline.operators import form as ops
from yardline.operators.identity import build_crosswalk
from yardline.plans import boards, season
from yardline.plans import form as plans
from yardline.sources.landed import Landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("moment", [datetime(2019, 11, 3), datetime(2022, 1, 15, 12), datetime(2040, 1, 1)])
def test_totals_known_at_a_moment_equal_a_run_over_the_lines_landed_by_then(spark, tables, moment):
    landed = Landed(spark, tables)
    lines = landed.stat_lines.where(F.col("landed_at") <= F.lit(moment))
    weekly = plans.weekly_stats(lines, landed.roster_seasons)
    want = {(r.player_id, r.season): r.fantasy_pts_season for r in season.totals_from_weekly(weekly).collect()}
    got = ops.totals_known_at(plans.totals_as_of(spark, tables), F.lit(moment)).collect()
    assert want and len(got) == len(want)
    assert {(r.player_id, r.season): r.fantasy_pts_season for r in got} == pytest.approx(want)


def test_every_landing_begins_a_state(spark):
    at = lambda day: datetime(2020, 9, day)
    rows = [("a", 2020, at(1), 2.0), ("a", 2020, at(1), 1.0), ("a", 2020, at(5), 0.0), (None, 2020, at(1), 9.0)]
    points = spark.createDataFrame(rows, "player_id string, season int, landed_at timestamp, fantasy_pts double")
    got = {tuple(r) for r in ops.totals_history(points).collect()}
    assert got == {("a", 2020, at(1), at(5), 3.0), ("a", 2020, at(5), None, 3.0)}
    assert ops.totals_history(points.where("false")).count() == 0


def test_role_changes_equal_trying_every_split(spark, tables):
    weeks = defaultdict(dict)
    place = {}
    for r in boards.weekly_actual_board(spark, tables).collect():
        weeks[r.player_id, r.season][r.week] = Fraction(str(r.fantasy_pts))
        place[r.player_id, r.season] = r.position
    want = {}
    for key, points in weeks.items():
        best = None
        for week in sorted(points):
            sides = [[p for w, p in points.items() if (w < week) == early] for early in (True, False)]
            if min(map(len, sides)) >= 3:
                means = [sum(s) / len(s) for s in sides]
                error = sum((p - m) ** 2 for s, m in zip(sides, means, strict=True) for p in s)
                best = min(best or (error, week, means), (error, week, means))
        if best:
            want[key] = (place[key], best[1], *map(float, best[2]))
    got = {(r.player_id, r.season): tuple(r)[2:] for r in plans.role_changes(spark, tables).collect()}
    assert want and set(got) == set(want)
    for key, row in want.items():
        assert got[key][:2] == row[:2]
        assert got[key][2:] == pytest.approx(row[2:])


def test_teammates_equal_all_pairs(spark, tables):
    landed = Landed(spark, tables)
    lines = plans._scored_lines(landed, ["recent_team"])
    points = defaultdict(Fraction)
    for r in lines.collect():
        points[r.player_id, r.season, r.week, r.recent_team] += Fraction(str(r.fantasy_pts))
    sums = defaultdict(list)
    for (player, year, _, _), p in points.items():
        sums[player, year].append(p)
    position = {(r.season, r.player_id): r.position for r in
                plans.attach_position(lines.select("season", "player_id").distinct(), build_crosswalk(landed.roster_seasons))
                .collect()}
    teams = defaultdict(list)
    for (player, year, week, team), p in points.items():
        if position[year, player] is not None:
            dev = p - sum(sums[player, year]) / len(sums[player, year])
            teams[year, week, team].append((position[year, player], dev))
    pairs = defaultdict(list)
    for (year, _, _), members in teams.items():
        for i, (a, x) in enumerate(members):
            for j, (b, y) in enumerate(members):
                if i != j:
                    pairs[year, a, b].append((x, y))
    got = {tuple(r)[:3]: r for r in plans.teammate_correlation(spark, tables).collect()}
    assert pairs and set(got) == set(pairs)
    for key, seen in pairs.items():
        assert got[key].pairs == len(seen)
        means = [sum(s[i] for s in seen) / len(seen) for i in (0, 1)]
        xx, yy = (float(sum((s[i] - means[i]) ** 2 for s in seen)) for i in (0, 1))
        if not xx or not yy:
            assert got[key].correlation is None
        else:
            xy = float(sum((s[0] - means[0]) * (s[1] - means[1]) for s in seen))
            assert got[key].correlation == pytest.approx(xy / (xx * yy) ** 0.5, abs=1e-7)
