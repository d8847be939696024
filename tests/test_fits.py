"""Name matching, draft value curves and power ratings against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from yardline.operators import curves
from yardline.operators.names import name_candidates
from yardline.plans import adp, identity, leagues, season
from yardline.sources import feeds
from yardline.sources.landed import Landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def nearest(names, players):
    """Rows of name_candidates from comparing every pair of names."""
    plain = lambda s: s.lower().strip(" ")
    rows = set()
    for year, name in names:
        known = [(edits(plain(name), plain(full)), full, p) for s, full, p in players if s == year and full is not None]
        if any(full == name for _, full, _ in known):
            continue
        least = min((d for d, _, _ in known), default=3)
        meant = defaultdict(list)
        for d, full, p in known:
            if d == least <= 2:
                meant[p].append(full)
        rows |= {(year, name, p, min(full), least, len(meant)) for p, full in meant.items()}
        if not meant:
            rows.add((year, name, None, None, None, 0))
    return rows


def test_made_up_names(spark):
    rng = random.Random(9)
    players = [(2020 + i % 2, "".join(rng.choices("abÉ ", k=rng.randrange(9))), f"p{i % 50}") for i in range(70)]
    players += [(2020, None, "p1"), (2020, "ab", "p3"), (2020, "AB", "p3")]
    names = [(2020 + i % 3, "".join(rng.choices("abBé ", k=rng.randrange(9)))) for i in range(80)] + [(2020, "")]
    got = name_candidates(spark.createDataFrame([*names, (2020, None)], "season int, adp_name string"),
                          spark.createDataFrame(players, "season int, full_name string, sleeper_id string")).collect()
    assert {tuple(r) for r in got} == nearest(set(names), players)
    assert len(got) == len(set(got))


def test_adp_names(spark, tables):
    players = [(r.season, r.full_name, r.sleeper_id) for r in identity.build_crosswalk(spark, tables).collect()]
    names = {(r.season, r.full_name) for r in feeds.adp_entries(Landed(spark, tables).adp_responses).collect()
             if r.full_name is not None}
    got = {tuple(r) for r in adp.adp_name_candidates(spark, tables).collect()}
    assert got == nearest(names, players)
    # Names sent in capitals or with a trailing space find their player.
    assert any(r[4] == 0 for r in got)


def test_falling_fit_has_the_least_error():
    rng = random.Random(2)
    levels = range(7)
    for _ in range(60):
        n = rng.randrange(1, 5)
        rows = [[rng.randrange(7) for _ in range(rng.randrange(1, 4))] for _ in range(n)]
        fit = curves.falling_fit([len(r) for r in rows], [sum(r) for r in rows])
        error = lambda curve: sum((v - c) ** 2 for r, c in zip(rows, curve, strict=True) for v in r)
        assert all(a >= b for a, b in zip(fit, fit[1:], strict=False))
        whole = [sorted(c, reverse=True) for k in [n] for c in combinations(list(levels) * k, k)]
        assert error(fit) <= min(map(error, whole)) + 1e-9


def test_value_curve(spark, tables):
    totals = {(r.season, r.player_id): r.fantasy_pts_season for r in season.calc_season_totals(spark, tables).collect()}
    seasons = {s for s, _ in totals}
    picks = defaultdict(list)
    for r in adp.ingest_adp(spark, tables).collect():
        if r.adp and 0 < r.adp < float("inf") and r.season in seasons:
            picks[r.source, r.position, r.adp].append(totals.get((r.season, r.player_id), 0))
    rows = adp.adp_value_curve(spark, tables).collect()
    assert rows and {tuple(r)[:3] for r in rows} == set(picks)
    groups = defaultdict(list)
    for r in rows:
        pts = picks[r.source, r.position, r.adp]
        assert r.players == len(pts) and r.mean_pts == pytest.approx(sum(pts) / len(pts))
        groups[r.source, r.position].append(r)
    for group in groups.values():
        group.sort(key=lambda r: r.adp)
        assert all(a.expected_pts >= b.expected_pts for a, b in zip(group, group[1:], strict=False))
        assert sum(r.players * r.expected_pts for r in group) == pytest.approx(sum(r.players * r.mean_pts for r in group))


def test_power_ratings(spark, tables):
    games = defaultdict(list)
    for r in leagues.matchup_results(spark, tables).collect():
        if r.roster_a != r.roster_b and r.points_a is not None and r.points_b is not None:
            games[r.league_id].append((r.roster_a, r.roster_b, r.points_a - r.points_b))
    rows = {(r.league_id, r.roster_id): r for r in leagues.league_power_ratings(spark, tables).collect()}
    assert rows.keys() == {(r.league_id, r.roster_id) for r in leagues.league_standings(spark, tables).collect()}
    for league, played in games.items():
        # At the least-squares solution every roster's margins are explained on average.
        rating = {k[1]: r.rating for k, r in rows.items() if k[0] == league}
        for roster in rating:
            own = [(m, b) for a, b, m in played if a == roster] + [(-m, a) for a, b, m in played if b == roster]
            row = rows[league, roster]
            assert row.games == len(own)
            if own:
                assert row.mean_margin == pytest.approx(np.mean([m for m, _ in own]))
                assert row.schedule == pytest.approx(np.mean([rating[b] for _, b in own]), abs=1e-6)
                assert row.rating == pytest.approx(row.mean_margin + row.schedule, abs=1e-6)


def test_unconnected_rosters_are_rated_apart(spark):
    results = spark.createDataFrame([("L", 1, 2, 30.0, 20.0), ("L", 3, 4, 5.0, 9.0), ("L", 3, 4, 9.0, 1.0), ("L", 5, 6, None, 1.0)],
                                    "league_id string, roster_a int, roster_b int, points_a double, points_b double")
    standings = spark.createDataFrame([("L", 2020, i) for i in range(1, 7)], "league_id string, season int, roster_id int")
    got = {r.roster_id: r for r in curves.power_ratings(results, standings).collect()}
    assert [got[i].rating for i in range(1, 7)] == pytest.approx([5, -5, 1, -1, 0, 0])
    assert got[5].games == 0 and got[5].mean_margin is None and got[5].schedule is None
