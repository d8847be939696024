"""League analytics against plain-Python computations over the ingested matchups."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from yardline.plans import directory, identity, leagues

from .conftest import _norm


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _results(matchups):
    games = defaultdict(list)
    for m in matchups:
        if m["matchup_id"] is not None:
            games[(m["league_id"], m["season"], m["week"], m["matchup_id"])].append(m)
    out = []
    for (league, season, week, mid), rows in games.items():
        if len(rows) != 2:
            continue
        a, b = sorted(rows, key=lambda r: r["roster_id"])
        pa, pb = a["points"], b["points"]
        winner = None
        if pa is not None and pb is not None and pa != pb:
            winner = a["roster_id"] if pa > pb else b["roster_id"]
        out.append((league, season, week, mid, a["roster_id"], pa, b["roster_id"], pb, winner))
    return out


def test_matchup_results_and_standings(spark, tables):
    matchups = _rows(leagues.ingest_league_matchups(spark, tables))
    expected = _results(matchups)
    got = [tuple(r.values()) for r in _rows(leagues.matchup_results(spark, tables))]
    assert Counter(map(_norm, got)) == Counter(map(_norm, expected))

    table = defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    for league, season, _w, _m, ra, pa, rb, pb, winner in expected:
        for me, them, pf, pa_ in ((ra, rb, pa, pb), (rb, ra, pb, pa)):
            t = table[(league, season, me)]
            t[0] += winner == me
            t[1] += winner == them
            t[2] += pf is not None and pa_ is not None and pf == pa_
            t[3] += Decimal(str(pf or 0))
            t[4] += Decimal(str(pa_ or 0))
    want = Counter(_norm((k[0], k[1], k[2], v[0], v[1], v[2], float(v[3]), float(v[4]))) for k, v in table.items())
    got = Counter(_norm(tuple(r.values())) for r in _rows(leagues.league_standings(spark, tables)))
    assert got == want


def test_player_start_share(spark, tables):
    rostered, started = defaultdict(set), defaultdict(set)
    for m in _rows(leagues.ingest_league_matchups(spark, tables)):
        for pid in set((m["players"] or []) + (m["starters"] or [])):
            if pid is not None and pid != "0":
                rostered[(m["season"], m["week"], pid)].add(m["league_id"])
        for pid in set(m["starters"] or []):
            if pid is not None and pid != "0":
                started[(m["season"], m["week"], pid)].add(m["league_id"])
    want = Counter(_norm((*k, len(v), len(started[k]), len(started[k]) / len(v))) for k, v in rostered.items())
    got = Counter(_norm(tuple(r.values())) for r in _rows(leagues.player_start_share(spark, tables)))
    assert got == want


def test_league_rostered_points(spark, tables):
    stats = ("pass_yds", "pass_tds", "pass_ints", "rush_yds", "rush_tds", "rec_rec", "rec_yds", "rec_tds",
             "fumbles_lost")
    settings = {r["league_id"]: r for r in _rows(leagues.ingest_league_settings(spark, tables))}
    weekly = defaultdict(list)
    for r in _rows(identity.ingest_weekly_stats(spark, tables)):
        if r["player_id"] is not None:
            weekly[(r["player_id"], r["season"])].append(r)
    ids = defaultdict(set)
    for m in _rows(leagues.ingest_league_matchups(spark, tables)):
        for pid in m["players"] or []:
            if pid is not None and pid != "0":
                ids[m["league_id"]].add(pid)
    want = Counter()
    for league, pids in ids.items():
        if league not in settings:
            continue
        s = settings[league]
        weights = s["scoring_json"] or {}
        for pid in pids:
            total = Decimal(0)
            for row in weekly[(pid, s["season"])]:
                for stat in stats:
                    w = weights.get(stat)
                    if w is not None and row[stat] is not None:
                        total += Decimal(str(w)) * row[stat]
            want[_norm((league, s["season"], pid, float(total)))] += 1
    got = Counter(_norm(tuple(r.values())) for r in _rows(leagues.league_rostered_points(spark, tables)))
    assert got == want


def test_dedup_players(spark, tables):
    from . import brute

    best = {}
    for p in brute.load(tables, "directory_pages").itertuples():
        doc = brute.loads(p.payload)
        roster = ((doc or {}).get("body") or {}).get("roster") if isinstance(doc, dict) else None
        if not isinstance(roster, list):
            continue
        for e in roster:
            pid = e.get("playerID")
            if not pid:
                continue
            key = (-brute.ts(p.fetched_at), p.team, p.response_id)
            row = (pid, e.get("sleeperBotID"), e.get("longName"), e.get("pos"), p.team)
            if pid not in best or (key, row) < best[pid]:
                best[pid] = (key, row)
    want = Counter(_norm(v[1]) for v in best.values())
    got = Counter(_norm(tuple(r.values())) for r in _rows(directory.dedup_players(spark, tables)))
    assert got == want


def _greedy(cands, slots):
    flex = {"REC_FLEX": ("WR", "TE"), "WRRB_FLEX": ("WR", "RB"), "FLEX": ("RB", "WR", "TE"),
            "SUPER_FLEX": ("QB", "RB", "WR", "TE")}
    picks, taken = [], set()
    for slot, n in slots.items():
        if slot in flex or slot in ("BN", "IR", "TAXI"):
            continue
        best = sorted((-pts, pid) for pid, pos, pts in cands if pos == slot)[:n]
        picks += [(slot, i, pid, -neg) for i, (neg, pid) in enumerate(best, start=1)]
        taken |= {pid for _, pid in best}
    for kind, accepted in flex.items():
        n = slots.get(kind, 0)
        best = sorted((-pts, pid) for pid, pos, pts in cands if pos in accepted and pid not in taken)[:n]
        picks += [(kind, i, pid, -neg) for i, (neg, pid) in enumerate(best, start=1)]
        taken |= {pid for _, pid in best}
    return picks


def test_single_flex_greedy_is_optimal():
    from itertools import combinations

    # Made-up candidates for the test: (id, position, points).
    cands = [("a", "RB", 20), ("b", "RB", 18), ("c", "RB", 17), ("d", "WR", 16), ("e", "WR", 9),
             ("f", "WR", 8), ("g", "TE", 12), ("h", "TE", 11), ("i", "QB", 25)]
    slots = {"QB": 1, "RB": 2, "WR": 2, "TE": 1, "FLEX": 1}
    greedy = sum(p for *_, p in _greedy(cands, slots))
    best = 0
    for combo in combinations(cands, 7):
        need = dict(slots)
        flex_left = need.pop("FLEX")
        counts = Counter(pos for _, pos, _ in combo)
        extra = sum(max(0, counts[p] - need.get(p, 0)) for p in counts)
        fits = all(counts[p] >= n for p, n in need.items()) and extra <= flex_left and \
            all(p in ("RB", "WR", "TE") for p in counts if counts[p] > need.get(p, 0))
        if fits:
            best = max(best, sum(p for *_, p in combo))
    assert greedy == best
