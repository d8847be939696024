"""Boards, names and draft positions against plain Python over the rows they are built from."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from yardline.config import DEFAULT_STARTERS
from yardline.plans import adp, boards, directory, identity, leagues, season, valuation

from . import brute
from .conftest import _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _same(df, rows):
    got = Counter(_norm(tuple(r)) for r in df.collect())
    assert rows and got == Counter(_norm(tuple(r[c] for c in df.columns)) for r in rows)


def _last(value, sign=1):
    """Sort key that puts nulls last; sign -1 sorts numbers downwards."""
    return (value is None, 0 if value is None else value * sign if sign < 0 else value)


def test_match_adp_by_name(spark, tables):
    names = defaultdict(set)
    for r in _rows(identity.build_crosswalk(spark, tables)):
        names[r["season"], r["full_name"]].add(r["sleeper_id"])
    entries = [{**e, "response_id": r.response_id, "season": r.season}
               for r in brute.load(tables, "adp_responses").itertuples() for e in brute.adp_entries(r) or []]
    _same(adp.match_adp_by_name(spark, tables),
          [{**e, "player_id": p} for e in entries if e["full_name"] is not None for p in names[e["season"], e["full_name"]]])


@pytest.fixture(scope="module")
def priced(spark, tables):
    """Season values with every ffc draft position of their player."""
    picks = defaultdict(list)
    for r in _rows(adp.ingest_adp(spark, tables).where("source = 'ffc'")):
        picks[r["season"], r["player_id"]].append(r["adp"])
    return [{**v, "adp": a, "adp_stdev": None, "value_vs_adp": v["vor"] / a if a and v["vor"] is not None else None}
            for v in _rows(season.calc_season_vor(spark, tables)) for a in picks.get((v["season"], v["player_id"]), [None])]


def test_attach_adp(spark, tables, priced):
    _same(adp.attach_adp(spark, tables), priced)


def test_draft_order(spark, tables, priced):
    order = lambda r: (_last(r["tier"]), _last(r["value_vs_adp"], -1), _last(r["fantasy_pts_season"], -1), r["player_id"],
                       _last(r["adp"]))
    by_season = defaultdict(list)
    for r in sorted(priced, key=order):
        by_season[r["season"]].append({**r, "board_rank": len(by_season[r["season"]]) + 1})
    _same(boards.draft_order_topk(spark, tables), [r for rows in by_season.values() for r in rows[:150]])


def test_names_from_crosswalk_and_directory(spark, tables):
    known, listed = {}, {}
    for r in _rows(identity.build_crosswalk(spark, tables)):
        key = tuple(_last(r[c]) for c in ("gsis_id", "sleeper_id", "full_name", "position"))
        place = r["season"], r["sleeper_id"]
        known[place] = min(known.get(place, (key, r["full_name"])), (key, r["full_name"]), key=lambda x: x[0])
    for r in _rows(directory.ingest_player_directory(spark, tables)):
        if r["sleeper_id"] is not None:
            old = listed.get(r["sleeper_id"])
            listed[r["sleeper_id"]] = r if old is None or r["player_id"] < old["player_id"] else old
    rows = []
    for v in _rows(season.calc_season_vor(spark, tables)):
        entry = listed.get(v["player_id"], {})
        rows.append({**v, "player_name": known.get((v["season"], v["player_id"]), (None, None))[1],
                     "full_name": entry.get("full_name") or "–", "team": entry.get("team")})
    _same(boards.attach_names(spark, tables), rows)
    _same(boards.season_board(spark, tables), rows)


def test_source_consensus(spark, tables):
    picks = defaultdict(list)
    for r in _rows(adp.ingest_adp(spark, tables)):
        if r["adp"] is not None and r["adp"] > 0:
            picks[r["season"], r["player_id"]].append((r["source"], r["adp"]))
    _same(adp.adp_source_consensus(spark, tables), [
        {"season": s, "player_id": p, "n_sources": len({x for x, _ in rows}), "adp_mean": math.fsum(a for _, a in rows) / len(rows),
         "adp_min": min(a for _, a in rows), "adp_max": max(a for _, a in rows)} for (s, p), rows in picks.items()])


def test_union_weeks(spark, tables):
    texts = lambda v: None if v is None else [x if x is None or isinstance(x, str) else str(x) for x in v]
    rows = []
    for r in brute.load(tables, "league_responses").itertuples():
        doc = brute.loads(r.payload) if r.endpoint == "matchups" else None
        for m in doc if isinstance(doc, list) else []:
            rows.append({"response_id": r.response_id, "league_id": r.league_id, "week": brute.maybe_int(r.week),
                         "roster_id": m.get("roster_id"), "matchup_id": m.get("matchup_id"), "points": brute.number(m.get("points")),
                         "starters": texts(m.get("starters")), "players": texts(m.get("players")),
                         "custom_points": brute.number(m.get("custom_points"))})
    _same(leagues.union_weeks(spark, tables), rows)


def valued(pools, points, teams):
    """Replacement level, value and tier of every row; ``pools`` groups rows that compete."""
    out = []
    for position, rows in pools:
        places = DEFAULT_STARTERS.get(position)
        ranked = sorted((r[points] for r in rows if r[points] is not None), reverse=True)
        level = ranked[min(places * teams, len(ranked) - 1)] if places and ranked else None
        exact = lambda r: None if level is None or r[points] is None else float(Decimal(str(r[points])) - Decimal(str(level)))
        rows = sorted(({**r, "replacement_pts": level, "vor": exact(r)} for r in rows),
                      key=lambda r: (_last(r["vor"], -1), _last(r["player_id"])))
        n = sum(r["vor"] is not None and r["vor"] > 0 for r in rows)
        for i, r in enumerate(rows):
            above = 1 if n < 5 or n == 1 else max(1, (i * 5 + n - 2) // (n - 1))
            out.append({**r, "tier": None if position is None else above if i < n else 99})
    return out


def test_league_sizes(spark, tables):
    rows = []
    pools = defaultdict(list)
    for r in _rows(valuation.attach_position(spark, tables)):
        pools[r["season"], r["position"]].append(r)
    for teams in (8, 10, 12, 14):
        rows += [{**r, "teams": teams} for r in valued([(p, v) for (_, p), v in pools.items()], "fantasy_pts_season", teams)]
    _same(season.vor_league_size_sweep(spark, tables), rows)


def test_leagues_without_rules(spark, tmp_path):
    import datetime as dt
    import json

    from yardline.schemas import LEAGUE_RESPONSES

    # Made-up league settings.
    bodies = {"A": {"total_rosters": 10, "roster_positions": ["QB"]}, "B": {"roster_positions": ["QB"]},
              "C": {"total_rosters": 0, "roster_positions": []}, "D": {"total_rosters": 8}, "E": {"total_rosters": 8, "roster_positions": []}}
    rows = [(i, k, 2024, "league", None, dt.datetime(2024, 1, 1), json.dumps({"league_id": k, "season": "2024", **v}))
            for i, (k, v) in enumerate(bodies.items())]
    spark.createDataFrame(rows, LEAGUE_RESPONSES).write.parquet(str(tmp_path / "league_responses.parquet"))
    got = {r.league_id: r.reason for r in leagues.leagues_without_rules(spark, str(tmp_path)).collect()}
    assert got == {"B": "no team count", "C": "no team count", "D": "no roster slots", "E": "no roster slots"}
