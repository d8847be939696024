"""Feed parsing against plain-Python parsing of the same responses."""

from __future__ import annotations

from collections import Counter

import pytest

from yardline.plans import adp, directory, leagues

from . import brute
from .conftest import assert_same_rows, rows_of_spark, _norm


def _counter(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def _adp_rows(data_dir, source):
    out = []
    for row in brute.load(data_dir, "adp_responses").itertuples():
        if row.source != source:
            continue
        entries = brute.adp_entries(row) if source != "ffc" else brute.grouped_entries(brute.loads(row.payload))
        for e in entries or []:
            out.append({"response_id": row.response_id, "season": row.season, **e})
    return out


@pytest.mark.parametrize("source,query", [
    ("fantasypros", adp.adp_from_csv),
    ("underdog", adp.adp_from_keyed_json),
    ("ffc", adp.adp_from_grouped_json),
])
def test_adp_parsers(spark, tables, source, query):
    cols = ["response_id", "season", "full_name", "position", "adp"]
    assert_same_rows(rows_of_spark(query(spark, tables), cols), _counter(_adp_rows(tables, source), cols))


def test_league_settings(spark, tables):
    rows = [r for r in brute.load(tables, "league_responses").itertuples()
            if r.endpoint == "league" and isinstance(brute.loads(r.payload), dict)]
    expected = []
    for r in brute.latest(rows, lambda r: r.league_id, lambda r: (brute.ts(r.fetched_at), r.response_id)):
        doc = brute.loads(r.payload)
        season = doc.get("season")
        weights = doc.get("scoring_settings")
        expected.append({
            "league_id": doc.get("league_id"),
            "season": int(season) if season is not None else None,
            "host": "sleeper",
            "scoring_json": {k: brute.number(v) for k, v in weights.items()} if isinstance(weights, dict) else None,
        })
    cols = ["league_id", "season", "host", "scoring_json"]
    assert_same_rows(rows_of_spark(leagues.ingest_league_settings(spark, tables), cols), _counter(expected, cols))


def test_league_teams(spark, tables):
    rows = [r for r in brute.load(tables, "league_responses").itertuples()
            if r.endpoint == "users" and isinstance(brute.loads(r.payload), list)]
    expected = []
    for r in brute.latest(rows, lambda r: r.league_id, lambda r: (brute.ts(r.fetched_at), r.response_id)):
        for u in brute.loads(r.payload):
            meta = u.get("metadata") if isinstance(u.get("metadata"), dict) else {}
            expected.append({"team_id": u.get("user_id"), "owner": u.get("display_name"),
                             "league_id": r.league_id, "is_owner": u.get("is_owner"),
                             "avatar": u.get("avatar"), "metadata_team_name": meta.get("team_name")})
    cols = ["team_id", "owner", "league_id", "is_owner", "avatar", "metadata_team_name"]
    assert_same_rows(rows_of_spark(leagues.ingest_league_teams(spark, tables), cols), _counter(expected, cols))


def test_league_matchups(spark, tables):
    rows = [r for r in brute.load(tables, "league_responses").itertuples()
            if r.endpoint == "matchups" and isinstance(brute.loads(r.payload), list)]
    expected = []
    for r in brute.latest(rows, lambda r: (r.league_id, brute.maybe_int(r.week)),
                          lambda r: (brute.ts(r.fetched_at), r.response_id)):
        for m in brute.loads(r.payload):
            expected.append({"league_id": r.league_id, "season": r.season, "week": brute.maybe_int(r.week),
                             "roster_id": m.get("roster_id"), "matchup_id": m.get("matchup_id"),
                             "points": brute.number(m.get("points")), "starters": m.get("starters"),
                             "players": m.get("players"), "custom_points": brute.number(m.get("custom_points"))})
    cols = ["league_id", "season", "week", "roster_id", "matchup_id", "points", "starters", "players",
            "custom_points"]
    assert_same_rows(rows_of_spark(leagues.ingest_league_matchups(spark, tables), cols), _counter(expected, cols))


def test_player_directory(spark, tables):
    pages = [p for p in brute.load(tables, "directory_pages").itertuples()
             if isinstance((brute.loads(p.payload) or {}).get("body", {}), dict)
             and isinstance(((brute.loads(p.payload) or {}).get("body") or {}).get("roster"), list)]
    best = {}
    for p in brute.latest(pages, lambda p: (p.team, p.page), lambda p: (brute.ts(p.fetched_at), p.response_id)):
        for e in brute.loads(p.payload)["body"]["roster"]:
            pid = e.get("playerID")
            if not pid:
                continue
            row = {"player_id": pid, "tank_id": pid, "sleeper_id": e.get("sleeperBotID") or None,
                   "full_name": e.get("longName"), "pos": e.get("pos"), "team": p.team}
            cur = best.get(pid)
            if cur is None or (row["team"], tuple(map(str, row.values()))) < (cur["team"], tuple(map(str, cur.values()))):
                best[pid] = row
    cols = ["player_id", "tank_id", "sleeper_id", "pos", "team"]
    assert_same_rows(rows_of_spark(directory.ingest_player_directory(spark, tables), cols),
                     _counter(best.values(), cols))
