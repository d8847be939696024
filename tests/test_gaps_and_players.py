"""Open requests and linked player ids against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from yardline.operators import gaps
from yardline.operators.players import link_players
from yardline.plans import identity

REQUESTS = "table_name string, name string, endpoint string, season int, week int, no int, rejected boolean"


def open_requests(requests):
    """Runs of open numbers per group, and open league and user requests, one number at a time."""
    groups, leagues, found = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list)), Counter()
    for table, name, endpoint, season, week, no, rejected in requests:
        if endpoint == "matchups" and no is None:
            continue
        if table == "league_responses":
            leagues[table, name, season][endpoint].append(rejected)
        if endpoint not in ("league", "users") and no is not None:
            groups[table, name, endpoint, season, week][no].append(rejected)
    for group, numbers in groups.items():
        run = []
        for no in range(1, max(numbers) + 2):
            if no <= max(numbers) and all(numbers.get(no, [])):
                run.append(no)
            elif run:
                found[(*group, run[0], run[-1], sum(len(numbers.get(n, [])) for n in run))] += 1
                run = []
    for (table, name, season), landed in leagues.items():
        for endpoint in ("league", "users"):
            if all(landed[endpoint]):
                found[table, name, endpoint, season, None, None, None, len(landed[endpoint])] += 1
    return found


def test_open_runs_of_made_up_requests(spark):
    rng = random.Random(3)
    rows = [("directory_pages", rng.choice("ABCDEF"), None, None, None, rng.randrange(1, 12), rng.random() < 0.5) for _ in range(60)]
    rows += [("league_responses", str(rng.randrange(9)), endpoint, 2024, None,
              rng.choice([None, *range(1, 9)]) if endpoint == "matchups" else None, rng.random() < 0.5)
             for endpoint in rng.choices(["league", "users", "matchups"], k=70)]
    got = gaps.refetch_list(spark.createDataFrame(rows, REQUESTS)).collect()
    assert got and Counter(map(tuple, got)) == open_requests(rows)
    # Once every listed request has landed, nothing is left to fetch.
    landed = [(r.table_name, r.name, r.endpoint, r.season, r.week, no, False) for r in got
              for no in ([None] if r.first_no is None else range(r.first_no, r.last_no + 1))]
    assert gaps.refetch_list(spark.createDataFrame(rows + landed, REQUESTS)).count() == 0


def test_a_stray_high_page_is_one_run(spark):
    rows = [("adp_responses", "ffc", None, 2024, None, no, False) for no in (1, 2_000_000_000)]
    assert [tuple(r)[5:] for r in gaps.refetch_list(spark.createDataFrame(rows, REQUESTS)).collect()] == [(2, 1_999_999_999, 0)]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def landed(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def linked(groups):
    """(kind, id, player_key, conflict) of every id, by merging groups one at a time."""
    member = {}
    for group in groups:
        whole = set(group).union(*(member.get(node, ()) for node in group))
        for node in whole:
            member[node] = whole
    return {(kind, i, min(f"{k}:{v}" for k, v in whole), max(Counter(k for k, _ in whole).values()) > 1)
            for (kind, i), whole in member.items()}


def _objects(payload):
    try:
        body = json.loads(payload)["body"]
        entries = body["playerProjections"].values() if "playerProjections" in body else body["roster"]
        return list(entries)
    except (ValueError, KeyError, TypeError, AttributeError):
        return []


def test_player_master_over_the_tables(spark, tables):
    spelling = {r.gsis_id: r.normalized_id for r in identity.normalize_id(spark, tables).collect()}
    groups = [[("gsis", spelling[r["gsis_id"]]), ("sleeper", r["sleeper_id"])] for r in landed(tables, "roster_seasons")]
    groups += [[("provider", e.get("playerID")), ("sleeper", e.get("sleeperBotID"))]
               for table in ("projection_pages", "directory_pages") for r in landed(tables, table)
               for e in _objects(r["payload"]) if isinstance(e, dict)]
    want = linked([[(k, str(v)) for k, v in g if v not in (None, "")] for g in groups])
    got = [tuple(r) for r in identity.player_master(spark, tables).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_long_chains_and_conflicts(spark):
    chain = [(f"g{i}", f"s{j}") for i in range(40) for j in (i, i + 1)] + [("alone", None), (None, ""), ("a:b", "x")]
    rows = spark.createDataFrame(chain * 2, "gsis string, sleeper string")
    got = {tuple(r) for r in link_players(rows).collect()}
    assert got == linked([[(k, v) for k, v in zip(("gsis", "sleeper"), row, strict=True) if v] for row in chain])
    assert ("gsis", "alone", "gsis:alone", False) in got and ("sleeper", "s40", "gsis:g0", True) in got


def test_no_ids(spark):
    assert link_players(spark.createDataFrame([], "gsis string, sleeper string")).count() == 0
