"""Streaming merges on responses built in the test, across restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from yardline.operators.selection import semi_join_null_safe
from yardline.schemas import LEAGUE_RESPONSES, TOTALS
from yardline.session import checkpoint_root
from yardline.sources import feeds
from yardline.streaming import jobs
from yardline.streaming.merge import merge_into
from yardline.streaming.store import VersionedTable, in_partitions


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LEAGUE_RESPONSES).coalesce(1).write.mode("append").parquet(folder)


def _stored(spark, out):
    return sorted((r["league_id"], r["week"], r["roster_id"], r["points"])
                  for r in jobs.stored_league_matchups(spark, out).collect())


def test_matchup_refetches_replace_weeks(spark):
    root = f"{checkpoint_root(spark)}/matchups-{uuid.uuid4().hex[:8]}"
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    t0 = dt.datetime(2024, 9, 10)
    # Made-up league responses for the test.
    week1 = '[{"roster_id": 1, "matchup_id": 1, "points": 100.5}, {"roster_id": 2, "matchup_id": 1, "points": 90}]'
    week2 = '[{"roster_id": 1, "matchup_id": 1, "points": 80}]'
    _land(spark, landing, [(1, "L1", 2024, "matchups", 1, t0, week1),
                           (2, "L1", 2024, "matchups", 2, t0, week2),
                           (3, "L2", 2024, "matchups", 1, t0, week2)])
    jobs.stream_league_matchups(spark, landing, out, ckpt)
    assert _stored(spark, out) == [("L1", 1, 1, 100.5), ("L1", 1, 2, 90.0), ("L1", 2, 1, 80.0),
                                   ("L2", 1, 1, 80.0)]

    later = t0 + dt.timedelta(days=1)
    _land(spark, landing, [(4, "L1", 2024, "matchups", 1, later, "[]"),
                           (5, "L1", 2024, "matchups", 2, later, '[{"roster_id": 1, "points": '),
                           (6, "L2", 2024, "matchups", 1, later, "null")])
    jobs.stream_league_matchups(spark, landing, out, ckpt)
    assert _stored(spark, out) == [("L1", 2, 1, 80.0), ("L2", 1, 1, 80.0)]

    # A restart with nothing new changes nothing.
    jobs.stream_league_matchups(spark, landing, out, ckpt)
    assert _stored(spark, out) == [("L1", 2, 1, 80.0), ("L2", 1, 1, 80.0)]


def test_a_refetch_can_empty_the_only_league_of_a_week(spark, tmp_path):
    # Made-up responses for the test: the second fetch is a valid empty list.
    path = str(tmp_path / "roster_weekly")
    for i, payload in enumerate(['[{"roster_id": 1, "players": ["7"]}]', "[]"]):
        spark.createDataFrame(
            [(i, "L", 2024, 3, "matchups", dt.datetime(2024, 9, 1 + i), payload)],
            "response_id long, league_id string, season int, week int, endpoint string, fetched_at timestamp, payload string",
        ).write.mode("append").parquet(str(tmp_path / "landing"))
        jobs.stream_league_matchups(spark, str(tmp_path / "landing"), path, str(tmp_path / "checkpoint"))
        assert jobs.stored_league_matchups(spark, path).count() == 1 - i


def _totals(spark, rows):
    return spark.createDataFrame(rows, "player_id string, season smallint, fantasy_pts_season double").select(
        *TOTALS.fieldNames())


def test_a_merge_that_dies_loses_nothing_and_can_be_replayed(spark, tmp_path, monkeypatch):
    path, keys = str(tmp_path / "totals"), ["player_id", "season"]
    merge = lambda rows: merge_into(_totals(spark, rows), path, TOTALS, ["season"], keys)
    stored = lambda: {(r.player_id, r.season): r.fantasy_pts_season for r in VersionedTable(
        spark, path, TOTALS, ["season"]).read().collect()}
    merge([("a", 2020, 1.0), ("b", 2020, 2.0), ("a", 2021, 3.0)])
    before = stored()
    batch = [("b", 2020, 5.0), ("c", 2020, 6.0)]
    # The job dies after it has written its files and before it publishes them.
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "current", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            VersionedTable(spark, path, TOTALS, ["season"]).replace(_totals(spark, batch), [(2020,)])
    # Another one dies while it publishes: a list without its mark of success.
    (tmp_path / "totals" / "_commits" / "2").mkdir()
    assert stored() == before
    for _ in range(2):
        merge(batch)
        assert stored() == {("a", 2020): 1.0, ("b", 2020): 5.0, ("c", 2020): 6.0, ("a", 2021): 3.0}


def test_a_replayed_batch_adds_no_copies(spark, tmp_path):
    schema = jobs.MATCHUP_VERSIONS
    rows = spark.createDataFrame([("L", 2024, 1, dt.datetime(2024, 9, 1), 7), ("L", 2024, 1, dt.datetime(2024, 9, 2), 8)],
                                 "league_id string, season smallint, week tinyint, fetched_at timestamp, response_id long")
    for _ in range(2):
        merge_into(rows, str(tmp_path / "t"), schema, ["season", "week"], ["league_id", "week"], ["fetched_at", "response_id"])
        assert [r.response_id for r in VersionedTable(spark, str(tmp_path / "t"), schema, ["season", "week"]).read()
                .collect()] == [8]


def test_a_merge_reads_the_touched_partitions_alone(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), TOTALS, ["season"])
    table.replace(_totals(spark, [("a", s, 1.0) for s in (2018, 2019, None)]), [(2018,), (2019,), (None,)])
    assert [r.season for r in table.read([(2019,), (2030,)]).collect()] == [2019]
    assert all("season=2019" in f for f in table.read([(2019,)]).inputFiles())
    assert {r.season for r in table.read().collect()} == {2018, 2019, None}
    table.replace(_totals(spark, []), [(2018,)])
    assert {r.season for r in table.read().collect()} == {2019, None}
    _totals(spark, [("a", 2018, 1.0), ("a", 2019, 1.0)]).write.partitionBy("season").parquet(str(tmp_path / "plain"))
    plain = spark.read.schema(TOTALS).parquet(str(tmp_path / "plain"))
    pruned = plain.where(in_partitions(_totals(spark, [("b", 2019, 0.0)]), ["season"]))
    assert pruned.count() == 1
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2019" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_stat_names_that_differ_in_case_do_not_stop_a_page(spark):
    # A made-up entry for the test.
    entry = '{"Passing": {"passYds": "250", "PassYds": "9", "passTD": 2}}'
    row = spark.createDataFrame([(entry,)], "payload string").select(
        feeds.flatten_stat_maps(feeds.parsed()).alias("stats")).first()
    assert row.stats == {"pass_passyds": 9.0, "pass_passtd": 2.0}


def test_keys_of_a_merge_are_not_broadcast(spark):
    """However small they are: their number grows with the stored table."""
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (2, None)], "week int, member_key string")
    for how, expected in (("left_semi", {(1, "a"), (None, "b")}), ("left_anti", {(2, None)})):
        joined = semi_join_null_safe(rows, rows.where("member_key is not null"), rows.columns, how)
        assert {tuple(r) for r in joined.collect()} == expected
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
