"""Drafts replayed on past seasons: each pick depends on those before it.

One drafter goes by last season's value over replacement, the others by average draft
position. Rosters have few places, so only so many players of a position can be gone when
a pick comes; the best ones left are always among the first that many of a ranking. A
season's pool is therefore bounded, and each season is drafted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.config import DEFAULT_STARTERS, DEFAULT_TEAMS
from yardline.functions.numbers import POINTS_DECIMAL

PICKS = "season smallint, draft_slot int, round int, team int, player_id string"


def drafted_seasons(values: DataFrame, adp: DataFrame) -> DataFrame:
    """Seasons with draft positions and with values of that season and the one before."""
    valued = values.select("season").distinct()
    return (valued.join(valued.select((F.col("season") + 1).cast("smallint").alias("season")), "season")
            .join(adp.where(F.col("adp") > 0).select("season").distinct(), "season"))


def draft_pool(values: DataFrame, adp: DataFrame, positions: DataFrame, starters: Mapping[str, int] | None = None,
               teams: int = DEFAULT_TEAMS) -> DataFrame:
    """The players that can be picked per season, with their value and draft position.

    ``values``: season, player_id and vor; those of the season before count. ``adp``: season,
    player_id and adp, the lowest row of a player counts. ``positions``: season, player_id,
    position. Ties go to the smaller id. vor and adp are null for players outside that ranking.
    """
    places = dict(starters or DEFAULT_STARTERS)
    limit = F.element_at(F.create_map(*[x for p, n in places.items() for x in (F.lit(p), F.lit(n * teams))]),
                         F.col("position"))
    market = adp.where(F.col("adp") > 0).groupBy("season", "player_id").agg(F.min("adp").alias("adp"))
    earlier = values.where(F.col("vor").isNotNull()).select(
        (F.col("season") + 1).cast("smallint").alias("season"), "player_id", "vor")
    known = positions.where(F.col("position").isin(list(places))).select("season", "player_id", "position")

    def ranked(rows: DataFrame, order: Column, name: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("season", "position").orderBy(order, "player_id"))
        return (rows.join(known, ["season", "player_id"]).withColumn(name, rank)
                .where(F.col(name) <= max(places.values()) * teams).where(F.col(name) <= limit))

    pool = ranked(earlier, F.col("vor").desc(), "by_value").join(
        ranked(market, F.col("adp").asc(), "by_adp"), ["season", "player_id", "position"], "full")
    return pool.join(F.broadcast(drafted_seasons(values, adp)), "season")


def simulate_drafts(pool: DataFrame, starters: Mapping[str, int] | None = None, teams: int = DEFAULT_TEAMS) -> DataFrame:
    """Every pick of a snake draft from each draft slot: season, draft_slot, round, team, player_id.

    The team in ``draft_slot`` takes the highest value left, every other team the lowest draft
    position, among positions with an open place on its roster. A pick without such a player
    lapses and gives no row.
    """
    places = dict(starters or DEFAULT_STARTERS)

    def draft(season: pd.DataFrame) -> pd.DataFrame:
        rankings = [season[season[by].notna()].sort_values([by, "player_id"]) for by in ("vor", "adp")]
        rankings[0] = rankings[0].sort_values(["vor", "player_id"], ascending=[False, True])
        orders = [list(zip(r["player_id"], r["position"], strict=True)) for r in rankings]
        picks = []
        for slot in range(1, teams + 1):
            taken: set[str] = set()
            room = {team: dict(places) for team in range(1, teams + 1)}
            for number in range(1, sum(places.values()) + 1):
                turns = range(1, teams + 1) if number % 2 else range(teams, 0, -1)
                for team in turns:
                    order = orders[0 if team == slot else 1]
                    pick = next(((p, at) for p, at in order if p not in taken and room[team][at]), None)
                    if pick:
                        taken.add(pick[0])
                        room[team][pick[1]] -= 1
                        picks.append((season["season"].iloc[0], slot, number, team, pick[0]))
        return pd.DataFrame(picks, columns=["season", "draft_slot", "round", "team", "player_id"])

    return pool.groupBy("season").applyInPandas(draft, PICKS)


def compare_drafts(picks: DataFrame, totals: DataFrame, seasons: DataFrame, teams: int = DEFAULT_TEAMS) -> DataFrame:
    """Season points of the value drafter and the mean of the other teams, per season and draft slot.

    Picked players without a total score 0.
    """
    slots = seasons.withColumn(
        "draft_slot", F.explode(F.array(*[F.lit(i) for i in range(1, teams + 1)])))
    scored = picks.join(totals.select("season", "player_id", F.col("fantasy_pts_season").cast(POINTS_DECIMAL).alias("pts")),
                        ["season", "player_id"], "left")
    own = F.col("team") == F.col("draft_slot")
    sums = scored.groupBy("season", "draft_slot").agg(F.sum(F.when(own, F.col("pts"))).alias("own"),
                                                      F.sum(F.when(~own, F.col("pts"))).alias("others"))
    points = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("double")
    return slots.join(sums, ["season", "draft_slot"], "left").select(
        "season", "draft_slot", points("own").alias("value_pts"), (points("others") / (teams - 1)).alias("adp_pts"))
