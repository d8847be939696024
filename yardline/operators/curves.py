"""Fits over small groups: what a draft pick returns, and how strong a league's rosters are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MICRO = 1_000_000


def falling_fit(counts: list[int], sums: list[int]) -> list[float]:
    """Least-squares means that never rise, for groups in order, by pooling neighbours."""
    blocks: list[list[int]] = []  # count, sum, groups
    for n, total in zip(counts, sums, strict=True):
        blocks.append([n, total, 1])
        while len(blocks) > 1 and blocks[-1][1] * blocks[-2][0] > blocks[-2][1] * blocks[-1][0]:
            n, total, groups = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + total, blocks[-1][2] + groups]
    return [total / n for n, total, groups in blocks for _ in range(groups)]


def value_curve(picks: DataFrame) -> DataFrame:
    """Points that players drafted at each position and pick returned, and the falling curve through them.

    ``picks``: source, position, adp, pts, one row per drafted player and season. Rows are first
    added up per draft position; what is left of a source and position is a few thousand rows.
    """
    added = picks.groupBy("source", "position", "adp").agg(
        F.count("*").alias("players"), F.sum((F.col("pts") * _MICRO).cast("long")).alias("total"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("adp")
        counts, sums = group["players"].tolist(), group["total"].tolist()
        return pd.DataFrame({
            "source": group["source"], "position": group["position"], "adp": group["adp"], "players": group["players"],
            "mean_pts": [t / n / _MICRO for n, t in zip(counts, sums, strict=True)],
            "expected_pts": [v / _MICRO for v in falling_fit(counts, sums)]})

    return added.groupBy("source", "position").applyInPandas(
        fit, "source string, position string, adp double, players long, mean_pts double, expected_pts double")


def _rate(games: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one league's rosters; each connected group has mean 0."""
    names, at = np.unique(games[["me", "them"]].to_numpy(), return_inverse=True)
    me, them = at.reshape(-1, 2).T
    # Every game is here from both sides.
    played = np.zeros((len(names), len(names)))
    np.add.at(played, (me, them), 1.0)
    margin = np.bincount(me, games["margin"].to_numpy(), len(names))
    n_games = played.sum(axis=1)
    # The shortest of all solutions has mean 0 in every connected group.
    rating = np.linalg.lstsq(np.diag(n_games) - played, margin, rcond=None)[0]
    return pd.DataFrame({"league_id": games["league_id"].iloc[0], "roster_id": names, "games": n_games.astype(np.int64),
                         "mean_margin": margin / n_games, "schedule": played @ rating / n_games, "rating": rating})


def power_ratings(results: DataFrame, standings: DataFrame) -> DataFrame:
    """Rate rosters by their winning margins, corrected for the strength of their opponents.

    ``results``: league_id, roster_a, roster_b, points_a, points_b; ``standings``: league_id,
    season, roster_id. A league has a dozen rosters, so each is solved in one piece.
    """
    valid = results.where((F.col("roster_a") != F.col("roster_b")) & F.col("points_a").isNotNull() & F.col("points_b").isNotNull())
    margin = F.col("points_a") - F.col("points_b")
    sides = valid.select("league_id", F.inline(F.array(
        F.struct(F.col("roster_a").alias("me"), F.col("roster_b").alias("them"), margin.alias("margin")),
        F.struct(F.col("roster_b").alias("me"), F.col("roster_a").alias("them"), (-margin).alias("margin")))))
    rated = sides.groupBy("league_id").applyInPandas(
        _rate, "league_id string, roster_id int, games long, mean_margin double, schedule double, rating double")
    return standings.select("league_id", "season", "roster_id").join(rated, ["league_id", "roster_id"], "left").select(
        "league_id", "season", "roster_id", F.coalesce("games", F.lit(0)).cast("long").alias("games"), "mean_margin",
        "schedule", F.coalesce("rating", F.lit(0.0)).alias("rating"))
