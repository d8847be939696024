"""Forecast season totals from earlier seasons.

A forecast blends a player's last total with the mean of those before it and shrinks the
result. Which blend to use is learned by its absolute errors: they are added up for every
season and candidate, and a season is forecast with the candidate that had the least error
over all seasons before it. Later seasons therefore never matter.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.numbers import POINTS_DECIMAL

# Weight of the last total, then the share of the blend that is kept. Earlier ones win ties.
LAST_WEIGHTS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9, 0.0, 1.0)
KEPT_SHARES = (1.0, 0.95, 0.9, 0.85, 0.8)


def season_history(totals: DataFrame) -> DataFrame:
    """Per player and coming season: last total, the mean of the ones before (else the last), and the outcome.

    ``totals``: player_id, season, fantasy_pts_season, one row per player and season. The
    coming season is the one after a total; its own total is null while it is not known.
    """
    earlier = Window.partitionBy("player_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    points = F.col("fantasy_pts_season").cast(POINTS_DECIMAL)
    past = totals.select(
        "player_id", (F.col("season") + 1).cast("smallint").alias("season"), points.alias("last_pts"),
        F.coalesce(F.avg(points).over(earlier), points).cast(POINTS_DECIMAL).alias("mean_pts"))
    return past.join(totals.select("player_id", "season", points.alias("actual_pts")), ["player_id", "season"], "left")


def _blends() -> list:
    return [((F.col("last_pts").cast("double") * w + F.col("mean_pts").cast("double") * (1 - w)) * kept)
            for kept, w in product(KEPT_SHARES, LAST_WEIGHTS)]


def forecast_totals(totals: DataFrame) -> DataFrame:
    """Forecast every player's coming total: season, player_id, last_pts, predicted_pts, actual_pts.

    From the third season with totals on; no totals give no rows.
    """
    history = season_history(totals)
    # Exact sums, so that the choice never depends on the order of rows.
    errors = [F.sum(F.abs(b - F.col("actual_pts").cast("double")).cast(POINTS_DECIMAL)) for b in _blends()]
    by_season = history.groupBy("season").agg(F.array(*[F.coalesce(e, F.lit(0).cast(POINTS_DECIMAL)) for e in errors])
                                              .alias("errors"))
    # One row per season of the calendar.
    before = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.sum(F.col("errors")[i]).over(before) for i in range(len(errors))]
    chosen = by_season.select("season", F.array(*known).alias("known")).where(F.col("known")[0].isNotNull()).select(
        "season", F.array_position("known", F.array_min("known")).cast("int").alias("choice"))
    return history.join(F.broadcast(chosen), "season").select(
        "season", "player_id", F.col("last_pts").cast("double").alias("last_pts"),
        F.element_at(F.array(*_blends()), F.col("choice")).alias("predicted_pts"),
        F.col("actual_pts").cast("double").alias("actual_pts"))
