"""Scoring: weighted stat sums per row and per-season aggregation."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.config import DEFAULT_WEIGHTS
from yardline.functions.numbers import POINTS_DECIMAL, weight_literal

log = logging.getLogger(__name__)

SEASON_KEYS = ("player_id", "season")


def points_expression(weights: Mapping[str, float], present: Sequence[str]) -> Column:
    """Exact decimal ``sum(weight * coalesce(stat, 0))`` over the stats present.

    Stats absent from ``present`` contribute nothing (they would be 0).
    """
    terms = [
        F.coalesce(F.col(stat).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")) * weight_literal(w)
        for stat, w in weights.items() if stat in present
    ]
    total = F.lit(0).cast("decimal(20,0)")
    for term in terms:
        total = total + term
    return total.cast(POINTS_DECIMAL)


def _usable_rules(df: DataFrame, weights: Mapping[str, float]) -> list[str]:
    usable = [s for s in weights if s in df.columns]
    if not usable:
        raise ValueError(f"no scoring rule names a column of the table: {sorted(weights)}")
    return usable


def score_weekly_exact(df: DataFrame, weights: Mapping[str, float] | None = None,
                       points_col: str = "fantasy_pts") -> DataFrame:
    """Add the exact decimal points column (used before aggregating)."""
    weights = dict(weights or DEFAULT_WEIGHTS)
    _usable_rules(df, weights)
    base = df.drop(points_col) if points_col in df.columns else df
    return base.withColumn(points_col, points_expression(weights, df.columns))


def score_weekly(df: DataFrame, weights: Mapping[str, float] | None = None, *,
                 drop_stat_cols: bool = False, points_col: str = "fantasy_pts") -> DataFrame:
    """Score every row: ``fantasy_pts`` = sum of weight x stat, exact, nulls as 0.

    A rule naming an absent stat adds that stat as a zero column (one warning
    for all of them). A rule set naming no existing column is an error. An
    existing points column is replaced. With ``drop_stat_cols`` the stat
    columns that existed before scoring are dropped; back-filled ones stay.
    """
    weights = dict(weights or DEFAULT_WEIGHTS)
    usable = _usable_rules(df, weights)
    missing = [s for s in weights if s not in df.columns]
    out = df.drop(points_col) if points_col in df.columns else df
    if missing:
        log.warning("scoring rules name absent stats, counted as 0: %s", missing)
        out = out.withColumns({s: F.lit(0) for s in missing})
    out = out.withColumn(points_col, points_expression(weights, usable).cast("double"))
    if drop_stat_cols:
        out = out.drop(*usable)
    return out


def season_totals(df: DataFrame, *, points_col: str = "fantasy_pts",
                  keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """One row per (player_id, season): the exact sum of points as ``fantasy_pts_season``.

    Rows with a null key are dropped; an all-null group sums to 0. A missing
    points column is an error. The sum runs in decimal, map-side first.
    """
    if points_col not in df.columns:
        raise KeyError(points_col)
    rows = df.dropna(subset=list(keys))
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col(points_col).cast(POINTS_DECIMAL)), F.lit(0).cast(POINTS_DECIMAL))
        .cast("double").alias("fantasy_pts_season"))


# Aggregate names accepted by season_custom_agg and their Spark functions.
AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "median": F.median,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": F.count_distinct,
}


def season_custom_agg(df: DataFrame, agg: str | Mapping[str, str], *,
                      points_col: str = "fantasy_pts",
                      keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Season aggregation with a named aggregate, or one per column.

    A single name applies to the points column (``mean`` suits best-ball). A
    mapping must include the points column. The points column is renamed
    ``fantasy_pts_season``; others keep their names. Nulls are skipped; a sum
    over only nulls is 0.
    """
    spec = {points_col: agg} if isinstance(agg, str) else dict(agg)
    if points_col not in spec:
        raise ValueError(f"aggregation must include the points column {points_col!r}")
    exprs = []
    for column, name in spec.items():
        if name not in AGGREGATES:
            raise ValueError(f"unknown aggregate {name!r}; expected one of {sorted(AGGREGATES)}")
        if column not in df.columns:
            raise KeyError(column)
        value = AGGREGATES[name](F.col(column))
        if name == "sum":
            value = F.coalesce(value, F.lit(0).cast(df.schema[column].dataType))
        exprs.append(value.alias("fantasy_pts_season" if column == points_col else column))
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*exprs)


def scoring_profile(df: DataFrame, *, points_col: str = "fantasy_pts",
                    by: Sequence[str] = ("season",)) -> DataFrame:
    """Rows, distinct players and the points range, per ``by`` group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("player_id").alias("players"),
        F.min(points_col).cast("double").alias("min_pts"),
        F.max(points_col).cast("double").alias("max_pts"),
    )
