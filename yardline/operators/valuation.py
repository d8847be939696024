"""Valuation: replacement level, value over replacement (VOR) and tiers.

A ranking pool is ``by`` + position, where ``by`` is ``("season",)`` for season
values or ``("season", "week")`` for weekly boards, so one job values every
season (and week) at once.

Scale notes. A pool (season, position) can be huge and there are only a few
of them, so no operator here sorts a whole pool:

* the replacement level needs only the top k+1 of a pool; the ``rn <= literal``
  filter lets Spark apply a per-partition group limit before the shuffle;
* quantile tiers rank only players above replacement, at most k per pool;
  everyone else gets their tier without a window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.config import BELOW_REPLACEMENT_TIER, DEFAULT_STARTERS, DEFAULT_TEAMS, DEFAULT_TIER_Q
from yardline.functions.numbers import exact_difference

POINTS = "fantasy_pts_season"


def normalize_starters(starters: Mapping[str, int] | None) -> dict[str, int]:
    """Upper-case the settings keys; two keys that collide after that are an error."""
    out: dict[str, int] = {}
    for key, count in (starters or DEFAULT_STARTERS).items():
        upper = key.upper()
        if upper in out:
            raise ValueError(f"duplicate roster setting for position {upper!r}")
        if int(count) < 0:
            raise ValueError(f"negative starter count for {upper!r}")
        out[upper] = int(count)
    return out


def replacement_level(df: DataFrame, starters: Mapping[str, int] | None = None,
                      teams: int | str = DEFAULT_TEAMS, *, by: Sequence[str] = ("season",),
                      points_col: str = POINTS, max_teams: int | None = None) -> DataFrame:
    """Replacement points per ``by`` group and settings position.

    With k = starters x teams: the (k+1)-th largest points of the pool (equal
    values take separate ranks); the pool's minimum if it holds k or fewer
    players; null if it is empty, the row still present. Positions compare
    exactly: the data is not upper-cased. Rows with null points are not in
    the pool.

    ``teams`` may name a column holding the league size (then it must also be
    one of ``by``, and ``max_teams`` bounds it), so several league sizes are
    valued in one pass.
    """
    settings = normalize_starters(starters)
    by = list(by)
    starters_col = F.create_map(*[x for pos, n in settings.items() for x in (F.lit(pos), F.lit(n))])
    if isinstance(teams, str):
        if teams not in by or not max_teams or max_teams <= 0:
            raise ValueError("a league-size column must be grouped on and bounded by max_teams")
        k_col = starters_col[F.col("position")] * F.col(teams)
        max_bound = max(settings.values(), default=0) * max_teams + 1
    else:
        if teams <= 0:
            raise ValueError("teams must be positive")
        k_col = starters_col[F.col("position")] * F.lit(teams)
        max_bound = max(settings.values(), default=0) * teams + 1


    pool = df.where(F.col(points_col).isNotNull() & F.col("position").isin(list(settings)))
    rank = F.row_number().over(
        Window.partitionBy(*by, "position").orderBy(F.col(points_col).desc()))
    top = (pool.select(*by, "position", points_col, rank.alias("rn"))
           .where(F.col("rn") <= F.lit(max_bound))
           .where(F.col("rn") <= k_col + 1))
    # The (k+1)-th largest is the smallest of the top k+1; a short pool keeps
    # all its rows, so the same minimum is its overall minimum.
    level = top.groupBy(*by, "position").agg(F.min(points_col).cast("double").alias("replacement_pts"))

    groups = df.select(*by).distinct().select(
        *by, F.explode(F.array(*[F.lit(p) for p in settings])).alias("position"))
    return groups.join(level, [*by, "position"], "left")


def value_over_replacement(df: DataFrame, replacement: DataFrame, *,
                           by: Sequence[str] = ("season",), points_col: str = POINTS,
                           broadcast: bool = True) -> DataFrame:
    """Add ``replacement_pts`` and ``vor`` = points - replacement (exact).

    Both are null for positions outside the settings, null positions and
    other spellings. The replacement table holds one row per ``by`` group and
    settings position. When ``by`` holds calendar keys only (season, week)
    that size is bounded, so the table is broadcast; pass ``broadcast=False``
    when ``by`` includes keys that grow with the data (such as league ids)
    and adaptive execution picks the join from the measured size.
    """
    rep = replacement.select(*by, "position", "replacement_pts")
    base = df.drop("replacement_pts", "vor")
    joined = base.join(F.broadcast(rep) if broadcast else rep, [*by, "position"], "left")
    return joined.withColumn("vor", exact_difference(points_col, "replacement_pts"))


def quantile_bins(q: float) -> int:
    """Number of quantile bins b = max(1, ceil(1/q))."""
    if not q or q <= 0:
        raise ValueError("q must be positive")
    return max(1, math.ceil(1 / q))


def _tier_of_rank(bins: int) -> Column:
    """Tier of rank ``_r`` among the ``_n`` players above replacement."""
    return (F.when((F.col("_n") < bins) | (F.col("_n") == 1), F.lit(1))
            .otherwise(F.greatest(F.lit(1), F.expr(f"((_r - 1) * {bins} + _n - 2) div (_n - 1)")))).cast("int")


def tier_whole_pools(df: DataFrame, q: float = DEFAULT_TIER_Q, *, by: Sequence[str]) -> DataFrame:
    """The tiers of ``tier_quantile`` in one pass, for pools known to fit one task."""
    pool = Window.partitionBy(*by, "position")
    ranked = df.withColumn("_r", F.row_number().over(pool.orderBy(F.col("vor").desc_nulls_last(), "player_id"))) \
        .withColumn("_n", F.count_if(F.col("vor") > 0).over(pool))
    tier = (F.when(F.col("position").isNull(), F.lit(None)).when(F.col("vor") > 0, _tier_of_rank(quantile_bins(q)))
            .otherwise(F.lit(BELOW_REPLACEMENT_TIER)))
    return ranked.withColumn("tier", tier.cast("int")).drop("_r", "_n")


def tier_quantile(df: DataFrame, q: float = DEFAULT_TIER_Q, *, by: Sequence[str] = ("season",)) -> DataFrame:
    """Quantile tiers of the players above replacement, per ``by`` + position.

    With b bins and n players at ``vor > 0``: fewer than b all get tier 1;
    otherwise rank r (vor descending, player_id ascending) gets
    ``max(1, ((r-1)*b + n - 2) div (n-1))``. ``vor <= 0`` or null gets 99; a
    null position gets a null tier. Tiers never improve as vor falls.
    """
    b = quantile_bins(q)
    base = df.drop("tier")
    above = F.col("vor") > 0
    positive = base.where(above & F.col("position").isNotNull())
    pool = Window.partitionBy(*by, "position")
    r = F.row_number().over(pool.orderBy(F.col("vor").desc(), F.col("player_id").asc_nulls_last()))
    n = F.count(F.lit(1)).over(pool)
    ranked = positive.withColumn("_r", r).withColumn("_n", n)
    ranked = ranked.withColumn("tier", _tier_of_rank(b)).drop("_r", "_n")
    rest = base.where(~(above & F.col("position").isNotNull()) | F.col("vor").isNull()).withColumn(
        "tier",
        F.when(F.col("position").isNull(), F.lit(None)).otherwise(F.lit(BELOW_REPLACEMENT_TIER)).cast("int"))
    return ranked.unionByName(rest)


def tier_fixed(df: DataFrame, q: float = 20) -> DataFrame:
    """Fixed-width tiers: ``max(1, floor(-vor / q))``; null vor gives null.

    Everyone with ``vor > -2q`` is tier 1; tiers have no upper bound.
    """
    if not q or q <= 0:
        raise ValueError("q must be positive")
    tier = F.when(F.col("vor").isNotNull(),
                  F.greatest(F.lit(1), F.floor(-F.col("vor") / F.lit(float(q)))))
    return df.drop("tier").withColumn("tier", tier.cast("int"))


def compute_vor(df: DataFrame, starters: Mapping[str, int] | None = None,
                teams: int | str = DEFAULT_TEAMS, *, tier_method: str = "quantile",
                q: float | None = None, by: Sequence[str] = ("season",),
                points_col: str = POINTS, max_teams: int | None = None,
                broadcast_levels: bool = True) -> DataFrame:
    """Replacement level, VOR and tier for every row of ``df`` (needs ``position``).

    ``tier_method`` is ``quantile`` (q defaults to 0.2) or ``fixed`` (q is a
    width in points, default 20); anything else is an error.
    """
    if tier_method not in ("quantile", "fixed"):
        raise ValueError(f"unknown tier method {tier_method!r}")
    rep = replacement_level(df, starters, teams, by=by, points_col=points_col, max_teams=max_teams)
    valued = value_over_replacement(df, rep, by=by, points_col=points_col, broadcast=broadcast_levels)
    if tier_method == "quantile":
        return tier_quantile(valued, DEFAULT_TIER_Q if q is None else q, by=by)
    return tier_fixed(valued, 20 if q is None else q)
