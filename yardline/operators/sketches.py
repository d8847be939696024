"""Approximate and heavy-hitter summaries that stay cheap at any scale.

Each is a single aggregation with map-side partial state of fixed size per
group (a quantile digest, an HLL sketch, a count), so a group holding a large
share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.config import EMPTY_SLOT


def approx_quantiles(df: DataFrame, value_col: str, by: Sequence[str],
                     probabilities: Sequence[float] = (0.5, 0.9, 0.99), *,
                     accuracy: int = 10000, names: Sequence[str] | None = None) -> DataFrame:
    """Exact row count and approximate quantiles of ``value_col`` per group.

    With ``accuracy`` a, each quantile's rank error is at most n / a.
    """
    names = list(names or [f"p{int(round(p * 100))}" for p in probabilities])
    q = F.percentile_approx(F.col(value_col).cast("double"), list(probabilities), accuracy)
    out = df.groupBy(*by).agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, value_col: str, by: Sequence[str], *,
                    lg_config_k: int = 14, name: str = "approx_distinct") -> DataFrame:
    """HLL-sketch estimate of distinct ``value_col`` per group.

    ``lg_config_k`` = 14 gives about 0.8% relative standard error; small
    cardinalities are counted exactly by the sketch's list mode. Sketches are
    mergeable, so per-partition states combine map-side.
    """
    sketch = F.hll_sketch_agg(F.col(value_col), lg_config_k)
    return df.where(F.col(value_col).isNotNull()).groupBy(*by).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def top_started(matchups: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most-started ids per season with their start counts.

    Counting is a combinable aggregate (one partial count per id and task),
    and the per-season top-k is a literal group limit applied before the
    final shuffle, so neither step gathers a season in one place. The counts
    are exact, which is within any approximation allowance.
    """
    starts = matchups.select(
        "season",
        F.explode(F.array_distinct(F.filter("starters", lambda x: x.isNotNull() & (x != EMPTY_SLOT))))
        .alias("player_id"))
    counts = starts.groupBy("season", "player_id").agg(F.count("*").alias("starts_approx"))
    window = Window.partitionBy("season").orderBy(F.col("starts_approx").desc(), F.col("player_id").asc())
    return counts.withColumn("top_rank", F.row_number().over(window).cast("int")) \
        .where(F.col("top_rank") <= F.lit(int(k))) \
        .select("season", "top_rank", "player_id", "starts_approx")
