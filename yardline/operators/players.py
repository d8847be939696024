"""Link the ids that different feeds give to one player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.components import connected_components
from yardline.session import cut_lineage


def link_players(ids: DataFrame) -> DataFrame:
    """One row per id with its player's key, and whether the player has two ids of a kind.

    ``ids`` has one column per kind of id; ids that stand in one row belong to one player, and
    so do ids linked through others. Null and empty ids are skipped. The key is the player's
    smallest ``kind:id``. Row order and repeated rows change nothing.
    """
    named = F.array(*[F.when(F.col(kind) != "", F.concat(F.lit(f"{kind}:"), F.col(kind))) for kind in ids.columns])
    together = cut_lineage(ids.select(F.array_compact(named).alias("nodes")).where(F.size("nodes") > 0).distinct())
    nodes = together.select(F.explode("nodes").alias("node")).distinct()
    roots = connected_components(together.select(F.col("nodes")[0].alias("a"), F.explode("nodes").alias("b")))
    keyed = nodes.join(roots, "node", "left").select(
        F.substring_index("node", ":", 1).alias("kind"), F.expr("substring(node, locate(':', node) + 1)").alias("id"),
        F.coalesce("root", "node").alias("player_key"))
    conflicts = keyed.groupBy("player_key", "kind").agg(F.count("*").alias("n")).groupBy("player_key").agg(
        (F.max("n") > 1).alias("conflict"))
    return keyed.join(conflicts, "player_key").select("kind", "id", "player_key", "conflict")
