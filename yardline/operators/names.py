"""Find the roster name meant by a misspelled one, without comparing every pair of names.

A name within k edits of another keeps at least one of the other's k + 1 pieces whole, at
most k places away. Names meet on such pieces, and only those pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(name: str) -> Column:
    return F.trim(F.lower(F.col(name)))


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the pieces of a name of ``length`` characters."""
    start = F.floor(length * number / pieces).cast("int")
    return start, F.floor(length * (number + 1) / pieces).cast("int") - start


def _own_pieces(names: DataFrame, most: int) -> DataFrame:
    """Every piece of the column text, by the text's length and the piece's number."""
    start, size = _piece(F.length("text"), F.col("number"), most + 1)
    return names.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(most)))).select(
        "*", F.length("text").alias("length"), F.substring("text", start + 1, size).alias("piece"))


def _possible_pieces(names: DataFrame, most: int) -> DataFrame:
    """Pieces that a name within ``most`` edits of the column text may have."""
    around = F.sequence(F.lit(-most), F.lit(most))
    ways = names.withColumn("length", F.explode(F.transform(around, lambda change: F.length("text") + change))) \
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(most)))).withColumn("shift", F.explode(around))
    start, size = _piece(F.col("length"), F.col("number"), most + 1)
    at = start + F.col("shift")
    fits = (F.col("length") >= 0) & (at >= 0) & (at + size <= F.length("text"))
    return ways.where(fits).withColumn("piece", F.substring("text", at + 1, size))


def name_candidates(names: DataFrame, players: DataFrame, most: int = 2) -> DataFrame:
    """The players whose names come nearest to each name that no player bears.

    ``names``: season and adp_name; ``players``: season, sleeper_id and full_name. Distance
    counts characters to insert, delete or replace, whatever the case and outer spaces. Returns
    season, adp_name, player_id, full_name, distance and candidates (players equally near); a
    name without a player within ``most`` edits has one row with 0 candidates.
    """
    known = players.where(F.col("full_name").isNotNull()).select("season", "full_name", "sleeper_id").distinct()
    unknown = names.where(F.col("adp_name").isNotNull()).select("season", "adp_name").distinct().join(
        known.select("season", F.col("full_name").alias("adp_name")), ["season", "adp_name"], "left_anti")
    pieces = _own_pieces(known.select("season", "full_name", _plain("full_name").alias("text")).distinct(), most)
    asked = _possible_pieces(unknown.withColumn("text", _plain("adp_name")), most)
    pairs = asked.join(pieces.drop("text"), ["season", "length", "number", "piece"]).select(
        "season", "adp_name", "full_name").distinct()
    near = pairs.withColumn("distance", F.levenshtein(_plain("adp_name"), _plain("full_name"))).where(F.col("distance") <= most)
    least = near.groupBy("season", "adp_name").agg(F.min("distance").alias("distance"))
    meant = near.join(least, ["season", "adp_name", "distance"]).join(known, ["season", "full_name"]).groupBy(
        "season", "adp_name", "distance", F.col("sleeper_id").alias("player_id")).agg(F.min("full_name").alias("full_name"))
    counts = meant.groupBy("season", "adp_name").agg(F.count("*").alias("candidates"))
    return unknown.join(meant, ["season", "adp_name"], "left").join(counts, ["season", "adp_name"], "left").select(
        F.col("season").cast("smallint").alias("season"), "adp_name", "player_id", "full_name", "distance",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
