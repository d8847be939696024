"""Declared schemas of landed feeds and stored tables, and the pinned column types.

Landed tables are read with these schemas so the scan never infers types and
column pruning reaches the Parquet reader. Stored tables carry the narrow
pinned types for season (smallint) and week (tinyint).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STAT_LINES = _struct(
    ("line_id", LongType()),
    ("gsis_id", StringType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("recent_team", StringType()),
    ("position", StringType()),
    ("player_display_name", StringType()),
    ("passing_yards", LongType()),
    ("passing_tds", LongType()),
    ("interceptions", LongType()),
    ("rushing_yards", LongType()),
    ("rushing_tds", LongType()),
    ("receptions", LongType()),
    ("receiving_yards", LongType()),
    ("receiving_tds", LongType()),
    ("fumbles_lost", LongType()),
    ("landed_at", TimestampType()),
)

ROSTER_SEASONS = _struct(
    ("season", IntegerType()),
    ("gsis_id", StringType()),
    ("sleeper_id", StringType()),
    ("display_name", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("position", StringType()),
    ("team", StringType()),
    ("jersey_number", IntegerType()),
    ("status", StringType()),
)

PROJECTION_PAGES = _struct(
    ("page_id", LongType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

ADP_RESPONSES = _struct(
    ("response_id", LongType()),
    ("source", StringType()),
    ("season", IntegerType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("content_type", StringType()),
    ("payload", StringType()),
)

LEAGUE_RESPONSES = _struct(
    ("response_id", LongType()),
    ("league_id", StringType()),
    ("season", IntegerType()),
    ("endpoint", StringType()),
    ("week", IntegerType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

DIRECTORY_PAGES = _struct(
    ("response_id", LongType()),
    ("team", StringType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

LANDED: dict[str, StructType] = {
    "stat_lines": STAT_LINES,
    "roster_seasons": ROSTER_SEASONS,
    "projection_pages": PROJECTION_PAGES,
    "adp_responses": ADP_RESPONSES,
    "league_responses": LEAGUE_RESPONSES,
    "directory_pages": DIRECTORY_PAGES,
}

# Stored tables.
ACTUAL_WEEKLY = _struct(
    ("player_id", StringType()),
    ("season", ShortType()),
    ("week", ByteType()),
    *((name, LongType()) for name in (
        "pass_yds", "pass_tds", "pass_ints", "rush_yds", "rush_tds",
        "rec_rec", "rec_yds", "rec_tds", "fumbles_lost",
    )),
)

TOTALS = _struct(
    ("player_id", StringType()),
    ("season", ShortType()),
    ("fantasy_pts_season", DoubleType()),
)

VOR = _struct(
    ("player_id", StringType()),
    ("season", ShortType()),
    ("fantasy_pts_season", DoubleType()),
    ("position", StringType()),
    ("replacement_pts", DoubleType()),
    ("vor", DoubleType()),
    ("tier", IntegerType()),
)

ADP = _struct(
    ("player_id", StringType()),
    ("position", StringType()),
    ("adp", DoubleType()),
    ("season", ShortType()),
    ("source", StringType()),
)

PROJECTION_WEEKLY = _struct(
    ("player_id", StringType()),
    ("season", ShortType()),
    ("week", ByteType()),
    ("position", StringType()),
    ("fantasy_pts", DoubleType()),
    ("fumbles_lost", DoubleType()),
    ("full_name", StringType()),
    ("stats", MapType(StringType(), DoubleType())),
)

ROSTER_WEEKLY = _struct(
    ("league_id", StringType()),
    ("season", ShortType()),
    ("week", ByteType()),
    ("roster_id", IntegerType()),
    ("matchup_id", IntegerType()),
    ("points", DoubleType()),
    ("starters", ArrayType(StringType())),
    ("players", ArrayType(StringType())),
    ("custom_points", DoubleType()),
)

LEAGUE = _struct(
    ("league_id", StringType()),
    ("season", ShortType()),
    ("host", StringType()),
    ("scoring_json", MapType(StringType(), DoubleType())),
)

TEAM = _struct(
    ("team_id", StringType()),
    ("owner", StringType()),
    ("league_id", StringType()),
    ("is_owner", BooleanType()),
    ("avatar", StringType()),
    ("metadata_team_name", StringType()),
)

DIRECTORY = _struct(
    ("player_id", StringType()),
    ("tank_id", StringType()),
    ("sleeper_id", StringType()),
    ("full_name", StringType()),
    ("pos", StringType()),
    ("team", StringType()),
)

REJECTS = _struct(
    ("table_name", StringType()),
    ("response_id", LongType()),
    ("season", IntegerType()),
    ("reason", StringType()),
)

# Columns pinned to one type across every stored table.
PINNED_TYPES: dict[str, DataType] = {
    "player_id": StringType(),
    "league_id": StringType(),
    "team_id": StringType(),
    "position": StringType(),
    "season": ShortType(),
    "week": ByteType(),
}

_INTEGRAL_RANGE = {ShortType(): (-(2**15), 2**15 - 1), ByteType(): (-(2**7), 2**7 - 1)}


def _checked_cast(column: Column, name: str, dtype: DataType) -> Column:
    """Narrowing cast that fails on out-of-range values instead of wrapping."""
    if dtype in _INTEGRAL_RANGE:
        low, high = _INTEGRAL_RANGE[dtype]
        return F.when(
            column.isNull() | column.between(low, high), column.cast(dtype)
        ).otherwise(
            F.raise_error(F.concat(F.lit(f"{name} out of range for {dtype.simpleString()}: "),
                                   column.cast("string")))
        ).cast(dtype)
    return column.cast(dtype)


def conform_types(df: DataFrame) -> DataFrame:
    """Cast the pinned columns to their fixed types; every other column is untouched.

    Column order and names are preserved. A season or week outside the narrowed
    range raises an error at execution instead of wrapping silently.
    """
    return df.select(*(
        _checked_cast(F.col(name), name, PINNED_TYPES[name]).alias(name)
        if name in PINNED_TYPES and df.schema[name].dataType != PINNED_TYPES[name]
        else F.col(name)
        for name in df.columns
    ))


def typed_empty(spark, schema: StructType) -> DataFrame:
    """An empty frame with the given schema."""
    return spark.createDataFrame([], schema)
