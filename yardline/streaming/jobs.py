"""The streaming ingest jobs.

Every job takes the folder its feed lands files into, an output table path
and a checkpoint folder. ``available_now=True`` processes whatever has landed
and stops (a scheduled run); otherwise the query keeps running on a
processing-time trigger and the caller owns the returned handle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from yardline.config import DEFAULT_WEIGHTS, FEED_STAT_COLUMNS
from yardline.functions.ids import upper_position
from yardline.functions.numbers import POINTS_DECIMAL
from yardline.operators.identity import canonical_stats, filter_weeks, join_stats_crosswalk, stats_id_map
from yardline.operators.scoring import points_expression
from yardline.plans.weekly import ACTUAL_WEEKLY_COLUMNS
from yardline.schemas import (
    ACTUAL_WEEKLY,
    LEAGUE_RESPONSES,
    PROJECTION_PAGES,
    PROJECTION_WEEKLY,
    ROSTER_WEEKLY,
    STAT_LINES,
    TOTALS,
    conform_types,
)
from yardline.sources import feeds
from yardline.sources.tables import path_exists
from yardline.streaming.merge import merge_into, merge_versioned, read_versioned
from yardline.streaming.store import VersionedTable, in_partitions

# Stored projection rows also carry the member key and the fetch that
# produced them, so a later fetch can replace them.
PROJECTION_STORE = StructType([
    *PROJECTION_WEEKLY.fields,
    StructField("member_key", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("page_id", LongType()),
])

# Newest matchups response per league and week.
MATCHUP_VERSIONS = StructType([
    StructField("league_id", StringType()),
    StructField("season", ROSTER_WEEKLY["season"].dataType),
    StructField("week", ROSTER_WEEKLY["week"].dataType),
    StructField("fetched_at", TimestampType()),
    StructField("response_id", LongType()),
])

# Stored matchup rows also carry the response they came from.
ROSTER_WEEKLY_STORE = StructType([
    *ROSTER_WEEKLY.fields,
    StructField("fetched_at", TimestampType()),
    StructField("response_id", LongType()),
])


def _run(writer: DataStreamWriter, checkpoint: str, available_now: bool,
         interval: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_rejects(rejects: DataFrame, path: str | None, batch_id: int) -> None:
    """Store a batch's rejects under its batch id; a replayed batch overwrites its own."""
    if path is None:
        return
    (rejects.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def stream_weekly_stats(spark: SparkSession, landing: str, roster_seasons: DataFrame, out_path: str,
                        checkpoint: str, *, weeks: Iterable[int] | None = None,
                        max_files_per_trigger: int = 1000,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep actual_weekly current as stat lines land.

    Each stored row keeps its line id. A batch adds only lines whose id the
    weeks it touches do not hold yet, so replayed lines, and replayed batches,
    add nothing however late they come. The crosswalk is a static side joined
    to every batch.
    """
    lines = (spark.readStream.schema(STAT_LINES)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    wanted = ["line_id", "gsis_id", "season", "week", *FEED_STAT_COLUMNS]
    weekly = join_stats_crosswalk(canonical_stats(filter_weeks(lines.select(*wanted), weeks)),
                                  id_map=stats_id_map(roster_seasons))
    out = conform_types(weekly.select("line_id", *ACTUAL_WEEKLY_COLUMNS))

    def add_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().persist()
        lines = new
        if path_exists(batch.sparkSession, out_path):
            keys = ["season", "week", "line_id"]
            stored = batch.sparkSession.read.schema(out.select(*keys).schema).parquet(out_path)
            lines = new.join(stored.where(in_partitions(new, ["season", "week"])), keys, "left_anti")
        lines.write.mode("append").partitionBy("season", "week").parquet(out_path)
        new.unpersist()

    return _run(out.writeStream.foreachBatch(add_new), checkpoint, available_now, interval)


def stream_season_totals(spark: SparkSession, actual_weekly_path: str, totals_path: str, checkpoint: str,
                         *, weights: Mapping[str, float] | None = None, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Keep season totals current from the stored weekly stats as they are appended.

    A streaming aggregation holds each (player, season) total in the state
    store; every trigger emits the totals that changed, and they replace the
    stored ones in the seasons they belong to. Emitted values are totals,
    not increments, so replaying a batch rewrites the same numbers.
    """
    weekly = spark.readStream.schema(ACTUAL_WEEKLY).parquet(actual_weekly_path)
    scored = weekly.where(F.col("player_id").isNotNull()).withColumn(
        "_pts", points_expression(dict(weights or DEFAULT_WEIGHTS), weekly.columns))
    totals = scored.groupBy("player_id", "season").agg(
        F.sum(F.col("_pts").cast(POINTS_DECIMAL)).alias("_sum"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("player_id", "season", F.col("_sum").cast("double").alias("fantasy_pts_season")).persist()
        merge_into(rows, totals_path, TOTALS, ["season"], ["player_id", "season"])
        rows.unpersist()

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, checkpoint, available_now, interval)


def projection_store_rows(pages: DataFrame) -> DataFrame:
    """Projection entries in the stored layout (with member key and fetch)."""
    entries = feeds.projection_entries(pages)
    return entries.select(
        "player_id",
        F.col("season").cast("smallint").alias("season"),
        F.col("week").cast("tinyint").alias("week"),
        upper_position("pos").alias("position"),
        "fantasy_pts", "fumbles_lost", "full_name", "stats",
        "member_key", "fetched_at", "page_id",
    )


def stream_projections(spark: SparkSession, landing: str, out_path: str, checkpoint: str, *,
                       rejects_path: str | None = None, max_files_per_trigger: int = 1000,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Upsert projection pages as they land: per (season, week, member) the newest fetch wins.

    A refetched page replaces the entries it holds; entries it lacks stay.
    Pages that do not parse go to the rejects table.
    """
    pages = (spark.readStream.schema(PROJECTION_PAGES)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        merge_into(projection_store_rows(batch), out_path, PROJECTION_STORE, ["season", "week"],
                   ["season", "week", "member_key"], ["fetched_at", "page_id"])
        _write_rejects(feeds.payload_rejects(projection_pages=batch), rejects_path, batch_id)
        batch.unpersist()

    return _run(pages.writeStream.foreachBatch(upsert), checkpoint, available_now, interval)


def matchup_store_rows(responses: DataFrame) -> DataFrame:
    """Elements of valid matchup responses in the stored layout (with their response)."""
    elements = feeds.matchup_elements(responses)
    return elements.select(
        "league_id",
        F.col("season").cast("smallint").alias("season"),
        F.col("week").cast("tinyint").alias("week"),
        *feeds.matchup_fields(F.col("m")),
        "fetched_at", "response_id",
    )


def stream_league_matchups(spark: SparkSession, landing: str, out_path: str, checkpoint: str, *,
                           rejects_path: str | None = None, max_files_per_trigger: int = 1000,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Merge league matchup responses as they land: a newer valid fetch replaces its week.

    Invalid bodies change nothing and go to the rejects table.
    """
    responses = (spark.readStream.schema(LEAGUE_RESPONSES)
                 .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = batch.where((F.col("endpoint") == "matchups") & feeds.as_array(feeds.parsed()).isNotNull())
        fetched = valid.select("league_id", F.col("season").cast("smallint").alias("season"),
                               F.col("week").cast("tinyint").alias("week"), "fetched_at", "response_id")
        merge_versioned(matchup_store_rows(batch), fetched, out_path, ROSTER_WEEKLY_STORE, MATCHUP_VERSIONS,
                        ["season", "week"], ["league_id", "week"], ["fetched_at", "response_id"])
        matchups = batch.where(F.col("endpoint") == "matchups")
        _write_rejects(feeds.payload_rejects(league_responses=matchups), rejects_path, batch_id)
        batch.unpersist()

    return _run(responses.writeStream.foreachBatch(upsert), checkpoint, available_now, interval)


def stored_league_matchups(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table that ``stream_league_matchups`` keeps."""
    return read_versioned(spark, path, ROSTER_WEEKLY_STORE, MATCHUP_VERSIONS, ["season", "week"], ["league_id", "week"],
                          ["fetched_at", "response_id"]).select(*ROSTER_WEEKLY.fieldNames())


def stored_projections(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table that ``stream_projections`` keeps."""
    return VersionedTable(spark, path, PROJECTION_STORE, ["season", "week"]).read().select(*PROJECTION_WEEKLY.fieldNames())


def stored_season_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table that ``stream_season_totals`` keeps."""
    return VersionedTable(spark, path, TOTALS, ["season"]).read()
