"""Parse landed feed responses into tables.

Every feed lands as one row per HTTP response: request keys plus the raw
``payload``. Parsing uses Spark's own JSON-to-variant functions, so it runs
in the JVM, in parallel over responses, with no Python in the hot path:

* ``try_parse_json`` gives null for a body that is not valid JSON;
* ``try_variant_get(v, path, type)`` gives null when the path is absent or the
  value has another shape, and reads quoted numbers (``"1.5"``) as numbers.

Refetched responses are resolved per request key by an aggregate over small
columns (keys, fetch time, id), and the winners are semi-joined back to the
payload rows, so a key with very many refetches never gathers its payloads in
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.config import LEAGUE_HOST
from yardline.functions.ids import upper_position
from yardline.operators.selection import asc, desc, pick_first


def empty_stats() -> Column:
    """An empty ``map<string,double>``."""
    return F.create_map().cast("map<string,double>")

# Stat groups of a projection entry and the prefix each contributes.
STAT_GROUPS: dict[str, str] = {"Passing": "pass_", "Rushing": "rush_", "Receiving": "rec_"}


def parsed(column: str = "payload") -> Column:
    """The payload as a variant; null when it is not valid JSON."""
    return F.try_parse_json(F.col(column))


def get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def as_object(v: Column) -> Column:
    return get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    return get(v, "$", "array<variant>")


def latest_valid(responses: DataFrame, keys: Sequence[str], id_col: str,
                 valid: Callable[[], Column]) -> DataFrame:
    """Per request key, the latest fetched response for which ``valid()`` holds.

    Ties on fetch time go to the larger id. Returns the input rows of the
    winners only.
    """
    candidates = responses.where(valid()).select(*keys, "fetched_at", id_col)
    winners = pick_first(
        candidates.withColumn("_t", F.unix_micros("fetched_at")),
        list(keys), [desc("_t"), desc(id_col)],
    ).select(id_col)
    return responses.join(winners, id_col, "left_semi")


# ---------------------------------------------------------------- projections

def _is_projection_page() -> Column:
    return get(parsed(), "$.body.playerProjections", "map<string,variant>").isNotNull()


def _number_or_zero(entry: Column, path: str) -> Column:
    """A number at ``path``; 0 when absent or JSON null, null when not a number."""
    raw = get(entry, path, "variant")
    return F.when(raw.isNull() | F.is_variant_null(raw), F.lit(0.0)).otherwise(get(entry, path, "double"))


def _one_spelling(group: Column) -> Column:
    """A map whose keys stay distinct in lower case; of keys alike but for case, the first by code points stays."""
    def first_spelling(m: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(F.map_keys(m), F.lower))) == F.size(m)
        return F.when(distinct, m).otherwise(F.map_filter(
            m, lambda k, _v: k == F.array_min(F.filter(F.map_keys(m), lambda other: F.lower(other) == F.lower(k)))))

    return F.transform(F.array(group), lambda m: first_spelling(m))[0]


def flatten_stat_maps(entry: Column) -> Column:
    """One ``map<string,double>`` of prefixed, lower-cased stat names from the stat groups.

    ``Passing.passYds`` becomes ``pass_passyds``. Quoted numbers are read as
    numbers, anything else gives a null value. An absent group adds nothing
    and an entry without groups gets an empty map, never null. Of names that
    differ only in case, the first by code points counts.
    """
    def prefixed(prefix: str):
        return lambda k, _v: F.concat(F.lit(prefix), F.lower(k))

    parts = [
        F.coalesce(F.transform_keys(_one_spelling(get(entry, f"$.{group}", "map<string,double>")), prefixed(prefix)),
                   empty_stats())
        for group, prefix in STAT_GROUPS.items()
    ]
    return F.map_concat(*parts)


def projection_entries(pages: DataFrame) -> DataFrame:
    """One row per member of ``body.playerProjections`` of every parseable page.

    Columns: page_id, season, week, fetched_at, member_key, player_id, pos,
    full_name, fantasy_pts (PPR), fumbles_lost, stats.
    """
    members = pages.select(
        "page_id", "season", "week", "fetched_at",
        F.explode(get(parsed(), "$.body.playerProjections", "map<string,variant>")).alias("member_key", "e"),
    )
    e = F.col("e")
    return members.select(
        "page_id", "season", "week", "fetched_at", "member_key",
        get(e, "$.playerID", "string").alias("player_id"),
        get(e, "$.pos", "string").alias("pos"),
        get(e, "$.longName", "string").alias("full_name"),
        _number_or_zero(e, "$.fantasyPointsDefault.PPR").alias("fantasy_pts"),
        _number_or_zero(e, "$.fumblesLost").alias("fumbles_lost"),
        flatten_stat_maps(e).alias("stats"),
    )


def projections_weekly(pages: DataFrame) -> DataFrame:
    """The projection_weekly rows: per (season, week, member key) the newest fetch.

    Among parseable pages holding a member, the latest fetched wins (ties:
    larger page_id). Positions are upper-cased.
    """
    entries = projection_entries(pages)
    keys = entries.select("season", "week", "member_key", F.unix_micros("fetched_at").alias("_t"), "page_id")
    winners = pick_first(keys, ["season", "week", "member_key"], [desc("_t"), desc("page_id")])
    kept = entries.join(winners.select("season", "week", "member_key", "page_id"),
                        ["season", "week", "member_key", "page_id"], "left_semi")
    return kept.select(
        "player_id",
        F.col("season").cast("smallint").alias("season"),
        F.col("week").cast("tinyint").alias("week"),
        upper_position("pos").alias("position"),
        "fantasy_pts", "fumbles_lost", "full_name", "stats",
    )


# ------------------------------------------------------------ draft positions

_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _csv_fields(line: Column) -> Column:
    """Split one CSV line on commas outside quotes and undo the quoting."""
    return F.transform(
        F.split(line, _CSV_SPLIT),
        lambda f: F.when(f.rlike('^".*"$'),
                         F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')).otherwise(f),
    )


def _csv_lines(payload: Column) -> Column:
    """CSV text split into lines; a leading byte-order mark and a final newline are dropped."""
    text = F.regexp_replace(F.regexp_replace(payload, "^\ufeff", ""), r"\r?\n$", "")
    return F.split(text, r"\r?\n")


def _csv_header() -> Column:
    return _csv_fields(F.element_at(_csv_lines(F.col("payload")), 1))


def _is_adp_csv() -> Column:
    header = _csv_header()
    return ((F.lower(F.trim(F.col("content_type"))) == "text/csv")
            & F.array_contains(header, "Player")
            & F.array_contains(header, "Pos")
            & F.array_contains(header, "ADP"))


def _number(c: Column) -> Column:
    """Text to double; empty or not a number gives null."""
    return F.nullif(F.trim(c), F.lit("")).try_cast("double")


def adp_from_csv(responses: DataFrame) -> DataFrame:
    """Rows of CSV draft-position responses: full_name (Player), position (Pos), adp (ADP).

    Only responses whose content type is text/csv and whose header holds the
    three columns are parsed; quoting is undone, text kept exactly, an empty
    ADP gives null. Header positions are found per response.
    """
    csv = responses.where(_is_adp_csv()).select(
        "response_id", "season", "fetched_at", "source", "page",
        _csv_header().alias("_h"), _csv_lines(F.col("payload")).alias("_lines"))
    rows = csv.select(
        "response_id", "season", "fetched_at", "source", "page", "_h",
        F.explode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_line"),
    ).where(F.length("_line") > 0).withColumn("_f", _csv_fields(F.col("_line")))

    def field(name: str) -> Column:
        return F.try_element_at("_f", F.array_position("_h", name).cast("int"))

    return rows.select(
        "response_id", "season", "fetched_at", "source", "page",
        field("Player").alias("full_name"),
        field("Pos").alias("position"),
        _number(field("ADP")).alias("adp"),
    )


def _keyed_entries(v: Column) -> Column:
    players = get(v, "$.players", "map<string,variant>")
    return F.when(players.isNotNull(), F.map_values(players)).otherwise(get(v, "$.overall", "array<variant>"))


def adp_from_keyed_json(responses: DataFrame) -> DataFrame:
    """Rows of keyed JSON responses: values of ``players`` if present, else ``overall``.

    Fields ``name``, ``position`` and ``adp`` (a number, quoted or not).
    """
    rows = responses.where(F.col("source") == "underdog").select(
        "response_id", "season", "fetched_at", "source", "page",
        F.explode(_keyed_entries(parsed())).alias("e"))
    e = F.col("e")
    return rows.select(
        "response_id", "season", "fetched_at", "source", "page",
        get(e, "$.name", "string").alias("full_name"),
        get(e, "$.position", "string").alias("position"),
        get(e, "$.adp", "double").alias("adp"),
    )


def _grouped_entries(v: Column) -> Column:
    members = F.filter(F.map_values(as_object(v)), lambda x: as_array(x).isNotNull())
    from_object = F.flatten(F.transform(members, lambda x: as_array(x)))
    return F.coalesce(from_object, as_array(v))


def _first_present(e: Column, names: Sequence[str], dtype: str) -> Column:
    return F.coalesce(*[get(e, f"$.{n}", dtype) for n in names])


def adp_from_grouped_json(responses: DataFrame) -> DataFrame:
    """Rows of grouped JSON responses: every array member of an object, or a bare array.

    Field aliases: full_name | name | player_name, position | pos,
    adp | overall | average_pick.
    """
    rows = responses.where(F.col("source") == "ffc").select(
        "response_id", "season", "fetched_at", "source", "page",
        F.explode(_grouped_entries(parsed())).alias("e"))
    e = F.col("e")
    return rows.select(
        "response_id", "season", "fetched_at", "source", "page",
        _first_present(e, ("full_name", "name", "player_name"), "string").alias("full_name"),
        _first_present(e, ("position", "pos"), "string").alias("position"),
        _first_present(e, ("adp", "overall", "average_pick"), "double").alias("adp"),
    )


ADP_PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "fantasypros": adp_from_csv,
    "underdog": adp_from_keyed_json,
    "ffc": adp_from_grouped_json,
}


def adp_valid() -> Column:
    """Whether a draft-position response parses into entries for its source."""
    v = parsed()
    return (F.when(F.col("source") == "fantasypros", _is_adp_csv())
            .when(F.col("source") == "underdog", _keyed_entries(v).isNotNull())
            .when(F.col("source") == "ffc", F.coalesce(F.size(_grouped_entries(v)) > 0, F.lit(False)))
            .otherwise(F.lit(False)))


def adp_entries(responses: DataFrame, sources: Sequence[str] | None = None, *,
                latest_only: bool = True) -> DataFrame:
    """Parsed draft-position entries of the given sources (default: all three).

    With ``latest_only`` each (source, season, page) uses its latest fetched
    response that parses. An unknown source name is an error.
    """
    wanted = list(sources or ADP_PARSERS)
    unknown = [s for s in wanted if s not in ADP_PARSERS]
    if unknown:
        raise ValueError(f"unknown draft-position source(s) {unknown}; expected {sorted(ADP_PARSERS)}")
    rows = responses.where(F.col("source").isin(wanted))
    if latest_only:
        rows = latest_valid(rows, ["source", "season", "page"], "response_id", adp_valid)
    frames = [ADP_PARSERS[s](rows.where(F.col("source") == s)) for s in wanted]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ------------------------------------------------------------- league feeds

def _is_object() -> Column:
    return as_object(parsed()).isNotNull()


def _is_array() -> Column:
    return as_array(parsed()).isNotNull()


def league_settings(responses: DataFrame) -> DataFrame:
    """One settings row per league from its latest ``league`` response that is an object.

    season is the payload's season text as a number; scoring weights become a
    ``map<string,double>`` with keys kept exactly (non-numbers give null).
    """
    rows = latest_valid(responses.where(F.col("endpoint") == "league"), ["league_id"],
                        "response_id", _is_object)
    v = parsed()
    return rows.select(
        get(v, "$.league_id", "string").alias("league_id"),
        get(v, "$.season", "string").try_cast("int").cast("smallint").alias("season"),
        F.lit(LEAGUE_HOST).alias("host"),
        get(v, "$.scoring_settings", "map<string,double>").alias("scoring_json"),
    )


def league_sizes(responses: DataFrame) -> DataFrame:
    """Number of rosters of each league, from its latest ``league`` response that is an object."""
    rows = latest_valid(responses.where(F.col("endpoint") == "league"), ["league_id"],
                        "response_id", _is_object)
    v = parsed()
    return rows.select(
        get(v, "$.league_id", "string").alias("league_id"),
        get(v, "$.total_rosters", "int").alias("total_rosters"),
    )


def league_rules(responses: DataFrame) -> DataFrame:
    """Scoring weights, team count and slot names of each league, from one read of its settings."""
    rows = latest_valid(responses.where(F.col("endpoint") == "league"), ["league_id"],
                        "response_id", _is_object)
    v = parsed()
    return rows.select(
        get(v, "$.league_id", "string").alias("league_id"),
        get(v, "$.season", "string").try_cast("int").cast("smallint").alias("season"),
        get(v, "$.scoring_settings", "map<string,double>").alias("scoring_json"),
        get(v, "$.total_rosters", "int").alias("teams"),
        get(v, "$.roster_positions", "array<string>").alias("slots"),
    )


def league_slots(responses: DataFrame) -> DataFrame:
    """Starting slots of each league: (league_id, slot, n) from ``roster_positions``."""
    rows = latest_valid(responses.where(F.col("endpoint") == "league"), ["league_id"],
                        "response_id", _is_object)
    slots = rows.select("league_id", F.explode(get(parsed(), "$.roster_positions", "array<string>")).alias("slot"))
    return slots.groupBy("league_id", "slot").agg(F.count("*").cast("int").alias("n"))


def league_teams(responses: DataFrame) -> DataFrame:
    """Owners of each league from its latest ``users`` response that is an array."""
    rows = latest_valid(responses.where(F.col("endpoint") == "users"), ["league_id"],
                        "response_id", _is_array)
    users = rows.select("league_id", F.explode(as_array(parsed())).alias("u"))
    u = F.col("u")
    return users.select(
        get(u, "$.user_id", "string").alias("team_id"),
        get(u, "$.display_name", "string").alias("owner"),
        "league_id",
        get(u, "$.is_owner", "boolean").alias("is_owner"),
        get(u, "$.avatar", "string").alias("avatar"),
        get(u, "$.metadata.team_name", "string").alias("metadata_team_name"),
    )


def matchup_fields(element: Column, extra_schema: StructType | None = None) -> list[Column]:
    fields = [
        get(element, "$.roster_id", "int").alias("roster_id"),
        get(element, "$.matchup_id", "int").alias("matchup_id"),
        get(element, "$.points", "double").alias("points"),
        get(element, "$.starters", "array<string>").alias("starters"),
        get(element, "$.players", "array<string>").alias("players"),
        get(element, "$.custom_points", "double").alias("custom_points"),
    ]
    for field in (extra_schema.fields if extra_schema else []):
        fields.append(get(element, f"$.{field.name}", field.dataType.simpleString()).alias(field.name))
    return fields


def matchup_elements(responses: DataFrame) -> DataFrame:
    """Every element of every ``matchups`` response that is an array, refetches included."""
    rows = responses.where((F.col("endpoint") == "matchups") & _is_array())
    return rows.select("response_id", "league_id", "season", "week", "fetched_at",
                       F.explode(as_array(parsed())).alias("m"))


def league_matchups(responses: DataFrame, extra_schema: StructType | None = None) -> DataFrame:
    """The roster_weekly rows: per (league_id, week) the latest matchups array's elements.

    Starters and players stay arrays in their order, empty slots ('0')
    included. Extra fields named in ``extra_schema`` pass through typed.
    """
    latest = latest_valid(responses.where(F.col("endpoint") == "matchups"), ["league_id", "week"],
                          "response_id", _is_array)
    elements = latest.select("league_id", "season", "week", F.explode(as_array(parsed())).alias("m"))
    return elements.select(
        "league_id",
        F.col("season").cast("smallint").alias("season"),
        F.col("week").cast("tinyint").alias("week"),
        *matchup_fields(F.col("m"), extra_schema),
    )


def union_weeks(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack weekly frames by column name, keeping duplicates; absent columns become null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


# ---------------------------------------------------------- player directory

def _is_roster_page() -> Column:
    return get(parsed(), "$.body.roster", "array<variant>").isNotNull()


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def directory_rows(pages: DataFrame) -> DataFrame:
    """One row per ``body.roster`` element of every page holding that array.

    Tagged with the requested team, fetch time and response id; null or empty
    provider ids are dropped.
    """
    rows = pages.where(_is_roster_page()).select(
        "response_id", "team", "fetched_at",
        F.explode(get(parsed(), "$.body.roster", "array<variant>")).alias("p"))
    p = F.col("p")
    out = rows.select(
        "response_id", "team", "fetched_at",
        get(p, "$.playerID", "string").alias("player_id"),
        get(p, "$.sleeperBotID", "string").alias("sleeper_id"),
        get(p, "$.longName", "string").alias("full_name"),
        get(p, "$.pos", "string").alias("pos"),
    )
    return out.where(F.col("player_id").isNotNull() & (F.col("player_id") != ""))


def player_directory(pages: DataFrame) -> DataFrame:
    """The directory: one row per provider id from each (team, page)'s latest roster page.

    ``tank_id`` and ``player_id`` are the provider id, ``sleeper_id`` the
    league-host id (empty gives null). A player listed under several teams
    keeps the row of the smallest team code.
    """
    latest = latest_valid(pages, ["team", "page"], "response_id", _is_roster_page)
    rows = directory_rows(latest).select(
        "player_id",
        F.col("player_id").alias("tank_id"),
        _nonempty(F.col("sleeper_id")).alias("sleeper_id"),
        "full_name", "pos", "team",
    )
    return pick_first(rows, ["player_id"], [asc("team")])


def dedup_players(rows: DataFrame) -> DataFrame:
    """One directory row per provider id: latest fetch, then smallest team, then smallest response id."""
    keyed = rows.withColumn("_t", F.unix_micros("fetched_at"))
    picked = pick_first(keyed, ["player_id"], [desc("_t"), asc("team"), asc("response_id")])
    return picked.select("player_id", "sleeper_id", "full_name", "pos", "team")


def provider_ids(projection_pages: DataFrame, directory_pages: DataFrame) -> DataFrame:
    """Provider and league-host id of every projection and directory entry of every fetch, as sent."""
    entries = projection_pages.select(F.explode(F.map_values(
        get(parsed(), "$.body.playerProjections", "map<string,variant>"))).alias("e"))
    roster = directory_pages.select(F.explode(get(parsed(), "$.body.roster", "array<variant>")).alias("e"))
    return entries.union(roster).select(get(F.col("e"), "$.playerID", "string").alias("provider"),
                                        get(F.col("e"), "$.sleeperBotID", "string").alias("sleeper"))


# ------------------------------------------------------------------- rejects

def _reason(unparseable: Column, wrong_shape: Column, empty: Column | None = None) -> Column:
    out = F.when(unparseable, F.lit("unparseable")).when(wrong_shape, F.lit("wrong_shape"))
    if empty is not None:
        out = out.when(empty, F.lit("empty"))
    return out


def _projection_reject() -> Column:
    return _reason(parsed().isNull(), ~_is_projection_page())


def _adp_reject() -> Column:
    source, v = F.col("source"), parsed()
    return (F.when(source == "fantasypros", F.when(~_is_adp_csv(), F.lit("unparseable")))
            .when(source == "underdog", _reason(v.isNull(), _keyed_entries(v).isNull()))
            .when(source == "ffc", _reason(v.isNull(), as_object(v).isNull() & as_array(v).isNull(),
                                           F.coalesce(F.size(_grouped_entries(v)) == 0, F.lit(True))))
            .otherwise(F.lit("unknown_source")))


def _league_reject() -> Column:
    endpoint = F.col("endpoint")
    shape_ok = (F.when(endpoint == "league", _is_object())
                .when(endpoint.isin("users", "matchups"), _is_array())
                .otherwise(F.lit(False)))
    return _reason(parsed().isNull(), ~shape_ok)


def _directory_reject() -> Column:
    return _reason(parsed().isNull(), ~_is_roster_page())


def payload_rejects(projection_pages: DataFrame | None = None, adp_responses: DataFrame | None = None,
                    league_responses: DataFrame | None = None,
                    directory_pages: DataFrame | None = None) -> DataFrame:
    """Responses that cannot be parsed into their feed's shape, with a reason.

    ``unparseable``: not valid JSON (or, for CSV sources, not CSV with the
    expected header); ``wrong_shape``: valid JSON without the expected
    structure; ``empty``: a grouped draft-position response with no entries.
    """
    season = F.col("season")
    feeds = [("projection_pages", projection_pages, "page_id", season, _projection_reject()),
             ("adp_responses", adp_responses, "response_id", season, _adp_reject()),
             ("league_responses", league_responses, "response_id", season, _league_reject()),
             ("directory_pages", directory_pages, "response_id", F.lit(None).cast("int"), _directory_reject())]
    frames = [rows.select(F.lit(table).alias("table_name"), F.col(id_col).alias("response_id"),
                          of_season.alias("season"), reason.alias("reason"))
              for table, rows, id_col, of_season, reason in feeds if rows is not None]
    return reduce(DataFrame.unionByName, frames).where(F.col("reason").isNotNull())


def landed_requests(projection_pages: DataFrame, adp_responses: DataFrame, league_responses: DataFrame,
                    directory_pages: DataFrame) -> DataFrame:
    """The request behind every landed response, and whether the response was rejected.

    Columns: table_name, name (source, team or league), endpoint, season, week, no, rejected.
    ``no`` is what counts up within a request's group: the page, or the week of matchups.
    """
    none = F.lit(None)
    week = F.when(F.col("endpoint") == "matchups", F.col("week"))
    feeds = [("projection_pages", projection_pages, none, none, "season", "week", "page", _projection_reject()),
             ("adp_responses", adp_responses, "source", none, "season", none, "page", _adp_reject()),
             ("league_responses", league_responses, "league_id", "endpoint", "season", none, week, _league_reject()),
             ("directory_pages", directory_pages, "team", none, none, none, "page", _directory_reject())]
    column = lambda c: F.col(c) if isinstance(c, str) else c
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(table).alias("table_name"), column(name).cast("string").alias("name"),
        column(endpoint).cast("string").alias("endpoint"), column(season).cast("int").alias("season"),
        column(in_week).cast("int").alias("week"), column(no).cast("int").alias("no"),
        reason.isNotNull().alias("rejected"))
        for table, rows, name, endpoint, season, in_week, no, reason in feeds])


def fail_on_rejects(rejects: DataFrame) -> None:
    """Strict mode: raise on the first reject instead of quarantining it."""
    first = rejects.limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"rejected {r['table_name']} response {r['response_id']}: {r['reason']}")
