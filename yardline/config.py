"""Default league parameters.

The scoring weights, starter counts and league size below are the defaults a
half-PPR, 12-team redraft league uses. Every job takes them as parameters, so
these values only apply when a caller passes nothing else.
"""

from __future__ import annotations

# Half-PPR scoring weights, keyed by canonical stat name.
DEFAULT_WEIGHTS: dict[str, float] = {
    "pass_yds": 0.04,
    "pass_tds": 4,
    "pass_ints": -2,
    "rush_yds": 0.1,
    "rush_tds": 6,
    "rec_rec": 0.5,
    "rec_yds": 0.1,
    "rec_tds": 6,
    "fumbles_lost": -2,
}

# Full-PPR weights: half-PPR with one point per reception.
FULL_PPR_WEIGHTS: dict[str, float] = {**DEFAULT_WEIGHTS, "rec_rec": 1}

# Stats-feed column name -> canonical stat name.
FEED_STAT_COLUMNS: dict[str, str] = {
    "passing_yards": "pass_yds",
    "passing_tds": "pass_tds",
    "interceptions": "pass_ints",
    "rushing_yards": "rush_yds",
    "rushing_tds": "rush_tds",
    "receptions": "rec_rec",
    "receiving_yards": "rec_yds",
    "receiving_tds": "rec_tds",
    "fumbles_lost": "fumbles_lost",
}

CANONICAL_STATS: tuple[str, ...] = tuple(FEED_STAT_COLUMNS.values())

# Projection stat-map key (prefix + lower-cased provider key) -> half-PPR weight.
PROJECTION_WEIGHTS: dict[str, float] = {
    "pass_passyds": 0.04,
    "pass_passtd": 4,
    "pass_int": -2,
    "rush_rushyds": 0.1,
    "rush_rushtd": 6,
    "rec_receptions": 0.5,
    "rec_recyds": 0.1,
    "rec_rectd": 6,
}

# Canonical stat name -> projection stat-map key; projected fumbles have a column of their own.
PROJECTED_STATS: dict[str, str] = {
    "pass_yds": "pass_passyds",
    "pass_tds": "pass_passtd",
    "pass_ints": "pass_int",
    "rush_yds": "rush_rushyds",
    "rush_tds": "rush_rushtd",
    "rec_rec": "rec_receptions",
    "rec_yds": "rec_recyds",
    "rec_tds": "rec_rectd",
}

# Starting slots per position; no flex slot.
DEFAULT_STARTERS: dict[str, int] = {"QB": 1, "RB": 2, "WR": 2, "TE": 1}

DEFAULT_TEAMS = 12

# Regular-season weeks.
DEFAULT_WEEKS: tuple[int, ...] = tuple(range(1, 19))

# Quantile tier parameter: q = 0.2 gives five tiers.
DEFAULT_TIER_Q = 0.2

# Tier given to players at or below replacement level.
BELOW_REPLACEMENT_TIER = 99

# Defensive and punter positions left off draft boards.
EXCLUDED_POSITIONS: tuple[str, ...] = ("DB", "DL", "LB", "P")

ADP_SOURCES: tuple[str, ...] = ("fantasypros", "underdog", "ffc")

# Name shown when the player directory does not know a player (an en dash).
UNKNOWN_NAME = "–"

# Host recorded on league rows.
LEAGUE_HOST = "sleeper"

# Empty starter slot marker in matchup arrays.
EMPTY_SLOT = "0"

# Player id columns, by preference, in the stats feed and in rosters.
STATS_ID_PREFERENCE: tuple[str, ...] = ("gsis_id", "gsis_it_id", "player_id")
ROSTER_ID_PREFERENCE: tuple[str, ...] = ("player_id", "gsis_id", "gsis_it_id", "gameday_id")

DRAFT_BOARD_LIMIT = 150

# Flex starting slots of the league host and the positions each accepts,
# filled from the most to the least restrictive.
FLEX_SLOTS: dict[str, tuple[str, ...]] = {
    "REC_FLEX": ("WR", "TE"),
    "WRRB_FLEX": ("WR", "RB"),
    "FLEX": ("RB", "WR", "TE"),
    "SUPER_FLEX": ("QB", "RB", "WR", "TE"),
}

# Roster slots that never start.
NON_STARTING_SLOTS: tuple[str, ...] = ("BN", "IR", "TAXI")
