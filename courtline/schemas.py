"""Explicit schemas of the landed feeds and of the six league tables.

Feeds are always read with these schemas so that a changed or partial
landing fails loudly instead of being inferred into a different layout.
The integrity rules of the league tables are declared here as data and
evaluated by :mod:`courtline.operators.checks`.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw feeds

TEAM_FEED = _struct([
    ("id", L), ("full_name", S), ("abbreviation", S), ("nickname", S),
    ("city", S), ("state", S), ("year_founded", L),
])

DIVISION_LOOKUP = _struct([("abbreviation", S), ("conference", S), ("division", S)])

GAME_LOG = _struct([
    ("GAME_ID", S), ("SEASON_ID", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S),
    ("TEAM_NAME", S), ("GAME_DATE", S), ("MATCHUP", S), ("WL", S), ("MIN", D),
    ("PTS", D), ("league_id", S), ("season", S), ("season_type", S),
    ("row_seq", L), ("landed_at", TS),
])

BOX_TRAD_V3 = _struct([
    ("gameId", S), ("teamId", L), ("teamTricode", S), ("personId", L),
    ("firstName", S), ("familyName", S), ("nameI", S), ("position", S),
    ("comment", S), ("jerseyNum", S), ("minutes", S),
    ("fieldGoalsMade", D), ("fieldGoalsAttempted", D), ("threePointersMade", D),
    ("threePointersAttempted", D), ("freeThrowsMade", D), ("freeThrowsAttempted", D),
    ("reboundsOffensive", D), ("reboundsDefensive", D), ("reboundsTotal", D),
    ("assists", D), ("steals", D), ("blocks", D), ("turnovers", D),
    ("foulsPersonal", D), ("points", D), ("plusMinusPoints", D),
    ("row_seq", L), ("landed_at", TS),
])

BOX_TRAD_V2 = _struct([
    ("GAME_ID", S), ("TEAM_ID", L), ("TEAM_ABBREVIATION", S), ("PLAYER_ID", L),
    ("PLAYER_NAME", S), ("START_POSITION", S), ("COMMENT", S), ("MIN", S),
    ("FGM", D), ("FGA", D), ("FG3M", D), ("FG3A", D), ("FTM", D), ("FTA", D),
    ("OREB", D), ("DREB", D), ("REB", D), ("AST", D), ("STL", D), ("BLK", D),
    ("TO", D), ("PF", D), ("PTS", D), ("PLUS_MINUS", D),
    ("row_seq", L), ("landed_at", TS),
])

BOX_ADV_V3 = _struct([
    ("gameId", S), ("teamId", L), ("personId", L), ("minutes", S),
    ("offensiveRating", D), ("defensiveRating", D), ("netRating", D),
    ("usagePercentage", D), ("trueShootingPercentage", D), ("PIE", D), ("pace", D),
    ("row_seq", L), ("landed_at", TS),
])

BOX_ADV_V2 = _struct([
    ("GAME_ID", S), ("TEAM_ID", L), ("PLAYER_ID", L), ("MIN", S),
    ("OFF_RATING", D), ("DEF_RATING", D), ("NET_RATING", D), ("USG_PCT", D),
    ("TS_PCT", D), ("PIE", D), ("PACE", D), ("row_seq", L), ("landed_at", TS),
])

PLAYER_PROFILE = _struct([
    ("player_id", L), ("row_seq", L), ("DISPLAY_FIRST_LAST", S), ("BIRTHDATE", S),
    ("COUNTRY", S), ("HEIGHT", S), ("WEIGHT", S), ("POSITION", S), ("JERSEY", S),
    ("landed_at", TS),
])

INJURY_REPORTS = _struct([
    ("injury_id", L), ("player_id", L), ("report_date", S), ("status", S),
    ("description", S), ("expected_return_date", S), ("landed_at", TS),
])

FEEDS: dict[str, T.StructType] = {
    "team_feed": TEAM_FEED,
    "division_lookup": DIVISION_LOOKUP,
    "game_log": GAME_LOG,
    "box_trad_v3": BOX_TRAD_V3,
    "box_trad_v2": BOX_TRAD_V2,
    "box_adv_v3": BOX_ADV_V3,
    "box_adv_v2": BOX_ADV_V2,
    "player_profile": PLAYER_PROFILE,
    "injury_reports": INJURY_REPORTS,
}

# Column that names the game in each box-score feed and in the game log.
GAME_ID_COLUMN = {
    "game_log": "GAME_ID",
    "box_trad_v3": "gameId",
    "box_trad_v2": "GAME_ID",
    "box_adv_v3": "gameId",
    "box_adv_v2": "GAME_ID",
}

# ------------------------------------------------------------ league tables

COUNTERS = [
    "points", "rebounds", "assists", "steals", "blocks", "turnovers",
    "field_goals_made", "field_goals_attempted", "three_points_made",
    "three_points_attempted", "free_throws_made", "free_throws_attempted",
]

METRICS = [
    "usage_rate", "true_shooting_pct", "player_efficiency_rating",
    "offensive_rating", "defensive_rating",
]

TEAMS = _struct([
    ("team_id", L), ("abbreviation", S), ("team_name", S), ("conference", S), ("division", S),
])
PLAYERS = _struct([
    ("player_id", L), ("team_id", L), ("first_name", S), ("last_name", S),
    ("position", S), ("height_inches", L), ("weight_lbs", L),
])
GAMES = _struct([
    ("game_id", L), ("game_date", DT), ("season", S), ("home_team_id", L),
    ("away_team_id", L), ("home_score", L), ("away_score", L),
])
PLAYER_GAME_STATS = _struct(
    [("stat_id", L), ("game_id", L), ("player_id", L), ("minutes_played", D)]
    + [(c, L) for c in COUNTERS]
)
INJURIES = _struct([
    ("injury_id", L), ("player_id", L), ("report_date", DT), ("status", S),
    ("description", S), ("expected_return_date", DT),
])
ADVANCED_PLAYER_METRICS = _struct(
    [("metric_id", L), ("player_id", L), ("season", S)] + [(c, D) for c in METRICS]
)

# Parents come before children, which is also the load order.
LEAGUE_TABLES: dict[str, T.StructType] = {
    "teams": TEAMS,
    "players": PLAYERS,
    "games": GAMES,
    "player_game_stats": PLAYER_GAME_STATS,
    "injuries": INJURIES,
    "advanced_player_metrics": ADVANCED_PLAYER_METRICS,
}

# Columns allowed to hold NULL; every other column is required.
NULLABLE = {
    ("players", "height_inches"),
    ("players", "weight_lbs"),
    ("injuries", "expected_return_date"),
}

# Primary and unique keys, in the order they are reported.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("teams", ("team_id",)),
    ("teams", ("abbreviation",)),
    ("players", ("player_id",)),
    ("games", ("game_id",)),
    ("player_game_stats", ("stat_id",)),
    ("player_game_stats", ("game_id", "player_id")),
    ("injuries", ("injury_id",)),
    ("advanced_player_metrics", ("metric_id",)),
    ("advanced_player_metrics", ("player_id", "season")),
]

# Allowed values of enumerated columns: (table, column, rule name, values).
DOMAINS: list[tuple[str, str, str, tuple[str, ...]]] = [
    ("teams", "conference", "domain:conference", ("East", "West")),
    ("injuries", "status", "domain:status", ("Available", "Questionable", "Doubtful", "Out")),
]

INJURY_STATUSES = ("Available", "Questionable", "Doubtful", "Out")

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("players", "team_id", "teams", "team_id"),
    ("games", "home_team_id", "teams", "team_id"),
    ("games", "away_team_id", "teams", "team_id"),
    ("player_game_stats", "game_id", "games", "game_id"),
    ("player_game_stats", "player_id", "players", "player_id"),
    ("injuries", "player_id", "players", "player_id"),
    ("advanced_player_metrics", "player_id", "players", "player_id"),
]

# File layout per table: a label of the leading keys, and all range-partition
# and sort keys. They end with the table's own key, so that rows which share a
# team, a date or a status can still be split over several files.
LAYOUTS: dict[str, tuple[str, list[tuple[str, bool]]]] = {
    "teams": ("team_id", [("team_id", True)]),
    "players": ("team_id", [("team_id", True), ("player_id", True)]),
    "games": ("game_date", [("game_date", True), ("game_id", True)]),
    "player_game_stats": ("player_id,game_id", [("player_id", True), ("game_id", True)]),
    "injuries": ("status,report_date", [("status", True), ("report_date", True), ("injury_id", True)]),
    "advanced_player_metrics": ("offensive_rating desc", [("offensive_rating", False), ("metric_id", True)]),
}
