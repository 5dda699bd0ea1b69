"""Players: names from the older layout, cleaned profiles, and the players
table taken from each player's newest played row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.text import first_name_of, height_inches_of, integer_or_null, last_name_of

UNKNOWN = "Unknown"


def split_player_names(box_trad_v2: DataFrame) -> DataFrame:
    """Each distinct one-field player name with its first and last names."""
    names = box_trad_v2.select(F.col("PLAYER_NAME").alias("player_name")) \
        .filter(F.col("player_name").isNotNull()).distinct()
    return names.select(
        "player_name",
        first_name_of(F.col("player_name")).alias("first_name"),
        last_name_of(F.col("player_name")).alias("last_name"),
    )


def clean_player_profiles(player_profile: DataFrame) -> DataFrame:
    """One cleaned position, height and weight per player, from the first
    row of the player's profile response."""
    first = player_profile.groupBy("player_id").agg(
        F.min_by(F.struct("POSITION", "HEIGHT", "WEIGHT"), F.col("row_seq")).alias("p")
    )
    position = F.col("p.POSITION")
    return first.select(
        "player_id",
        F.when(position.isNull() | (position == ""), F.lit(UNKNOWN)).otherwise(position).alias("position"),
        height_inches_of(F.col("p.HEIGHT")).alias("height_inches"),
        integer_or_null(F.col("p.WEIGHT")).alias("weight_lbs"),
    )


def import_players(lines: DataFrame) -> DataFrame:
    """One row per player from the played row with the lowest ``stat_id``
    (the newest game). Sizes are unknown without profiles."""
    newest = lines.groupBy("player_id").agg(
        F.min_by(F.struct("team_id", "first_name", "last_name", "position"), F.col("stat_id")).alias("r")
    )
    return newest.select(
        "player_id",
        F.col("r.team_id").alias("team_id"),
        F.col("r.first_name").alias("first_name"),
        F.col("r.last_name").alias("last_name"),
        F.col("r.position").alias("position"),
        F.lit(None).cast("bigint").alias("height_inches"),
        F.lit(None).cast("bigint").alias("weight_lbs"),
    )


def import_players_with_profiles(lines: DataFrame, player_profile: DataFrame) -> DataFrame:
    """As :func:`import_players`, with position and sizes from the cleaned
    profiles (``Unknown`` and NULL sizes for a player without one)."""
    base = import_players(lines).select("player_id", "team_id", "first_name", "last_name")
    profiles = clean_player_profiles(player_profile)
    return base.join(profiles, "player_id", "left").select(
        "player_id", "team_id", "first_name", "last_name",
        F.coalesce("position", F.lit(UNKNOWN)).alias("position"),
        "height_inches", "weight_lbs",
    )


# DuckDB statements of these jobs over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
SPLIT_PLAYER_NAMES_SQL = """
SELECT player_name,
       CASE WHEN nm <> '' THEN regexp_split_to_array(nm, '\\s+')[1] END AS first_name,
       CASE WHEN nm <> '' THEN array_to_string(regexp_split_to_array(nm, '\\s+')[2:], ' ') END AS last_name
FROM (SELECT DISTINCT PLAYER_NAME AS player_name,
             regexp_replace(PLAYER_NAME, '^\\s+|\\s+$', '', 'g') AS nm
      FROM box_trad_v2 WHERE PLAYER_NAME IS NOT NULL)
"""
_PROFILES_SQL = """
SELECT player_id,
       CASE WHEN p.POSITION IS NULL OR p.POSITION = '' THEN 'Unknown' ELSE p.POSITION END AS position,
       CASE WHEN contains(p.HEIGHT, '-')
             AND regexp_matches(split_part(p.HEIGHT, '-', 1), '^\\s*[+-]?[0-9]+\\s*$')
             AND regexp_matches(substr(p.HEIGHT, strpos(p.HEIGHT, '-') + 1), '^\\s*[+-]?[0-9]+\\s*$')
            THEN 12 * CAST(regexp_replace(split_part(p.HEIGHT, '-', 1), '\\s', '', 'g') AS BIGINT)
                 + CAST(regexp_replace(substr(p.HEIGHT, strpos(p.HEIGHT, '-') + 1), '\\s', '', 'g') AS BIGINT)
       END AS height_inches,
       CASE WHEN regexp_matches(p.WEIGHT, '^\\s*[+-]?[0-9]+\\s*$')
            THEN CAST(regexp_replace(p.WEIGHT, '\\s', '', 'g') AS BIGINT) END AS weight_lbs
FROM (SELECT player_id, arg_min({'POSITION': POSITION, 'HEIGHT': HEIGHT, 'WEIGHT': WEIGHT}, row_seq) AS p
      FROM player_profile GROUP BY player_id)
"""
CLEAN_PLAYER_PROFILES_SQL = _PROFILES_SQL
PLAYERS_SQL = "SELECT * FROM players"
PLAYERS_WITH_PROFILES_SQL = f"""
, profiles AS ({_PROFILES_SQL})
SELECT p.player_id, p.team_id, p.first_name, p.last_name, coalesce(pr.position, 'Unknown') AS position,
       pr.height_inches, pr.weight_lbs
FROM players p LEFT JOIN profiles pr ON pr.player_id = p.player_id
"""
