"""Games from the league game finder feed.

The feed has one row per team and game. A game is real when its group has
exactly two distinct rows, a home row (``" vs. "`` in MATCHUP) and an away
row (``" @ "``). Pairing is one ``groupBy`` on the game id with partial
aggregation, so a game's rows never have to meet in a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.text import game_key, iso_date_or_null, truncated_or_null

DEFAULT_SEASONS = ("2023-24",)
LEAGUE_ID = "00"
REGULAR_SEASON = "Regular Season"
HOME_MARK = " vs. "
AWAY_MARK = " @ "


def season_game_log(game_log: DataFrame, seasons: Iterable[str] | None = DEFAULT_SEASONS,
                    league_id: str = LEAGUE_ID, season_type: str = REGULAR_SEASON) -> DataFrame:
    """Distinct game-log rows of one league, season type and set of seasons.

    ``seasons=None`` keeps every season. The filters are plain comparisons,
    so they reach the Parquet scan as pushed filters.
    """
    rows = game_log.filter((F.col("league_id") == league_id) & (F.col("season_type") == season_type))
    if seasons is not None:
        rows = rows.filter(F.col("season").isin(*sorted(set(seasons))))
    return rows.distinct()


def _game_groups(rows: DataFrame) -> DataFrame:
    is_home = F.col("MATCHUP").contains(HOME_MARK)
    is_away = F.col("MATCHUP").contains(AWAY_MARK)
    side = F.struct("TEAM_ID", "PTS", "GAME_DATE", "season")
    return rows.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_home).alias("home_rows"),
        F.count_if(is_away).alias("away_rows"),
        F.min_by(side, F.when(is_home, F.col("row_seq"))).alias("home"),
        F.min_by(side, F.when(is_away, F.col("row_seq"))).alias("away"),
    )


def _is_pair(groups: DataFrame):
    return (F.col("row_count") == 2) & (F.col("home_rows") == 1) & (F.col("away_rows") == 1)


def games_from_rows(rows: DataFrame) -> DataFrame:
    """Pair distinct game-log rows into games (rows already filtered)."""
    groups = _game_groups(rows)
    return groups.filter(_is_pair(groups)).select(
        game_key(F.col("GAME_ID")).alias("game_id"),
        iso_date_or_null(F.col("home.GAME_DATE")).alias("game_date"),
        F.col("home.season").alias("season"),
        F.col("home.TEAM_ID").alias("home_team_id"),
        F.col("away.TEAM_ID").alias("away_team_id"),
        truncated_or_null(F.col("home.PTS")).alias("home_score"),
        truncated_or_null(F.col("away.PTS")).alias("away_score"),
    )


def import_games(game_log: DataFrame, seasons: Iterable[str] | None = DEFAULT_SEASONS,
                 league_id: str = LEAGUE_ID, season_type: str = REGULAR_SEASON) -> DataFrame:
    """The games table: one row per paired game of the chosen seasons."""
    return games_from_rows(season_game_log(game_log, seasons, league_id, season_type))


def unpaired_game_groups(game_log: DataFrame, seasons: Iterable[str] | None = DEFAULT_SEASONS,
                         league_id: str = LEAGUE_ID, season_type: str = REGULAR_SEASON) -> DataFrame:
    """Game-log groups that cannot be paired into a home and an away row."""
    groups = _game_groups(season_game_log(game_log, seasons, league_id, season_type))
    return groups.filter(~_is_pair(groups)).select(
        F.col("GAME_ID").alias("game_id"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("home_rows").cast("bigint").alias("home_rows"),
        F.col("away_rows").cast("bigint").alias("away_rows"),
    )


def latest_games(games: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest games, ties broken by the smaller game id.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each
    task keeps only ``n`` rows, so nothing large reaches one task.
    """
    return games.orderBy(F.col("game_date").desc(), F.col("game_id").asc()).limit(n)


def all_seasons(game_log: DataFrame, league_id: str = LEAGUE_ID,
                season_type: str = REGULAR_SEASON) -> DataFrame:
    """The distinct seasons of the league's regular-season rows."""
    return (game_log.filter((F.col("league_id") == league_id) & (F.col("season_type") == season_type))
            .select("season").distinct())


# DuckDB statements of these jobs over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
SEASON_GAME_LOG_SQL = "SELECT * FROM gl"
GAMES_SQL = "SELECT * FROM games"
UNPAIRED_GAME_GROUPS_SQL = """
SELECT GAME_ID AS game_id, row_count, home_rows, away_rows FROM game_groups
WHERE NOT (row_count = 2 AND home_rows = 1 AND away_rows = 1)
"""
LATEST_GAMES_SQL = "SELECT * FROM games ORDER BY game_date DESC, game_id LIMIT 5"
