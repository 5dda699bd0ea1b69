"""Conference standings after every game day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.analytics import team_games


def daily_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per season, day with a game, and team that has played by then.

    Results are summed per team and day first, so the calendar that is filled
    in and its running totals hold at most one row per team and day, however
    many games there are. Games without a date can't be placed and are left
    out. Teams that the teams table lacks have the conference ``Unknown``.
    """
    played = team_games(games).where("game_date is not null").groupBy("season", "team_id", "game_date").agg(
        F.count_if("won").alias("won"), F.count_if(~F.col("won")).alias("lost"))
    days = played.select("season", F.col("game_date").alias("day")).distinct()
    since = played.groupBy("season", "team_id").agg(F.min("game_date").alias("since"))
    calendar = since.join(days, "season").where("day >= since").select("season", "team_id", F.col("day").alias("game_date"))
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)
    conference = teams.groupBy("team_id").agg(F.min("conference").alias("conference"))
    rows = calendar.join(played, ["season", "team_id", "game_date"], "left").select(
        "season", F.col("game_date").alias("standings_date"), "team_id",
        F.coalesce(F.sum("won").over(so_far), F.lit(0)).alias("wins"),
        F.coalesce(F.sum("lost").over(so_far), F.lit(0)).alias("losses")) \
        .join(conference, "team_id", "left") \
        .withColumn("conference", F.coalesce("conference", F.lit("Unknown"))) \
        .withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses")))
    rank = F.rank().over(Window.partitionBy("season", "standings_date", "conference").orderBy(F.desc("win_pct")))
    return rows.select("season", "standings_date", "team_id", "conference", "wins", "losses", "win_pct",
                       rank.cast("bigint").alias("conference_rank"))


# DuckDB statement of this job over the league-table expressions.
DAILY_STANDINGS_SQL = """
, sides AS (
    SELECT season, game_date, home_team_id AS team_id, coalesce(home_score > away_score, FALSE) AS won FROM games
    UNION ALL
    SELECT season, game_date, away_team_id, NOT coalesce(home_score > away_score, FALSE) FROM games),
days AS (SELECT DISTINCT season, game_date AS day FROM sides WHERE game_date IS NOT NULL),
totals AS (
    SELECT d.season, d.day, s.team_id, count(*) FILTER (s.won) AS wins, count(*) FILTER (NOT s.won) AS losses
    FROM days d JOIN sides s ON s.season = d.season AND s.game_date <= d.day GROUP BY ALL),
placed AS (
    SELECT t.*, wins / (wins + losses) AS win_pct,
           coalesce((SELECT min(conference) FROM teams WHERE teams.team_id = t.team_id), 'Unknown') AS conference
    FROM totals t)
SELECT season, day AS standings_date, team_id, conference, wins, losses, win_pct,
       (SELECT 1 + count(*) FROM placed o WHERE o.season = p.season AND o.day = p.day AND o.conference = p.conference
        AND o.win_pct > p.win_pct) AS conference_rank
FROM placed p
"""
