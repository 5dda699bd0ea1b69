"""Games that injured players missed, from the injury file and box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.text import strip_ws
from courtline.session import stored


def _with_team(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """``reports`` with the team that the player last played for by the
    report's date, or else first played for.

    Reports and games of a player are sorted into one sequence in which each
    report looks back, so no report meets all of the player's games.
    """
    played = lines.select("player_id", F.col("game_date").alias("day"), "stat_id",
                          F.struct("team_id").alias("team"))
    asked = reports.withColumn("report", F.struct(*reports.columns)).select(
        "player_id", F.col("report_date").alias("day"), "report")
    both = played.where("player_id is not null").unionByName(asked, allowMissingColumns=True)
    by_player = Window.partitionBy("player_id")
    dated = F.when(F.col("day").isNotNull(), F.col("team"))
    # on one day games come first, and of several the one with the lowest number last
    back = by_player.orderBy(F.asc_nulls_first("day"), F.col("report").isNotNull(), F.desc("stat_id")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("last", F.last(dated, ignorenulls=True).over(back)) \
        .withColumn("first", F.max_by("team", "stat_id").over(by_player)).where("report is not null")
    return found.select("report.*", F.when(F.col("day").isNotNull(), F.coalesce("last", "first"))["team_id"].alias("team_id"))


def team_days(team_games: DataFrame) -> DataFrame:
    """How many games each team had on each day, and how many with a box score."""
    return team_games.groupBy("team_id", "month", "game_date").agg(
        F.count("*").alias("n"), F.count_if("boxed").alias("n_boxed"))


def injury_games_missed(typed: DataFrame, lines: DataFrame, games: DataFrame, versions: DataFrame) -> DataFrame:
    """For each report marked out: the team's games from the report's date to
    the day before the expected return, those in which the player did play, and
    those missed. A game without a box score counts for the team only.

    A report meets its team's days, not its games, and of the games only those
    that its player played, month by month. So neither more games a day nor a
    long absence makes it meet all games.
    """
    out = typed.where(F.lower(strip_ws(F.col("status"))) == "out").select(
        "injury_id", "player_id", "report_date", "expected_return_date")
    reports = stored(_with_team(out, lines))
    month = lambda day: F.trunc(day, "month")
    team_games = games.select("game_id", "game_date", F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id")) \
        .where("game_date is not null").join(versions.select("game_id", F.col("version").isNotNull().alias("boxed")), "game_id") \
        .withColumn("month", month(F.col("game_date")))
    first, last = games.agg(F.min("game_date"), F.max("game_date")).first()
    begin = F.greatest("report_date", F.lit(first))
    end = F.least(F.date_sub("expected_return_date", 1), F.lit(last))
    spans = reports.where(F.col("team_id").isNotNull() & (begin <= end)).select(
        "injury_id", "player_id", "team_id", "report_date", "expected_return_date",
        F.explode(F.sequence(month(begin), month(end), F.expr("interval 1 month"))).alias("month"))
    within = "game_date >= report_date and game_date < expected_return_date"
    of_team = spans.join(team_days(team_games), ["team_id", "month"]).where(within).groupBy("injury_id").agg(
        F.sum("n").alias("n"), F.sum("n_boxed").alias("n_boxed"))
    # one shuffle serves both the distinct rows and the join
    played = lines.select("player_id", "game_id", "game_date", month(F.col("game_date")).alias("month")) \
        .repartition("player_id", "month").distinct()
    of_player = spans.join(played, ["player_id", "month"]).where(within) \
        .join(team_games.select("game_id", "game_date", "team_id", "boxed"), ["game_id", "game_date", "team_id"]) \
        .groupBy("injury_id").agg(F.count("*").alias("played"), F.count_if("boxed").alias("played_boxed"))
    counts = of_team.join(of_player, "injury_id", "left").select(
        "injury_id", "n", "played", (F.col("n_boxed") - F.coalesce("played_boxed", F.lit(0))).alias("missed"))
    known = F.col("team_id").isNotNull() & F.col("report_date").isNotNull() & F.col("expected_return_date").isNotNull()
    figure = lambda name: F.when(known, F.coalesce(name, F.lit(0)))
    return reports.join(counts, "injury_id", "left").select(
        "injury_id", "player_id", "team_id", "report_date", "expected_return_date",
        figure("n").alias("team_games"), figure("played").alias("games_played"), figure("missed").alias("games_missed"))


# DuckDB statement of this job over the league-table expressions.
INJURY_GAMES_MISSED_SQL = r"""
, missing AS (
    SELECT injury_id, player_id, report_date, expected_return_date FROM typed_injuries
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'out'),
placed AS (
    SELECT m.*, CASE WHEN report_date IS NOT NULL THEN coalesce(
        (SELECT arg_min(l.team_id, l.stat_id) FROM lines l WHERE l.player_id = m.player_id AND l.game_date <= m.report_date),
        (SELECT arg_max(l.team_id, l.stat_id) FROM lines l WHERE l.player_id = m.player_id)) END AS team_id
    FROM missing m),
met AS (
    SELECT p.injury_id, g.game_id, v.version,
           EXISTS (SELECT 1 FROM lines l WHERE l.game_id = g.game_id AND l.player_id = p.player_id) AS played
    FROM placed p JOIN games g ON p.team_id IN (g.home_team_id, g.away_team_id)
        AND g.game_date >= p.report_date AND g.game_date < p.expected_return_date
    JOIN versions v ON v.game_id = g.game_id)
SELECT injury_id, player_id, team_id, report_date, expected_return_date,
       CASE WHEN known THEN (SELECT count(*) FROM met WHERE met.injury_id = p.injury_id) END AS team_games,
       CASE WHEN known THEN (SELECT count(*) FROM met WHERE met.injury_id = p.injury_id AND played) END AS games_played,
       CASE WHEN known THEN (SELECT count(*) FROM met WHERE met.injury_id = p.injury_id AND NOT played AND version IS NOT NULL)
       END AS games_missed
FROM (SELECT *, team_id IS NOT NULL AND report_date IS NOT NULL AND expected_return_date IS NOT NULL AS known FROM placed) p
"""
