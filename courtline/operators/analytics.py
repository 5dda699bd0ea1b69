"""Season and matchup analysis over games and played rows: records,
head-to-head, stints, per-season summaries and leaders, the per-player
game log, score reconciliation and injury cross-checks.

Games become two team-game rows with ``inline`` (no self join), and every
count is a ``groupBy`` with partial aggregation. Joins between the played
rows and games are on ``game_id``; top-k per group uses a window with a
``rank <= k`` filter, which Spark plans with a per-task group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.numeric import round_half_away
from courtline.functions.text import strip_ws


def _home_wins() -> F.Column:
    """The home team wins only with the strictly larger known score."""
    return F.coalesce(F.col("home_score") > F.col("away_score"), F.lit(False))


def team_games(games: DataFrame) -> DataFrame:
    """One row per team and game: (game_id, season, game_date, team_id,
    opponent_id, is_home, won, scored, allowed)."""
    hw = _home_wins()
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"),
                 F.lit(True).alias("is_home"), hw.alias("won"),
                 F.col("home_score").alias("scored"), F.col("away_score").alias("allowed")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
                 F.lit(False).alias("is_home"), (~hw).alias("won"),
                 F.col("away_score").alias("scored"), F.col("home_score").alias("allowed")),
    )
    return games.select("game_id", "season", "game_date", F.inline(sides))


def team_records(games: DataFrame) -> DataFrame:
    """Season win-loss records per team id, with home and away wins."""
    return (team_games(games).groupBy("team_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("won")).cast("bigint").alias("wins"),
        F.count_if(~F.col("won")).cast("bigint").alias("losses"),
        F.count_if(F.col("won") & F.col("is_home")).cast("bigint").alias("home_wins"),
        F.count_if(F.col("won") & ~F.col("is_home")).cast("bigint").alias("away_wins"),
    ))


def head_to_head(games: DataFrame) -> DataFrame:
    """Games and wins for every unordered pair of teams that met."""
    hw = _home_wins()
    a = F.least("home_team_id", "away_team_id")
    winner = F.when(hw, F.col("home_team_id")).otherwise(F.col("away_team_id"))
    return (games.filter(F.col("home_team_id") != F.col("away_team_id"))
            .select(a.alias("team_a_id"), F.greatest("home_team_id", "away_team_id").alias("team_b_id"),
                    (winner == a).alias("a_won"))
            .groupBy("team_a_id", "team_b_id").agg(
                F.count(F.lit(1)).cast("bigint").alias("games"),
                F.count_if(F.col("a_won")).cast("bigint").alias("team_a_wins"),
                F.count_if(~F.col("a_won")).cast("bigint").alias("team_b_wins")))


def team_strength_vs_results(summary: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Team summary figures beside games, wins and win share."""
    record = team_games(games).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("won")).alias("wins"))
    ids = F.broadcast(teams.select("team_id", F.col("abbreviation").alias("team")))
    per_team = summary.join(ids, "team").join(record, "team_id", "left")
    g = F.coalesce(F.col("games"), F.lit(0)).cast("bigint")
    w = F.coalesce(F.col("wins"), F.lit(0)).cast("bigint")
    return (per_team.select(
        "team", "average_points", "field_goal_pct", g.alias("games"), w.alias("wins"),
        F.when(g > 0, round_half_away(w / g, 3)).alias("win_pct"))
        .orderBy(F.col("average_points").desc(), F.col("team").asc()))


def player_game_log(lines: DataFrame, games: DataFrame, matched: DataFrame) -> DataFrame:
    """Each played row with its game, side, opponent and advanced metrics."""
    g = games.select("game_id", "home_team_id", "away_team_id")
    is_home = (F.when(F.col("team_id") == F.col("home_team_id"), F.lit(True))
               .when(F.col("team_id") == F.col("away_team_id"), F.lit(False)))
    adv = matched.select("stat_id", "offensive_rating", "usage_rate")
    return (lines.select("stat_id", "game_id", "game_date", "season", "player_id", "team_id",
                         "minutes_played", "points", "rebounds", "assists")
            .join(g, "game_id")
            .join(adv, "stat_id", "left")
            .withColumn("is_home", is_home)
            .select("stat_id", "game_id", "game_date", "season", "player_id", "team_id",
                    F.when(F.col("is_home"), F.col("away_team_id"))
                    .when(~F.col("is_home"), F.col("home_team_id")).alias("opponent_team_id"),
                    "is_home", "minutes_played", "points", "rebounds", "assists",
                    "offensive_rating", "usage_rate"))


def player_team_stints(lines: DataFrame) -> DataFrame:
    """Per player, team and season: first and last game dates and games."""
    return lines.groupBy("player_id", "team_id", "season").agg(
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
        F.count_distinct("game_id").cast("bigint").alias("games"))


def player_season_summary(player_game_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and season: games, total points and per-game means."""
    rows = player_game_stats.join(games.select("game_id", "season"), "game_id")
    return rows.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.avg("points").alias("average_points"),
        F.avg("rebounds").alias("average_rebounds"),
        F.avg("assists").alias("average_assists"),
        F.avg("minutes_played").alias("average_minutes"))


def top_scoring_by_season(player_game_stats: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring player games of every season."""
    rows = player_game_stats.select("stat_id", "player_id", "game_id", "points") \
        .join(games.select("game_id", "season"), "game_id")
    w = Window.partitionBy("season").orderBy(F.col("points").desc(), F.col("stat_id").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("season", F.col("rank").cast("int").alias("rank"), "stat_id", "player_id", "game_id", "points"))


def season_team_leaders(lines: DataFrame) -> DataFrame:
    """Top scorer of each team and season, over games played for it."""
    totals = lines.groupBy("season", "team_id", "player_id").agg(
        F.count_distinct("game_id").cast("bigint").alias("games"),
        F.sum("points").cast("bigint").alias("total_points"))
    best = totals.groupBy("season", "team_id").agg(
        F.max_by(F.struct("player_id", "games", "total_points"),
                 F.struct(F.col("total_points"), (-F.col("player_id")).alias("neg_id"))).alias("b"))
    return best.select(
        "season", "team_id", F.col("b.player_id").alias("player_id"), F.col("b.games").alias("games"),
        F.col("b.total_points").alias("total_points"),
        round_half_away(F.col("b.total_points") / F.col("b.games"), 2).alias("average_points"))


def reconcile_scores(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Game-log team scores against the summed points of the played rows;
    one row per game side that disagrees or has no score."""
    box = lines.groupBy("game_id", "team_id").agg(F.sum("points").alias("box_points"))
    sides = games.select("game_id", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("home_score").alias("reported")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("away_score").alias("reported")))))
    joined = sides.join(box, ["game_id", "team_id"], "left").withColumn(
        "box_points", F.coalesce("box_points", F.lit(0)).cast("bigint"))
    return (joined.filter(F.col("reported").isNull() | (F.col("reported") != F.col("box_points")))
            .select("game_id", "side", "team_id", "reported", "box_points",
                    (F.col("reported") - F.col("box_points")).alias("difference")))


def out_but_played(typed_injuries: DataFrame, game_log_rows: DataFrame) -> DataFrame:
    """Players reported out on a date on which they played a game."""
    out = typed_injuries.filter((F.lower(strip_ws(F.col("status"))) == "out") & F.col("report_date").isNotNull()) \
        .select("injury_id", "player_id", "report_date")
    played = game_log_rows.groupBy("player_id", "game_id", "game_date").agg(
        F.max("minutes_played").alias("minutes_played"))
    return out.join(played, (out.player_id == played.player_id) & (out.report_date == played.game_date)).select(
        "injury_id", out.player_id, "report_date", "game_id", "minutes_played")


# DuckDB statements of these jobs over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
_TEAM_GAMES = """
, tg AS (
    SELECT game_id, season, home_team_id AS team_id, TRUE AS is_home,
           coalesce(home_score > away_score, FALSE) AS won FROM games
    UNION ALL
    SELECT game_id, season, away_team_id, FALSE, NOT coalesce(home_score > away_score, FALSE) FROM games
)
"""
TEAM_RECORDS_SQL = _TEAM_GAMES + """
SELECT team_id, season, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE NOT won) AS losses,
       count(*) FILTER (WHERE won AND is_home) AS home_wins,
       count(*) FILTER (WHERE won AND NOT is_home) AS away_wins
FROM tg GROUP BY team_id, season
"""
HEAD_TO_HEAD_SQL = """
SELECT least(home_team_id, away_team_id) AS team_a_id, greatest(home_team_id, away_team_id) AS team_b_id,
       count(*) AS games,
       count(*) FILTER (WHERE CASE WHEN coalesce(home_score > away_score, FALSE) THEN home_team_id ELSE away_team_id END
                              = least(home_team_id, away_team_id)) AS team_a_wins,
       count(*) FILTER (WHERE CASE WHEN coalesce(home_score > away_score, FALSE) THEN home_team_id ELSE away_team_id END
                              <> least(home_team_id, away_team_id)) AS team_b_wins
FROM games WHERE home_team_id <> away_team_id GROUP BY 1, 2
"""
TEAM_STRENGTH_VS_RESULTS_SQL = _TEAM_GAMES + """
, summary AS (
    SELECT t.team_id, t.abbreviation AS team,
           ((200 * sum(s.points) + count(*)) // (2 * count(*))) / 100.0 AS average_points,
           CASE WHEN sum(s.field_goals_attempted) > 0 THEN
               ((2000 * sum(s.field_goals_made) + sum(s.field_goals_attempted)) // (2 * sum(s.field_goals_attempted))) / 1000.0
           END AS field_goal_pct
    FROM player_game_stats s JOIN players p ON p.player_id = s.player_id JOIN teams t ON t.team_id = p.team_id
    GROUP BY t.team_id, t.abbreviation
),
record AS (SELECT team_id, count(*) AS games, count(*) FILTER (WHERE won) AS wins FROM tg GROUP BY team_id)
SELECT s.team, s.average_points, s.field_goal_pct, coalesce(r.games, 0) AS games, coalesce(r.wins, 0) AS wins,
       CASE WHEN r.games > 0 THEN ((2000 * r.wins + r.games) // (2 * r.games)) / 1000.0 END AS win_pct
FROM summary s LEFT JOIN record r ON r.team_id = s.team_id
ORDER BY s.average_points DESC, s.team
"""
RECONCILE_SCORES_SQL = """
, box AS (SELECT game_id, team_id, sum(points) AS box_points FROM lines GROUP BY game_id, team_id),
sides AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, home_score AS reported FROM games
    UNION ALL SELECT game_id, 'away', away_team_id, away_score FROM games
)
SELECT s.game_id, s.side, s.team_id, s.reported, coalesce(b.box_points, 0) AS box_points,
       s.reported - coalesce(b.box_points, 0) AS difference
FROM sides s LEFT JOIN box b ON b.game_id = s.game_id AND b.team_id = s.team_id
WHERE s.reported IS NULL OR s.reported <> coalesce(b.box_points, 0)
"""
PLAYER_TEAM_STINTS_SQL = """
SELECT player_id, team_id, season, min(game_date) AS first_game_date, max(game_date) AS last_game_date,
       count(DISTINCT game_id) AS games
FROM lines GROUP BY player_id, team_id, season
"""
PLAYER_SEASON_SUMMARY_SQL = """
SELECT s.player_id, g.season, count(*) AS games, sum(s.points) AS total_points,
       avg(s.points) AS average_points, avg(s.rebounds) AS average_rebounds,
       avg(s.assists) AS average_assists, avg(s.minutes_played) AS average_minutes
FROM player_game_stats s JOIN games g ON g.game_id = s.game_id GROUP BY s.player_id, g.season
"""
TOP_SCORING_BY_SEASON_SQL = """
SELECT * FROM (
    SELECT g.season, CAST(row_number() OVER (PARTITION BY g.season ORDER BY s.points DESC, s.stat_id) AS INTEGER) AS rank,
           s.stat_id, s.player_id, s.game_id, s.points
    FROM player_game_stats s JOIN games g ON g.game_id = s.game_id
) WHERE rank <= 5
"""
_PLAYER_GAME_LOG = """
, pgl AS (
    SELECT l.stat_id, l.game_id, l.game_date, l.season, l.player_id, l.team_id,
           CASE WHEN l.team_id = g.home_team_id THEN g.away_team_id
                WHEN l.team_id = g.away_team_id THEN g.home_team_id END AS opponent_team_id,
           CASE WHEN l.team_id = g.home_team_id THEN TRUE
                WHEN l.team_id = g.away_team_id THEN FALSE END AS is_home,
           l.minutes_played, l.points, l.rebounds, l.assists, m.offensive_rating, m.usage_rate
    FROM lines l JOIN games g ON g.game_id = l.game_id LEFT JOIN matched m ON m.stat_id = l.stat_id
)
"""
PLAYER_GAME_LOG_SQL = _PLAYER_GAME_LOG + "SELECT * FROM pgl"
SEASON_TEAM_LEADERS_SQL = _PLAYER_GAME_LOG + """
SELECT season, team_id, player_id, games, total_points,
       CASE WHEN total_points >= 0 THEN ((200 * total_points + games) // (2 * games)) / 100.0
            ELSE -((200 * (-total_points) + games) // (2 * games)) / 100.0 END AS average_points
FROM (SELECT season, team_id, player_id, count(DISTINCT game_id) AS games, sum(points) AS total_points
      FROM pgl GROUP BY season, team_id, player_id)
QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY total_points DESC, player_id) = 1
"""
OUT_BUT_PLAYED_SQL = _PLAYER_GAME_LOG + """
SELECT i.injury_id, i.player_id, i.report_date, p.game_id, max(p.minutes_played) AS minutes_played
FROM typed_injuries i JOIN pgl p ON p.player_id = i.player_id AND p.game_date = i.report_date
WHERE lower(regexp_replace(i.status, '^\\s+|\\s+$', '', 'g')) = 'out' AND i.report_date IS NOT NULL
GROUP BY i.injury_id, i.player_id, i.report_date, p.game_id
"""


def team_rest_days(games: DataFrame) -> DataFrame:
    """Per team and game: days since the team's previous game day in the
    same season (NULL for its first), whether it is the second game of a
    back-to-back, and whether the team won.

    The previous day comes from a window over the distinct (team, season,
    day) rows, so a window partition holds at most one season's calendar
    for a team, however many games the data holds.
    """
    tg = team_games(games).filter(F.col("game_date").isNotNull())
    days = tg.select("team_id", "season", "game_date").distinct()
    previous = F.lag("game_date").over(Window.partitionBy("team_id", "season").orderBy("game_date"))
    rest = days.withColumn("rest_days", F.datediff("game_date", previous).cast("int"))
    return (tg.join(rest, ["team_id", "season", "game_date"])
            .select("game_id", "team_id", "season", "game_date", "is_home", "rest_days",
                    (F.col("rest_days") == 1).alias("back_to_back"), "won"))
TEAM_REST_DAYS_SQL = _TEAM_GAMES.replace(
    "SELECT game_id, season, home_team_id AS team_id,", "SELECT game_id, season, game_date, home_team_id AS team_id,"
).replace("SELECT game_id, season, away_team_id,", "SELECT game_id, season, game_date, away_team_id,") + """
, days AS (
    SELECT team_id, season, game_date,
           CAST(game_date - lag(game_date) OVER (PARTITION BY team_id, season ORDER BY game_date) AS INTEGER) AS rest_days
    FROM (SELECT DISTINCT team_id, season, game_date FROM tg WHERE game_date IS NOT NULL)
)
SELECT tg.game_id, tg.team_id, tg.season, tg.game_date, tg.is_home, d.rest_days, d.rest_days = 1 AS back_to_back, tg.won
FROM tg JOIN days d ON d.team_id = tg.team_id AND d.season = tg.season AND d.game_date = tg.game_date
"""


def player_efficiency_trend(game_log_rows: DataFrame, window_games: int = 10) -> DataFrame:
    """Per played row with an advanced row: the mean usage and offensive
    rating over the player's last ``window_games`` such games, this one
    included, in game order (date, then game id).

    The window is partitioned by player: a partition holds one player's
    career of games, which the calendar bounds, not the size of the data.
    """
    rated = game_log_rows.filter(F.col("offensive_rating").isNotNull())
    w = (Window.partitionBy("player_id").orderBy("game_date", "game_id", "stat_id")
         .rowsBetween(-(window_games - 1), 0))
    return rated.select(
        "stat_id", "player_id", "game_id", "game_date",
        F.count(F.lit(1)).over(w).cast("bigint").alias("games_in_window"),
        F.avg("usage_rate").over(w).alias("rolling_usage_rate"),
        F.avg("offensive_rating").over(w).alias("rolling_offensive_rating"),
    )


PLAYER_EFFICIENCY_TREND_SQL = _PLAYER_GAME_LOG + """
SELECT stat_id, player_id, game_id, game_date,
       count(*) OVER w AS games_in_window,
       avg(usage_rate) OVER w AS rolling_usage_rate,
       avg(offensive_rating) OVER w AS rolling_offensive_rating
FROM pgl WHERE offensive_rating IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""
