"""The fixed league reports over the six tables.

Every report reaches a player's team through ``players.team_id``. The
teams table is the league's fixed team list, so it is broadcast. Players
and games are joined without hints: with AQE on, Spark broadcasts them
when their measured size is under the threshold and uses a sort-merge
join (with skew splitting) otherwise. Sorted reports end their sort with
the table key so ties are stable; ``orderBy().limit()`` plans as a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.numeric import round_half_away


def display_name() -> F.Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def _team_abbreviations(teams: DataFrame) -> DataFrame:
    return F.broadcast(teams.select("team_id", F.col("abbreviation").alias("team")))


def _with_player_team(df: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    people = players.select("player_id", "team_id", "first_name", "last_name", "position")
    return df.join(people, "player_id").join(_team_abbreviations(teams), "team_id")


def roster(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every player with a known team, by team, last name and id."""
    return (
        players.join(_team_abbreviations(teams), "team_id")
        .orderBy("team", "last_name", "player_id")
        .select("player_id", display_name().alias("player"), "position", "team")
    )


def injury_report(injuries: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every report not exactly ``Available``, newest first, ``TBD`` for an
    unknown return date. Later clearing reports do not hide earlier ones."""
    open_reports = injuries.filter(F.col("status") != "Available")
    return (
        _with_player_team(open_reports.select("injury_id", "player_id", "report_date", "status",
                                              "description", "expected_return_date"),
                          players, teams)
        .orderBy(F.col("report_date").desc(), F.col("injury_id").asc())
        .select(
            display_name().alias("player"), "team", "report_date", "status", "description",
            F.coalesce(F.date_format("expected_return_date", "yyyy-MM-dd"), F.lit("TBD")).alias("expected_return"),
        )
    )


def game_results(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Every game with both abbreviations and the winner, oldest first.
    A tied or unknown score names the away team."""
    home = F.broadcast(teams.select(F.col("team_id").alias("home_team_id"), F.col("abbreviation").alias("home_team")))
    away = F.broadcast(teams.select(F.col("team_id").alias("away_team_id"), F.col("abbreviation").alias("away_team")))
    return (
        games.join(home, "home_team_id").join(away, "away_team_id")
        .orderBy("game_date", "game_id")
        .select(
            "game_date", "away_team", "away_score", "home_team", "home_score",
            F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
            .otherwise(F.col("away_team")).alias("winner"),
        )
    )


def stat_lines(player_game_stats: DataFrame, players: DataFrame, teams: DataFrame,
               keep_ids: bool = False) -> DataFrame:
    """The flat player-game table the statistics read."""
    cols = ["minutes_played", "points", "rebounds", "assists", "turnovers"]
    ids = ["stat_id", "game_id", "player_id", "team_id"] if keep_ids else []
    extra = ["field_goals_made", "field_goals_attempted"] if keep_ids else []
    return _with_player_team(player_game_stats, players, teams).select(
        *ids, display_name().alias("player"), "team", *cols, *extra)


def team_summary(player_game_stats: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team: mean points, rebounds and assists per player-game, and
    made over attempted field goals. Games are summed per player first, so
    only one row a player is joined, however many games there are."""
    means, shots = ["points", "rebounds", "assists"], ["field_goals_made", "field_goals_attempted"]
    per_player = player_game_stats.groupBy("player_id").agg(
        *[F.sum(c).alias(c) for c in means + shots], *[F.count(c).alias(f"{c}_n") for c in means])
    rows = _with_player_team(per_player, players, teams)
    mean = lambda c: round_half_away(F.try_divide(F.sum(c).cast("double"), F.sum(f"{c}_n").cast("double")), 2)
    return (
        rows.groupBy("team_id", "team").agg(
            *[mean(c).alias(f"average_{c}") for c in means],
            round_half_away(F.try_divide(F.sum("field_goals_made").cast("double"),
                                         F.sum("field_goals_attempted").cast("double")), 3).alias("field_goal_pct"),
        )
        .orderBy(F.col("average_points").desc(), F.col("team_id").asc())
        .select("team", "average_points", "average_rebounds", "average_assists", "field_goal_pct")
    )


def top_scoring(player_game_stats: DataFrame, players: DataFrame, teams: DataFrame,
                games: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring player games with player, team and date.
    Games are joined first, while the rows hold numbers only."""
    dated = player_game_stats.select("stat_id", "game_id", "player_id", "points", "rebounds", "assists") \
        .join(games.select("game_id", "game_date"), "game_id")
    rows = _with_player_team(dated, players, teams)
    return (rows.orderBy(F.col("points").desc(), F.col("stat_id").asc()).limit(k)
            .select(display_name().alias("player"), "team", "game_date", "points", "rebounds", "assists"))


def top_points(player_game_stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring player games from the fact table alone."""
    return (player_game_stats.orderBy(F.col("points").desc(), F.col("stat_id").asc()).limit(k)
            .select("player_id", "game_id", "points"))


def advanced_leaders(advanced_player_metrics: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every player-season of advanced metrics, best offensive rating first."""
    rows = _with_player_team(advanced_player_metrics, players, teams)
    return (rows.orderBy(F.col("offensive_rating").desc(), F.col("metric_id").asc())
            .select(display_name().alias("player"), "team", "usage_rate", "true_shooting_pct",
                    "player_efficiency_rating", "offensive_rating", "defensive_rating"))


def offensive_rating_leaders(advanced_player_metrics: DataFrame, players: DataFrame,
                             teams: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`advanced_leaders`, fewer columns."""
    rows = _with_player_team(advanced_player_metrics, players, teams)
    return (rows.orderBy(F.col("offensive_rating").desc(), F.col("metric_id").asc()).limit(k)
            .select(display_name().alias("player"), "team", "true_shooting_pct",
                    "player_efficiency_rating", "offensive_rating"))


# DuckDB statements of these reports over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
STAT_LINES_SQL = """
SELECT p.first_name || ' ' || p.last_name AS player, t.abbreviation AS team,
       s.minutes_played, s.points, s.rebounds, s.assists, s.turnovers
FROM player_game_stats s JOIN players p ON p.player_id = s.player_id JOIN teams t ON t.team_id = p.team_id
"""
ROSTER_SQL = """
SELECT p.player_id, p.first_name || ' ' || p.last_name AS player, p.position, t.abbreviation AS team
FROM players p JOIN teams t ON t.team_id = p.team_id
ORDER BY team, p.last_name, p.player_id
"""
INJURY_REPORT_SQL = """
SELECT p.first_name || ' ' || p.last_name AS player, t.abbreviation AS team, i.report_date, i.status,
       i.description, coalesce(strftime(i.expected_return_date, '%Y-%m-%d'), 'TBD') AS expected_return
FROM injuries i JOIN players p ON p.player_id = i.player_id JOIN teams t ON t.team_id = p.team_id
WHERE i.status <> 'Available'
ORDER BY i.report_date DESC, i.injury_id
"""
GAME_RESULTS_SQL = """
SELECT g.game_date, a.abbreviation AS away_team, g.away_score, h.abbreviation AS home_team, g.home_score,
       CASE WHEN g.home_score > g.away_score THEN h.abbreviation ELSE a.abbreviation END AS winner
FROM games g JOIN teams h ON h.team_id = g.home_team_id JOIN teams a ON a.team_id = g.away_team_id
ORDER BY g.game_date, g.game_id
"""
# Half away from zero on the exact ratio of non-negative integer sums.
TEAM_SUMMARY_SQL = """
SELECT t.abbreviation AS team,
       ((200 * sum(s.points) + count(*)) // (2 * count(*))) / 100.0 AS average_points,
       ((200 * sum(s.rebounds) + count(*)) // (2 * count(*))) / 100.0 AS average_rebounds,
       ((200 * sum(s.assists) + count(*)) // (2 * count(*))) / 100.0 AS average_assists,
       CASE WHEN sum(s.field_goals_attempted) > 0 THEN
           ((2000 * sum(s.field_goals_made) + sum(s.field_goals_attempted)) // (2 * sum(s.field_goals_attempted))) / 1000.0
       END AS field_goal_pct
FROM player_game_stats s JOIN players p ON p.player_id = s.player_id JOIN teams t ON t.team_id = p.team_id
GROUP BY t.team_id, t.abbreviation
ORDER BY average_points DESC, t.team_id
"""
TOP_SCORING_SQL = """
SELECT p.first_name || ' ' || p.last_name AS player, t.abbreviation AS team, g.game_date,
       s.points, s.rebounds, s.assists
FROM player_game_stats s JOIN players p ON p.player_id = s.player_id JOIN teams t ON t.team_id = p.team_id
JOIN games g ON g.game_id = s.game_id
ORDER BY s.points DESC, s.stat_id LIMIT 5
"""
TOP_POINTS_SQL = """
SELECT player_id, game_id, points FROM player_game_stats ORDER BY points DESC, stat_id LIMIT 5
"""
ADVANCED_LEADERS_SQL = """
SELECT p.first_name || ' ' || p.last_name AS player, t.abbreviation AS team, m.usage_rate,
       m.true_shooting_pct, m.player_efficiency_rating, m.offensive_rating, m.defensive_rating
FROM advanced_player_metrics m JOIN players p ON p.player_id = m.player_id JOIN teams t ON t.team_id = p.team_id
ORDER BY m.offensive_rating DESC, m.metric_id
"""
OFFENSIVE_RATING_LEADERS_SQL = """
SELECT p.first_name || ' ' || p.last_name AS player, t.abbreviation AS team, m.true_shooting_pct,
       m.player_efficiency_rating, m.offensive_rating
FROM advanced_player_metrics m JOIN players p ON p.player_id = m.player_id JOIN teams t ON t.team_id = p.team_id
ORDER BY m.offensive_rating DESC, m.metric_id LIMIT 10
"""
