"""Standings, absences, corrections and the points forecast."""

import collections
import datetime
import math

import duckdb
import pytest

from courtline import jobs, schemas
from courtline.operators import absences, box_scores, outcome_model, points_model, standings
from courtline.plans.league import league_tables_sql


@pytest.fixture(scope="module")
def landing(data_dir):
    return str(data_dir / "sf0.001")


def statement_rows(landing, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in schemas.FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{landing}/{name}.parquet'")
    return collections.Counter(con.execute(sql).fetchall())


@pytest.mark.parametrize("job, sql", [("daily_standings", standings.DAILY_STANDINGS_SQL),
                                      ("injury_games_missed", absences.INJURY_GAMES_MISSED_SQL)])
def test_matches_statement(spark, landing, job, sql):
    got = collections.Counter(tuple(r) for r in getattr(jobs, job)(spark, landing).collect())
    assert got == statement_rows(landing, league_tables_sql(None) + sql)


def corrections_by_hand(landing):
    """Landing after landing, player by player."""
    found = set()
    for feed in box_scores.FEED_NAMES:
        old = feed.endswith("v2")
        sources = box_scores.METRIC_SOURCES if "adv" in feed else box_scores.COUNTER_SOURCES
        games = collections.defaultdict(lambda: collections.defaultdict(dict))
        rel = duckdb.connect().execute(f"SELECT * REPLACE (epoch_us(landed_at) AS landed_at) FROM '{landing}/{feed}.parquet' ORDER BY row_seq")
        names = [c[0] for c in rel.description]
        for values in rel.fetchall():
            r = dict(zip(names, values))
            players = games[int(r["GAME_ID" if old else "gameId"])][r["landed_at"]]
            if (player := r["PLAYER_ID" if old else "personId"]) is not None:
                value = lambda v: 0.0 if v is None or math.isnan(v) else v if "adv" in feed else float(int(v))
                players[player] = {name: value(r[c[old]]) for name, c in sources.items()}
        for game, landings in games.items():
            order = sorted(landings)
            for before, after in zip(order, order[1:]):
                a, b = landings[before], landings[after]
                for player in a.keys() | b.keys():
                    for figure in sources:
                        pair = a.get(player, {}).get(figure), b.get(player, {}).get(figure)
                        if pair[0] != pair[1]:
                            found.add((feed, game, after, player, figure, *pair))
    return found


def test_corrections(spark, landing):
    rows = jobs.box_score_corrections(spark, landing).selectExpr(
        "feed", "game_id", "unix_micros(landed_at)", "player_id", "figure", "old_value", "new_value").collect()
    assert {tuple(r) for r in rows} == corrections_by_hand(landing) and len(rows) == len({tuple(r) for r in rows})


def forecast_errors(log, rows):
    """Root mean squared errors of the forecast and of each player's mean so far."""
    latest = max(r.season for r in log)
    earlier = [r.points for r in log if r.season < latest]
    usual, history = sum(earlier) / len(earlier), collections.defaultdict(list)
    for r in log:
        if r.game_date:
            history[r.player_id].append((r.game_date, r.points))
    plain = {}
    for r in log:
        if r.season == latest:
            before = [p for day, p in history[r.player_id] if r.game_date and day < r.game_date]
            plain[r.stat_id] = sum(before) / len(before) if before else usual
    error = lambda pairs: math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(plain))
    assert {r.stat_id for r in rows} == set(plain) and all(math.isfinite(r.predicted_points) for r in rows)
    return error([(r.points, r.predicted_points) for r in rows]), error([(r.points, plain[r.stat_id]) for r in rows])


def test_forecast_beats_the_plain_mean(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    model, plain = forecast_errors(jobs.player_game_log(spark, folder).collect(), jobs.player_points_forecast(spark, folder).collect())
    assert model <= 0.999 * plain


def test_a_game_without_a_date_is_scored(spark):
    """Made-up results of two teams over two seasons."""
    rows = [(i, f"20{10 + i // 30}-01-{i % 28 + 1:02d}" if i != 45 else None, f"20{10 + i // 30}", 1, 2, 100 + i % 3, 101)
            for i in range(60)]
    games = spark.createDataFrame(rows, "game_id long, game_date string, season string, home_team_id long, "
                                        "away_team_id long, home_score long, away_score long").selectExpr(
        "game_id", "cast(game_date as date) game_date", "season", "home_team_id", "away_team_id", "home_score", "away_score")
    assert {r.game_id for r in outcome_model.game_outcome_model(games).collect()} == set(range(30, 60))


def test_forecast_joins_form_once(spark):
    day = datetime.date(2024, 1, 1)
    log = spark.createDataFrame([(i, i, i % 3, s, day + datetime.timedelta(i), i % 2, True, i) for s in ("2022-23", "2023-24") for i in range(20)],
                                "stat_id long, game_id long, player_id long, season string, game_date date, opponent_team_id long, "
                                "is_home boolean, points long")
    forecast = points_model.player_points_forecast(log)
    assert forecast.count() == 20
    assert "Join" not in forecast._jdf.queryExecution().optimizedPlan().toString()
