"""Version choice, latest landings, the fact table, players and season
metrics on a made-up three-game league."""

import datetime

import pytest
from pyspark.sql import functions as F

from courtline.operators import box_scores
from courtline.plans.league import build_league
from feedrows import at, feeds, game_rows


def _v3(game, person, team, minutes, points, seq, landed, first="Cam", family="Reyes", position="G"):
    return dict(gameId=game, teamId=team, teamTricode="T", personId=person, firstName=first,
                familyName=family, nameI="C. R", position=position, comment="", jerseyNum="1",
                minutes=minutes, points=points, reboundsTotal=4.0, assists=2.0, fieldGoalsMade=3.0,
                fieldGoalsAttempted=None, row_seq=seq, plusMinusPoints=0.0, landed_at=at(landed))


@pytest.fixture(scope="module")
def built(spark):
    return _league(spark)


def _league(spark):
    log = (game_rows("0022300001", 1, 2, 100.0, 90.0, date="2024-01-05", seq=0)
           + game_rows("0022300002", 2, 1, 95.0, 99.0, date="2024-01-06", seq=2)
           + game_rows("0022300003", 3, 1, 80.0, 81.0, date="2024-01-07", seq=4))
    trad_v3 = [
        # game 1 landed twice; the later landing replaces the earlier one
        _v3("0022300001", 100, 1, "PT10M00.00S", 4.0, 0, landed=0),
        _v3("0022300001", 100, 1, "PT10M30.00S", 10.0, 0, landed=5),
        _v3("0022300001", 100, 1, "PT10M30.00S", 10.0, 0, landed=5),
        _v3("0022300001", 101, 1, "", None, 1, landed=5),
        _v3("0022300001", None, 1, "PT05M00.00S", 2.0, 2, landed=5),
        _v3("0022300001", 102, 2, "34.000000:20", 7.9, 3, landed=5),
        # game 2 has a newer-layout traditional score but no advanced one
        _v3("0022300002", 100, 2, "PT30M00.00S", 30.0, 0, landed=1),
        _v3("0022300003", 100, 3, "PT20M00.00S", 20.0, 0, landed=2, position=""),
    ]
    trad_v2 = [dict(GAME_ID="0022300002", TEAM_ID=2, TEAM_ABBREVIATION="T", PLAYER_ID=100,
                    PLAYER_NAME="Ada  van Dam", START_POSITION="G", COMMENT="", MIN="12:30", PTS=12.0,
                    REB=float("nan"), AST=None, row_seq=0, landed_at=at(1))]
    adv_v3 = [dict(gameId="0022300001", teamId=1, personId=100, usagePercentage=0.1, row_seq=0, landed_at=at(5)),
              dict(gameId="0022300001", teamId=1, personId=100, usagePercentage=0.3, offensiveRating=110.0,
                   row_seq=5, landed_at=at(5)),
              dict(gameId="0022300001", teamId=1, personId=None, usagePercentage=0.9, row_seq=6, landed_at=at(5))]
    adv_v2 = [dict(GAME_ID="0022300002", TEAM_ID=2, PLAYER_ID=100, USG_PCT=None, OFF_RATING=100.0,
                   row_seq=0, landed_at=at(1))]
    f = feeds(spark, game_log=log, box_trad_v3=trad_v3, box_trad_v2=trad_v2, box_adv_v3=adv_v3, box_adv_v2=adv_v2)
    return f, build_league(f, seasons=["2023-24"], include_injuries=False)


def test_version_choice(built):
    f, league = built
    versions = {r.game_id: r.version for r in league.versions.collect()}
    assert versions == {22300001: "V3", 22300002: "V2", 22300003: "V3"}


def test_fact_rows_numbering_and_values(built):
    _, league = built
    rows = league.player_game_stats.orderBy("stat_id").collect()
    assert [r.stat_id for r in rows] == [1, 2, 3, 4]
    assert [(r.game_id, r.player_id) for r in rows] == [
        (22300003, 100), (22300002, 100), (22300001, 100), (22300001, 102)]
    assert [r.minutes_played for r in rows] == [20.0, 12.5, 10.5, None]
    assert [r.points for r in rows] == [20, 12, 10, 7]
    g2 = rows[1]
    assert (g2.rebounds, g2.assists) == (0, 0)
    assert rows[2].field_goals_attempted == 0


def test_rejects(built):
    _, league = built
    got = {(r.game_id, r.row_seq): r.reason for r in box_scores.box_score_rejects(league.unified).collect()}
    assert got == {(22300001, 1): "not_played", (22300001, 2): "no_player_id", (22300001, 3): "bad_minutes"}


def test_players_take_newest_row(built):
    _, league = built
    p = {r.player_id: r for r in league.players.collect()}
    assert (p[100].team_id, p[100].first_name, p[100].position) == (3, "Cam", "")
    assert p[100].height_inches is None


def test_metrics_average_matched_games_only(built):
    _, league = built
    m = league.advanced_player_metrics.collect()
    assert len(m) == 1
    row = m[0]
    assert (row.metric_id, row.player_id, row.season) == (1, 100, "2023-24")
    assert row.usage_rate == 0.15
    assert row.offensive_rating == 105.0


def test_rows_of_other_games_go_before_the_shuffle(spark):
    feed = spark.range(20_000).select(F.format_string("%010d", F.col("id") % 10_000).alias("gameId"), F.col("id").alias("row_seq"))
    games = spark.range(0, 10_000, 100).withColumnRenamed("id", "game_id")
    near = box_scores.near_games(feed, "gameId", games)
    assert near.columns == feed.columns
    kept = [r.row_seq for r in near.collect()]
    assert len(kept) == len(set(kept)) < 400  # 200 are wanted
    assert set(range(0, 20_000, 100)) <= set(kept)


def test_rows_are_numbered_by_day_game_and_place(spark):
    day = datetime.date(2024, 1, 5)
    # the second game has no date, the third is listed on two days, the fourth has no played row
    games = spark.createDataFrame([(1, day, "a"), (2, None, "a"), (3, day, "a"), (3, day.replace(day=6), "b"), (4, day, "a")],
                                  "game_id long, game_date date, season string")
    unified = spark.createDataFrame([(g, s, 10 + s, None if s == 1 else "12:30") for g in (3, 2, 1) for s in (2, 1, 0)] + [(4, 0, 10, "0:00")],
                                    "game_id long, row_seq long, player_id long, minutes_text string")
    got = sorted(box_scores.played_lines(unified, games).select("stat_id", "season", "game_id", "row_seq", "minutes_played").collect())
    assert [tuple(r) for r in got] == [(i + 1, *x, 12.5) for i, x in enumerate(
        [("b", 3, 0), ("b", 3, 2), ("a", 1, 0), ("a", 1, 2), ("a", 3, 0), ("a", 3, 2), ("a", 2, 0), ("a", 2, 2)])]


def test_advanced_rows_are_sorted_once_and_only_the_latest_landing_counts(spark):
    """Made-up rows: player 101 is missing from the latest landing, which a row without a player tells of too."""
    row = lambda person, seq, landed, usage: dict(gameId="0022300001", teamId=1, personId=person, row_seq=seq,
                                                  usagePercentage=usage, landed_at=at(landed))
    landed = feeds(spark, box_adv_v3=[row(100, 0, 0, 0.1), row(101, 1, 0, 0.2), row(100, 0, 5, 0.3), row(100, 4, 5, 0.4),
                                      row(None, 5, 5, 0.5), dict(row(102, 0, 9, 0.6), gameId="0022300002"),
                                      dict(row(None, 1, 10, 0.7), gameId="0022300002")])
    versions = spark.createDataFrame([(22300001, "V3"), (22300002, "V3")], "game_id long, version string")
    lines = spark.createDataFrame([(1, 22300001, 100, "V3", "S"), (2, 22300001, 101, "V3", "S"), (3, 22300002, 102, "V3", "S")],
                                  "stat_id long, game_id long, player_id long, version string, season string")
    matched = box_scores.match_advanced_rows(lines, versions, landed.box_adv_v3, landed.box_adv_v2)
    assert [(r.stat_id, r.usage_rate) for r in matched.collect()] == [(1, 0.4)]
    assert "row_number" not in matched._jdf.queryExecution().optimizedPlan().toString()
