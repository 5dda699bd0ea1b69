"""Games missed by injured players."""

from datetime import date

from courtline.operators import absences


def test_days_stand_for_games(spark):
    """Reports meet one row per team and day, however many games it had."""
    day, later = date(2024, 1, 5), date(2024, 1, 9)
    games = spark.createDataFrame([(i, day if i < 40 else later, 1, 2) for i in range(50)],
                                  "game_id long, game_date date, home_team_id long, away_team_id long")
    versions = spark.createDataFrame([(i, None if i % 10 == 9 else "V3") for i in range(50)], "game_id long, version string")
    lines = spark.createDataFrame([(7, i, 1, day, 100 - i) for i in (0, 1, 2, 2)] + [(7, 41, 2, later, 1)],
                                  "player_id long, game_id long, team_id long, game_date date, stat_id long")
    typed = spark.createDataFrame([(1, 7, day, " OUT ", later), (2, 7, day, "Out", date(2024, 3, 1)), (3, 7, day, "out", None),
                                   (4, 7, date(2024, 1, 6), "out", later), (5, 8, day, "out", later), (6, 7, day, "Probable", later)],
                                  "injury_id long, player_id long, report_date date, status string, expected_return_date date")
    got = {r.injury_id: (r.team_games, r.games_played, r.games_missed)
           for r in absences.injury_games_missed(typed, lines, games, versions).collect()}
    assert got == {1: (40, 3, 33), 2: (50, 4, 41), 3: (None,) * 3, 4: (0, 0, 0), 5: (None,) * 3}
    team_games = spark.createDataFrame([(1, day, day, i % 2 == 0) for i in range(9)],
                                       "team_id long, month date, game_date date, boxed boolean")
    assert [tuple(r) for r in absences.team_days(team_games).collect()] == [(1, day, day, 9, 5)]
