"""Pairing game-log rows into games, on made-up rows with the odd cases."""

from pyspark.sql import functions as F

from courtline.operators import games
from feedrows import at, frame, game_rows


def _log(spark, rows):
    return frame(spark, "game_log", rows)


def test_pairs_home_and_away(spark):
    rows = game_rows("0022300001", 1, 2, 101.0, 99.9)
    got = games.import_games(_log(spark, rows)).collect()
    assert len(got) == 1
    g = got[0]
    assert (g.game_id, g.home_team_id, g.away_team_id, g.home_score, g.away_score) == (22300001, 1, 2, 101, 99)
    assert g.game_date.isoformat() == "2024-01-05" and g.season == "2023-24"


def test_skips_groups_that_do_not_pair(spark):
    one = game_rows("0022300002", 1, 2, 100.0, 90.0)[:1]
    three = game_rows("0022300003", 3, 4, 100.0, 90.0, seq=10) + [
        dict(game_rows("0022300003", 5, 6, 1.0, 1.0, seq=12)[0], MATCHUP="XXX @ YYY")]
    two_home = [dict(r, MATCHUP="AAA vs. BBB") for r in game_rows("0022300004", 7, 8, 1.0, 2.0, seq=20)]
    # a doubled space still contains the marker; a missing one does not
    doubled_space = [dict(r, MATCHUP=r["MATCHUP"].replace(" @ ", "  @ ")) for r in
                     game_rows("0022300012", 9, 10, 1.0, 2.0, seq=50)]
    no_space = [dict(r, MATCHUP=r["MATCHUP"].replace(" @ ", " @")) for r in
                game_rows("0022300005", 9, 10, 1.0, 2.0, seq=30)]
    good = game_rows("0022300006", 11, 12, float("nan"), None, seq=40)
    repeated = good + good
    log = _log(spark, one + three + two_home + doubled_space + no_space + repeated)
    got = {r.game_id: r for r in games.import_games(log).collect()}
    assert set(got) == {22300006, 22300012}
    assert got[22300006].home_score is None and got[22300006].away_score is None
    unpaired = {r.game_id: (r.row_count, r.home_rows, r.away_rows)
                for r in games.unpaired_game_groups(log).collect()}
    assert unpaired == {"0022300002": (1, 1, 0), "0022300003": (3, 1, 2),
                        "0022300004": (2, 2, 0), "0022300005": (2, 1, 0)}


def test_filters_league_season_and_type(spark):
    rows = (game_rows("0022300007", 1, 2, 1.0, 2.0, seq=0)
            + game_rows("0012300008", 1, 2, 1.0, 2.0, seq=2, season_type="Pre Season")
            + game_rows("0022200009", 1, 2, 1.0, 2.0, seq=4, season="2022-23")
            + [dict(r, league_id="10") for r in game_rows("1022300010", 1, 2, 1.0, 2.0, seq=6)])
    log = _log(spark, rows)
    assert [r.game_id for r in games.import_games(log).collect()] == [22300007]
    assert sorted(r.game_id for r in games.import_games(log, None).collect()) == [22200009, 22300007]


def test_latest_games_breaks_ties_by_id(spark):
    rows = []
    for i, date in enumerate(["2024-01-01", "2024-01-03", "2024-01-03", "2024-01-02", "2024-01-04", "2024-01-04"]):
        rows += game_rows(f"00223{i:05d}", 1, 2, 1.0, 2.0, date=date, seq=2 * i)
    rows += game_rows("0022399999", 1, 2, 1.0, 2.0, date="2024-02-01", seq=100)[:1]
    got = [r.game_id for r in games.latest_games(games.import_games(_log(spark, rows)), 3).collect()]
    assert got == [22300004, 22300005, 22300001]


def test_duplicate_rows_count_once(spark):
    rows = game_rows("0022300011", 1, 2, 100.0, 90.0, landed=1)
    log = _log(spark, rows + rows + rows)
    assert games.import_games(log).count() == 1
    assert games.season_game_log(log).count() == 2
    assert games.season_game_log(log).filter(F.col("landed_at") == at(1)).count() == 2
