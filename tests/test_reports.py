"""Reports and statistics on made-up tables: tie rules, rounding, NULLs,
and statistics compared with pandas on the same rows."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from courtline import schemas
from courtline.operators import analytics, reports, stats


def _t(spark, name, rows):
    return spark.createDataFrame(rows, schemas.LEAGUE_TABLES[name])


@pytest.fixture(scope="module")
def league(spark):
    teams = _t(spark, "teams", [(1, "AAA", "A", "East", "N"), (2, "BBB", "B", "West", "S")])
    players = _t(spark, "players", [(10, 1, "Ann", "Lee", "G", None, None), (11, 2, "Bo", "Ray", "F", None, None),
                                    (12, 2, "Ann", "Lee", "C", None, None), (13, 9, "No", "Team", "C", None, None),
                                    (14, 1, None, "Null", "G", None, None)])
    games = _t(spark, "games", [(100, date(2024, 1, 1), "2023-24", 1, 2, 90, 90),
                                (101, date(2024, 1, 2), "2023-24", 2, 1, 91, 90),
                                (102, date(2024, 1, 3), "2023-24", 1, 2, None, 80)])
    stat = [(1, 100, 10, 30.0, 30, 5, 5, 0, 0, 2, 10, 20, 1, 2, 1, 1),
            (2, 100, 11, 25.0, 28, 7, 2, 0, 0, 1, 9, 0, 0, 0, 1, 1),
            (3, 101, 10, 31.0, 27, 4, 3, 0, 0, 3, 8, 15, 0, 0, 1, 1),
            (4, 101, 12, 12.0, 28, 9, 1, 0, 0, 0, 7, 0, 0, 0, 1, 1),
            (5, 102, 13, 10.0, 40, 1, 1, 0, 0, 0, 1, 1, 0, 0, 1, 1),
            (6, 102, 10, 20.0, 28, 1, 1, 0, 0, 0, 1, 1, 0, 0, 1, 1)]
    pgs = _t(spark, "player_game_stats", stat)
    injuries = _t(spark, "injuries", [(1, 10, date(2024, 1, 1), "Out", "Knee", None),
                                      (2, 10, date(2024, 1, 5), "Available", "Cleared", None),
                                      (3, 11, date(2024, 1, 3), "out", "Ankle", date(2024, 1, 9))])
    return dict(teams=teams, players=players, games=games, pgs=pgs, injuries=injuries)


def test_game_results_tie_and_null_go_to_away(league):
    got = [(r.home_team, r.away_team, r.winner) for r in reports.game_results(league["games"], league["teams"]).collect()]
    assert got == [("AAA", "BBB", "BBB"), ("BBB", "AAA", "BBB"), ("AAA", "BBB", "BBB")]


def test_injury_report_keeps_cleared_rows_and_tbd(league):
    rows = reports.injury_report(league["injuries"], league["players"], league["teams"]).collect()
    assert [(r.player, r.status, r.expected_return) for r in rows] == [
        ("Bo Ray", "out", "2024-01-09"), ("Ann Lee", "Out", "TBD")]


def test_team_summary_rounding_and_order(league):
    rows = reports.team_summary(league["pgs"], league["players"], league["teams"]).collect()
    # AAA: points 30, 27, 28 -> 28.333; BBB: 28, 28 -> 28.0; player 13 has no team
    assert [(r.team, r.average_points, r.field_goal_pct) for r in rows] == [("AAA", 28.33, 0.528), ("BBB", 28.0, None)]


def test_team_summary_joins_one_row_a_player(league):
    plan = reports.team_summary(league["pgs"], league["players"], league["teams"])._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.rindex("Join Inner"):]
    assert "Aggregate [player_id" in below_join


def test_top_scoring_drops_rows_without_team(league):
    rows = reports.top_scoring(league["pgs"], league["players"], league["teams"], league["games"], 2).collect()
    assert [(r.player, r.points) for r in rows] == [("Ann Lee", 30), ("Bo Ray", 28)]


def test_player_summary_merges_namesakes(league):
    lines = reports.stat_lines(league["pgs"], league["players"], league["teams"])
    by_name = {r.player: r for r in stats.player_summary(lines).collect()}
    assert by_name["Ann Lee"].games == 4
    assert None not in by_name
    with_ids = reports.stat_lines(league["pgs"], league["players"], league["teams"], keep_ids=True)
    by_id = {r.player_id: r for r in stats.player_summary_by_id(with_ids).collect()}
    assert by_id[12].points_standard_deviation is None and by_id[12].games == 1


def test_describe_matches_pandas(spark, league):
    lines = reports.stat_lines(league["pgs"], league["players"], league["teams"])
    got = {r.statistic: r for r in stats.describe_stats(lines).collect()}
    pdf = pd.DataFrame([r.asDict() for r in lines.collect()])[stats.MEASURES].astype(float)
    want = pdf.describe().round(2)
    for label in stats.STATISTICS:
        for m in stats.MEASURES:
            assert got[label][m] == pytest.approx(want.loc[label, m], abs=1e-9), (label, m)


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 10.0)], "x double")
    got = {r.statistic: r.x for r in stats.describe_stats(df, ["x"]).collect()}
    assert (got["25%"], got["50%"], got["75%"]) == (1.75, 3.0, 5.5)


def test_correlation_matches_pandas_and_nulls_constants(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=50), "b": rng.normal(size=50), "c": np.ones(50)})
    pdf.loc[3, "b"] = np.nan
    df = spark.createDataFrame(pdf)
    got = {r.measure: r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    want = pdf.corr().round(3)
    assert got["a"]["b"] == pytest.approx(want.loc["a", "b"], abs=1e-9)
    assert got["a"]["a"] == 1.0
    assert got["c"]["c"] is None and got["a"]["c"] is None


def test_correlations_need_few_aggregated_columns(spark):
    """Spark doesn't compile operators of more than 100 columns."""
    df = spark.createDataFrame([(1.0,) * 5], ", ".join(f"{m} double" for m in stats.MEASURES))
    plan = stats.correlation_matrix(df)._jdf.queryExecution().optimizedPlan().toString()
    assert max(line.count("regr_s") for line in plan.splitlines()) <= 6


def test_line_fit_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 40, 200)
    y = 0.6 * x + rng.normal(0, 3, 200)
    df = spark.createDataFrame(pd.DataFrame({"minutes_played": x, "points": y}))
    r = stats.minutes_points_fit(df).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r.n == 200
    assert r.slope == pytest.approx(slope) and r.intercept == pytest.approx(intercept)
    assert r.correlation == pytest.approx(np.corrcoef(x, y)[0, 1])
    const = spark.createDataFrame(pd.DataFrame({"minutes_played": [5.0] * 3, "points": [1.0, 2.0, 3.0]}))
    c = stats.minutes_points_fit(const).first()
    assert c.slope is None and c.correlation is None


def test_records_and_head_to_head(league):
    rec = {(r.team_id, r.season): (r.games, r.wins, r.losses, r.home_wins, r.away_wins)
           for r in analytics.team_records(league["games"]).collect()}
    assert rec == {(1, "2023-24"): (3, 0, 3, 0, 0), (2, "2023-24"): (3, 3, 0, 1, 2)}
    h2h = [tuple(r) for r in analytics.head_to_head(league["games"]).collect()]
    assert h2h == [(1, 2, 3, 0, 3)]


def test_rest_days_against_brute_force(spark):
    d = date(2024, 1, 1)
    from datetime import timedelta
    rows = [(1, d, "S", 1, 2, 90, 80), (2, d + timedelta(days=1), "S", 2, 1, 90, 80),
            (3, d + timedelta(days=4), "S", 1, 3, 70, 80), (4, d + timedelta(days=4), "T", 1, 3, 70, 80),
            (5, None, "S", 1, 2, 1, 2)]
    games = spark.createDataFrame(rows, schemas.GAMES)
    got = {(r.game_id, r.team_id): (r.rest_days, r.back_to_back) for r in analytics.team_rest_days(games).collect()}
    played = {}
    for gid, day, season, h, a, *_ in rows:
        if day is None:
            continue
        for t in (h, a):
            played.setdefault((t, season), []).append((day, gid))
    want = {}
    for (t, season), items in played.items():
        ordered = sorted(items)
        for i, (day, gid) in enumerate(ordered):
            rest = None if i == 0 else (day - ordered[i - 1][0]).days
            want[(gid, t)] = (rest, None if rest is None else rest == 1)
    assert got == want


def test_efficiency_trend_against_pandas_rolling(spark):
    rng = np.random.default_rng(9)
    rows = []
    for player in (1, 2):
        for k in range(25):
            rating = None if k % 7 == 3 else float(rng.uniform(90, 130))
            rows.append((player * 100 + k, player, 1000 + k, date(2024, 1, 1 + k), rating, float(rng.uniform(0, 0.4))))
    df = spark.createDataFrame(rows, "stat_id long, player_id long, game_id long, game_date date, "
                                     "offensive_rating double, usage_rate double")
    got = {r.stat_id: r for r in analytics.player_efficiency_trend(df, 4).collect()}
    pdf = pd.DataFrame(rows, columns=["stat_id", "player_id", "game_id", "game_date", "offensive_rating", "usage_rate"])
    pdf = pdf[pdf.offensive_rating.notna()].sort_values(["player_id", "game_date"])
    for _, grp in pdf.groupby("player_id"):
        roll = grp[["offensive_rating", "usage_rate"]].rolling(4, min_periods=1).mean()
        for sid, (o, u) in zip(grp.stat_id, roll.itertuples(index=False)):
            assert got[sid].rolling_offensive_rating == pytest.approx(o)
            assert got[sid].rolling_usage_rate == pytest.approx(u)
    assert len(got) == len(pdf)
