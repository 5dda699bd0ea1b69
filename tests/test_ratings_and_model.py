"""Margin ratings against a brute-force least-squares solve, and the
home-win model against the base rate on held-out games. The small game
lists are made up for the tests."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from courtline import schemas
from courtline.operators import ratings
from courtline.operators.outcome_model import game_features, game_outcome_model
from courtline.plans.league import league_tables


def _games(spark, rows):
    return spark.createDataFrame(rows, schemas.GAMES)


def test_ratings_solve_least_squares_with_zero_sum_groups(spark):
    d = date(2024, 1, 1)
    rows = [(1, d, "S", 1, 2, 100, 90), (2, d, "S", 2, 3, 95, 97), (3, d, "S", 3, 1, 80, 85),
            (4, d, "S", 1, 3, 101, 99), (5, d, "S", 4, 5, 70, 60), (6, d, "S", 5, 4, 66, 60),
            (7, d, "S", 6, 6, 50, 40), (8, d, "S", 1, 2, None, 90), (9, d, "T", 1, 2, 88, 80)]
    got = {(r.season, r.team_id): r for r in ratings.team_ratings(_games(spark, rows)).collect()}
    # brute force for season S, teams 1-3 and 4-5 as separate groups
    for group, games in (([1, 2, 3], rows[:4]), ([4, 5], rows[4:6])):
        idx = {t: i for i, t in enumerate(group)}
        a = np.zeros((len(games), len(group)))
        b = np.zeros(len(games))
        for k, g in enumerate(games):
            a[k, idx[g[3]]] += 1
            a[k, idx[g[4]]] -= 1
            b[k] = g[5] - g[6]
        sol = np.linalg.lstsq(a, b, rcond=None)[0]
        sol -= sol.mean()
        for t in group:
            assert got[("S", t)].rating == pytest.approx(sol[idx[t]], abs=1e-6)
    assert got[("S", 6)].rating == pytest.approx(0.0, abs=1e-9)
    assert got[("S", 1)].games == 3 and got[("S", 1)].average_margin == pytest.approx((10 + 5 + 2) / 3)
    assert got[("T", 1)].rating == pytest.approx(4.0) and got[("T", 2)].rating == pytest.approx(-4.0)


def test_form_features_use_only_earlier_dates(spark):
    d = date(2024, 1, 1)
    base = [(i, d + timedelta(days=i), "S", 1 + i % 2, 2 - i % 2, 100 + i, 90) for i in range(6)]
    before = {r.game_id: (r.home_form, r.away_form, r.home_margin) for r in game_features(_games(spark, base)).collect()}
    changed = base[:3] + [(i, dd, s, h, a, 0, 150) for i, dd, s, h, a, _, _ in base[3:]]
    after = {r.game_id: (r.home_form, r.away_form, r.home_margin) for r in game_features(_games(spark, changed)).collect()}
    for g in range(4):
        assert before[g] == after[g]
    assert before[0] == (0.5, 0.5, 0.0)


def test_model_beats_base_rate_on_latest_season(spark, data_dir):
    league = league_tables(spark, str(data_dir / "sf0.01"))
    scored = game_outcome_model(league.games).collect()
    games = league.games.filter("home_score IS NOT NULL AND away_score IS NOT NULL")
    latest = games.agg({"season": "max"}).first()[0]
    train = games.filter(games.season < latest).collect()
    rate = sum(g.home_score > g.away_score for g in train) / len(train)
    assert len(scored) == games.filter(games.season == latest).count()
    assert all(0.0 <= r.home_win_probability <= 1.0 for r in scored)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(loss(r.home_win_probability, r.home_win) for r in scored) / len(scored)
    base_loss = sum(loss(rate, r.home_win) for r in scored) / len(scored)
    model_acc = sum((r.home_win_probability >= 0.5) == r.home_win for r in scored) / len(scored)
    base_acc = sum((rate >= 0.5) == r.home_win for r in scored) / len(scored)
    assert model_loss <= base_loss
    assert model_acc >= base_acc


def test_a_single_season_has_even_odds(spark):
    rows = [(i, date(2024, 1, 1 + i), "S", 1, 2, 100 + i, 101) for i in range(3)]
    got = game_outcome_model(_games(spark, rows)).orderBy("game_id").collect()
    assert [tuple(r) for r in got] == [(0, False, 0.5), (1, False, 0.5), (2, True, 0.5)]
    assert game_outcome_model(_games(spark, rows).limit(0)).count() == 0
