"""Approximate jobs against exact answers: quartile ranks within 1% of the
count, distinct players within 5%."""

import bisect

from courtline import jobs


def _rank_ok(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value) - 1
    target = p * (n - 1)
    return value in set(sorted_values) and (lo - tolerance <= target <= hi + tolerance)


def test_team_quantiles_within_rank_tolerance(spark, data_dir):
    landing = str(data_dir / "sf0.01")
    lines = jobs.stat_lines(spark, landing).collect()
    by_team = {}
    for r in lines:
        if r.points is not None:
            by_team.setdefault(r.team, []).append(float(r.points))
    for r in jobs.team_points_quantiles_approx(spark, landing).collect():
        values = sorted(by_team[r.team])
        assert r.n == len(values)
        assert _rank_ok(values, r.median_points, 0.5, 0.01 * len(values))
        assert _rank_ok(values, r.p90_points, 0.9, 0.01 * len(values))


def test_describe_approx_quartiles_and_exact_moments(spark, data_dir):
    landing = str(data_dir / "sf0.01")
    exact = {r.statistic: r for r in jobs.describe_stats(spark, landing).collect()}
    approx = {r.statistic: r for r in jobs.describe_stats_approx(spark, landing).collect()}
    lines = jobs.stat_lines(spark, landing).collect()
    for m in ("points", "rebounds", "minutes_played"):
        for s in ("count", "mean", "std", "min", "max"):
            assert approx[s][m] == exact[s][m]
        values = sorted(float(getattr(r, m)) for r in lines if getattr(r, m) is not None)
        for label, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            raw = approx[label][m]
            near = min(values, key=lambda v: abs(round(v, 2) - raw))
            assert _rank_ok(values, near, p, 0.01 * len(values))


def test_distinct_players_within_five_percent(spark, data_dir):
    landing = str(data_dir / "sf0.01")
    games = {r.game_id: r.season for r in jobs._league(spark, landing).games.collect()}
    exact = {}
    for r in jobs._league(spark, landing).player_game_stats.select("game_id", "player_id").collect():
        exact.setdefault(games[r.game_id], set()).add(r.player_id)
    for r in jobs.distinct_players_approx(spark, landing).collect():
        assert abs(r.players - len(exact[r.season])) <= 0.05 * len(exact[r.season])
