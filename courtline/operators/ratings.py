"""Per-season margin ratings: least-squares team strengths.

For a season, ratings ``r`` minimise the sum over games of
``(home_score - away_score - (r_home - r_away))^2``. The normal equations
are ``L r = b`` with ``L`` the weighted graph Laplacian of the season's
matchups and ``b`` each team's summed margin. The minimum-norm solution
(the pseudo-inverse) sums to zero on every connected group of teams,
which is the required normalisation.

Spark reduces the games to one row per (season, team pair): the matrix a
season needs is bounded by the number of team pairs, not by the number of
games. Each season's system is then solved in one ``applyInPandas`` task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.analytics import team_games

RATING_SCHEMA = "season string, team_id bigint, rating double"

# Ship the per-season solver to the Python workers by value, so executors
# need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([pdf["home_team_id"].to_numpy(), pdf["away_team_id"].to_numpy()]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    lap = np.zeros((n, n))
    rhs = np.zeros(n)
    for h, a, g, m in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["games"], pdf["margin"]):
        i, j = index[h], index[a]
        if i == j:
            continue
        lap[i, i] += g
        lap[j, j] += g
        lap[i, j] -= g
        lap[j, i] -= g
        rhs[i] += m
        rhs[j] -= m
    ratings = np.linalg.pinv(lap, rcond=1e-12, hermitian=True) @ rhs
    return pd.DataFrame({"season": pdf["season"].iloc[0], "team_id": teams.astype("int64"), "rating": ratings})


def team_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: games, mean margin and least-squares rating."""
    scored = games.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    pairs = scored.groupBy("season", "home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).cast("double").alias("games"),
        F.sum(F.col("home_score") - F.col("away_score")).cast("double").alias("margin"))
    ratings = pairs.groupBy("season").applyInPandas(_solve_season, RATING_SCHEMA)
    per_team = team_games(scored).groupBy("season", "team_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.avg((F.col("scored") - F.col("allowed")).cast("double")).alias("average_margin"))
    return per_team.join(ratings, ["season", "team_id"], "left").select(
        "season", "team_id", "games", "average_margin", "rating")
