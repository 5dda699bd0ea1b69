"""Home-win model: team form before each game, logistic regression trained
on earlier seasons, scored on the latest season.

Form features use only games with an earlier date: window frames over
each team's days end one day before the game (``rangeBetween(.., -1)``
on the day number), so nothing from the game itself or later leaks in.
Training is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.analytics import team_games

# Pseudo-games that pull a short record toward an even one.
PRIOR_GAMES = 5.0
# Pseudo-games that pull a team's long-run margin toward zero.
HISTORY_PRIOR_GAMES = 10.0

FEATURES = ["home_form", "away_form", "home_margin", "away_margin", "home_history", "away_history",
            "form_diff", "margin_diff", "history_diff"]


def team_form(games: DataFrame) -> DataFrame:
    """Per team and game, from the team's games on strictly earlier dates:
    smoothed win share and mean margin within the season, and a shrunk
    mean margin over all earlier seasons too (team strength carries over).

    Team games are first summed per team and day, so the running windows
    hold one row per team and calendar day: bounded by the calendar, not by
    how many games the data holds. A game without a date counts for no other game
    and starts from the priors.
    """
    tg = team_games(games).withColumn("day", F.unix_date("game_date"))
    daily = tg.where("day is not null").groupBy("team_id", "season", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("won").cast("double")).alias("w"),
        F.sum((F.col("scored") - F.col("allowed")).cast("double")).alias("m"))
    season_prior = (Window.partitionBy("team_id", "season").orderBy("day")
                    .rangeBetween(Window.unboundedPreceding, -1))
    all_prior = Window.partitionBy("team_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    running = daily.select(
        "team_id", "season", "day",
        F.coalesce(F.sum("n").over(season_prior), F.lit(0)).alias("played"),
        F.coalesce(F.sum("w").over(season_prior), F.lit(0.0)).alias("wins"),
        F.coalesce(F.sum("m").over(season_prior), F.lit(0.0)).alias("margin"),
        F.coalesce(F.sum("n").over(all_prior), F.lit(0)).alias("history_games"),
        F.coalesce(F.sum("m").over(all_prior), F.lit(0.0)).alias("history_margin"),
    )
    return tg.join(running, ["team_id", "season", "day"], "left").na.fill(
        0, ["played", "wins", "margin", "history_games", "history_margin"]).select(
        "game_id", "team_id", "is_home",
        ((F.col("wins") + PRIOR_GAMES / 2) / (F.col("played") + PRIOR_GAMES)).alias("form"),
        (F.col("margin") / (F.col("played") + PRIOR_GAMES)).alias("margin"),
        (F.col("history_margin") / (F.col("history_games") + HISTORY_PRIOR_GAMES)).alias("history"),
    )


def game_features(games: DataFrame) -> DataFrame:
    scored = games.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    form = team_form(scored)
    home = form.filter(F.col("is_home")).select("game_id", F.col("form").alias("home_form"),
                                                F.col("margin").alias("home_margin"),
                                                F.col("history").alias("home_history"))
    away = form.filter(~F.col("is_home")).select("game_id", F.col("form").alias("away_form"),
                                                 F.col("margin").alias("away_margin"),
                                                 F.col("history").alias("away_history"))
    return (scored.select("game_id", "season", (F.col("home_score") > F.col("away_score")).alias("home_win"))
            .join(home, "game_id").join(away, "game_id")
            .withColumn("form_diff", F.col("home_form") - F.col("away_form"))
            .withColumn("margin_diff", F.col("home_margin") - F.col("away_margin"))
            .withColumn("history_diff", F.col("home_history") - F.col("away_history")))


def game_outcome_model(games: DataFrame, reg_param: float = 0.05) -> DataFrame:
    """Home-win probability for every scored game of the latest season,
    from a model trained on the earlier seasons. Without earlier seasons
    every game has even odds."""
    scored = games.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    first, latest = scored.agg(F.min("season"), F.max("season")).first()
    if first == latest:
        return scored.filter(F.col("season") == F.lit(latest)).select(
            "game_id", (F.col("home_score") > F.col("away_score")).alias("home_win"),
            F.lit(0.5).alias("home_win_probability"))
    feats = game_features(games)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        feats.withColumn("label", F.col("home_win").cast("double")))
    train = assembled.filter(F.col("season") < latest)
    test = assembled.filter(F.col("season") == latest)
    model = LogisticRegression(regParam=reg_param, maxIter=100).fit(train)
    return model.transform(test).select(
        "game_id", "home_win", vector_to_array("probability")[1].alias("home_win_probability"))
