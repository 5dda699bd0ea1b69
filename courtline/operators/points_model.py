"""A forecast of each player's points from form before the game.

Every feature is a mean over earlier days: sums per player and day, or per team
and day, are added up by windows that end the day before. Short records are
pulled towards a broader mean. A linear regression, trained on all seasons but
the latest, weighs them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtline.session import stored

#: Pseudo-games at the broader mean that each mean starts from.
CAREER_PRIOR, SEASON_PRIOR, RECENT_PRIOR, OPPONENT_PRIOR = 3.0, 5.0, 4.0, 10.0
RECENT_DAYS = 21
FEATURES = ["career", "season_form", "recent", "allowed", "home"]


def _before(keys: list[str], days: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if days is None else -days
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(start, -1)


def _pulled(total: Column, n: Column, prior: Column, weight: float) -> Column:
    return (F.coalesce(total, F.lit(0.0)) + weight * prior) / (F.coalesce(n, F.lit(0)) + weight)


def _form(rows: DataFrame, usual: float) -> DataFrame:
    """``rows`` of the player game log with the features. ``usual`` stands in
    where nothing is known yet, and for rows without a date."""
    rows = rows.withColumn("day", F.unix_date("game_date"))
    dated = rows.where("day is not null")
    daily = dated.groupBy("player_id", "season", "day").agg(F.count("*").alias("n"), F.sum("points").cast("double").alias("p"))
    windows = {"career": _before(["player_id"]), "season": _before(["player_id", "season"]),
               "recent": _before(["player_id"], RECENT_DAYS)}
    sums = [F.sum(c).over(w).alias(f"{c}_{name}") for name, w in windows.items() for c in ("n", "p")]
    player = daily.select("player_id", "season", "day", *sums)
    against = dated.groupBy(F.col("opponent_team_id").alias("opponent"), "day").agg(
        F.count("*").alias("n"), F.sum("points").cast("double").alias("p"))
    against = against.select("opponent", "day", *(F.sum(c).over(_before(["opponent"])).alias(f"{c}_against") for c in ("n", "p")))
    joined = rows.join(player, ["player_id", "season", "day"], "left").join(
        against.withColumnRenamed("opponent", "opponent_team_id"), ["opponent_team_id", "day"], "left")
    return joined.withColumn("career", _pulled(F.col("p_career"), F.col("n_career"), F.lit(usual), CAREER_PRIOR)) \
        .withColumn("season_form", _pulled(F.col("p_season"), F.col("n_season"), F.col("career"), SEASON_PRIOR)) \
        .withColumn("recent", _pulled(F.col("p_recent"), F.col("n_recent"), F.col("season_form"), RECENT_PRIOR)) \
        .withColumn("allowed", _pulled(F.col("p_against"), F.col("n_against"), F.lit(usual), OPPONENT_PRIOR)) \
        .withColumn("home", F.coalesce(F.col("is_home").cast("double"), F.lit(0.5)))


def player_points_forecast(log: DataFrame) -> DataFrame:
    """A forecast for every row of the latest season in the player game log.
    Without an earlier season it is the player's own form so far.

    The log and the features are read several times, so both are stored."""
    log = stored(log.select("stat_id", "game_id", "player_id", "season", "game_date", "opponent_team_id", "is_home", "points"))
    latest = log.agg(F.max("season")).first()[0]
    earlier = log.where(F.col("season") < F.lit(latest))
    usual = earlier.agg(F.avg("points")).first()[0]
    rows = stored(_form(log, usual or 0.0).withColumn("label", F.coalesce("points", F.lit(0)).cast("double"))
                  .select("stat_id", "game_id", "player_id", "season", "points", "label", *FEATURES))
    test = rows.where(F.col("season") == F.lit(latest))
    if usual is None:
        predicted = test.withColumn("prediction", F.col("recent"))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = LinearRegression(regParam=0.01, elasticNetParam=0.0).fit(assembler.transform(rows.where(F.col("season") < F.lit(latest))))
        predicted = model.transform(assembler.transform(test))
    return predicted.select("stat_id", "game_id", "player_id", "points", F.col("prediction").alias("predicted_points"))
