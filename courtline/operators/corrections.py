"""Figures that changed when a game's box score landed again."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions.text import counter_value, game_key, metric_value
from courtline.operators.box_scores import COUNTER_SOURCES, FEED_NAMES, METRIC_SOURCES


def _figures(feed: str) -> dict[str, Column]:
    sources, value = (METRIC_SOURCES, metric_value) if "adv" in feed else (COUNTER_SOURCES, counter_value)
    return {name: value(F.col(columns[feed.endswith("v2")])).cast("double") for name, columns in sources.items()}


def _corrections(feed: str, rows: DataFrame) -> DataFrame:
    figures = _figures(feed)
    player = "PLAYER_ID" if feed.endswith("v2") else "personId"
    keyed = rows.withColumn("game_id", game_key(F.col(schemas.GAME_ID_COLUMN[feed]))).where("game_id is not null")
    by_game = Window.partitionBy("game_id").orderBy("landed_at")
    landings = keyed.select("game_id", "landed_at").distinct().select(
        "game_id", "landed_at", F.lag("landed_at").over(by_game).alias("before"), F.lead("landed_at").over(by_game).alias("after"))
    values = F.array(*(v.alias(name) for name, v in figures.items()))
    lines = keyed.where(F.col(player).isNotNull()).groupBy("game_id", "landed_at", F.col(player).alias("player_id")).agg(
        F.max_by(values, "row_seq").alias("figures")).join(landings, ["game_id", "landed_at"])
    # each landing's rows stand once for itself and once for the next one to be compared with
    new = lines.where("before is not null").select("game_id", "landed_at", "player_id", F.col("figures").alias("new"))
    old = lines.where("after is not null").select("game_id", F.col("after").alias("landed_at"), "player_id", F.col("figures").alias("old"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy("game_id", "landed_at", "player_id").agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    names = F.array(*(F.lit(name) for name in figures))
    pairs = F.transform(names, lambda name, i: F.struct(name.alias("figure"), F.get("old", i).alias("old_value"),
                                                        F.get("new", i).alias("new_value")))
    return both.select(F.lit(feed).alias("feed"), "game_id", "landed_at", "player_id", F.inline(pairs)) \
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def box_score_corrections(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every figure of a player that differs between one landing of a game and
    the next, in each box-score feed. A player whom only one of the two holds
    gives a row for every figure, with NULL for the other. Of several rows of a
    player in a landing the last one counts."""
    parts = [_corrections(name, feeds[name]) for name in FEED_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
