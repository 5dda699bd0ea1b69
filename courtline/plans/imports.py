"""Whole imports: build the six tables from landed feeds, gate them on the
integrity checks, and publish them together.

- :func:`feed_import`: chosen seasons, one publish.
- :func:`sample_api_import`: the newest few games of one season.
- :func:`history_backfill`: every season published on its own, resumable:
  a season whose result file exists is skipped on restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtline import schemas
from courtline.functions.text import game_key
from courtline.operators import games as games_ops
from courtline.operators.box_scores import FEED_NAMES
from courtline.plans.league import build_league, season_values
from courtline.plans.storage import gate_and_publish
from courtline.session import scratch_path, stored
from courtline.sources import fs
from courtline.sources.feeds import Feeds

#: Seasons whose tables :func:`history_backfill` builds side by side.
SEASONS_AT_ONCE = 4
RESULT_SCHEMA = "table_name string, candidate_rows bigint, violations bigint, published boolean"


class NoGamesFound(ValueError):
    """The chosen seasons hold no valid game; nothing was published."""


def _require_games(games: DataFrame, what: str) -> DataFrame:
    """``games``, paired once and kept for the import."""
    games = stored(games)
    if games.isEmpty():
        raise NoGamesFound(f"no valid game found for {what}")
    return games


def split_by_season(feeds: Feeds, folder: str) -> Callable[[str], Feeds]:
    """Write the box-score feeds once to ``folder``, split by their games'
    seasons, and return what gives the feeds of one season."""
    seasons = feeds.game_log.select(game_key(F.col("GAME_ID")).alias("__game"), F.col("season").alias("__season")) \
        .where("__season is not null").distinct()
    for name in FEED_NAMES:
        feeds.table(name).withColumn("__game", game_key(F.col(schemas.GAME_ID_COLUMN[name]))).join(seasons, "__game") \
            .repartitionByRange("__season", "__game", "row_seq").drop("__game") \
            .write.partitionBy("__season").parquet(f"{folder}/{name}")

    def of_season(season: str) -> Feeds:
        frames = {name: feeds.table(name) for name in schemas.FEEDS}
        for name in FEED_NAMES:
            schema = StructType([*schemas.FEEDS[name].fields, StructField("__season", StringType())])
            frames[name] = feeds.spark.read.schema(schema).parquet(f"{folder}/{name}") \
                .where(F.col("__season") == season).drop("__season")
        return Feeds.of_frames(feeds.spark, frames)

    return of_season


def feed_import(feeds: Feeds, target: str, staging: str,
                seasons: Iterable[str] | None = games_ops.DEFAULT_SEASONS,
                include_injuries: bool = True, player_details: bool = False) -> DataFrame:
    """Import, check and publish the six tables for ``seasons``."""
    games = games_ops.import_games(feeds.game_log, seasons)
    games = _require_games(games, f"seasons {seasons}")
    league = build_league(feeds, seasons, include_injuries, player_details, games=games)
    rows = gate_and_publish(league.tables(), target, staging)
    return feeds.spark.createDataFrame(rows, RESULT_SCHEMA)


def sample_api_import(feeds: Feeds, target: str, staging: str, season: str = "2023-24",
                      max_games: int = 5, include_injuries: bool = False,
                      fetch_player_details: bool = False) -> DataFrame:
    """The newest ``max_games`` games of one season with their box scores,
    players and metrics, checked and published as six tables."""
    games = games_ops.latest_games(games_ops.import_games(feeds.game_log, [season]), max_games)
    games = _require_games(games, f"season {season}")
    league = build_league(feeds, [season], include_injuries, fetch_player_details, games=games)
    rows = gate_and_publish(league.tables(), target, staging)
    return feeds.spark.createDataFrame(rows, RESULT_SCHEMA)


def history_backfill(feeds: Feeds, target: str, staging: str) -> DataFrame:
    """Import every season separately under ``target/season=<s>``.

    Each season is gated and published on its own; a failed season leaves
    the others published. Results are kept per season next to the tables,
    so a restart skips seasons already published and reports them as before;
    a refused season is tried again.

    Much of a season's import is many short jobs, so the tables of
    SEASONS_AT_ONCE seasons are built side by side. They are checked and
    published in order.
    """
    spark = feeds.spark
    done = lambda season: f"{target}/season={season}/_RESULT"
    seasons, imported = season_values(feeds), {}
    with ThreadPoolExecutor(SEASONS_AT_ONCE) as pool:
        waiting = [s for s in seasons if not fs.exists(spark, done(s))]
        games = dict(zip(waiting, pool.map(lambda s: stored(games_ops.import_games(feeds.game_log, [s])), waiting)))
        waiting = [s for s in waiting if not games[s].isEmpty()]
        of_season = split_by_season(feeds, scratch_path(spark, "season-feeds")) if waiting else None
        leagues = pool.map(lambda s: build_league(of_season(s), [s], True, False, games=games[s]), waiting)
        for season, league in zip(waiting, leagues):
            rows = gate_and_publish(league.tables(), f"{target}/season={season}", f"{staging}/season={season}")
            if all(published for *_, published in rows):  # else tried again next time
                fs.write_new(spark, done(season), "\n".join(f"{n},{r},{v},{p}" for n, r, v, p in rows))
            imported[season] = rows
    results = []
    for season in seasons:
        rows = imported.get(season)
        if rows is None:
            lines = [line.split(",") for line in (fs.read_text(spark, done(season)) or "").splitlines()]
            rows = [(n, int(r), int(v), p == "True") for n, r, v, p in lines]
        results += [(season, *row) for row in rows]
    return spark.createDataFrame(
        results, "season string, table_name string, candidate_rows bigint, violations bigint, published boolean")

