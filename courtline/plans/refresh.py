"""Keeping all six published tables up to date as feed rows land.

A run takes the rows landed since the last one. Games that they touch are
recomputed from their own landed rows and replaced whole in three stored
results: games, played rows and matched advanced rows. The six tables then
come from those results, never from the old feeds, are checked as a whole,
and are published together. Rows that break a rule wait in quarantine until
later rows mend them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import box_scores, games as games_ops, injuries, metrics, players, teams
from courtline.plans import quarantine, storage
from courtline.plans.incremental import GAME_FEEDS, newly_landed
from courtline.plans.upsert import RUN, GameChangeLog
from courtline.session import scratch_path, stored
from courtline.sources import fs
from courtline.sources.feeds import Feeds

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
LINES = T.StructType([T.StructField(n, t) for n, t in [
    ("game_id", _L), ("row_seq", _L), ("team_id", _L), ("player_id", _L), ("first_name", _S), ("last_name", _S),
    ("position", _S), ("minutes_played", _D), *((c, _L) for c in schemas.COUNTERS), ("game_date", T.DateType()), ("season", _S)]])
MATCHED = T.StructType([T.StructField(n, t) for n, t in [
    ("game_id", _L), ("row_seq", _L), ("player_id", _L), *((m, _D) for m in schemas.METRICS), ("season", _S)]])

#: What names a row from one run to the next, and the numbers that don't.
STABLE_KEYS = {"teams": ("team_id",), "players": ("player_id",), "games": ("game_id",),
               "player_game_stats": ("game_id", "player_id"), "injuries": ("injury_id",),
               "advanced_player_metrics": ("player_id", "season")}
RUN_NUMBERS = ("stat_id", "metric_id")


def changed_rows(before: DataFrame | None, after: DataFrame, table: str) -> tuple[int, int, int]:
    """How many rows were added, replaced and withdrawn."""
    keys = STABLE_KEYS[table]
    content = F.xxhash64(*(c for c in after.columns if c not in RUN_NUMBERS))
    sides = after.select(*keys, content.alias("new"), F.lit(None).cast("bigint").alias("old"))
    if before is not None:
        sides = sides.unionByName(before.select(*keys, F.lit(None).cast("bigint").alias("new"), content.alias("old")))
    row = sides.groupBy(*keys).agg(F.max("new").alias("new"), F.max("old").alias("old")).agg(
        F.count_if(F.col("old").isNull()), F.count_if(F.col("new") != F.col("old")), F.count_if(F.col("new").isNull())).first()
    return tuple(row)


class LeagueRefresh:
    """The published tables under ``root``, what they are built from, and the
    latest landing taken."""

    def __init__(self, spark: SparkSession, root: str, seasons: Iterable[str] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.seasons = None if seasons is None else tuple(seasons)
        self.log = GameChangeLog(spark, f"{self.root}/store")
        self.target = f"{self.root}/league"

    def _state(self) -> dict:
        name = fs.latest_child(self.spark, f"{self.root}/_state")
        text = fs.read_text(self.spark, f"{self.root}/_state/{name}") if name else None
        return json.loads(text) if text else {"run": 0, "mark": None}

    def _results(self, subset: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Games, played rows and matched advanced rows of the touched games.
        A row is known by its game and place in the feed. What several results
        are made from is stored once."""
        games = stored(games_ops.import_games(subset["game_log"], self.seasons))
        versions = stored(box_scores.select_box_scores(games, subset["box_trad_v3"], subset["box_trad_v2"], subset["box_adv_v3"]))
        unified = box_scores.unify_box_scores(versions, subset["box_trad_v3"], subset["box_trad_v2"])
        lines = stored(box_scores.played_lines(unified, games, numbered=False))
        matched = box_scores.match_advanced_rows(lines.withColumn("stat_id", F.col("row_seq")), versions,
                                                 subset["box_adv_v3"], subset["box_adv_v2"])
        return {"games": games, "lines": lines.select(*LINES.fieldNames()),
                "matched": matched.withColumnRenamed("stat_id", "row_seq").select(*MATCHED.fieldNames())}

    def _land_injuries(self, rows: DataFrame, run: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/store/injuries/{RUN}={run}")

    def _tables(self, feeds: Feeds, run: int) -> dict[str, DataFrame]:
        current = lambda schema, name: self.log.current(schema, name, upto_run=run)
        lines = box_scores.number_lines(current(LINES, "lines"))
        matched = current(MATCHED, "matched").join(lines.select("stat_id", "game_id", "row_seq"), ["game_id", "row_seq"])
        known = players.import_players(lines)
        reports = self.spark.read.schema(T.StructType([*schemas.INJURY_REPORTS.fields, T.StructField(RUN, _L)])) \
            .parquet(f"{self.root}/store/injuries").where(F.col(RUN) <= run).drop(RUN)
        return {
            "teams": teams.import_teams(feeds.team_feed, feeds.division_lookup),
            "players": known,
            "games": current(schemas.GAMES, "games"),
            "player_game_stats": box_scores.player_game_stats(lines),
            "injuries": injuries.import_injuries(injuries.type_injury_rows(reports), known),
            "advanced_player_metrics": metrics.import_advanced_metrics(matched),
        }

    def run(self, feeds: Feeds, until: int | None = None) -> list[tuple[str, int, int, int]]:
        """Take the rows landed since the last run, up to ``until``
        (microseconds since the epoch) when given, and publish. Returns how many
        rows of each table were added, replaced and withdrawn; nothing when
        nothing has landed.

        The run counts once its state is written. One that was stopped before
        is done again and replaces its own output.
        """
        state = self._state()
        run = state["run"] + 1
        batches, mark = newly_landed(feeds, (*GAME_FEEDS, "injury_reports"), state["mark"], until)
        if mark is None:
            return []
        before = storage.read_published(self.spark, self.target) or {}
        self._land_injuries(batches.pop("injury_reports"), run)
        self.log.apply(run, batches, self._results, GAME_FEEDS)
        quarantine.publish_sound_rows(self._tables(feeds, run), self.target, scratch_path(self.spark, "judged-league"))
        after = self.tables()
        changes = [(name, *changed_rows(before.get(name), after[name], name)) for name in after]
        fs.write_new(self.spark, f"{self.root}/_state/run-{run:09d}.json", json.dumps({"run": run, "mark": mark}))
        return changes

    def tables(self) -> dict[str, DataFrame]:
        """The six tables as last published."""
        return storage.read_published(self.spark, self.target)

    def held(self) -> dict[str, DataFrame]:
        """The rows in quarantine, with the rules that they break."""
        return storage.read_held(self.spark, self.target)
