"""Incremental import of the fact table, run after run.

Each run takes the feed rows landed after the previous run's high-water
mark (and up to an optional bound), recomputes every game those rows touch
from all rows landed so far, and replaces those games whole in the stored
table (:class:`courtline.plans.upsert.GameChangeLog`). The mark is stored
only after the run's changes are written, so a stopped run is simply
repeated, replacing its own partial output.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import box_scores, games as games_ops
from courtline.plans.upsert import GameChangeLog
from courtline.sources import fs
from courtline.sources.feeds import Feeds

GAME_FEEDS = ("game_log", "box_trad_v3", "box_trad_v2", "box_adv_v3", "box_adv_v2")

FACT_SCHEMA = T.StructType([f for f in schemas.PLAYER_GAME_STATS.fields if f.name != "stat_id"])


def player_lines_for(subset: dict[str, DataFrame], seasons: Iterable[str] | None) -> DataFrame:
    """Played rows (no ``stat_id``) of the games in ``subset``."""
    games = games_ops.import_games(subset["game_log"], seasons)
    versions = box_scores.select_box_scores(games, subset["box_trad_v3"], subset["box_trad_v2"],
                                            subset["box_adv_v3"])
    unified = box_scores.unify_box_scores(versions, subset["box_trad_v3"], subset["box_trad_v2"])
    return box_scores.played_lines(unified, games, numbered=False)


def rejects_for(subset: dict[str, DataFrame], seasons: Iterable[str] | None) -> DataFrame:
    games = games_ops.import_games(subset["game_log"], seasons)
    versions = box_scores.select_box_scores(games, subset["box_trad_v3"], subset["box_trad_v2"],
                                            subset["box_adv_v3"])
    unified = box_scores.unify_box_scores(versions, subset["box_trad_v3"], subset["box_trad_v2"])
    return box_scores.box_score_rejects(unified)


def newly_landed(feeds: Feeds, names: Iterable[str], mark: int | None,
                 until: int | None) -> tuple[dict[str, DataFrame], int | None]:
    """The rows of some feeds landed after ``mark`` and up to ``until``, and
    the latest landing time among them (None if there are none). Times are
    microseconds since the epoch."""
    batches, latest = {}, []
    for name in names:
        rows = feeds.table(name)
        if mark is not None:
            rows = rows.filter(F.col("landed_at") > F.timestamp_micros(F.lit(mark)))
        if until is not None:
            rows = rows.filter(F.col("landed_at") <= F.timestamp_micros(F.lit(until)))
        batches[name] = rows
        latest.append(rows.agg(F.max(F.unix_micros("landed_at"))).first()[0])
    return batches, max((int(m) for m in latest if m is not None), default=None)


class IncrementalImport:
    """The stored fact table under ``root`` and its high-water mark."""

    def __init__(self, spark: SparkSession, root: str, seasons: Iterable[str] | None = games_ops.DEFAULT_SEASONS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seasons = None if seasons is None else tuple(seasons)
        self.log = GameChangeLog(spark, self.root)

    def _state(self) -> dict:
        name = fs.latest_child(self.spark, f"{self.root}/_state")
        text = fs.read_text(self.spark, f"{self.root}/_state/{name}") if name else None
        return json.loads(text) if text else {"run": 0, "mark": None}

    def run(self, feeds: Feeds, until: int | None = None) -> int:
        """One run: take rows landed after the mark, up to ``until``
        (microseconds since the epoch) when given. Returns the run number,
        or 0 when nothing new had landed."""
        state = self._state()
        run_no = state["run"] + 1
        batches, mark = newly_landed(feeds, GAME_FEEDS, state["mark"], until)
        if mark is None:
            return 0
        self.log.apply(run_no, batches,
                       lambda subset: {"changes": player_lines_for(subset, self.seasons)
                                       .select(*FACT_SCHEMA.fieldNames())},
                       GAME_FEEDS)
        fs.write_new(self.spark, f"{self.root}/_state/run-{run_no:09d}.json",
                     json.dumps({"run": run_no, "mark": mark}))
        return run_no

    def table(self) -> DataFrame:
        """The stored fact table as of the last completed run."""
        return self.log.current(FACT_SCHEMA)


def landing_cuts(feeds: Feeds, pieces: int = 3) -> list[int]:
    """Landing times (microseconds since the epoch) that split the game
    log's landings into ``pieces`` runs of about equal size, for replaying a
    history run by run. Only ``pieces - 1`` values reach the driver."""
    qs = [i / pieces for i in range(1, pieces)]
    micros = feeds.table("game_log").select(
        F.percentile_approx(F.unix_micros("landed_at"), qs, 1000).alias("q")).first()[0] or []
    return sorted({int(m) for m in micros})
