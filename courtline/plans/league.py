"""Building the six league tables from landed feeds.

:func:`build_league` declares the whole import as DataFrames: games,
version choice, unified box scores, the numbered played rows, players,
metrics, teams and injuries. What feeds several tables is stored once as
Parquet in the shared work folder. The box-score feeds are freed of other games
and versions before they are shuffled.

:func:`league_tables` stages a full build (every season) as Parquet under
the work folder, keyed by the landing folder's file fingerprint, so that
the reports of one session read the tables instead of re-importing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from pathlib import Path
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import box_scores, games as games_ops, injuries, metrics, players, teams
from courtline.session import scratch_path, stored, work_dir
from courtline.sources.feeds import Feeds
from courtline.sources import fs


@dataclass
class League:
    """The six league tables plus the intermediates other jobs read."""

    teams: DataFrame
    players: DataFrame
    games: DataFrame
    player_game_stats: DataFrame
    injuries: DataFrame
    advanced_player_metrics: DataFrame
    lines: DataFrame | None = None
    versions: DataFrame | None = None
    matched: DataFrame | None = None
    unified: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.LEAGUE_TABLES}


def build_games(feeds: Feeds, seasons: Iterable[str] | None) -> DataFrame:
    return games_ops.import_games(feeds.game_log, seasons)


def _near_version(feeds: Feeds, kind: str, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newer and the older feed of one kind, each without most rows of
    games that take the other version or are not imported."""
    return tuple(
        box_scores.near_games(feeds.table(f"{kind}_{version.lower()}"), schemas.GAME_ID_COLUMN[f"{kind}_{version.lower()}"],
                              versions.where(F.col("version") == version)) for version in ("V3", "V2"))


def build_league(feeds: Feeds, seasons: Iterable[str] | None = games_ops.DEFAULT_SEASONS,
                 include_injuries: bool = True, player_details: bool = False,
                 games: DataFrame | None = None, folder: str | None = None) -> League:
    """The six candidate tables for the chosen seasons (``None`` = all).

    ``games`` overrides the game selection (for example the newest few). It is
    read several times, so pass it stored. What several tables are made from is
    stored under ``folder`` by its name in STORED, or else in the work folder.
    """
    folder = folder or scratch_path(feeds.spark, "league-parts")
    keep = lambda name, df: stored(df, f"{folder}/{name}")
    games_df = keep("games", build_games(feeds, seasons)) if games is None else games
    versions = keep("versions", box_scores.select_box_scores(games_df, feeds.box_trad_v3, feeds.box_trad_v2, feeds.box_adv_v3))
    unified = keep("unified", box_scores.unify_box_scores(versions, *_near_version(feeds, "box_trad", versions)))
    lines = keep("lines", box_scores.played_lines(unified, games_df))
    if player_details:
        players_df = players.import_players_with_profiles(lines, feeds.player_profile)
    else:
        players_df = players.import_players(lines)
    players_df = keep("players", players_df)
    matched = keep("matched", box_scores.match_advanced_rows(lines, versions, *_near_version(feeds, "box_adv", versions)))
    metrics_df = metrics.import_advanced_metrics(matched)
    if include_injuries:
        injuries_df = injuries.import_injuries(injuries.type_injury_rows(feeds.injury_reports), players_df)
    else:
        injuries_df = feeds.spark.createDataFrame([], schemas.INJURIES)
    return League(
        teams=teams.import_teams(feeds.team_feed, feeds.division_lookup),
        players=players_df,
        games=games_df,
        player_game_stats=box_scores.player_game_stats(lines),
        injuries=injuries_df,
        advanced_player_metrics=metrics_df,
        lines=lines,
        versions=versions,
        matched=matched,
        unified=unified,
    )


def _code_version() -> str:
    """A digest of this package's source, so staged tables built by other
    code are never reused."""
    digest = hashlib.sha256()
    package = Path(__file__).resolve().parents[1]
    for path in sorted(package.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(path.relative_to(package).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


def _fingerprint(spark: SparkSession, root: str, extra: dict) -> str:
    listing = fs.tree(spark, root)
    payload = json.dumps({"root": root, "files": listing, "code": _code_version(), **extra}, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]


#: Tables that the build itself stores, and those that are written after it.
#: The fact table is some columns of the played rows, so it takes no files.
STORED = ("players", "games", "lines", "matched", "versions", "unified")
STAGED = ("teams", "injuries", "advanced_player_metrics", *STORED)


def league_tables(spark: SparkSession, root: str, seasons: Iterable[str] | None = None) -> League:
    """The league tables of the landing folder ``root`` (every season by
    default), built once per work folder.

    The first call imports and stages them as Parquet; later calls read
    the staged tables. The staging key covers the names, sizes and
    modification times of the landed files and the seasons, so a new
    landing re-imports.
    """
    chosen = None if seasons is None else sorted(set(seasons))
    key = _fingerprint(spark, root, {"what": "league", "seasons": chosen, "version": 1})
    pointer = f"{work_dir(spark)}/staged-league/{key}.current"
    base = fs.read_text(spark, pointer)
    if not base:
        # Each build writes its own folder and then names it in the pointer,
        # so two concurrent builds never write into the same files.
        base = f"{work_dir(spark)}/staged-league/{key}-{uuid.uuid4().hex[:12]}"
        league = build_league(Feeds(spark, root), seasons=chosen, folder=base)
        for name in STAGED:
            if name not in STORED:
                getattr(league, name).write.parquet(f"{base}/{name}")
        if not fs.write_new(spark, pointer, base):
            base = fs.read_text(spark, pointer)
    frames = {name: spark.read.parquet(f"{base.strip()}/{name}") for name in STAGED}
    return League(player_game_stats=box_scores.player_game_stats(frames["lines"]), **frames)


def season_values(feeds: Feeds) -> list[str]:
    """The seasons present in the game log, for driving per-season jobs.

    One row per season is all that reaches the driver.
    """
    return sorted(r.season for r in games_ops.all_seasons(feeds.game_log).collect())


def league_tables_sql(seasons: Iterable[str] | None = None, newest_games: int | None = None,
                      include_injuries: bool = True) -> str:
    """DuckDB statement prefix defining the league tables from the raw
    feeds (registered as views under their names), for checking results.
    ``newest_games`` keeps only that many newest paired games."""
    text = (Path(__file__).with_name("league_tables.sql")).read_text()
    if seasons is None:
        flt = "TRUE"
    else:
        flt = "season IN (" + ", ".join("'" + s.replace("'", "''") + "'" for s in sorted(set(seasons))) + ")"
    games = "TRUE" if newest_games is None else (
        "game_id IN (SELECT game_id FROM paired_games ORDER BY game_date DESC NULLS LAST, game_id "
        f"LIMIT {int(newest_games)})")
    return (text.replace("{season_filter}", flt).replace("{games_filter}", games)
            .replace("{injuries_filter}", "TRUE" if include_injuries else "FALSE"))
