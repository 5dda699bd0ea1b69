"""Runnable jobs: each takes a session and a landing folder and returns the
job's result as a DataFrame.

The landing folder holds one Parquet file or folder per feed (see
:mod:`courtline.sources.feeds`). Reports over the league tables also
take a folder that :func:`feed_import` published to. Given a landing folder,
they read the full import (every season), staged once per work folder by
:func:`courtline.plans.league.league_tables`. Import and check jobs use the
default season ``2023-24`` unless called with other seasons.

Jobs that write return what they wrote. Publishing jobs, incremental imports
and streams take the folder ``out``; called again with the same one, they go
on where they stopped. Without it they write to a fresh folder of the shared
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.text import with_minutes
from courtline.operators import (
    absences,
    analytics,
    box_scores,
    checks,
    corrections,
    games as games_ops,
    injuries,
    outcome_model,
    players,
    points_model,
    ratings,
    reports,
    standings,
    stats,
    teams,
)
from courtline.plans import imports, quarantine, storage
from courtline.plans.incremental import IncrementalImport, landing_cuts
from courtline.plans.league import League, build_league, league_tables
from courtline.plans.refresh import LeagueRefresh
from courtline.session import scratch_path, stored
from courtline.sources.feeds import Feeds
from courtline.streaming import jobs as streams

DEFAULT_SEASONS = games_ops.DEFAULT_SEASONS


def _feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(spark, root)


# ------------------------------------------------------------ feed cleaning

def season_game_log(spark: SparkSession, root: str, seasons: Iterable[str] | None = DEFAULT_SEASONS) -> DataFrame:
    return games_ops.season_game_log(_feeds(spark, root).game_log, seasons)


def import_games(spark: SparkSession, root: str, seasons: Iterable[str] | None = DEFAULT_SEASONS) -> DataFrame:
    return games_ops.import_games(_feeds(spark, root).game_log, seasons)


def unpaired_game_groups(spark: SparkSession, root: str) -> DataFrame:
    return games_ops.unpaired_game_groups(_feeds(spark, root).game_log, DEFAULT_SEASONS)


def latest_games(spark: SparkSession, root: str, most: int = 5) -> DataFrame:
    return games_ops.latest_games(import_games(spark, root), most)


def import_teams(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return teams.import_teams(f.team_feed, f.division_lookup)


def select_box_scores(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return box_scores.select_box_scores(import_games(spark, root), f.box_trad_v3, f.box_trad_v2, f.box_adv_v3)


def unify_box_scores(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return box_scores.unify_box_scores(select_box_scores(spark, root), f.box_trad_v3, f.box_trad_v2)


def normalize_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct playing-time text of both layouts, as minutes."""
    f = _feeds(spark, root)
    texts = f.box_trad_v3.select(F.col("minutes").alias("minutes_text")).unionByName(
        f.box_trad_v2.select(F.col("MIN").alias("minutes_text"))).distinct()
    return with_minutes(texts, "minutes_text", "minutes_played")


def split_player_names(spark: SparkSession, root: str) -> DataFrame:
    return players.split_player_names(_feeds(spark, root).box_trad_v2)


def clean_player_profiles(spark: SparkSession, root: str) -> DataFrame:
    return players.clean_player_profiles(_feeds(spark, root).player_profile)


def _candidates(spark: SparkSession, root: str):
    return league_tables(spark, root, DEFAULT_SEASONS)


def import_player_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).player_game_stats


def import_players(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).players


def import_players_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    return players.import_players_with_profiles(_candidates(spark, root).lines, _feeds(spark, root).player_profile)


def match_advanced_rows(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).matched.drop("season")


def import_advanced_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).advanced_player_metrics


def injury_csv_load(spark: SparkSession, root: str) -> DataFrame:
    return injuries.type_injury_rows(_feeds(spark, root).injury_reports)


def import_injuries(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(spark, root).injuries


def injury_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected injury values to a quarantine table and return it."""
    out = scratch_path(spark, "quarantine-injuries")
    injuries.injury_file_rejects(_feeds(spark, root).injury_reports).write.parquet(out)
    return spark.read.parquet(out)


def box_score_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected box-score rows to a quarantine table and return it."""
    out = scratch_path(spark, "quarantine-box-scores")
    box_scores.box_score_rejects(_candidates(spark, root).unified).write.parquet(out)
    return spark.read.parquet(out)


def feed_landing_summary(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return box_scores.feed_landing_summary({n: f.table(n) for n in box_scores.FEED_NAMES})


# ------------------------------------------------------------------ checks

def _candidate_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return _candidates(spark, root).tables()


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(_candidate_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(_candidate_tables(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_domain(_candidate_tables(spark, root))


def check_row_rule(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_row_rule(_candidate_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_keys(_candidate_tables(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return checks.integrity_audit(_candidate_tables(spark, root))


# --------------------------------------------------------------- publishing

def feed_import(spark: SparkSession, root: str, out: str | None = None,
                seasons: Iterable[str] | None = DEFAULT_SEASONS, include_injuries: bool = True,
                player_details: bool = False) -> DataFrame:
    """Import the seasons, check them, and publish all six tables to ``out``."""
    return imports.feed_import(_feeds(spark, root), out or scratch_path(spark, "league"),
                               scratch_path(spark, "league-staging"), seasons, include_injuries, player_details)


def quarantine_import(spark: SparkSession, root: str, out: str | None = None, seasons: Iterable[str] | None = None,
                      include_injuries: bool = True, player_details: bool = False) -> DataFrame:
    """Publish every sound row of the seasons (all by default) to ``out``,
    print the three fixed reports from there, and return the rows held back."""
    out = out or scratch_path(spark, "league")
    if include_injuries and not player_details:
        league = league_tables(spark, root, seasons)
    else:
        league = build_league(_feeds(spark, root), seasons, include_injuries, player_details)
    if league.games.isEmpty():
        raise imports.NoGamesFound(f"no valid game found for {seasons or 'any season'}")
    quarantine.publish_sound_rows(league.tables(), out, scratch_path(spark, "judged-league"))
    _print_reports(storage.read_published(spark, out))
    return quarantine.held_rows(storage.read_held(spark, out))


def league_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the six tables under ``out`` up to date. A first call replays the
    landings as two runs of about equal size. Prints what each run changed and
    returns the published and held rows of each table."""
    f = _feeds(spark, root)
    job = LeagueRefresh(spark, out or scratch_path(spark, "refreshed-league"))
    for bound in (*landing_cuts(f, 2), None):
        for table, added, replaced, withdrawn in job.run(f, until=bound):
            print(f"{table}: {added} added, {replaced} replaced, {withdrawn} withdrawn")
    return quarantine.row_counts(job.tables(), job.held())


def sample_api_import(spark: SparkSession, root: str, out: str | None = None, season: str = "2023-24",
                      max_games: int = 5, include_injuries: bool = False, player_details: bool = False) -> DataFrame:
    """Import the newest games of one season, then print the three fixed reports."""
    out = out or scratch_path(spark, "sample-league")
    result = imports.sample_api_import(_feeds(spark, root), out, scratch_path(spark, "sample-staging"), season,
                                       max_games, include_injuries, player_details)
    published = storage.read_published(spark, out)
    if published is not None:
        _print_reports(published)
    return result


def history_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return imports.history_backfill(_feeds(spark, root), out or scratch_path(spark, "history"),
                                    scratch_path(spark, "history-staging"))


def clustered_write(spark: SparkSession, root: str) -> DataFrame:
    return storage.clustered_write(league_tables(spark, root).tables(), scratch_path(spark, "clustered"))


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Store the 2023-24 games, then append the 2024-25 games after all
    checks; prints how many were appended and returns the stored table."""
    f = _feeds(spark, root)
    stored = scratch_path(spark, "games-table")
    storage.write_clustered(games_ops.import_games(f.game_log, ["2023-24"]), "games", stored)
    batch = games_ops.import_games(f.game_log, ["2024-25"])
    table, appended = storage.table_append(stored, batch, "games",
                                           {"teams": teams.import_teams(f.team_feed, f.division_lookup)})
    print(f"appended {appended} games")
    return table


def incremental_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the landings as three incremental runs of about equal size."""
    f = _feeds(spark, root)
    job = IncrementalImport(spark, out or scratch_path(spark, "incremental"), DEFAULT_SEASONS)
    for bound in landing_cuts(f, 3):
        job.run(f, until=bound)
    job.run(f)
    return job.table()


# ------------------------------------------------------------------ reports

def _league(spark: SparkSession, root: str) -> League:
    """The tables published to ``root``, or else those of its landed feeds."""
    published = storage.read_published(spark, root)
    return League(**published) if published else league_tables(spark, root)


def roster(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.roster(lg.players, lg.teams)


def injury_report(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.injury_report(lg.injuries, lg.players, lg.teams)


def game_results(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.game_results(lg.games, lg.teams)


def stat_lines(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.stat_lines(lg.player_game_stats, lg.players, lg.teams)


def team_summary(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.team_summary(lg.player_game_stats, lg.players, lg.teams)


def top_scoring(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.top_scoring(lg.player_game_stats, lg.players, lg.teams, lg.games)


def top_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_points(_league(spark, root).player_game_stats)


def advanced_leaders(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.advanced_leaders(lg.advanced_player_metrics, lg.players, lg.teams)


def offensive_rating_leaders(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.offensive_rating_leaders(lg.advanced_player_metrics, lg.players, lg.teams)


def _print_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    shown = {
        "top_scoring": reports.top_scoring(tables["player_game_stats"], tables["players"], tables["teams"],
                                           tables["games"]),
        "injury_report": reports.injury_report(tables["injuries"], tables["players"], tables["teams"])
        .drop("report_date"),
        "offensive_rating_leaders": reports.offensive_rating_leaders(
            tables["advanced_player_metrics"], tables["players"], tables["teams"]),
    }
    for name, df in shown.items():
        print(f"== {name}")
        df.show(20, truncate=False)
    return shown


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Import the league tables, print the three fixed reports, and return
    each report's row count."""
    shown = _print_reports(_league(spark, root).tables())
    counts = None
    for name, df in shown.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def analysis_notebook(spark: SparkSession, root: str) -> DataFrame:
    """The interactive analysis in one run: roster, reports, statistics and
    a top-five query, each written in full; returns their rows and seconds."""
    lg = _league(spark, root)
    lines = stored(reports.stat_lines(lg.player_game_stats, lg.players, lg.teams))  # three steps read them
    steps = {
        "roster": reports.roster(lg.players, lg.teams),
        "top_scoring": reports.top_scoring(lg.player_game_stats, lg.players, lg.teams, lg.games),
        "team_summary": reports.team_summary(lg.player_game_stats, lg.players, lg.teams),
        "injury_report": reports.injury_report(lg.injuries, lg.players, lg.teams),
        "game_results": reports.game_results(lg.games, lg.teams),
        "advanced_leaders": reports.advanced_leaders(lg.advanced_player_metrics, lg.players, lg.teams),
        "describe_stats": stats.describe_stats(lines),
        "player_summary": stats.player_summary(lines),
        "correlation_matrix": stats.correlation_matrix(lines),
        "top_points": reports.top_points(lg.player_game_stats),
    }
    rows, out = [], scratch_path(spark, "analysis")
    for name, df in steps.items():
        start = time.perf_counter()
        df.write.parquet(f"{out}/{name}")
        seconds = time.perf_counter() - start
        rows.append((name, spark.read.parquet(f"{out}/{name}").count(), seconds))
    return spark.createDataFrame(rows, "step string, rows bigint, seconds double")


# --------------------------------------------------------------- statistics

def _lines(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return reports.stat_lines(lg.player_game_stats, lg.players, lg.teams, keep_ids=True)


def describe_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_stats(_lines(spark, root))


def describe_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_stats_approx(_lines(spark, root))


def player_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.player_summary(_lines(spark, root))


def player_summary_by_id(spark: SparkSession, root: str) -> DataFrame:
    return stats.player_summary_by_id(_lines(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(_lines(spark, root))


def minutes_points_fit(spark: SparkSession, root: str) -> DataFrame:
    return stats.minutes_points_fit(_lines(spark, root))


def distinct_players_approx(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return stats.distinct_players_approx(lg.player_game_stats, lg.games)


def team_points_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.team_points_quantiles_approx(_lines(spark, root))


# ---------------------------------------------------------------- analysis

def team_records(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_records(_league(spark, root).games)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return analytics.head_to_head(_league(spark, root).games)


def team_strength_vs_results(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    summary = reports.team_summary(lg.player_game_stats, lg.players, lg.teams)
    return analytics.team_strength_vs_results(summary, lg.games, lg.teams)


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    lg = league_tables(spark, root)
    return analytics.reconcile_scores(lg.games, lg.lines)


def current_injury_status(spark: SparkSession, root: str) -> DataFrame:
    return injuries.latest_injury_status(_league(spark, root).injuries)


def player_team_stints(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_team_stints(league_tables(spark, root).lines)


def player_season_summary(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return analytics.player_season_summary(lg.player_game_stats, lg.games)


def top_scoring_by_season(spark: SparkSession, root: str) -> DataFrame:
    lg = _league(spark, root)
    return analytics.top_scoring_by_season(lg.player_game_stats, lg.games)


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    lg = league_tables(spark, root)
    return analytics.player_game_log(lg.lines, lg.games, lg.matched)


def season_team_leaders(spark: SparkSession, root: str) -> DataFrame:
    return analytics.season_team_leaders(league_tables(spark, root).lines)


def out_but_played(spark: SparkSession, root: str) -> DataFrame:
    typed = injuries.type_injury_rows(_feeds(spark, root).injury_reports)
    return analytics.out_but_played(typed, player_game_log(spark, root))


def player_efficiency_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_efficiency_trend(player_game_log(spark, root))


def team_rest_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_rest_days(_league(spark, root).games)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_ratings(_league(spark, root).games)


def game_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    return outcome_model.game_outcome_model(_league(spark, root).games)


def injury_games_missed(spark: SparkSession, root: str) -> DataFrame:
    lg = league_tables(spark, root)
    typed = injuries.type_injury_rows(_feeds(spark, root).injury_reports)
    return absences.injury_games_missed(typed, lg.lines, lg.games, lg.versions)


def daily_standings(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return standings.daily_standings(games_ops.import_games(f.game_log, None), teams.import_teams(f.team_feed, f.division_lookup))


def player_points_forecast(spark: SparkSession, root: str) -> DataFrame:
    return points_model.player_points_forecast(player_game_log(spark, root))


def box_score_corrections(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return corrections.box_score_corrections({n: f.table(n) for n in box_scores.FEED_NAMES})


# ---------------------------------------------------------------- streaming

def stream_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return streams.stream_games(spark, root, out or scratch_path(spark, "stream-games"))


def stream_player_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return streams.stream_player_lines(spark, root, out or scratch_path(spark, "stream-lines"))


def stream_box_score_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return streams.stream_box_score_rejects(spark, root, out or scratch_path(spark, "stream-rejects"))


def stream_injury_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return streams.stream_injury_status(spark, root, out or scratch_path(spark, "stream-injuries"))


def stream_team_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return streams.stream_team_records(spark, root, out or scratch_path(spark, "stream-records"))


def stream_landing_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return streams.stream_landing_monitor(spark, root, out or scratch_path(spark, "stream-monitor"))

