"""Plan checks: no Python in the hot path, no cartesian products, top-k
without a full sort, and scans that read only the needed columns."""

import contextlib
import io

import pytest

from courtline import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def landing(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", ["top_scoring", "team_summary", "injury_report", "game_results",
                                  "describe_stats", "correlation_matrix", "player_summary", "team_records",
                                  "head_to_head", "player_game_log", "integrity_audit", "import_player_game_stats",
                                  "unify_box_scores", "normalize_minutes"])
def test_no_python_and_no_cartesian(spark, landing, name):
    plan = _plan(getattr(jobs, name)(spark, landing))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


def test_top_points_is_a_top_k_over_a_pruned_scan(spark, landing):
    df = jobs.top_points(spark, landing)
    df.collect()
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("steals" not in line for line in schemas)


def test_season_filter_reaches_the_scan(spark, landing):
    plan = _plan(jobs.import_games(spark, landing))
    assert "EqualTo(season_type,Regular Season)" in plan and "EqualTo(league_id,00)" in plan
