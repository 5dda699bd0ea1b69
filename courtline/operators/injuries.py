"""Injury reports: typing the hand-kept file, its rejects, the league's
injuries table and each player's latest report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.text import empty_to_null, iso_date_or_null
from courtline.schemas import INJURY_STATUSES

INJURY_COLUMNS = ["injury_id", "player_id", "report_date", "status", "description", "expected_return_date"]


def type_injury_rows(injury_reports: DataFrame) -> DataFrame:
    """Distinct file rows in the typed injuries layout: valid ISO dates
    become dates, other dates NULL; empty status or description NULL."""
    return type_injury_columns(injury_reports.distinct())


def type_injury_columns(injury_reports: DataFrame) -> DataFrame:
    """The typed layout of injury-file rows, row by row (no de-duplication)."""
    return injury_reports.select(
        "injury_id", "player_id",
        iso_date_or_null(F.col("report_date")).alias("report_date"),
        empty_to_null(F.col("status")).alias("status"),
        empty_to_null(F.col("description")).alias("description"),
        iso_date_or_null(F.col("expected_return_date")).alias("expected_return_date"),
    )


def injury_file_rejects(injury_reports: DataFrame) -> DataFrame:
    """Per file row and column, the values that do not fit the table."""
    rows = injury_reports.distinct()
    bad_report = iso_date_or_null(F.col("report_date")).isNull()
    bad_return = (F.col("expected_return_date").isNotNull() & (F.col("expected_return_date") != "")
                  & iso_date_or_null(F.col("expected_return_date")).isNull())
    bad_status = F.col("status").isNull() | ~F.col("status").isin(*INJURY_STATUSES)
    problems = F.array(
        F.when(bad_report, F.struct(F.lit("report_date").alias("column_name"),
                                    F.col("report_date").alias("value"))),
        F.when(bad_return, F.struct(F.lit("expected_return_date").alias("column_name"),
                                    F.col("expected_return_date").alias("value"))),
        F.when(bad_status, F.struct(F.lit("status").alias("column_name"),
                                    F.col("status").alias("value"))),
    )
    return (rows.select("injury_id", F.explode(problems).alias("p"))
            .filter(F.col("p").isNotNull())
            .select("injury_id", "p.column_name", "p.value"))


def import_injuries(typed: DataFrame, players: DataFrame) -> DataFrame:
    """The typed reports of players present in the players table."""
    return typed.join(players.select("player_id"), "player_id", "left_semi").select(*INJURY_COLUMNS)


def latest_injury_status(typed: DataFrame, with_description: bool = False) -> DataFrame:
    """Each player's report with the latest report date, ties broken by the
    larger injury id. One partial aggregation per player; no window."""
    cols = ["injury_id", "report_date", "status"] + (["description"] if with_description else []) \
        + ["expected_return_date"]
    latest = (typed.filter(F.col("report_date").isNotNull())
              .groupBy("player_id")
              .agg(F.max_by(F.struct(*cols), F.struct("report_date", "injury_id")).alias("r")))
    return latest.select("player_id", *[F.col(f"r.{c}").alias(c) for c in cols])



# DuckDB statements of these jobs over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
TYPED_INJURIES_SQL = "SELECT * FROM typed_injuries"
INJURIES_SQL = "SELECT * FROM injuries"
INJURY_FILE_REJECTS_SQL = """
, d AS (SELECT DISTINCT * FROM injury_reports)
SELECT injury_id, 'report_date' AS column_name, report_date AS value FROM d
WHERE report_date IS NULL OR NOT regexp_matches(report_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
   OR TRY_CAST(report_date AS DATE) IS NULL
UNION ALL
SELECT injury_id, 'expected_return_date', expected_return_date FROM d
WHERE expected_return_date IS NOT NULL AND expected_return_date <> ''
  AND (NOT regexp_matches(expected_return_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       OR TRY_CAST(expected_return_date AS DATE) IS NULL)
UNION ALL
SELECT injury_id, 'status', status FROM d
WHERE status IS NULL OR status NOT IN ('Available', 'Questionable', 'Doubtful', 'Out')
"""
CURRENT_INJURY_STATUS_SQL = """
SELECT player_id, injury_id, report_date, status, expected_return_date FROM injuries
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY report_date DESC, injury_id DESC) = 1
"""
LATEST_REPORT_PER_PLAYER_SQL = """
SELECT player_id, injury_id, report_date, status, description, expected_return_date FROM typed_injuries
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY report_date DESC, injury_id DESC) = 1
"""
