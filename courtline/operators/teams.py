"""The teams table from the team feed and the static division lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def import_teams(team_feed: DataFrame, division_lookup: DataFrame) -> DataFrame:
    """One row per distinct team-feed row, with conference and division.

    The lookup is a fixed list of the league's divisions (one row per
    abbreviation), so broadcasting it is bounded. Teams missing from it
    keep ``Unknown`` values, which the domain check then reports.
    """
    lookup = division_lookup.select("abbreviation", "conference", "division")
    return (
        team_feed.distinct()
        .join(F.broadcast(lookup), "abbreviation", "left")
        .select(
            F.col("id").alias("team_id"),
            "abbreviation",
            F.col("full_name").alias("team_name"),
            F.coalesce("conference", F.lit(UNKNOWN)).alias("conference"),
            F.coalesce("division", F.lit(UNKNOWN)).alias("division"),
        )
    )


# DuckDB statement of this job over the league-table expressions.
TEAMS_SQL = "SELECT * FROM teams"
