"""Season averages of the five advanced metrics per player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.numeric import mean_round_nearest
from courtline.functions.ordering import sequence_number
from courtline.schemas import METRICS

# Decimals kept per metric: shares to 3 places, the two ratings to 1.
METRIC_DECIMALS = {
    "usage_rate": 3,
    "true_shooting_pct": 3,
    "player_efficiency_rating": 3,
    "offensive_rating": 1,
    "defensive_rating": 1,
}


def import_advanced_metrics(matched: DataFrame) -> DataFrame:
    """Unweighted means of the matched metrics per player and season.

    Missing values were zero-filled by the match, so they stay in the
    count. Means come from exact decimal sums, so the rounded figures do
    not depend on the order the rows are summed in. ``metric_id`` numbers
    the rows by their lowest matched ``stat_id``.
    """
    means = matched.groupBy("player_id", "season").agg(
        F.min("stat_id").alias("first_stat_id"),
        *[mean_round_nearest(F.col(m), METRIC_DECIMALS[m]).alias(m) for m in METRICS],
    )
    numbered = sequence_number(means, [F.col("first_stat_id").asc()], "metric_id")
    return numbered.select("metric_id", "player_id", "season", *METRICS)


# DuckDB statement of this job over the league-table expressions.
ADVANCED_PLAYER_METRICS_SQL = "SELECT * FROM advanced_player_metrics"
