"""Descriptive statistics, per-player summaries, correlations and a line
fit over the player-game table.

Everything is an aggregate with partial (map-side) combination, so only
small per-task buffers are shuffled, whatever the data size. Exact
quartiles come from a value histogram: rows are counted per distinct value
of each measure, and the quartile positions are located by running counts
over the sorted distinct values. Box-score measures take few distinct
values (whole counters, minutes in hundredths), so the histogram stays
small while the row count grows; for measures without that bound,
:func:`describe_stats_approx` gives rank-bounded quartiles instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.numeric import round_scaled_even

MEASURES = ["minutes_played", "points", "rebounds", "assists", "turnovers"]
STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def _long(rows: DataFrame, measures: list[str]) -> DataFrame:
    """(measure, value) pairs, NULLs dropped, as doubles."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return rows.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def _lerp(a: F.Column, b: F.Column, t: F.Column) -> F.Column:
    """Linear interpolation, evaluated from the nearer end for accuracy."""
    return F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)


def _histogram_cells(long: DataFrame) -> DataFrame:
    """(measure, statistic, x) for every statistic, from one histogram.

    Rows are counted per distinct value of each measure (one shuffle of
    small partial counts); running counts over the sorted values locate
    the quartile ranks, and count, mean, the two-pass deviation, minimum
    and maximum come from the same histogram.
    """
    hist = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy("measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("measure")
    ranked = (hist.withColumn("upto", F.sum("n").over(by_value))
              .withColumn("from_rank", F.col("upto") - F.col("n"))
              .withColumn("total", F.sum("n").over(whole))
              .withColumn("mean", F.sum(F.col("value") * F.col("n")).over(whole) / F.col("total")))
    aggs = [
        F.max("total").cast("double").alias("count"),
        F.max("mean").alias("mean"),
        F.when(F.max("total") > 1, F.sqrt(F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2)
                                          / (F.max("total") - 1))).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    for label, p in QUARTILES.items():
        pos = F.lit(p) * (F.col("total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("from_rank") <= lo) & (lo < F.col("upto")), F.col("value"))).alias(f"{label}_lo"),
            F.max(F.when((F.col("from_rank") <= hi) & (hi < F.col("upto")), F.col("value"))).alias(f"{label}_hi"),
            F.max(pos - lo).alias(f"{label}_t"),
        ]
    per_measure = ranked.groupBy("measure").agg(*aggs)
    cells = [F.struct(F.lit(s).alias("statistic"), F.col(s).alias("x")) for s in ["count", "mean", "std", "min", "max"]]
    cells += [F.struct(F.lit(label).alias("statistic"),
                       _lerp(F.col(f"{label}_lo"), F.col(f"{label}_hi"), F.col(f"{label}_t")).alias("x"))
              for label in QUARTILES]
    return per_measure.select("measure", F.inline(F.array(*cells)))


def _approx_cells(long: DataFrame, accuracy: int) -> DataFrame:
    """(measure, statistic, x) with exact moments and approximate quartiles,
    all in one aggregation."""
    q = long.groupBy("measure").agg(
        F.count("value").cast("double").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias("q"))
    cells = [F.struct(F.lit(s).alias("statistic"), F.col(s).alias("x")) for s in ["count", "mean", "std", "min", "max"]]
    cells += [F.struct(F.lit(label).alias("statistic"), F.col("q")[i].alias("x")) for i, label in enumerate(QUARTILES)]
    return q.select("measure", F.inline(F.array(*cells)))


def _describe(rows: DataFrame, measures: list[str], cells: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    frame = spark.createDataFrame([(s, i, m) for i, s in enumerate(STATISTICS) for m in measures],
                                  "statistic string, ord int, measure string")
    full = F.broadcast(frame).join(cells, ["statistic", "measure"], "left").withColumn(
        "x", F.when(F.col("statistic") == "count", F.coalesce("x", F.lit(0.0))).otherwise(F.col("x")))
    wide = full.groupBy("statistic", "ord").pivot("measure", measures).agg(F.first("x"))
    return wide.orderBy("ord").select(
        "statistic", *[round_scaled_even(F.col(m), 2).alias(m) for m in measures])


def describe_stats(rows: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """count, mean, std, min, quartiles and max per measure, 2 places."""
    return _describe(rows, measures, _histogram_cells(_long(rows, measures)))


def describe_stats_approx(rows: DataFrame, measures: list[str] = MEASURES,
                          accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_stats` with approximate quartiles (rank error at
    most 1/accuracy of the count), for measures too large to histogram."""
    return _describe(rows, measures, _approx_cells(_long(rows, measures), accuracy))


def _player_aggs() -> list[F.Column]:
    return [
        F.count("points").cast("bigint").alias("games"),
        round_scaled_even(F.avg("points"), 2).alias("average_points"),
        round_scaled_even(F.stddev_samp("points"), 2).alias("points_standard_deviation"),
        round_scaled_even(F.avg("rebounds"), 2).alias("average_rebounds"),
        round_scaled_even(F.avg("assists"), 2).alias("average_assists"),
    ]


def player_summary(lines: DataFrame) -> DataFrame:
    """Per display name (namesakes merge): games, mean and deviation of
    points, mean rebounds and assists."""
    return (lines.filter(F.col("player").isNotNull()).groupBy("player").agg(*_player_aggs())
            .orderBy(F.col("average_points").desc(), F.col("player").asc()))


def player_summary_by_id(lines: DataFrame) -> DataFrame:
    """As :func:`player_summary`, grouped by player id."""
    return (lines.groupBy("player_id").agg(F.max("player").alias("player"), *_player_aggs())
            .orderBy(F.col("average_points").desc(), F.col("player_id").asc())
            .select("player_id", "player", "games", "average_points", "points_standard_deviation",
                    "average_rebounds", "average_assists"))


def _pearson() -> F.Column:
    sxy, sxx, syy = F.regr_sxy("y", "x"), F.regr_sxx("y", "x"), F.regr_syy("y", "x")
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(rows: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Pearson correlation of every pair of measures over rows where both
    are present, 3 places; NULL for a constant measure.

    Each pair is a group of one aggregate. With columns for every pair instead,
    there are too many for Spark to compile, and it takes several times as long.
    """
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    values = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                       for i, (a, b) in enumerate(pairs)])
    found = rows.select(F.inline(values)).groupBy("pair").agg(_pearson().alias("r"))
    names = F.array(*[F.array(F.lit(a), F.lit(b)) for a, b in pairs])
    named = found.select(F.get(names, F.col("pair")).alias("of"), "r")
    cells = named.select(F.col("of")[0].alias("measure"), F.col("of")[1].alias("other"), "r").unionByName(
        named.where(F.col("of")[0] != F.col("of")[1]).select(F.col("of")[1].alias("measure"), F.col("of")[0].alias("other"), "r"))
    spark = rows.sparkSession
    order = spark.createDataFrame([(m, i) for i, m in enumerate(measures)], "measure string, ord int")
    wide = cells.groupBy("measure").pivot("other", measures).agg(F.first("r"))
    return (F.broadcast(order).join(wide, "measure", "left").orderBy("ord")
            .select("measure", *[round_scaled_even(F.col(m), 3).alias(m) for m in measures]))


def minutes_points_fit(rows: DataFrame) -> DataFrame:
    """Least-squares line of points on minutes, with the correlation."""
    both = rows.filter(F.col("minutes_played").isNotNull() & F.col("points").isNotNull())
    y, x = F.col("points").cast("double"), F.col("minutes_played")
    agg = both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    return agg.select(
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("correlation"),
    )


def distinct_players_approx(player_game_stats: DataFrame, games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per season (HyperLogLog++)."""
    return (player_game_stats.select("game_id", "player_id").join(games.select("game_id", "season"), "game_id")
            .groupBy("season").agg(F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players")))


def team_points_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of points per team."""
    return (lines.filter(F.col("points").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col("points").cast("double"), [0.5, 0.9], accuracy).alias("q"))
        .select("team", "n", F.col("q")[0].alias("median_points"), F.col("q")[1].alias("p90_points")))



# DuckDB statements of these jobs over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
_STAT_LINES = """
, sl AS (
    SELECT s.player_id, p.first_name || ' ' || p.last_name AS player, t.abbreviation AS team,
           s.minutes_played, CAST(s.points AS DOUBLE) AS points, CAST(s.rebounds AS DOUBLE) AS rebounds,
           CAST(s.assists AS DOUBLE) AS assists, CAST(s.turnovers AS DOUBLE) AS turnovers
    FROM player_game_stats s JOIN players p ON p.player_id = s.player_id JOIN teams t ON t.team_id = p.team_id
)
"""


def _even(expr: str, digits: int) -> str:
    return f"round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits}"


_DESCRIBE_ROWS = [
    ("count", "CAST(count({m}) AS DOUBLE)"), ("mean", "avg({m})"), ("std", "stddev_samp({m})"),
    ("min", "min({m})"), ("25%", "quantile_cont({m}, 0.25)"), ("50%", "quantile_cont({m}, 0.5)"),
    ("75%", "quantile_cont({m}, 0.75)"), ("max", "max({m})"),
]
DESCRIBE_STATS_SQL = _STAT_LINES + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS statistic, "
    + ", ".join(f"{_even(expr.format(m=m), 2)} AS {m}" for m in MEASURES)
    + " FROM sl"
    for label, expr in _DESCRIBE_ROWS
)
_PLAYER_COLUMNS = (
    "count(points) AS games, "
    f"{_even('avg(points)', 2)} AS average_points, "
    f"{_even('stddev_samp(points)', 2)} AS points_standard_deviation, "
    f"{_even('avg(rebounds)', 2)} AS average_rebounds, "
    f"{_even('avg(assists)', 2)} AS average_assists"
)
PLAYER_SUMMARY_SQL = _STAT_LINES + f"""
SELECT player, {_PLAYER_COLUMNS} FROM sl WHERE player IS NOT NULL GROUP BY player
ORDER BY average_points DESC, player
"""
PLAYER_SUMMARY_BY_ID_SQL = _STAT_LINES + f"""
SELECT player_id, max(player) AS player, {_PLAYER_COLUMNS} FROM sl GROUP BY player_id
ORDER BY average_points DESC, player_id
"""


def _pearson_sql(x: str, y: str) -> str:
    sxy, sxx, syy = f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})"
    return f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN {_even(f'{sxy} / sqrt({sxx} * {syy})', 3)} END"


CORRELATION_MATRIX_SQL = _STAT_LINES + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS measure, " + ", ".join(f"{_pearson_sql(a, b)} AS {b}" for b in MEASURES) + " FROM sl"
    for a in MEASURES
)
MINUTES_POINTS_FIT_SQL = _STAT_LINES + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(points, minutes_played) > 0
            THEN regr_sxy(points, minutes_played) / regr_sxx(points, minutes_played) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(points, minutes_played) > 0
            THEN avg(points) - regr_sxy(points, minutes_played) / regr_sxx(points, minutes_played) * avg(minutes_played) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(points, minutes_played) > 0 AND regr_syy(points, minutes_played) > 0
            THEN regr_sxy(points, minutes_played) / sqrt(regr_sxx(points, minutes_played) * regr_syy(points, minutes_played)) END AS correlation
FROM sl WHERE minutes_played IS NOT NULL AND points IS NOT NULL
"""
DISTINCT_PLAYERS_SQL = """
SELECT g.season, count(DISTINCT s.player_id) AS players
FROM player_game_stats s JOIN games g ON g.game_id = s.game_id GROUP BY g.season
"""
