"""Box scores: version choice, latest landings, one common layout, the
played rows that form the fact table, and the advanced-row match.

Each game's box score comes from one layout version only. Version choice is
one aggregation of per-feed game membership; all later steps are keyed by
the integer game id, so the big feeds are shuffled once, by game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.near import near_rows
from courtline.functions.ordering import running_total, sequence_number
from courtline.functions.text import (
    counter_value,
    first_name_of,
    game_key,
    has_bad_minutes,
    is_played,
    last_name_of,
    metric_value,
    with_minutes,
)
from courtline.schemas import COUNTERS, METRICS

# Stored counter -> (V3 column, V2 column).
COUNTER_SOURCES = {
    "points": ("points", "PTS"),
    "rebounds": ("reboundsTotal", "REB"),
    "assists": ("assists", "AST"),
    "steals": ("steals", "STL"),
    "blocks": ("blocks", "BLK"),
    "turnovers": ("turnovers", "TO"),
    "field_goals_made": ("fieldGoalsMade", "FGM"),
    "field_goals_attempted": ("fieldGoalsAttempted", "FGA"),
    "three_points_made": ("threePointersMade", "FG3M"),
    "three_points_attempted": ("threePointersAttempted", "FG3A"),
    "free_throws_made": ("freeThrowsMade", "FTM"),
    "free_throws_attempted": ("freeThrowsAttempted", "FTA"),
}

# Stored metric -> (V3 column, V2 column).
METRIC_SOURCES = {
    "usage_rate": ("usagePercentage", "USG_PCT"),
    "true_shooting_pct": ("trueShootingPercentage", "TS_PCT"),
    "player_efficiency_rating": ("PIE", "PIE"),
    "offensive_rating": ("offensiveRating", "OFF_RATING"),
    "defensive_rating": ("defensiveRating", "DEF_RATING"),
}

UNIFIED_COLUMNS = (
    ["game_id", "row_seq", "version", "team_id", "player_id", "first_name", "last_name",
     "position", "minutes_text"] + COUNTERS
)


def _games_in(feed: DataFrame, id_col: str, flag: str) -> DataFrame:
    return feed.select(game_key(F.col(id_col)).alias("game_id"), F.lit(True).alias(flag))


def select_box_scores(games: DataFrame, box_trad_v3: DataFrame, box_trad_v2: DataFrame,
                      box_adv_v3: DataFrame) -> DataFrame:
    """Per game, the box-score version: V3 when both V3 feeds have it, else
    V2 when the older traditional feed has it, else V3 when only the newer
    traditional feed has it, else NULL."""
    membership = (
        _games_in(box_trad_v3, "gameId", "t3")
        .unionByName(_games_in(box_adv_v3, "gameId", "a3"), allowMissingColumns=True)
        .unionByName(_games_in(box_trad_v2, "GAME_ID", "t2"), allowMissingColumns=True)
        .filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.bool_or(F.coalesce("t3", F.lit(False))).alias("t3"),
             F.bool_or(F.coalesce("a3", F.lit(False))).alias("a3"),
             F.bool_or(F.coalesce("t2", F.lit(False))).alias("t2"))
    )
    t3, a3, t2 = (F.coalesce(F.col(c), F.lit(False)) for c in ("t3", "a3", "t2"))
    return games.select("game_id").join(membership, "game_id", "left").select(
        "game_id",
        F.when(t3 & a3, "V3").when(t2, "V2").when(t3, "V3").alias("version"),
    )


def near_games(feed: DataFrame, id_col: str, games: DataFrame) -> DataFrame:
    """The rows of ``feed`` without most of those of games outside ``games``."""
    return near_rows(feed, game_key(F.col(id_col)), games.select("game_id"))


def latest_landing(keyed: DataFrame, id_col: str) -> DataFrame:
    """Rows of each game's latest landing in one feed, identical rows once.

    ``keyed`` carries the integer ``game_id``. The feeds promise that rows
    equal in game id, landing time and feed position are copies, so those
    three columns identify a row. One shuffle by game and one sort put the
    latest landing first and copies next to each other.
    """
    newest_first = Window.partitionBy("game_id").orderBy(F.col("landed_at").desc_nulls_last(), id_col, "row_seq")
    before = lambda name: F.lag(name).over(newest_first)
    return (keyed.withColumns({"__latest": F.first("landed_at").over(newest_first),
                               "__place": F.row_number().over(newest_first),
                               "__id": before(id_col), "__seq": before("row_seq")})
            .filter((F.col("landed_at") == F.col("__latest"))
                    & ((F.col("__place") == 1) | ~F.col("__id").eqNullSafe(F.col(id_col))
                       | ~F.col("__seq").eqNullSafe(F.col("row_seq"))))
            .drop("__latest", "__place", "__id", "__seq"))


def _of_version(rows: DataFrame, versions: DataFrame, version: str) -> DataFrame:
    """The rows of games that take ``version``.

    Join what is already sorted by game: its order serves the join too. An inner
    join stays where it is put, while Spark moves a semi join below the sort,
    which then has to be done twice.
    """
    chosen = versions.filter(F.col("version") == version).select("game_id").distinct()
    return rows.join(chosen, "game_id").withColumn("version", F.lit(version))


def _version_rows(feed: DataFrame, id_col: str, versions: DataFrame, version: str) -> DataFrame:
    keyed = feed.withColumn("game_id", game_key(F.col(id_col))).where("game_id is not null")
    return _of_version(latest_landing(keyed, id_col), versions, version)


def unify_box_scores(versions: DataFrame, box_trad_v3: DataFrame, box_trad_v2: DataFrame) -> DataFrame:
    """Traditional rows of each game's chosen version in one layout.

    Counters: NULL or NaN become 0, others truncate toward zero. V2 names
    are split at white space; V2 rows have position ``Unknown``.
    """
    v3 = _version_rows(box_trad_v3, "gameId", versions, "V3").select(
        "game_id", "row_seq", "version",
        F.col("teamId").alias("team_id"),
        F.col("personId").alias("player_id"),
        F.col("firstName").alias("first_name"),
        F.col("familyName").alias("last_name"),
        "position",
        F.col("minutes").alias("minutes_text"),
        *[counter_value(F.col(src[0])).alias(name) for name, src in COUNTER_SOURCES.items()],
    )
    v2 = _version_rows(box_trad_v2, "GAME_ID", versions, "V2").select(
        "game_id", "row_seq", "version",
        F.col("TEAM_ID").alias("team_id"),
        F.col("PLAYER_ID").alias("player_id"),
        first_name_of(F.col("PLAYER_NAME")).alias("first_name"),
        last_name_of(F.col("PLAYER_NAME")).alias("last_name"),
        F.lit("Unknown").alias("position"),
        F.col("MIN").alias("minutes_text"),
        *[counter_value(F.col(src[1])).alias(name) for name, src in COUNTER_SOURCES.items()],
    )
    return v3.unionByName(v2).select(*UNIFIED_COLUMNS)


def box_score_rejects(unified: DataFrame) -> DataFrame:
    """Rows the fact table leaves out (no player, not played) or cannot time."""
    reason = (
        F.when(F.col("player_id").isNull(), "no_player_id")
        .when(~is_played(F.col("player_id"), F.col("minutes_text")), "not_played")
        .when(has_bad_minutes(F.col("minutes_text")), "bad_minutes")
    )
    return (unified.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("game_id", "row_seq", "version", "player_id", "minutes_text", "reason"))


def played_lines(unified: DataFrame, games: DataFrame, numbered: bool = True) -> DataFrame:
    """The played rows with their game's date and season, numbered.

    ``stat_id`` runs 1, 2, 3, ... by game date (newest first), game id and
    feed position. Games are put in order first, with the number of rows played
    before each; a row then only needs its place in its own game. Both inputs
    are read twice, so pass them stored. With ``numbered=False`` the rows carry
    no ``stat_id`` (incremental merges, where ids are not stable across runs).
    """
    played = unified.filter(is_played(F.col("player_id"), F.col("minutes_text")))
    games = games.select("game_id", "game_date", "season")
    if not numbered:
        return with_minutes(played, "minutes_text", "minutes_played").join(games, "game_id")
    counted = games.join(played.groupBy("game_id").agg(F.count(F.lit(1)).alias("__n")), "game_id")
    ordered = running_total(counted, [F.col("game_date").desc_nulls_last(), F.col("game_id").asc()], F.col("__n"), "__upto")
    before = ordered.select("game_id", "game_date", "season", (F.col("__upto") - F.col("__n")).alias("__before"))
    place = F.row_number().over(Window.partitionBy("game_id", "__before").orderBy("row_seq"))
    lines = played.join(before, "game_id").withColumn("stat_id", F.col("__before") + place).drop("__before")
    return with_minutes(lines, "minutes_text", "minutes_played")


def number_lines(played: DataFrame) -> DataFrame:
    """Played rows with their ``stat_id``."""
    return sequence_number(
        played,
        [F.col("game_date").desc_nulls_last(), F.col("game_id").asc(), F.col("row_seq").asc()],
        "stat_id",
    )


FACT_COLUMNS = ["stat_id", "game_id", "player_id", "minutes_played"] + COUNTERS


def player_game_stats(lines: DataFrame) -> DataFrame:
    return lines.select(*FACT_COLUMNS)


def _advanced_rows(feed: DataFrame, id_col: str, player_col: str, versions: DataFrame,
                   version: str, which: int) -> DataFrame:
    """Each player's row with the highest feed position in the game's latest
    landing. Rows are sorted once, by game and player. A row without a player
    only tells when its game landed, and one without a position has no figures."""
    placed = F.col("row_seq").isNotNull()
    keyed = feed.select(game_key(F.col(id_col)).alias("game_id"), F.col(player_col).alias("player_id"), "landed_at", "row_seq",
                        *[F.when(placed, metric_value(F.col(src[which]))).alias(name) for name, src in METRIC_SOURCES.items()])
    newest = keyed.where("game_id is not null and landed_at is not null").repartition("game_id").groupBy("game_id", "player_id").agg(
        F.max_by(F.struct("landed_at", *METRICS), F.struct("landed_at", "row_seq")).alias("m"))
    latest = newest.withColumn("__latest", F.max("m.landed_at").over(Window.partitionBy("game_id"))) \
        .where((F.col("m.landed_at") == F.col("__latest")) & F.col("player_id").isNotNull())
    return _of_version(latest.select("game_id", "player_id", *[F.col(f"m.{m}").alias(m) for m in METRICS]), versions, version)


def match_advanced_rows(lines: DataFrame, versions: DataFrame, box_adv_v3: DataFrame,
                        box_adv_v2: DataFrame) -> DataFrame:
    """Each played row with its player's advanced row of the same game and
    version; the advanced row with the highest feed position wins."""
    advanced = _advanced_rows(box_adv_v3, "gameId", "personId", versions, "V3", 0).unionByName(
        _advanced_rows(box_adv_v2, "GAME_ID", "PLAYER_ID", versions, "V2", 1))
    return lines.select("stat_id", "game_id", "player_id", "version", "season").join(
        advanced, ["game_id", "player_id", "version"]
    ).select("stat_id", "game_id", "player_id", *METRICS, "season")


FEED_NAMES = ("box_trad_v3", "box_trad_v2", "box_adv_v3", "box_adv_v2")


def feed_landing_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per box-score feed and game id text: landings, first and latest
    landing times, distinct rows of the latest landing, repeated rows."""
    parts = []
    for name in FEED_NAMES:
        df = feeds[name]
        id_col = "gameId" if "gameId" in df.columns else "GAME_ID"
        # Rows equal in game id, landing time and feed position are copies,
        # so those three columns count the distinct rows.
        counted = (df.groupBy(id_col, "landed_at", "row_seq").agg(F.count(F.lit(1)).alias("__n"))
                   .withColumnRenamed(id_col, "__gid"))
        per_landing = counted.where("__gid is not null and landed_at is not null").groupBy("__gid", "landed_at").agg(
            F.count(F.lit(1)).alias("__distinct"), F.sum("__n").alias("__rows"))
        parts.append(per_landing.groupBy(F.col("__gid").alias("game_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias("landings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("latest_landed_at"),
            F.max_by("__distinct", "landed_at").cast("bigint").alias("latest_rows"),
            F.sum(F.col("__rows") - F.col("__distinct")).cast("bigint").alias("repeated_rows"),
        ).select(F.lit(name).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of these jobs over the league-table expressions of
# ``courtline/plans/league_tables.sql``, used to check results.
BOX_SCORE_VERSIONS_SQL = "SELECT * FROM versions"
UNIFIED_BOX_SCORES_SQL = "SELECT * FROM unified"
PLAYER_GAME_STATS_SQL = "SELECT * FROM player_game_stats"
PLAYER_LINES_WITHOUT_IDS_SQL = """
SELECT game_id, player_id, minutes_played, points, rebounds, assists, steals, blocks, turnovers,
       field_goals_made, field_goals_attempted, three_points_made, three_points_attempted,
       free_throws_made, free_throws_attempted
FROM player_game_stats
"""
MATCHED_ADVANCED_ROWS_SQL = """
SELECT stat_id, game_id, player_id, usage_rate, true_shooting_pct, player_efficiency_rating,
       offensive_rating, defensive_rating
FROM matched
"""
MINUTES_SQL = "SELECT t AS minutes_text, minutes_played FROM minute_values"
BOX_SCORE_REJECTS_SQL = """
SELECT * FROM (
    SELECT u.game_id, u.row_seq, u.version, u.player_id, u.minutes_text,
           CASE WHEN u.player_id IS NULL THEN 'no_player_id'
                WHEN u.minutes_text IS NULL
                  OR regexp_replace(u.minutes_text, '^\\s+|\\s+$', '', 'g') IN ('', '0', '0:00', 'PT00M00.00S')
                THEN 'not_played'
                WHEN mv.minutes_played IS NULL THEN 'bad_minutes' END AS reason
    FROM unified u LEFT JOIN minute_values mv ON mv.t IS NOT DISTINCT FROM u.minutes_text
) WHERE reason IS NOT NULL
"""
FEED_LANDING_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, g AS game_id, landings, first_landed_at, latest_landed_at,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}) d WHERE d.{gid} = per.g AND d.landed_at = per.latest_landed_at) AS latest_rows,
       n_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}) d WHERE d.{gid} = per.g) AS repeated_rows
FROM (SELECT {gid} AS g, count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at,
             max(landed_at) AS latest_landed_at, count(*) AS n_rows FROM {feed} GROUP BY {gid}) per"""
    for feed, gid in [("box_trad_v3", "gameId"), ("box_trad_v2", "GAME_ID"),
                      ("box_adv_v3", "gameId"), ("box_adv_v2", "GAME_ID")]
)
