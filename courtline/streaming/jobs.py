"""Structured Streaming jobs over the landed feeds.

Feeds are read as file streams with their explicit schemas. Two patterns:

- Game-keyed results whose rows can be replaced or withdrawn by later
  rows (games, player lines, box-score rejects) use ``foreachBatch``:
  each micro-batch lands its rows and recomputes the games it touches
  with the same batch code as the import, recorded in a
  :class:`courtline.plans.upsert.GameChangeLog` under the batch id. A
  replayed batch after a restart overwrites its own output, and the
  stream checkpoint records which batches are done.
- Team records follow the games: each batch recomputes the records of the
  team-seasons its games touched and records them by key, tombstones
  included.
- Results that are plain aggregates (latest injury report per player,
  arrivals per feed and hour) use Spark's streaming aggregation with
  state in the checkpoint, emitted in update mode and upserted by key.

No watermark is set: rows landed months late must still count, so state
is kept per key for as long as the job runs. It stays bounded by the
number of keys (players; feed-hour-game triples), not by rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import games as games_ops
from courtline.operators.analytics import team_records
from courtline.operators.injuries import type_injury_columns
from courtline.plans.incremental import FACT_SCHEMA, player_lines_for, rejects_for
from courtline.plans.upsert import GameChangeLog
from courtline.sources import fs
from courtline.sources.feeds import read_feed_stream

GAME_FEEDS = ("game_log", "box_trad_v3", "box_trad_v2", "box_adv_v3", "box_adv_v2")
REJECT_FEEDS = ("game_log", "box_trad_v3", "box_trad_v2", "box_adv_v3")
ALL_FEEDS = ("game_log", "box_trad_v3", "box_trad_v2", "box_adv_v3", "box_adv_v2",
             "player_profile", "injury_reports")

REJECT_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("row_seq", T.LongType()),
    T.StructField("version", T.StringType()), T.StructField("player_id", T.LongType()),
    T.StructField("minutes_text", T.StringType()), T.StructField("reason", T.StringType()),
])


def feeds_as_one_stream(spark: SparkSession, folder: str, feeds: Iterable[str],
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The named feeds as one stream: one struct column per feed (NULL for
    the other feeds' rows) plus ``__feed``. Feeds share column names with
    different types, so each keeps its own struct.

    One query (one checkpoint) covers every feed, so progress over all of
    them is recorded together.
    """
    out = None
    for name in feeds:
        raw = read_feed_stream(spark, folder, name, max_files_per_trigger)
        s = raw.select(F.struct(*raw.columns).alias(name), F.lit(name).alias("__feed"))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def _split(batch: DataFrame, feeds: Iterable[str]) -> dict[str, DataFrame]:
    return {name: batch.filter(F.col("__feed") == name).select(f"{name}.*") for name in feeds}


def _run_game_stream(spark: SparkSession, folder: str, out: str, feeds: tuple[str, ...],
                     recompute, max_files_per_trigger: int | None) -> None:
    log = GameChangeLog(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept in files and not in memory, so no task reads more than a piece of one,
        # and each feed's rows are read without those of the others.
        path = f"{out}/arrived/run={batch_id + 1}"
        batch.write.mode("overwrite").parquet(path)
        log.apply(batch_id + 1, _split(spark.read.schema(batch.schema).parquet(path), feeds), recompute, feeds)

    query = (feeds_as_one_stream(spark, folder, feeds, max_files_per_trigger)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_games(spark: SparkSession, folder: str, out: str, seasons: Iterable[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the games table current from the game-log stream."""
    _run_game_stream(spark, folder, out, ("game_log",),
                     lambda sub: {"changes": games_ops.import_games(sub["game_log"], seasons)},
                     max_files_per_trigger)
    return GameChangeLog(spark, out).current(schemas.GAMES)


RECORD_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("season", T.StringType()),
    T.StructField("games", T.LongType()), T.StructField("wins", T.LongType()),
    T.StructField("losses", T.LongType()), T.StructField("home_wins", T.LongType()),
    T.StructField("away_wins", T.LongType()),
])


def stream_team_records(spark: SparkSession, folder: str, out: str, seasons: Iterable[str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Season records per team, kept current as game-log rows stream in.

    Each micro-batch updates the streamed games (as :func:`stream_games`),
    then recomputes the records of every team and season that a touched
    game belonged to before or after the batch, and records them by
    (team_id, season); a team-season left without games gets a tombstone,
    so counts fall again when a game is withdrawn. A replayed batch reads
    the games as of the previous batch and rewrites its own output.
    """
    log = GameChangeLog(spark, out)

    def sides(df: DataFrame) -> DataFrame:
        return df.select(F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), "season"),
            F.struct(F.col("away_team_id").alias("team_id"), "season"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = batch_id + 1
        batch = batch.persist()
        try:
            rows = _split(batch, ("game_log",))
            touched = GameChangeLog.touched_games(rows).select("game_id").cache()
            before = log.current(schemas.GAMES, upto_run=run - 1).join(touched, "game_id", "left_semi")
            before_sides = sides(before).cache()
            before_sides.count()
            log.apply(run, rows, lambda sub: {"changes": games_ops.import_games(sub["game_log"], seasons)},
                      ("game_log",))
            games_now = log.current(schemas.GAMES, upto_run=run)
            after_sides = sides(games_now.join(touched, "game_id", "left_semi"))
            keys = before_sides.unionByName(after_sides).filter(F.col("team_id").isNotNull()).distinct()
            records = team_records(games_now).join(keys, ["team_id", "season"], "left_semi")
            log.write_changes(run, keys, records.select(*RECORD_SCHEMA.fieldNames()), "records")
            before_sides.unpersist()
            touched.unpersist()
        finally:
            batch.unpersist()

    query = (feeds_as_one_stream(spark, folder, ("game_log",), max_files_per_trigger)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return log.current(RECORD_SCHEMA, name="records", key=("team_id", "season"))


def stream_player_lines(spark: SparkSession, folder: str, out: str, seasons: Iterable[str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the fact table (without ids) from the streamed feeds."""
    _run_game_stream(spark, folder, out, GAME_FEEDS,
                     lambda sub: {"changes": player_lines_for(sub, seasons).select(*FACT_SCHEMA.fieldNames())},
                     max_files_per_trigger)
    return GameChangeLog(spark, out).current(FACT_SCHEMA)


def stream_box_score_rejects(spark: SparkSession, folder: str, out: str, seasons: Iterable[str] | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine unusable box-score rows of the streamed games."""
    _run_game_stream(spark, folder, out, REJECT_FEEDS,
                     lambda sub: {"changes": rejects_for(sub, seasons)},
                     max_files_per_trigger)
    return GameChangeLog(spark, out).current(REJECT_SCHEMA)


def _upsert_latest(path: str, key: list[str]):
    """A foreachBatch sink that keeps the newest emitted row per key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("__batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{path}/batch={batch_id}")

    return handle


def _read_latest(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField("__batch", T.LongType()), T.StructField("batch", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    newest = F.max("__batch").over(Window.partitionBy(*key))
    return log.withColumn("__newest", newest).filter(F.col("__batch") == F.col("__newest")) \
        .select(*schema.fieldNames())


INJURY_STATUS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("injury_id", T.LongType()),
    T.StructField("report_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("expected_return_date", T.DateType()),
])


def stream_injury_status(spark: SparkSession, folder: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each player's latest report (latest date, then larger id) as the
    injury file streams in. A streaming ``max_by`` keeps one row of state
    per player; late rows with older dates cannot displace newer ones, and
    a repeated row cannot change a maximum, so no de-duplication state is
    needed."""
    rows = type_injury_columns(read_feed_stream(spark, folder, "injury_reports", max_files_per_trigger))
    cols = ["injury_id", "report_date", "status", "description", "expected_return_date"]
    latest = (rows.filter(F.col("report_date").isNotNull()).groupBy("player_id")
              .agg(F.max_by(F.struct(*cols), F.struct("report_date", "injury_id")).alias("r"))
              .select("player_id", *[F.col(f"r.{c}").alias(c) for c in cols]))
    query = (latest.writeStream.outputMode("update")
             .foreachBatch(_upsert_latest(f"{out}/latest", ["player_id"]))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _read_latest(spark, f"{out}/latest", INJURY_STATUS_SCHEMA, ["player_id"])


MONITOR_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("landed_hour", T.TimestampType()),
    T.StructField("game_id", T.StringType()), T.StructField("rows", T.LongType()),
])


def stream_landing_monitor(spark: SparkSession, folder: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct games landed per feed and UTC hour."""
    parts = []
    for name in ALL_FEEDS:
        gid = schemas.GAME_ID_COLUMN.get(name)
        s = read_feed_stream(spark, folder, name, max_files_per_trigger)
        parts.append(s.select(
            F.lit(name).alias("feed"),
            F.timestamp_seconds(F.floor(F.unix_seconds("landed_at") / 3600) * 3600).alias("landed_hour"),
            (F.col(gid) if gid else F.lit(None).cast("string")).alias("game_id")))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    counts = stream.groupBy("feed", "landed_hour", "game_id").agg(F.count(F.lit(1)).alias("rows"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_upsert_latest(f"{out}/counts", ["feed", "landed_hour", "game_id"]))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = _read_latest(spark, f"{out}/counts", MONITOR_SCHEMA, ["feed", "landed_hour", "game_id"])
    return current.groupBy("feed", "landed_hour").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.when(F.col("feed").isin("player_profile", "injury_reports"), F.lit(None))
        .otherwise(F.count("game_id")).cast("bigint").alias("distinct_games"))


# DuckDB statement of the landing monitor's final result, used to check it.
LANDING_MONITOR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS landed_hour, "
    f"count(*) AS row_count, "
    + (f"count(DISTINCT {schemas.GAME_ID_COLUMN[feed]})" if feed in schemas.GAME_ID_COLUMN else "CAST(NULL AS BIGINT)")
    + f" AS distinct_games FROM {feed} GROUP BY 1, 2"
    for feed in ALL_FEEDS
)
