"""Whole-game upserts on Parquet, for incremental runs and micro-batches.

Parquet has no MERGE, so a stored game-keyed table is kept as a change
log: every run (or streaming micro-batch) writes, under its own run number,
the full recomputed rows of each game it touched, or a tombstone when the
game no longer yields rows. The current table is, per game, the rows of
the newest run that touched it. Writing a run replaces that run's folder,
so repeating a run after a stop gives the same result.

Landed feed rows are kept per run and per game bucket. Recomputing the
touched games reads only the folders of their buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.functions.text import game_key
from courtline.sources import fs

BUCKETS = 64
RUN = "run"
BUCKET = "bucket"


def _bucket(c: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(BUCKETS)).cast("int")


class GameChangeLog:
    """Landed rows and a game-keyed change log under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ landing
    def land(self, feed: str, rows: DataFrame, run: int) -> None:
        """Keep a run's landed rows of one feed (replacing that run)."""
        id_col = schemas.GAME_ID_COLUMN[feed]
        (rows.select(*schemas.FEEDS[feed].fieldNames())
         .withColumn(BUCKET, _bucket(game_key(F.col(id_col))))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET)
         .parquet(f"{self.root}/landed/{feed}/{RUN}={run}"))

    def landed(self, feed: str) -> DataFrame:
        path = f"{self.root}/landed/{feed}"
        schema = T.StructType(schemas.FEEDS[feed].fields + [
            T.StructField(RUN, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def landed_for(self, feed: str, touched: DataFrame, upto_run: int, buckets: list[int]) -> DataFrame:
        """Landed rows of the touched games, which lie in ``buckets``, from
        runs up to ``upto_run``."""
        id_col = schemas.GAME_ID_COLUMN[feed]
        rows = self.landed(feed).filter((F.col(RUN) <= upto_run) & F.col(BUCKET).isin(buckets))
        keyed = rows.withColumn("__gid", game_key(F.col(id_col)))
        keys = touched.select(F.col("game_id").alias("__gid"), F.col(BUCKET))
        return keyed.join(keys, [BUCKET, "__gid"], "left_semi").drop("__gid", RUN, BUCKET)

    @staticmethod
    def touched_games(batches: Mapping[str, DataFrame]) -> DataFrame:
        """Distinct integer game ids (with their bucket) in landed rows."""
        parts = [df.select(game_key(F.col(schemas.GAME_ID_COLUMN[feed])).alias("game_id"))
                 for feed, df in batches.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.filter(F.col("game_id").isNotNull()).distinct().withColumn(BUCKET, _bucket(F.col("game_id")))

    # ------------------------------------------------------------ changes
    def write_changes(self, run: int, keys: DataFrame, rows: DataFrame, name: str = "changes") -> None:
        """Record the current rows of the given keys under ``run``, with a
        tombstone for each key that has none. ``keys`` holds just the key
        columns, each key once."""
        live = rows.withColumn("__deleted", F.lit(False))
        keys.join(live, keys.columns, "left").withColumn("__deleted", F.coalesce("__deleted", F.lit(True))) \
            .write.mode("overwrite").parquet(f"{self.root}/{name}/{RUN}={run}")

    def current(self, schema: T.StructType, name: str = "changes", upto_run: int | None = None,
                key: tuple[str, ...] = ("game_id",)) -> DataFrame:
        """The rows of each key's newest run (up to ``upto_run``), tombstones
        removed."""
        path = f"{self.root}/{name}"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("__deleted", T.BooleanType()),
                                             T.StructField(RUN, T.LongType())])
        log = self.spark.read.schema(full).parquet(path)
        if upto_run is not None:
            log = log.filter(F.col(RUN) <= upto_run)
        newest = log.groupBy(*key).agg(F.max(RUN).alias(RUN))
        return (log.join(newest, [*key, RUN], "left_semi")
                .filter(~F.col("__deleted")).select(*schema.fieldNames()))

    # ------------------------------------------------------------ one run
    def apply(self, run: int, batches: Mapping[str, DataFrame],
              recompute: Callable[[dict[str, DataFrame]], dict[str, DataFrame]],
              feeds: tuple[str, ...]) -> None:
        """Land ``batches``, recompute the touched games from everything
        landed so far, and record the results under ``run``.

        The ids of the touched games come from the landed files, so each batch
        is read only once."""
        for feed, rows in batches.items():
            self.land(feed, rows, run)
        own = {feed: self.landed(feed).filter(F.col(RUN) == run) for feed in batches}
        touched = self.touched_games(own).cache()
        try:
            buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]  # BUCKETS at most
            subset = {feed: self.landed_for(feed, touched, run, buckets) for feed in feeds}
            for name, rows in recompute(subset).items():
                self.write_changes(run, touched.select("game_id"), rows, name)
        finally:
            touched.unpersist()

