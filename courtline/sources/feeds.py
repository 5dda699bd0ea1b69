"""Readers for the landed feeds.

Every feed is read with its explicit schema from :mod:`courtline.schemas`.
A landing folder holds ``<feed>*.parquet`` files or folders for each feed. Parquet column pruning and filter pushdown apply, since
all later work is declared on these DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas


def feed_path(root: str, name: str) -> str:
    """All that has landed of one feed: files and folders by its name, such as
    ``game_log.parquet`` and ``game_log-002.parquet``."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed feed, read as a batch with its explicit schema."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(root, name))


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed feed read as a stream of the files that the batch reader
    reads; new ones are picked up as they land."""
    reader = spark.readStream.schema(schemas.FEEDS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(feed_path(folder, name))


@dataclass
class Feeds:
    """The nine landed feeds of one landing folder, read lazily."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.FEEDS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def of_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Feeds":
        """Feeds backed by DataFrames already in hand (tests, streams)."""
        feeds = cls(spark, "<frames>")
        for name, df in frames.items():
            feeds._cache[name] = df
        return feeds
