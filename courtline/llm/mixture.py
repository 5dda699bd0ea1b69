"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words. Blocks go to sources by
highest quotient, in proportion to the sources' targets, and those of each
source go to its shards the same way, in proportion to their words. A shard
then takes its whole number of blocks from a seeded order of its documents,
starting over as often as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import checkpointed

WEIGHTS = (5, 2, 1)
#: Words in a block, and in a shard (more, once a source has SHARDS of them).
BLOCK, SHARD, SHARDS = 64, 100_000, 4096


def apportion(shares: DataFrame, group: list[str], key: list[Column], weight: str, seats: str, out: str) -> DataFrame:
    """Add ``out``, the whole number of the group's ``seats`` that each row
    gets: the next seat always goes to the largest weight / (2 * seats + 1),
    and to the first ``key`` among equals.

    With n rows of total weight W, at most s seats have a quotient of
    W / (2s - n) or more, and at least s have one of W / (2s + n) or more.
    Those above the first bound are sure, those below the second are lost, and
    only the few between them, about two a row, are put in order.
    """
    whole = Window.partitionBy(*group)
    total, rows = F.sum(weight).over(whole), F.sum((F.col(weight) > 0).cast("long")).over(whole)
    reach = lambda bound: F.floor((F.col(weight) * F.greatest(bound, F.lit(0)) / F.greatest("total", F.lit(1)) + 1) / 2)
    # one seat more on either side makes up for rounding
    bounded = shares.withColumn("total", total).withColumn("rows", rows) \
        .withColumn("sure", F.greatest(reach(2 * F.col(seats) - F.col("rows")) - 1, F.lit(0)).cast("long")) \
        .withColumn("last", reach(2 * F.col(seats) + F.col("rows")).cast("long"))
    open_rows = bounded.withColumn("left", F.col(seats) - F.sum("sure").over(whole))
    order = whole.orderBy(F.desc("quotient"), *key, "seat")
    tried = open_rows.withColumn("seat", F.explode(F.sequence("sure", F.greatest("sure", "last")))) \
        .withColumn("quotient", F.col(weight) / (2 * F.col("seat") + 1)) \
        .withColumn("won", ((F.row_number().over(order) <= F.col("left")) & (F.col(weight) > 0)).cast("long"))
    names = [c for c in shares.columns if c != out]
    return tried.groupBy(*names, "sure").agg(F.sum("won").alias("won")) \
        .select(*names, (F.col("sure") + F.col("won")).alias(out))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """(source, source_size, target): the words that each source should give.

    Sources share all words by weight, dealt out by their order (missing
    last). None gives more than ``most`` times what it has; what is over goes
    to the others by weight. In the order of room per weight, the sources
    before some place give all they may, and those after it share the rest.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    found = found.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), F.pmod(rank - 1, F.lit(len(weights))) + 1))
    room = F.col("source_size") * most
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    found = found.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= room)
    level = F.max(F.when(F.col("fits"), F.col("level"))).over(everything)
    return found.select("source", "source_size", F.when(
        F.col("fits"), level * F.col("weight")).otherwise(room).cast("double").alias("target"))


def mix(docs: DataFrame, seed: int = 11, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns a row for each row of ``docs``: doc_id, source, size (its words;
    a missing text has none), source_size, target and taken, which is
    ``rounds`` times the whole text and once its first ``part`` words. No document is taken more than ``most`` times over; the same
    rows and seed give the same mix. Missing sources make up one source.
    """
    sizes = checkpointed(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, most).withColumn("all", F.lit(0))
    targets = targets.withColumn("blocks", F.round(F.sum("source_size").over(Window.partitionBy("all")) / BLOCK).cast("long"))
    by_name = [F.col("source").asc_nulls_last()]
    targets = checkpointed(apportion(targets, ["all"], by_name, "target", "blocks", "quota").drop("all", "blocks"))
    spread = F.least(F.ceil(F.col("source_size") / SHARD), F.lit(SHARDS))
    known = targets.withColumnRenamed("source", "name")
    dealt = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.greatest(spread, F.lit(1))))
    shards = dealt.groupBy("source", "shard", "quota").agg(F.sum("size").alias("words"))
    shards = apportion(shards, ["source"], [F.col("shard")], "words", "quota", "blocks") \
        .select(F.col("source").alias("name"), F.col("shard").alias("number"), "words",
                F.least(F.col("blocks") * BLOCK, F.col("words") * most).alias("take"))
    placed = dealt.join(shards, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("number")))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    words = F.greatest("words", F.lit(1))
    begin = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = placed.withColumn("begin", begin).withColumn("rounds", F.floor(F.col("take") / words)) \
        .withColumn("over", F.col("take") % words)
    part = F.greatest(F.least(F.col("over") - F.col("begin"), F.col("size")), F.lit(0))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("rounds") * F.col("size") + part).alias("taken"), "rounds", part.alias("part"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighed 5, 2, 1, takes of each document."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")) \
        .select("doc_id", "size", "source_size", "target", "taken")
