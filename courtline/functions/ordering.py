"""Gapless numbering and running totals over a global order, without
moving all rows into one task.

Spark's ``row_number()`` over an unpartitioned window sends every row to a
single task. Here the rows are range-partitioned on the order keys, each
range is counted, a prefix sum over the (few) range totals gives each range
its offset, and rows are numbered inside their range. The range totals are
one row per partition, so broadcasting them is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import stored

_PART = "__range_part"
_OFFSET = "__range_offset"
_ID = "__range_id"
#: Spark's increasing ids hold the partition above so many bits of position.
_POSITION_BITS = 33


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _offsets(ranged: DataFrame, weight: Column) -> DataFrame:
    """Per range, the sum of ``weight`` over all ranges before it."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.groupBy(_PART).agg(F.sum(weight).alias("__t")).select(
        _PART, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias(_OFFSET))


def running_total(df: DataFrame, order: list[Column], weight: Column, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows up to and including this
    one in ``order``. ``order`` must be a total order (unique keys)."""
    n = _partitions(df, partitions)
    ranged = stored(
        df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    )
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(_offsets(ranged, weight)), _PART)
        .withColumn(out, F.col(_OFFSET) + F.sum(weight).over(within))
        .drop(_PART, _OFFSET)
    )


def sequence_number(df: DataFrame, order: list[Column], out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... in ``order`` (a total order), gapless.

    Rows are shuffled once. They are sorted inside their range before they are
    stored with the id that holds their range and position; what follows only
    adds the range's offset.
    """
    ranged = stored(
        df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
        .withColumn(_ID, F.monotonically_increasing_id())
    ).withColumn(_PART, F.shiftright(_ID, _POSITION_BITS))
    position = F.col(_ID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    offsets = stored(_offsets(ranged, F.lit(1)))  # counted once, however often the result is read
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(out, (F.col(_OFFSET) + position + 1).cast("bigint"))
        .drop(_ID, _PART, _OFFSET)
    )
