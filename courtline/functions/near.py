"""Leaving out most rows that a join will not match, before it moves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits by which :func:`near_rows` knows the keys that it keeps.
SLOTS = 1 << 23


def near_rows(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, a table
    of one column.

    Keys are hashed to SLOTS bits, which fit in every task however many keys
    there are. Joining by key then moves only rows whose bit is set. Some of
    them may have other keys, so an exact join must follow.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS))
    taken = keys.select(slot(F.col(keys.columns[0])).alias("__slot")).groupBy(F.shiftright("__slot", 6).alias("__word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(__slot & 63 as int)))").alias("__bits"))
    return (rows.withColumn("__slot", slot(key)).withColumn("__word", F.shiftright("__slot", 6))
            .join(F.broadcast(taken), "__word")
            .where(F.getbit("__bits", F.col("__slot").bitwiseAND(F.lit(63)).cast("int")) == 1)
            .select(*rows.columns))
