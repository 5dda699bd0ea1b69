"""Publishing what is sound and holding back the rest.

A row that breaks a constraint doesn't block the import: it is held back
with the rules that it breaks, and so is every row that refers to it, down
the foreign keys. What is published passes all checks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import checks
from courtline.plans import storage


def _mark_repeated_keys(df: DataFrame, table: str) -> DataFrame:
    for name, keys in schemas.UNIQUE_KEYS:
        if name == table:
            repeated = df.groupBy(*keys).agg(F.count("*").alias("__rows")).where("__rows > 1")
            rule = F.when(F.col("__rows").isNotNull(), F.array(F.lit("unique:" + ",".join(keys)))).otherwise(F.array())
            df = df.join(repeated, list(keys), "left").withColumn("broken", F.concat("broken", rule)).drop("__rows")
    return df


def _mark_parents(df: DataFrame, table: str, judged: Mapping[str, DataFrame]) -> DataFrame:
    for child, col, parent, key in schemas.FOREIGN_KEYS:
        if child == table:
            parents = judged[parent].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__parent")).agg(
                F.bool_or(F.size("broken") > 0).alias("__held"))
            rule = F.when(F.col(col).isNotNull() & F.col("__parent").isNull(), F.array(F.lit(f"fk:{col}"))) \
                .when(F.col("__held"), F.array(F.lit(f"parent:{col}"))).otherwise(F.array())
            df = df.join(parents, F.col(col) == F.col("__parent"), "left") \
                .withColumn("broken", F.concat("broken", rule)).drop("__parent", "__held")
    return df


def judge(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Each table, written to ``folder``, with the rules that each row breaks
    in ``broken``; ``parent:<column>`` marks a row whose parent is held back.

    Parents are judged before their children, each table in one pass.
    """
    judged = {}
    for name, schema in schemas.LEAGUE_TABLES.items():
        df = tables[name].select(*schema.fieldNames())
        df = _mark_repeated_keys(df.withColumn("broken", checks.row_rules(df, name)), name)
        df = _mark_parents(df, name, judged).select(*schema.fieldNames(), "broken")
        df.write.parquet(f"{folder}/{name}")
        judged[name] = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return judged


def publish_sound_rows(tables: Mapping[str, DataFrame], target: str, staging: str) -> str:
    """Publish the rows that pass every check, with the others beside them."""
    judged = judge(tables, staging)
    sound = F.size("broken") == 0
    return storage.publish({name: df.where(sound).drop("broken") for name, df in judged.items()}, target,
                           held={name: df.where(~sound) for name, df in judged.items()})


def held_rows(held: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, cause): ``check`` for a row that breaks a rule
    itself, ``parent`` for one that only refers to such a row."""
    own = F.exists("broken", lambda rule: ~rule.startswith("parent:"))
    parts = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                       F.when(own, "check").otherwise("parent").alias("cause")) for name, df in held.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name", "row_key").agg(F.min("cause").alias("cause"))


def row_counts(published: Mapping[str, DataFrame], held: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, published_rows, quarantined_rows) of every table."""
    spark = next(iter(published.values())).sparkSession
    return spark.createDataFrame([(name, published[name].count(), held[name].count()) for name in published],
                                 "table_name string, published_rows bigint, quarantined_rows bigint")
