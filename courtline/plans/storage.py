"""Storing league tables: clustered layout, versioned all-or-nothing
publishing, CSV loading by header, and checked appends.

Parquet has no multi-table transaction. A publish therefore writes all six
tables into a new version folder and then adds one small pointer file
naming it (under ``_current``); readers follow the newest pointer, so they
see the old tables until the new ones are complete, and never a mix.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from courtline import schemas
from courtline.operators import checks
from courtline.sources import fs


# ------------------------------------------------------------------ layout

def clustered(df: DataFrame, table: str, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by the table's layout keys, so
    key and range reads touch few files (min/max statistics prune)."""
    keys = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last()
            for c, asc in schemas.LAYOUTS[table][1]]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, table: str, path: str, partitions: int | None = None) -> None:
    clustered(df, table, partitions).write.mode("overwrite").parquet(path)


def clustered_write(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write each table laid out by its keys; report rows read back."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = f"{target}/{name}"
        write_clustered(df, name, path)
        rows.append((name, schemas.LAYOUTS[name][0], spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, layout_keys string, rows_written bigint")


# --------------------------------------------------------------- publishing

def publish(tables: Mapping[str, DataFrame], target: str, held: Mapping[str, DataFrame] | None = None) -> str:
    """Write the tables as a new version under ``target`` and make it
    current with a single pointer replacement. Rows ``held`` back from them
    are kept beside them. Returns the version id."""
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    for name, df in tables.items():
        write_clustered(df, name, f"{target}/versions/{version}/{name}")
    for name, df in (held or {}).items():
        df.write.parquet(f"{target}/versions/{version}/held/{name}")
    fs.write_new(spark, f"{target}/versions/{version}/_COMPLETE", "ok")
    fs.write_new(spark, f"{target}/_current/{fs.sequence_name(version)}", version)
    return version


def current_version(spark: SparkSession, target: str) -> str | None:
    """The version id named by the newest pointer under ``target``."""
    name = fs.latest_child(spark, f"{target}/_current")
    return fs.read_text(spark, f"{target}/_current/{name}").strip() if name else None


def create_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Publish six empty tables with their typed schemas under ``target``,
    replacing whatever was current there (the previous version stays on
    disk until removed by its owner)."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.LEAGUE_TABLES.items()}
    publish(empty, target)
    return read_published(spark, target)


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame] | None:
    """The current published tables, or None before the first publish."""
    version = current_version(spark, target)
    if not version:
        return None
    base = f"{target}/versions/{version}"
    return {name: spark.read.schema(schema).parquet(f"{base}/{name}")
            for name, schema in schemas.LEAGUE_TABLES.items()}


def read_held(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The rows held back from the current published tables, with the rules
    that they break in the array ``broken``."""
    base = f"{target}/versions/{current_version(spark, target)}/held"
    return {name: spark.read.schema(StructType([*schema.fields, StructField("broken", ArrayType(StringType()))]))
            .parquet(f"{base}/{name}") for name, schema in schemas.LEAGUE_TABLES.items()}


def stage(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Materialise candidate tables once, so checks, counts and the publish
    read them instead of recomputing the import."""
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def gate_and_publish(candidates: Mapping[str, DataFrame], target: str, staging: str) -> list[tuple]:
    """Stage, check and (only when every table is clean) publish the six
    tables together. Returns (table, rows, violations, published) rows."""
    staged = stage(candidates, staging)
    counts = {r.table_name: r.violations for r in checks.violations_per_table(staged).collect()}
    rows = {name: df.count() for name, df in staged.items()}
    clean = all(counts.get(n, 0) == 0 for n in staged)
    if clean:
        publish(staged, target)
    return [(n, int(rows[n]), int(counts.get(n, 0)), clean) for n in staged]


# -------------------------------------------------------------- CSV loading

def _header(spark: SparkSession, path: str) -> list[str]:
    line = spark.read.text(path).limit(1).collect()
    if not line:
        return []
    return next(csv.reader(io.StringIO(line[0].value)))


def read_csv_table(spark: SparkSession, path: str, table: str,
                   multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """One league table from a CSV file with a header, columns bound by
    name in any order, empty fields as NULL, typed with ``try_cast``.

    Returns the typed rows and the rows' values that did not cast, as
    (table_name, rule, row_key) violations. An unknown column fails, and so
    does a folder whose files order their columns differently. Quotes inside
    a field are doubled. ``multi_line`` allows line breaks inside quotes, at
    the price of one task a file.
    """
    schema = schemas.LEAGUE_TABLES[table]
    header = _header(spark, path)
    unknown = [c for c in header if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"{path}: unknown columns {unknown}")
    text_schema = ", ".join(f"`{c}` string" for c in header) or "`__empty` string"
    raw = (spark.read.schema(text_schema).option("header", "true").option("mode", "FAILFAST")
           .option("enforceSchema", "false").option("escape", '"').option("multiLine", str(multi_line).lower()).csv(path))
    typed_cols, bad = [], []
    for field in schema.fields:
        if field.name in header:
            src = F.when(F.col(field.name) != "", F.col(field.name))
            typed = src.try_cast(field.dataType)
            typed_cols.append(typed.alias(field.name))
            bad.append(F.when(src.isNotNull() & typed.isNull(), F.lit(f"cast:{field.name}")))
        else:
            typed_cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    typed_df = raw.select(*typed_cols)
    key = schema.fieldNames()[0]
    key_text = F.col(key) if key in header else F.lit(None).cast("string")
    casts = (raw.select(key_text.alias("row_key"), F.explode(F.array(*bad)).alias("rule"))
             .filter(F.col("rule").isNotNull())
             .select(F.lit(table).alias("table_name"), "rule", "row_key")) if bad else \
        spark.createDataFrame([], "table_name string, rule string, row_key string")
    return typed_df, casts


def csv_load_all(spark: SparkSession, folder: str, target: str, staging: str) -> DataFrame:
    """Load the six tables from ``<folder>/<table>.csv``, parents first,
    gate on every check, and publish all six or none."""
    loaded, cast_errors = {}, []
    for name in schemas.LEAGUE_TABLES:
        df, bad = read_csv_table(spark, f"{folder}/{name}.csv", name)
        loaded[name] = df
        cast_errors.append(bad)
    staged = stage(loaded, staging)
    uncast = cast_errors[0]
    for bad in cast_errors[1:]:
        uncast = uncast.unionByName(bad)
    # a value that did not cast is missing now, which is no second fault
    twice = uncast.withColumn("rule", F.regexp_replace("rule", "^cast:", "not_null:"))
    violations = checks.all_violations(staged).exceptAll(twice).unionByName(uncast)
    counts = {r.table_name: r.n for r in violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean = all(counts.get(n, 0) == 0 for n in staged)
    if clean:
        publish(staged, target)
    rows = [(n, int(staged[n].count()), int(counts.get(n, 0)), clean) for n in staged]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, violations bigint, loaded boolean")


def write_csv_table(df: DataFrame, path: str) -> None:
    """One table as CSV with a header (dates ISO, NULL as empty field)."""
    df.write.mode("overwrite").option("header", "true").option("dateFormat", "yyyy-MM-dd") \
        .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("emptyValue", "").option("nullValue", "").csv(path)


# ----------------------------------------------------------------- appends

class AppendRefused(ValueError):
    """A batch broke a rule of its table; nothing was appended."""


def table_append(stored_path: str, batch: DataFrame, table: str,
                 parents: Mapping[str, DataFrame]) -> tuple[DataFrame, int]:
    """Append ``batch`` to the table stored at ``stored_path`` by column
    name, after checking keys against the stored rows, NULLs, allowed values,
    row rules and foreign keys. Refuses the whole batch on any violation.

    Returns the stored table after the append and the rows appended.
    """
    spark = batch.sparkSession
    schema = schemas.LEAGUE_TABLES[table]
    stored = spark.read.schema(schema).parquet(stored_path)
    batch = batch.select(*schema.fieldNames()).cache()
    try:
        problems = []
        for key in (k for t, k in schemas.UNIQUE_KEYS if t == table):
            if batch.join(stored.select(*key), list(key), "left_semi").limit(1).count():
                problems.append("key already stored")
            if batch.groupBy(*key).count().filter("count > 1").limit(1).count():
                problems.append("key repeated in batch")
        required = [c for c in schema.fieldNames() if (table, c) not in schemas.NULLABLE]
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        if batch.filter(any_null).limit(1).count():
            problems.append("required column is NULL")
        for name, col, rule, values in schemas.DOMAINS:
            if name == table and batch.filter(~F.col(col).isin(*values)).limit(1).count():
                problems.append(rule)
        if table == "games" and checks.check_row_rule({table: batch}).limit(1).count():
            problems.append("a team plays itself")
        for child, col, parent, pcol in schemas.FOREIGN_KEYS:
            if child != table:
                continue
            pkeys = parents[parent].select(F.col(pcol).alias("__k")).distinct()
            if batch.filter(F.col(col).isNotNull()).join(pkeys, F.col(col) == F.col("__k"), "left_anti") \
                    .limit(1).count():
                problems.append(f"{col} has no parent")
        if problems:
            raise AppendRefused("; ".join(problems))
        n = batch.count()
        if n:
            batch.write.mode("append").parquet(stored_path)
        return spark.read.schema(schema).parquet(stored_path), n
    finally:
        batch.unpersist()
