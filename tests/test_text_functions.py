"""Cleaning expressions on small hand-made rows, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from courtline.functions import text


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


MINUTES = [
    (None, 0.0), ("", 0.0), ("0", 0.0), ("0:00", 0.0), ("PT00M00.00S", 0.0),
    ("00:00", 0.0), ("0.0", 0.0), ("DNP", 0.0), ("8:15", 8.25), ("12.345", 12.345),
    ("PT34M", 34.0), ("PT20S", 0.0), ("PT1H5M", 0.0), ("PTxM", 0.0),
    ("34.000000:20", None), ("1:02:03", None), ("23:24", 23.4), ("PT34M20.00S", 34.33),
    ("12.5", 12.5), (" 0:00 ", 0.0), ("nan", None), (" 7:30", 7.5), ("PT12M30S", 12.5),
]


def test_minutes_from_text(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(MINUTES)], "i int, v string")
    got = [r.out for r in text.with_minutes(df, "v", "out").orderBy("i").collect()]
    for (raw, want), value in zip(MINUTES, got):
        assert value == want, (raw, value, want)


def test_minutes_are_parsed_in_compiled_code(spark):
    """The JVM leaves methods of more than 8,000 bytes to its interpreter."""
    rows = text.with_minutes(spark.range(9).select(F.col("id").cast("string").alias("v")), "v", "out")
    plan = rows._jdf.queryExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package").codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < 8000


def test_bad_minutes_are_those_without_a_value(spark):
    values = [m for m, _ in MINUTES] + ["PTM:", ":", "5:", "99999999999999999999:1", "+nan "]
    df = spark.createDataFrame([(m,) for m in values], "v string")
    rows = text.with_minutes(df, "v", "out").withColumn("bad", text.has_bad_minutes(F.col("v"))).collect()
    assert [r.bad for r in rows] == [r.out is None for r in rows]


PLAYED = [(None, False), ("", False), ("0", False), ("0:00", False), (" 0:00 ", False),
          ("PT00M00.00S", False), ("\tPT00M00.00S ", False), ("00:00", True), ("0.0", True),
          ("DNP", True), ("8:15", True)]


def test_played_filter(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(PLAYED)], "i int, m string")
    got = [r.p for r in df.select("i", text.is_played(F.lit(1), F.col("m")).alias("p")).orderBy("i").collect()]
    assert got == [p for _, p in PLAYED]
    nobody = df.select(text.is_played(F.lit(None).cast("bigint"), F.col("m")).alias("p")).collect()
    assert not any(r.p for r in nobody)


def test_split_names(spark):
    names = ["Ada  van Dam", "Solo", "\tLeading Tab", "Trailing Space ", "   ", "Zoë  de la Cruz Jr."]
    first = _eval(spark, names, text.first_name_of)
    last = _eval(spark, names, text.last_name_of)
    assert first == ["Ada", "Solo", "Leading", "Trailing", None, "Zoë"]
    assert last == ["van Dam", "", "Tab", "Space", None, "de la Cruz Jr."]


def test_height_and_weight(spark):
    heights = ["6-8", "80", "6-", "6-8-1", "N/A", "", None, " 6-11"]
    assert _eval(spark, heights, text.height_inches_of) == [80, None, None, None, None, None, None, 83]
    weights = ["210", "210.5", "", " 215", None, "abc"]
    assert _eval(spark, weights, text.integer_or_null) == [210, None, None, 215, None, None]


def test_counters_and_metrics(spark):
    values = [None, float("nan"), 7.9, -2.5, 12.0]
    assert _eval(spark, values, text.counter_value, "double") == [0, 0, 7, -2, 12]
    assert _eval(spark, values, text.metric_value, "double") == [0.0, 0.0, 7.9, -2.5, 12.0]
    truncated = _eval(spark, values, text.truncated_or_null, "double")
    assert truncated == [None, None, 7, -2, 12]


def test_iso_dates(spark):
    got = _eval(spark, ["2024-03-14", "03/14/2024", "", None, "2023-02-30", "2024-3-1"], text.iso_date_or_null)
    assert [None if g is None else g.isoformat() for g in got] == ["2024-03-14", None, None, None, None, None]


def test_game_key(spark):
    assert _eval(spark, ["0022300001", "00423000000576", "x12", None], text.game_key) == \
        [22300001, 423000000576, None, None]


@pytest.mark.parametrize("value", [math.pi, 1e-9])
def test_decimal_parse_is_strict(spark, value):
    assert _eval(spark, [str(value), "1d", "1e3"], text.decimal_or_null) == [value, None, 1000.0]
