"""The three rounding rules against their definitions."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from courtline.functions.numeric import mean_round_nearest, round_half_away, round_nearest, round_scaled_even


def test_round_nearest_matches_exact_binary_rounding(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 200000) / 2000 for _ in range(3000)] + [rng.random() * 50 for _ in range(3000)]
    values += [0.0685, 0.0175, 92.15, 0.125, 2.675, -1.005, 0.0005, 34.335, 2.5, 3.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for d in (1, 2, 3):
        rows = df.select("x", round_nearest(F.col("x"), d).alias("r")).collect()
        assert [r.r for r in rows] == [round(r.x, d) for r in rows]


def _exact_mean_rounded(vals, d):
    m = sum(Fraction(v) for v in vals) / len(vals) * 10 ** d
    f = m.numerator // m.denominator
    rest = m - f
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and f % 2 == 1):
        f += 1
    return f / 10 ** d


def test_mean_round_nearest_is_exact_and_order_free(spark):
    rng = random.Random(11)
    rows = []
    for g in range(600):
        big = g % 2 == 0
        for _ in range(rng.randint(1, 9)):
            rows.append((g, rng.randint(0, 2000) / 10 if big else rng.randint(-50, 999) / 1000))
    # two values whose mean sits exactly on a tie: halves go to even
    rows += [(9001, 0.25), (9001, 0.0), (9002, 0.375), (9002, 0.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    for d in (1, 3):
        for part in (1, 5):
            got = {r.g: r.m for r in df.repartition(part).groupBy("g")
                   .agg(mean_round_nearest(F.col("x"), d).alias("m")).collect()}
            assert got == {g: _exact_mean_rounded(v, d) for g, v in groups.items()}


def test_half_away_and_scaled_even(spark):
    df = spark.createDataFrame([(28.125,), (28.135,), (2.5,), (0.125,), (-28.125,)], "x double")
    rows = df.select(round_half_away(F.col("x"), 2).alias("a"), round_scaled_even(F.col("x"), 2).alias("e"),
                     round_scaled_even(F.col("x"), 0).alias("e0")).collect()
    assert [r.a for r in rows] == [28.13, 28.14, 2.5, 0.13, -28.13]
    assert [r.e for r in rows] == [28.12, 28.14, 2.5, 0.12, -28.12]
    assert [r.e0 for r in rows] == [28.0, 28.0, 2.0, 0.0, -28.0]
