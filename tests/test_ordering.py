"""Distributed gapless numbering against a single-partition row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.functions.ordering import running_total, sequence_number


def test_sequence_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").desc(), F.col("k").asc()]
    ours = {(r.g, r.k): r.n for r in sequence_number(df.repartition(13), order, "n", partitions=6).collect()}
    want = {(r.g, r.k): r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == want
    assert sorted(ours.values()) == list(range(1, 5001))


def test_running_total_of_weights(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(100)], "k int, w int")
    got = {r.k: r.t for r in running_total(df, [F.col("k")], F.col("w"), "t", partitions=5).collect()}
    acc, want = 0, {}
    for k in range(100):
        acc += k % 4
        want[k] = acc
    assert got == want


def test_numbered_rows_are_not_shuffled_again(spark):
    numbered = sequence_number(spark.range(100), [F.col("id")], "n", partitions=4)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition(" not in plan and "RepartitionBy" not in plan and "Window" not in plan
