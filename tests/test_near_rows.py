"""Leaving out rows that a join won't match."""

from courtline.functions.near import near_rows


def test_keeps_every_match_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("if(id % 100 = 1, null, id) AS id", "id AS n")
    keys = spark.createDataFrame([(i,) for i in range(0, 20_000, 200)] + [(0,), (None,)], "k long")
    kept = near_rows(rows, rows.id, keys)
    assert kept.columns == rows.columns
    found = [r.n for r in kept.where("id is not null").collect()]
    assert set(range(0, 20_000, 200)) <= set(found) and len(found) == len(set(found)) < 120
