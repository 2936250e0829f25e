"""Shared building blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from clima.operators.common import number_in_order


def test_number_in_order_matches_a_global_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k")).repartition(13)
    got = number_in_order(df, "k").orderBy("k").collect()
    assert [r["rn"] for r in got] == list(range(1, 5001))


def test_number_in_order_empty(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert number_in_order(df, "k").count() == 0


def test_total_before_matches_a_running_sum(spark):
    from clima.operators.common import total_before

    df = spark.range(1, 3001).select((F.col("id") * 37 % 3001).alias("v"), (F.col("id") % 5).alias("t")).repartition(9)
    got = {r["v"]: r["before"] for r in total_before(df, "v", "t").collect()}
    rows = sorted((r["v"], r["t"]) for r in df.collect())
    run = 0
    for v, t in rows:
        assert got[v] == run
        run += t
