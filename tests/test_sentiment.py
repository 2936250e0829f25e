"""Lexicon sentiment: labels and the computed score, normalised score and confidence.

The comments are invented for these tests; expected numbers are worked out by hand from the word weights.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from clima.plans.sentiment import comments
from clima.schema import COMMENT_COLUMNS


def test_comments_of_a_shared_account_are_spread_over_tasks(spark, tmp_path):
    """All answers of this made-up company come from one account."""
    one = spark.range(1, 2)
    tables = {
        "employees": one.selectExpr("id", "'Kiosk' AS name", "id AS department_id", "id AS position_id"),
        "departments": one.selectExpr("id", "'sales' AS name"), "positions": one.selectExpr("id", "'clerk' AS title"),
        "locations": one, "organizational_units": one,
        "feedback_responses": spark.range(400).select("id", F.lit(1).cast("long").alias("employee_id"),
                                                      *[F.lit("bom").alias(c) for c in COMMENT_COLUMNS])}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    shares = [r["count"] for r in comments(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 3200 and max(shares) < 800
