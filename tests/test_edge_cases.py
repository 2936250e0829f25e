"""Edge cases of date parsing and the choice of k."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clima.functions import scores


def test_second_sixty_is_no_valid_time(spark):
    rows = spark.createDataFrame([("2024-03-01 10:59:60",), ("2024-03-01 10:59:59",)], "t string")
    assert [r[0] is None for r in rows.select(scores.parse_response_date(F.col("t"))).collect()] == [True, False]
