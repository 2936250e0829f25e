"""Stored responses that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clima.session import materialize


def double_loads(responses: DataFrame) -> DataFrame:
    """``response_id, kept_id`` of each response that repeats one with a smaller id in all but id and load time.

    Text is compared exactly and NULL equals NULL. Responses without an employee may have different authors and are
    never copies.
    """
    said = [F.col(c).cast("string").alias(c) for c in responses.columns if c not in ("id", "created_at")]
    # JSON tells NULL from empty text, and its digest keeps long comments out of the shuffle.
    digest = F.sha2(F.to_json(F.struct(*said)), 256).alias("content")
    rows = materialize(responses.where("employee_id IS NOT NULL").select(F.col("id").alias("response_id"), digest),
                       "response-digests")
    first = rows.groupBy("content").agg(F.min("response_id").alias("kept_id"), F.count("*").alias("loads"))
    return rows.join(first.where("loads > 1"), "content").where("response_id <> kept_id").select("response_id", "kept_id")


def split_double_loads(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned responses, and the removed ones with the id that stays in their place (``kept_id``)."""
    doubles = materialize(double_loads(responses), "double-loads").withColumnRenamed("response_id", "id")
    return responses.join(doubles, "id", "left_anti"), responses.join(doubles, "id")
