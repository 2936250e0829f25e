"""Streaming import and scoring end in the same tables as the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from clima.streaming.sentiment_stream import start_comment_scoring

COLS = ["line_no", "employee_id", "response_date", "enps_score"]


def _split_export(spark, small, folder, files):
    """Land one Parquet file per export file name, as an export feed would."""
    export = spark.read.parquet(f"{small}/survey_export.parquet")
    for name in files:
        export.where(F.col("source_file") == name).toPandas().to_parquet(f"{folder}/{name}.parquet", index=False)


def test_stream_scoring_equals_batch(spark, small):
    from clima.plans.sentiment import scored_comments

    run = tempfile.mkdtemp(prefix="scoring-")
    responses = spark.read.parquet(f"{small}/feedback_responses.parquet")
    folder = os.path.join(run, "responses")
    responses.repartition(4).write.parquet(folder)
    q = start_comment_scoring(spark, folder, small, f"{run}/scored", f"{run}/checkpoint", max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["response_id", "field", "sentiment_label", "confidence", "sentiment_score"]
    streamed = spark.read.parquet(f"{run}/scored").select(*cols)
    batch = scored_comments(spark, small).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
