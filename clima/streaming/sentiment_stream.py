"""Score comments of responses as they arrive.

Scoring is stateless per comment, so the streamed result equals the batch
result however the responses are split into micro-batches: each micro-batch
of responses is joined to the static employee, department and position
tables, unpivoted, scored and appended to a Parquet table, with progress in
the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clima.operators import relations as R
from clima.operators import sentiment as S
from clima.session import new_run_dir
from clima.sources.tables import SurveyTables, stream_parquet


def start_comment_scoring(spark: SparkSession, responses_path: str, root: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``responses_path`` is a folder (or file) of response Parquet files that
    grows over time; ``root`` holds the static employee and dimension tables.
    """
    static = SurveyTables.load(spark, root)
    stream = stream_parquet(spark, responses_path, static.feedback_responses.schema, max_files_per_trigger)
    t = SurveyTables(static.departments, static.positions, static.locations, static.organizational_units,
                     static.employees, stream)
    scored = S.score_context(R.feedback_context(t))
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out)


def stream_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored responses through scoring and return the scored table it wrote."""
    run = new_run_dir(spark, "sentiment-stream")
    q = start_comment_scoring(spark, f"{root.rstrip('/')}/feedback_responses.parquet", root, f"{run}/scored",
                              f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/scored")
