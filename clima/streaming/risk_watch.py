"""Watch responses as they arrive for employees at risk of leaving.

A response is at risk if both its eNPS and its expectation to stay are low. An employee is on the list while their last
response is at risk; the risk began with the first response of the unbroken run that ends there. Responses count by
date and id, not by arrival, so a late one can start, lengthen, split or end a run.

Once a calm response is known, nothing before it can matter again. So the state of an employee is their last calm
response and the at-risk responses after it, and each task reduces its rows to that before they are shuffled: a shared
account that answers all the time never lands in one task as a whole. State and progress live in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clima.session import new_run_dir
from clima.sources.tables import stream_parquet

#: Highest eNPS and expectation to stay that count as at risk.
LOW_ENPS, LOW_STAY = 6, 5
ROW = "employee_id long, at long, id long, risk boolean"
CHANGE = "employee_id long, since long, run_length long, last_response_id long, change string"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def risk_rows(responses: DataFrame) -> DataFrame:
    """Employee, time (microseconds), id and risk of each response with a known employee."""
    risk = (F.col("enps_score") <= LOW_ENPS) & (F.col("permanence_expectation") <= LOW_STAY)
    return responses.where("employee_id IS NOT NULL").select(
        "employee_id", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, response_date)").alias("at"), "id",
        F.coalesce(risk, F.lit(False)).alias("risk"))


def since_last_calm(rows: pd.DataFrame) -> pd.DataFrame:
    """Of each employee the last response that is not at risk and all later ones, in order."""
    rows = rows.sort_values(["employee_id", "at", "id"], ignore_index=True)
    place = pd.Series(rows.index, rows.index)
    calm = place.where(~rows["risk"].astype(bool), -1).groupby(rows["employee_id"]).transform("max")
    return rows[place >= calm]


def _reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield since_last_calm(rows)


def _watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new responses into an employee's state; tells when the employee's entry on the list changes."""
    at, ids, risk = state.get if state.exists else ([], [], [])
    known = pd.DataFrame({"employee_id": key[0], "at": at, "id": ids, "risk": risk})
    rows = since_last_calm(pd.concat([known, *parts], ignore_index=True) if len(known) else pd.concat([*parts]))
    state.update((rows["at"].tolist(), rows["id"].tolist(), rows["risk"].astype(bool).tolist()))
    run, before = rows[rows["risk"].astype(bool)], [x for x, r in zip(ids, risk) if r]
    if len(run) and run["id"].tolist() != before:
        yield pd.DataFrame({"employee_id": [key[0]], "since": run["at"].iloc[0], "run_length": len(run),
                            "last_response_id": run["id"].iloc[-1], "change": "changed" if before else "entered"})
    elif before and not len(run):
        yield pd.DataFrame({"employee_id": [key[0]], "since": [None], "run_length": [None], "last_response_id": [None],
                            "change": ["left"]}).astype({c: "Int64" for c in ("since", "run_length", "last_response_id")})


def start_risk_watch(spark: SparkSession, responses_path: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the watch; returns the ``StreamingQuery``.

    Changes of the list are written below ``out``, one folder per micro-batch: ``entered`` (the alert), ``changed`` and
    ``left``. A batch repeated after a restart replaces its folder. :func:`risk_list` reads the list.
    """
    schema = spark.read.parquet(responses_path).schema
    rows = risk_rows(stream_parquet(spark, responses_path, schema, max_files_per_trigger)).mapInPandas(_reduced, ROW)
    changes = rows.groupBy("employee_id").applyInPandasWithState(
        _watch, CHANGE, "at array<long>, ids array<long>, risk array<boolean>", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={number}")

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def risk_list(spark: SparkSession, out: str) -> DataFrame:
    """Employees now at risk, when it began, and how many responses it has lasted."""
    changes = spark.read.schema(CHANGE + ", batch long").parquet(out)
    latest = changes.groupBy("employee_id").agg(
        F.max_by(F.struct("since", "run_length", "last_response_id", "change"), "batch").alias("now"))
    return latest.where("now.change <> 'left'").select(
        "employee_id", F.expr(f"timestampadd(MICROSECOND, now.since, {EPOCH})").alias("since"), "now.run_length",
        "now.last_response_id")


def stream_risk_watch(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored responses through the watch; returns the list at the end."""
    run = new_run_dir(spark, "risk-watch")
    start_risk_watch(spark, f"{root.rstrip('/')}/feedback_responses.parquet", f"{run}/changes",
                     f"{run}/checkpoint").awaitTermination()
    return risk_list(spark, f"{run}/changes")
