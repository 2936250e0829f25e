"""Joined views of the stored survey tables and post-import checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.operators import drivers, history, release
from clima.operators import relations as ops
from clima.operators import scorecards
from clima.session import materialize, new_run_dir
from clima.sources.tables import SurveyTables, read_export, read_segments


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Employees per department, empty departments included."""
    return ops.department_headcount(SurveyTables.load(spark, root))


def enps_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Mean eNPS and response count per department."""
    return ops.enps_by_department(SurveyTables.load(spark, root))


def feedback_context(spark: SparkSession, root: str) -> DataFrame:
    """Responses with employee name, department name and position title."""
    return ops.feedback_context(SurveyTables.load(spark, root))


def employee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Employees with department name and position title."""
    return ops.employee_profile(SurveyTables.load(spark, root))


def survey_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per response over all six tables."""
    return ops.survey_wide(SurveyTables.load(spark, root))


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-column type and NULL count of the stored responses."""
    return ops.profile_table(SurveyTables.load(spark, root).feedback_responses)


def cluster_members(spark: SparkSession, root: str, cluster: int | None = None) -> DataFrame:
    """Employees of each stored segment."""
    return ops.cluster_members(read_segments(spark, root), SurveyTables.load(spark, root).employees, cluster)


def enps_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly Net Promoter Score of each department."""
    return scorecards.enps_trend(SurveyTables.load(spark, root))


def engagement_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard of every node of the organisation tree."""
    return scorecards.engagement_scorecard(SurveyTables.load(spark, root))


def employee_report(spark: SparkSession, root: str) -> DataFrame:
    """Every employee's scores beside the means of their department and the company.

    The report is stored with one record per employee; this returns a row per employee and score.
    """
    records = materialize(scorecards.employee_records(SurveyTables.load(spark, root)), "employee-report")
    return records.select("employee_id", "department", "position", "company_tenure", F.inline("scores"))


def engagement_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which questions drive the recommendation score of each department."""
    return drivers.engagement_drivers(SurveyTables.load(spark, root))


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of everyone's department, position and location, with the responses written in each.

    The history is stored, as is each response with the places held at its date.
    """
    periods, _ = history.employee_history(read_export(spark, root), SurveyTables.load(spark, root))
    return materialize(periods, "employee-history")


def release_answers(spark: SparkSession, root: str, out: str, least: int = 5) -> dict[str, str]:
    """Publish the answers of people who share their traits with enough others; returns table name to path.

    ``answers`` is sorted by what it shows, so its order tells nothing about ids or loads. ``report`` counts the
    responses that were published and withheld.
    """
    paths = {name: f"{out}/{name}" for name in ("answers", "report")}
    answers = materialize(release.anonymous_answers(SurveyTables.load(spark, root), least), "answers-to-release")
    shown = answers.where("NOT withheld").drop("withheld")
    shown.orderBy(*shown.columns).write.parquet(paths["answers"])
    answers.agg(F.count_if(~F.col("withheld")).alias("published"), F.count_if("withheld").alias("withheld")).write.parquet(
        paths["report"])
    return paths


def anonymous_release(spark: SparkSession, root: str) -> DataFrame:
    """Survey answers that single nobody out."""
    return spark.read.parquet(release_answers(spark, root, new_run_dir(spark, "release"))["answers"])
