"""Joins over the stored survey tables and the checks run after an import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast, lead_columns
from clima.schema import RESPONSE_COLUMNS
from clima.sources.tables import SurveyTables

# Mean eNPS (rounded half up to 2 places) and response count per department,
# highest mean first.
ENPS_BY_DEPARTMENT_SQL = """
SELECT d.name AS department,
       CAST(ROUND(AVG(r.enps_score), 2) AS DOUBLE) AS avg_enps,
       COUNT(*) AS response_count
FROM feedback_responses r
JOIN employees e ON r.employee_id = e.id
JOIN departments d ON e.department_id = d.id
GROUP BY d.name
ORDER BY avg_enps DESC NULLS LAST, department
"""

# Employees per department, empty departments included, largest first.
DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.name AS department, COUNT(e.id) AS employee_count
FROM departments d LEFT JOIN employees e ON e.department_id = d.id
GROUP BY d.id, d.name
ORDER BY employee_count DESC, department
"""


def department_headcount(t: SurveyTables) -> DataFrame:
    """Employees per department, including departments with none.

    Employees are pre-aggregated by ``department_id`` (partial aggregation, so a
    crowded department costs nothing extra) and the small per-department counts
    are joined to the department table.
    """
    counts = t.employees.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employee_count"))
    d = t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    return (
        d.join(counts, "department_id", "left")
        .select("department", F.coalesce("employee_count", F.lit(0)).cast("long").alias("employee_count"))
        .orderBy(F.desc("employee_count"), "department")
    )


def enps_by_department(t: SurveyTables) -> DataFrame:
    """Mean eNPS (half up, 2 places) and response count per department with responses.

    Responses are aggregated per ``employee_id`` first, so the fact table is
    reduced before it meets the employee table; the kiosk employee's many
    responses collapse to one partial row.
    """
    per_emp = t.feedback_responses.groupBy("employee_id").agg(
        F.sum("enps_score").alias("s"), F.count("enps_score").alias("c"), F.count(F.lit(1)).alias("n"))
    emps = t.employees.select(F.col("id").alias("employee_id"), "department_id")
    d = bounded_broadcast(t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")))
    joined = per_emp.join(emps, "employee_id").join(d, "department_id")
    agg = joined.groupBy("department").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("response_count"))
    return agg.select(
        "department",
        F.round(F.try_divide(F.col("s").cast("decimal(38,10)"), F.col("c")), 2).cast("double").alias("avg_enps"),
        F.col("response_count").cast("long"),
    ).orderBy(F.desc_nulls_last("avg_enps"), "department")


def feedback_context(t: SurveyTables) -> DataFrame:
    """Responses with employee name, department name and position title (inner joins)."""
    emps = t.employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"),
                              "department_id", "position_id")
    d = bounded_broadcast(t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name")))
    p = bounded_broadcast(t.positions.select(F.col("id").alias("position_id"), F.col("title").alias("position_title")))
    r = t.feedback_responses.withColumnRenamed("id", "response_id")
    joined = r.join(emps, "employee_id").join(d, "department_id").join(p, "position_id").drop(
        "department_id", "position_id")
    return lead_columns(joined, ["response_id", "employee_id", "employee_name", "department_name", "position_title"])


def employee_profile(t: SurveyTables) -> DataFrame:
    """Employees with department name and position title (inner joins)."""
    d = bounded_broadcast(t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department_name")))
    p = bounded_broadcast(t.positions.select(F.col("id").alias("position_id"), F.col("title").alias("position_title")))
    return t.employees.join(d, "department_id").join(p, "position_id").select(
        "id", "department_name", "position_title", "gender", "generation", "company_tenure")


def survey_wide(t: SurveyTables) -> DataFrame:
    """One wide row per response joined to its employee and the four dimensions.

    The two ids become ``response_id`` and ``employee_id``; dimension names
    become ``department``, ``position`` and ``location``.
    """
    emps = t.employees.withColumnRenamed("id", "employee_id")
    d = bounded_broadcast(t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")))
    p = bounded_broadcast(t.positions.select(F.col("id").alias("position_id"), F.col("title").alias("position")))
    loc = bounded_broadcast(t.locations.select(F.col("id").alias("location_id"), F.col("name").alias("location")))
    org = bounded_broadcast(t.organizational_units.withColumnRenamed("id", "org_unit_id"))
    r = t.feedback_responses.withColumnRenamed("id", "response_id")
    joined = (
        r.join(emps, "employee_id").join(d, "department_id").join(p, "position_id")
        .join(loc, "location_id").join(org, "org_unit_id")
    )
    return lead_columns(joined, ["response_id", "employee_id", "department", "position", "location", "generation",
                                 "gender", "company_tenure"])


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, NULL count and the table's row count, in one scan."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").cast("long").alias("null_count"), F.lit(i).alias("ord"))
        for i, f in enumerate(fields)
    ])
    return wide.select(F.explode(rows).alias("c"), F.col("_rows").cast("long").alias("row_count")).select(
        "c.column_name", "c.data_type", "c.null_count", "row_count")


def cluster_members(segments: DataFrame, employees: DataFrame, cluster: int | None = None) -> DataFrame:
    """Employees in each stored segment (or in one, when ``cluster`` is given)."""
    seg = segments if cluster is None else segments.where(F.col("cluster") == cluster)
    return seg.select("employee_id", "cluster").join(
        employees.select(F.col("id").alias("employee_id"), "name", "department_id"), "employee_id")


# Employees with department name and position title (inner joins).
EMPLOYEE_PROFILE_SQL = """
SELECT e.id, d.name AS department_name, p.title AS position_title, e.gender, e.generation, e.company_tenure
FROM employees e
JOIN departments d ON e.department_id = d.id
JOIN positions p ON e.position_id = p.id
"""

# Employees of every stored segment.
CLUSTER_MEMBERS_SQL = """
SELECT s.employee_id, s.cluster, e.name, e.department_id
FROM segment_assignments s JOIN employees e ON e.id = s.employee_id
"""

# Responses with employee name, department name and position title.
FEEDBACK_CONTEXT_SQL = """
SELECT r.id AS response_id, r.employee_id, e.name AS employee_name, d.name AS department_name,
       p.title AS position_title, """ + ", ".join("r." + c for c in RESPONSE_COLUMNS[2:]) + """
FROM feedback_responses r
JOIN employees e ON r.employee_id = e.id
JOIN departments d ON e.department_id = d.id
JOIN positions p ON e.position_id = p.id
"""
