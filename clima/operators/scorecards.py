"""Net Promoter Score over time and engagement scorecards of the organisation tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast, pct
from clima.schema import ORG_LEVELS, SCORE_COLUMNS
from clima.session import materialize
from clima.sources.tables import SurveyTables

AGREEMENT_SCORES = [c for c in SCORE_COLUMNS if c != "enps_score"]

# Monthly score of each department, its change and the score of three months together.
ENPS_TREND_SQL = """
WITH answered AS (
  SELECT d.name AS department, CAST(date_trunc('month', r.response_date) AS DATE) AS month, r.enps_score AS score
  FROM feedback_responses r JOIN employees e ON r.employee_id = e.id JOIN departments d ON e.department_id = d.id),
months AS (
  SELECT department, CAST(m AS DATE) AS month FROM (SELECT DISTINCT department FROM answered),
    (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS m FROM answered)),
counted AS (
  SELECT department, month, COUNT(*) FILTER (score BETWEEN 0 AND 10) AS answers,
    COUNT(*) FILTER (score IN (9, 10)) - COUNT(*) FILTER (score BETWEEN 0 AND 6) AS net
  FROM months LEFT JOIN answered USING (department, month) GROUP BY department, month),
scored AS (SELECT *, CAST(100 * net AS DOUBLE) / NULLIF(answers, 0) AS enps FROM counted)
SELECT department, month, answers, enps,
  enps - LAG(enps) OVER (PARTITION BY department ORDER BY month) AS change,
  CAST(100 * SUM(net) OVER near AS DOUBLE) / NULLIF(SUM(answers) OVER near, 0) AS enps_3m
FROM scored WINDOW near AS (PARTITION BY department ORDER BY month ROWS 2 PRECEDING)
"""

# Employees, participation and scores of every node of the organisation tree.
ENGAGEMENT_SCORECARD_SQL = """
WITH node AS (
  SELECT id, CAST(level AS INTEGER) AS level, """ + ", ".join(
    f"CASE WHEN level >= {i} THEN {c} END AS {c}" for i, c in enumerate(ORG_LEVELS)) + """
  FROM organizational_units, (SELECT unnest(range(5)) AS level)),
person AS (
  SELECT e.id, e.org_unit_id, r.* EXCLUDE (id) FROM employees e LEFT JOIN feedback_responses r ON r.employee_id = e.id)
SELECT level, """ + ", ".join(ORG_LEVELS) + """, COUNT(DISTINCT p.id) AS employees,
  COUNT(DISTINCT p.employee_id) AS respondents,
  100.0 * COUNT(DISTINCT p.employee_id) / NULLIF(COUNT(DISTINCT p.id), 0) AS participation,
  COUNT(p.employee_id) AS responses,
  100.0 * (COUNT(*) FILTER (enps_score IN (9, 10)) - COUNT(*) FILTER (enps_score BETWEEN 0 AND 6))
    / NULLIF(COUNT(*) FILTER (enps_score BETWEEN 0 AND 10), 0) AS enps, """ + ", ".join(
    f"100.0 * COUNT(*) FILTER ({c} BETWEEN 7 AND 10) / NULLIF(COUNT(*) FILTER ({c} BETWEEN 1 AND 10), 0) "
    f"AS favourable_{c}" for c in AGREEMENT_SCORES) + """
FROM node LEFT JOIN person p ON p.org_unit_id = node.id GROUP BY ALL
"""


def _promoter_counts() -> list[Column]:
    """Valid eNPS answers, and promoters (9-10) less detractors (0-6)."""
    score = F.col("enps_score")
    return [F.count_if(score.between(0, 10)).alias("answers"),
            (F.count_if(score.between(9, 10)) - F.count_if(score.between(0, 6))).alias("net")]


def enps_trend(t: SurveyTables) -> DataFrame:
    """Monthly Net Promoter Score of each department, its change and the score of three months' pooled answers.

    Months run from the first to the last response of all departments; months without answers have NULL scores.
    Responses are counted per employee and month before they meet the employee table.
    """
    month = F.trunc(F.col("response_date").cast("date"), "month").alias("month")
    counts = t.feedback_responses.groupBy("employee_id", month).agg(*_promoter_counts())
    names = bounded_broadcast(t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")))
    people = t.employees.select(F.col("id").alias("employee_id"), "department_id").join(names, "department_id")
    monthly = materialize(counts.join(people, "employee_id").groupBy("department", "month").agg(
        F.sum("answers").alias("answers"), F.sum("net").alias("net")), "months")
    months = F.sequence(monthly.select(F.min("month")).scalar(), monthly.select(F.max("month")).scalar(),
                        F.expr("INTERVAL 1 MONTH"))
    grid = monthly.select("department").distinct().withColumn("month", F.explode(months))
    full = grid.join(monthly, ["department", "month"], "left").fillna(0, ["answers", "net"])
    order = Window.partitionBy("department").orderBy("month")
    near = order.rowsBetween(-2, 0)
    return full.withColumn("enps", pct(F.col("net"), F.col("answers"))).select(
        "department", "month", "answers", "enps", (F.col("enps") - F.lag("enps").over(order)).alias("change"),
        pct(F.sum("net").over(near), F.sum("answers").over(near)).alias("enps_3m"))


def engagement_scorecard(t: SurveyTables) -> DataFrame:
    """Employees, participation, Net Promoter Score and favourable answers of every node of the organisation tree.

    Responses are counted per employee, then per unit; only one row per unit is repeated for its five levels.
    Favourable answers are 7-10 of 1-10. Units without employees have zero counts and NULL ratios.
    """
    counted = [F.count(F.lit(1)).alias("responses"), *_promoter_counts()]
    for c in AGREEMENT_SCORES:
        counted += [F.count_if(F.col(c).between(7, 10)).alias(f"high_{c}"), F.count_if(F.col(c).between(1, 10)).alias(f"all_{c}")]
    answers = t.feedback_responses.groupBy("employee_id").agg(*counted)
    sums = [c for c in answers.columns if c != "employee_id"]
    people = t.employees.where("org_unit_id IS NOT NULL").select(F.col("id").alias("employee_id"), "org_unit_id")
    units = people.join(answers, "employee_id", "left").groupBy(F.col("org_unit_id").alias("id")).agg(
        F.count(F.lit(1)).alias("employees"), F.count("responses").alias("respondents"), *[F.sum(c).alias(c) for c in sums])
    sums = ["employees", "respondents", *sums]
    levels = t.organizational_units.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(ORG_LEVELS) - 1)))).select(
        "id", "level", *[F.when(F.col("level") >= i, F.col(c)).alias(c) for i, c in enumerate(ORG_LEVELS)])
    nodes = levels.join(units, "id", "left").groupBy("level", *ORG_LEVELS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    return nodes.select(
        "level", *ORG_LEVELS, "employees", "respondents",
        pct(F.col("respondents"), F.col("employees")).alias("participation"), "responses",
        pct(F.col("net"), F.col("answers")).alias("enps"),
        *[pct(F.col(f"high_{c}"), F.col(f"all_{c}")).alias(f"favourable_{c}") for c in AGREEMENT_SCORES])

# Each employee's scores beside the means of their department and of everybody.
EMPLOYEE_REPORT_SQL = """
WITH answer AS (
  SELECT e.id AS employee_id, e.department_id, score, value, response_date, r.id
  FROM (UNPIVOT feedback_responses ON """ + ", ".join(SCORE_COLUMNS) + """ INTO NAME score VALUE value) r
  JOIN employees e ON r.employee_id = e.id
  WHERE value BETWEEN CASE WHEN score = 'enps_score' THEN 0 ELSE 1 END AND 10),
own AS (SELECT employee_id, score, COUNT(*) AS answers, arg_max(value, (response_date, id)) AS latest, AVG(value) AS mean
        FROM answer GROUP BY ALL),
near AS (SELECT department_id, score, AVG(value) AS mean FROM answer GROUP BY ALL),
everybody AS (SELECT score, AVG(value) AS mean FROM answer GROUP BY ALL)
SELECT e.id AS employee_id, d.name AS department, p.title AS position, e.company_tenure, s.score,
  COALESCE(own.answers, 0) AS answers, own.latest, own.mean AS employee_mean,
  CASE WHEN d.id IS NOT NULL THEN near.mean END AS department_mean, everybody.mean AS company_mean
FROM employees e CROSS JOIN (SELECT unnest([""" + ", ".join(f"'{c}'" for c in SCORE_COLUMNS) + """]) AS score) s
LEFT JOIN departments d ON d.id = e.department_id LEFT JOIN positions p ON p.id = e.position_id
LEFT JOIN own ON own.employee_id = e.id AND own.score = s.score
LEFT JOIN near ON near.department_id = e.department_id AND near.score = s.score
LEFT JOIN everybody ON everybody.score = s.score
"""


def employee_records(t: SurveyTables) -> DataFrame:
    """One record per stored employee: ``scores`` holds all eight scores beside the department's and company's means.

    Only answers within a score's range count. Answers are summed per employee first; department and company means come
    from those sums, so responses are read and shuffled once.
    """
    def summed(score: str) -> Column:
        answer = F.when(F.col(score).between(0 if score == "enps_score" else 1, 10), F.col(score))
        order = F.when(answer.isNotNull(), F.struct("response_date", "id"))
        return F.struct(F.count(answer).alias("answers"), F.sum(answer).alias("total"),
                        F.max_by(answer, order).alias("latest")).alias(score)

    own = t.feedback_responses.where("employee_id IS NOT NULL").groupBy("employee_id").agg(*map(summed, SCORE_COLUMNS))
    people = t.employees.select(F.col("id").alias("employee_id"), "department_id", "position_id", "company_tenure")
    people = materialize(people.join(own, "employee_id", "left"), "employee-scores")
    mean = lambda c: F.try_divide(F.sum(f"{c}.total").cast("double"), F.sum(f"{c}.answers")).alias(c)
    departments = t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    near = people.groupBy("department_id").agg(*map(mean, SCORE_COLUMNS)).join(departments, "department_id").select(
        "department_id", "department", F.struct(*SCORE_COLUMNS).alias("near"))
    company = people.agg(*map(mean, SCORE_COLUMNS)).select(F.struct(*SCORE_COLUMNS).alias("everybody"))
    positions = t.positions.select(F.col("id").alias("position_id"), F.col("title").alias("position"))
    scores = F.array(*[F.struct(
        F.lit(c).alias("score"), F.coalesce(f"{c}.answers", F.lit(0)).cast("long").alias("answers"),
        F.col(f"{c}.latest").alias("latest"),
        F.try_divide(F.col(f"{c}.total").cast("double"), F.col(f"{c}.answers")).alias("employee_mean"),
        F.col(f"near.{c}").alias("department_mean"), F.col(f"everybody.{c}").alias("company_mean")) for c in SCORE_COLUMNS])
    return people.join(bounded_broadcast(near), "department_id", "left").join(
        bounded_broadcast(positions), "position_id", "left").withColumn("everybody", company.scalar()).select(
        "employee_id", "department", "position", "company_tenure", scores.alias("scores"))
