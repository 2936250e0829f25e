"""Key figures of the dashboard, kept current as responses arrive.

The stream keeps one row of sums per department and position. Every choice of the dashboard's filters is a sum of such
rows, so it is put together when the figures are read. State and progress live in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast, ratio
from clima.schema import SCORE_COLUMNS
from clima.session import new_run_dir
from clima.sources.tables import SurveyTables, read_table, stream_parquet

FILTERS = ["department", "position"]


def _sums() -> dict[str, Column]:
    """What is added up over responses; answers off the scale are ignored."""
    enps = F.col("enps_score")
    sums = {"responses": F.count(F.lit(1)), "promoters": F.count_if(enps.between(9, 10)),
            "passives": F.count_if(enps.between(7, 8)), "detractors": F.count_if(enps.between(0, 6))}
    for c in SCORE_COLUMNS:
        valid = F.col(c).between(0 if c == "enps_score" else 1, 10)
        sums |= {f"answers_{c}": F.count_if(valid), f"total_{c}": F.coalesce(F.sum(F.when(valid, F.col(c))), F.lit(0))}
    return sums


def _places(t: SurveyTables) -> DataFrame:
    """Department and position of each stored employee by name, NULL where unknown."""
    departments = t.departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    positions = t.positions.select(F.col("id").alias("position_id"), F.col("title").alias("position"))
    return t.employees.select(F.col("id").alias("employee_id"), "department_id", "position_id").join(
        bounded_broadcast(departments), "department_id", "left").join(
        bounded_broadcast(positions), "position_id", "left").select("employee_id", *FILTERS)


def start_dashboard(spark: SparkSession, responses_path: str, root: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start keeping the figures; returns the ``StreamingQuery``.

    Each micro-batch writes the rows it changed to a folder of its own below ``out``; a batch repeated after a restart
    replaces its folder. ``root`` holds the employees and their departments and positions, which stand still.
    """
    schema = read_table(spark, root, "feedback_responses").schema
    stream = stream_parquet(spark, responses_path, schema, max_files_per_trigger).select("employee_id", *SCORE_COLUMNS)
    sums = stream.join(_places(SurveyTables.load(spark, root)), "employee_id").groupBy(*FILTERS).agg(
        *[c.alias(name) for name, c in _sums().items()])

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={number}")

    writer = sums.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def dashboard(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The current figures for every choice of filters that a stored employee fits; an unused filter is NULL."""
    names = list(_sums())
    schema = ", ".join(["department string", "position string", *[f"{n} long" for n in names], "batch long"])
    latest = spark.read.schema(schema).parquet(out).groupBy(*FILTERS).agg(
        F.max_by(F.struct(*names), "batch").alias("now")).select(*FILTERS, "now.*", F.lit(0).cast("long").alias("employees"))
    people = _places(SurveyTables.load(spark, root)).groupBy(*FILTERS).agg(F.count("*").alias("employees"))
    rows = people.unionByName(latest, allowMissingColumns=True)
    none = F.lit(None).cast("string")
    choices = F.array(*[F.struct(d.alias("department"), p.alias("position"), used.alias("fits")) for d, p, used in [
        (none, none, F.lit(True)), (F.col("department"), none, F.col("department").isNotNull()),
        (none, F.col("position"), F.col("position").isNotNull()),
        (F.col("department"), F.col("position"), F.col("department").isNotNull() & F.col("position").isNotNull())]])
    added = rows.select(F.explode(choices).alias("choice"), "employees", *names).where("choice.fits").groupBy(
        "choice.department", "choice.position").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ["employees", *names]])
    return added.select(*FILTERS, "employees", "responses", "promoters", "passives", "detractors", *[
        ratio(F.col(f"total_{c}"), F.col(f"answers_{c}")).alias(f"mean_{c}") for c in SCORE_COLUMNS])


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored responses into the dashboard; returns its figures at the end."""
    run = new_run_dir(spark, "dashboard")
    start_dashboard(spark, f"{root.rstrip('/')}/feedback_responses.parquet", root, f"{run}/figures",
                    f"{run}/checkpoint").awaitTermination()
    return dashboard(spark, root, f"{run}/figures")
