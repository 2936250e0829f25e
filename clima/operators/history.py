"""Where everyone worked at any time, from stored employees and dated survey lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast
from clima.operators.ingest import check_lines, clean_email
from clima.schema import DIMENSIONS
from clima.session import materialize
from clima.sources.tables import SurveyTables

PLACES = [dimension for dimension, *_ in DIMENSIONS]
#: Day number of statements without a date, which come before all others.
ALWAYS = -(1 << 31)


def _day(at: Column) -> Column:
    return F.coalesce(F.unix_date(at.cast("date")), F.lit(ALWAYS))


def beside(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: the nearest ``value`` that is not NULL before each row of the same email, or after it if ``later``.

    ``rows`` has ``email, day, at, kind`` and is ordered by ``at`` and ``kind``. A shared account may hold a large part
    of all rows, so each day of an email is walked by itself, and one row per day carries the value to other days.
    """
    turn = F.desc if later else F.asc
    nearest = F.min_by if later else F.max_by
    inside = Window.partitionBy("email", "day").orderBy(turn("at"), turn("kind")).rowsBetween(
        Window.unboundedPreceding, -1)
    across = Window.partitionBy("email").orderBy(turn("day")).rowsBetween(Window.unboundedPreceding, -1)
    held = F.when(F.col(value).isNotNull(), F.struct("at", "kind"))
    days = rows.groupBy("email", "day").agg(nearest(value, held).alias("_held")).select(
        "email", "day", F.last("_held", ignorenulls=True).over(across).alias("_carried"))
    return rows.withColumn("_near", F.last(value, ignorenulls=True).over(inside)).join(
        days, ["email", "day"], "left").withColumn(name, F.coalesce("_near", "_carried")).drop("_near", "_carried")


def employee_history(export: DataFrame, t: SurveyTables) -> tuple[DataFrame, DataFrame]:
    """The periods of everyone's department, position and location, and each stored response with those at its date.

    A person is a trimmed email. Lines that could not be loaded are ignored. Stored employees state their places from
    before all lines; of several with one email the greatest id counts, and of lines at one instant the greatest number.
    Responses whose author is unknown have no places.
    """
    people = t.employees.select(clean_email(F.col("email")).alias("email"), "id", *[d[4] for d in DIMENSIONS])
    for place, _, table, value, key in DIMENSIONS:
        names = bounded_broadcast(getattr(t, table).select(F.col("id").alias(key), F.col(value).alias(place)))
        people = people.join(names, key, "left")
    lines = check_lines(export).where("reason IS NULL")
    said = lines.select("email", F.col("response_date").alias("at"), F.col("line_no").alias("number"), *PLACES)
    stored = people.where("email IS NOT NULL").select(
        "email", F.lit(None).cast("timestamp_ntz").alias("at"), F.col("id").alias("number"), *PLACES)
    stated = said.unionByName(stored).groupBy("email", "at").agg(
        F.max_by(F.struct(*PLACES), "number").alias("places")).withColumns({"day": _day(F.col("at")), "kind": F.lit(0)})
    changes = materialize(beside(stated, "places", "before").where(
        "before IS NULL OR NOT before <=> places").drop("before"), "place-changes")
    periods = beside(changes.withColumn("start", F.struct("at")), "start", "next", later=True).select(
        "email", F.col("at").alias("valid_from"), F.col("next.at").alias("valid_to"), "places.*")

    written = t.feedback_responses.select("id", "employee_id", "response_date").join(
        people.select(F.col("id").alias("employee_id"), "email"), "employee_id", "left")
    period = F.struct("at", "places").alias("period")
    events = changes.select("email", "day", "at", "kind", period).unionByName(written.select(
        "email", _day(F.col("response_date")).alias("day"), F.col("response_date").alias("at"), F.lit(1).alias("kind"),
        F.col("id").alias("response_id"), "employee_id"), allowMissingColumns=True)
    placed = materialize(beside(events, "period", "held").where("kind = 1").select(
        "response_id", "employee_id", "email", F.col("at").alias("response_date"), F.col("held.at").alias("valid_from"),
        "held.places.*"), "placed-responses")
    counts = placed.where("email IS NOT NULL").groupBy("email", "valid_from").agg(F.count("*").alias("responses"))
    same = (periods["email"] == counts["email"]) & periods["valid_from"].eqNullSafe(counts["valid_from"])
    return periods.join(counts, same, "left").select(
        *[periods[c] for c in ["email", "valid_from", "valid_to", *PLACES]],
        F.coalesce("responses", F.lit(0)).cast("long").alias("responses")), placed
