"""Survey answers without names, published so that nobody can be singled out by their traits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast
from clima.schema import DIMENSIONS, SCORE_COLUMNS
from clima.session import materialize
from clima.sources.tables import SurveyTables

TRAITS = ["department", "position", "location", "company_tenure", "generation", "gender"]
#: The order in which people who share their traits with too few others lose them.
GIVEN_UP = ["location", "position", "company_tenure", "generation", "gender", "department"]


def hide_rare(people: DataFrame, least: int) -> DataFrame:
    """``people`` with their traits cut down until at least ``least`` share what is left, and ``withheld``.

    Groups of enough people keep their traits. All others give up one trait and are grouped again among themselves, and
    so on; whoever is left in the end is withheld. Only counts per combination of traits are grouped again and again.
    """
    counts = materialize(people.groupBy(*TRAITS).agg(F.count("*").alias("n")), "trait-counts")
    rest, safe = counts, []
    for lost in range(len(GIVEN_UP) + 1):
        if lost:
            rest = rest.withColumn(GIVEN_UP[lost - 1], F.lit(None).cast("string")).groupBy(*TRAITS).agg(
                F.sum("n").alias("n"))
        safe.append(rest.where(F.col("n") >= least).select(F.lit(lost).alias("lost"), *[
            F.col(c).alias(f"shown_{c}") for c in TRAITS]))
        rest = rest.where(F.col("n") < least)
    safe = bounded_broadcast(materialize(reduce(DataFrame.unionByName, safe), "safe-traits"))

    shown = {c: F.when(F.col("tried") <= GIVEN_UP.index(c), F.col(c)) for c in TRAITS}
    tries = counts.withColumn("tried", F.explode(F.sequence(F.lit(0), F.lit(len(GIVEN_UP)))))
    fits = reduce(lambda a, b: a & b, [shown[c].eqNullSafe(F.col(f"shown_{c}")) for c in TRAITS])
    # The first group that was large enough is the one its people were published with.
    first = tries.join(safe, (F.col("tried") == F.col("lost")) & fits).groupBy(*TRAITS).agg(F.min("lost").alias("lost"))
    first = bounded_broadcast(first.withColumnsRenamed({c: f"of_{c}" for c in TRAITS}))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in TRAITS])
    return people.join(first, same, "left").drop(*[f"of_{c}" for c in TRAITS]).withColumns({
        **{c: F.when(F.col("lost") <= GIVEN_UP.index(c), F.col(c)) for c in TRAITS},
        "withheld": F.col("lost").isNull()}).drop("lost")


def anonymous_answers(t: SurveyTables, least: int = 5) -> DataFrame:
    """Month, traits and scores of every response of a stored employee, and whether it must be withheld.

    Every combination of traits that is not withheld belongs to at least ``least`` people, however often each answered.
    """
    people = t.employees.join(t.feedback_responses.select(F.col("employee_id").alias("id")), "id", "left_semi")
    for trait, _, table, value, key in DIMENSIONS:
        people = people.join(bounded_broadcast(getattr(t, table).select(
            F.col("id").alias(key), F.col(value).alias(trait))), key, "left")
    hidden = hide_rare(people.select(F.col("id").alias("employee_id"), *TRAITS), least)
    month = F.trunc(F.col("response_date").cast("date"), "month").alias("month")
    return t.feedback_responses.select("employee_id", month, *SCORE_COLUMNS).join(
        bounded_broadcast(hidden), "employee_id").select("month", *TRAITS, *SCORE_COLUMNS, "withheld")
