"""Which questions drive the recommendation score of each department."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clima.operators.common import bounded_broadcast
from clima.schema import SCORE_COLUMNS
from clima.sources.tables import SurveyTables

QUESTIONS_ASKED = [c for c in SCORE_COLUMNS if c != "enps_score"]


def _shares(questions: list[str]):
    """Kernel that splits R squared over the questions, from each department's sums of scores and of their products."""
    size = len(questions)
    weights = [factorial(n) * factorial(size - 1 - n) / factorial(size) for n in range(size)]

    def explained(link: np.ndarray) -> np.ndarray:
        """R squared of every set of questions (bit i stands for question i), from the correlations."""
        found = np.zeros(1 << size)
        for chosen in range(1, 1 << size):
            at = [i for i in range(size) if chosen >> i & 1]
            # The pseudo-inverse leaves out questions that others of the set already state.
            found[chosen] = link[at, -1] @ np.linalg.pinv(link[np.ix_(at, at)], 1e-9, hermitian=True) @ link[at, -1]
        return np.clip(found, 0.0, 1.0)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for department, n, sums, products in rows.itertuples(index=False):
                total = np.array([int(s) for s in sums], object)
                both = np.empty((size + 1, size + 1), object)
                at = np.triu_indices(size + 1)
                both[at] = both.T[at] = [int(p) for p in products]
                spread = (both * int(n) - np.outer(total, total)).astype(float)  # exact until here
                scale = np.sqrt(np.diag(spread))
                importance = r2 = None
                if scale[-1]:
                    scale[scale == 0] = 1.0
                    known = explained(spread / np.outer(scale, scale))
                    importance = [max(0.0, sum(weights[s.bit_count()] * (known[s | 1 << i] - known[s])
                                               for s in range(1 << size) if not s >> i & 1)) for i in range(size)]
                    r2 = known[-1]
                yield pd.DataFrame({"department": department, "question": questions, "importance": importance,
                                    "mean_score": [int(s) / int(n) for s in total[:-1]], "r2": r2, "responses": n}
                                   ).astype({"importance": float, "r2": float})
    return split


def engagement_drivers(t: SurveyTables) -> DataFrame:
    """Importance of each question for the recommendation score, per department.

    Importance is the rise in R squared when a question joins those before it, averaged over all orders. Only responses
    with eight valid scores count. One pass sums scores and their products, per employee and then per department, so
    a shared account never lands in one task; the rest works on one row per department.
    """
    names = [*QUESTIONS_ASKED, "enps_score"]
    valid = F.col("enps_score").between(0, 10)
    for c in QUESTIONS_ASKED:
        valid &= F.col(c).between(1, 10)
    pairs = list(combinations_with_replacement(names, 2))
    sums = {f"s{i}": F.col(c).cast("long") for i, c in enumerate(names)}
    sums |= {f"p{i}": F.col(a).cast("long") * F.col(b) for i, (a, b) in enumerate(pairs)}
    per_person = t.feedback_responses.where(valid).groupBy("employee_id").agg(
        F.count("*").alias("n"), *[F.sum(v).alias(k) for k, v in sums.items()])
    departments = bounded_broadcast(t.departments.select(
        F.col("id").alias("department_id"), F.col("name").alias("department")))
    people = t.employees.select(F.col("id").alias("employee_id"), "department_id").join(departments, "department_id")
    totals = per_person.join(people, "employee_id").groupBy("department").agg(
        F.sum("n").alias("n"), *[F.sum(k).alias(k) for k in sums])
    rows = totals.select("department", "n", F.array(*[f"s{i}" for i in range(len(names))]).alias("sums"),
                         F.array(*[f"p{i}" for i in range(len(pairs))]).alias("products"))
    found = rows.mapInPandas(_shares(QUESTIONS_ASKED), "department string, question string, importance double, "
                             "mean_score double, r2 double, responses long")
    # Arrow hands missing numbers over as NaN.
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("importance", "r2")})
