"""Feature building: cross-comment bigrams, TF-IDF and standardisation.

All comment texts and employees here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clima.operators import features as X


def test_previous_token_matches_a_plain_window(spark):
    # Employee 1 stands for a shared account: many comments spread over many id blocks.
    rows = [(1, f % 8, rid, f"a{rid}", f"z{rid}") for f, rid in enumerate(range(1, 400000, 997))]
    rows += [(2, 3, 5, "x", "y"), (2, 1, 9, "p", "q"), (3, 0, 7, "only", "only")]
    edges = spark.createDataFrame(rows, "employee_id long, field_ord int, response_id long, first string, last string")
    got = {r["response_id"]: r["prev_last"] for r in X.previous_last_token(edges).collect()}
    w = Window.partitionBy("employee_id").orderBy("field_ord", "response_id")
    want = {r["response_id"]: r["p"] for r in edges.select("response_id", F.lag("last").over(w).alias("p")).collect()}
    assert got == want


def test_tfidf_against_brute_force(spark):
    texts = [(1, 0, 10, "Equipe ótima, equipe unida"), (1, 1, 11, "gestão boa"), (2, 0, 12, "gestão ruim"),
             (3, 7, 13, None), (3, 2, 14, "equipe")]
    comments = spark.createDataFrame(texts, "employee_id long, field_ord int, response_id long, original_text string")
    got = {(r["employee_id"], r["term"]): r["weight"] for r in X.tfidf_features(comments, 100, stop=[]).collect()}
    docs = {1: "equipe ótima equipe unida gestão boa", 2: "gestão ruim", 3: "equipe"}
    counts = {}
    for emp, d in docs.items():
        w = d.split()
        for t in w + [f"{a} {b}" for a, b in zip(w, w[1:])]:
            counts.setdefault(emp, {}).setdefault(t, 0)
            counts[emp][t] += 1
    n = 3
    df = {}
    for c in counts.values():
        for t in c:
            df[t] = df.get(t, 0) + 1
    want = {}
    for emp, c in counts.items():
        raw = {t: tf * (math.log((1 + n) / (1 + df[t])) + 1) for t, tf in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want.update({(emp, t): v / norm for t, v in raw.items()})
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_standardize_population_deviation(spark):
    rows = [(1, "a", 0, 1.0), (2, "a", 0, 3.0), (1, "b", 1, 5.0), (2, "b", 1, 5.0)]
    z = X.standardize_features(spark.createDataFrame(rows, "employee_id long, feature string, feature_ord int, value double"))
    got = {(r["employee_id"], r["feature"]): r["z"] for r in z.collect()}
    assert got == {(1, "a"): -1.0, (2, "a"): 1.0, (1, "b"): 0.0, (2, "b"): 0.0}


def test_features_are_one_row_per_employee_and_agree_with_the_long_form(spark):
    comments = spark.createDataFrame(
        [(1, "enps_comment", 7, 10, "boa equipe"), (1, "enps_comment", 7, 11, "equipe"), (2, "enps_comment", 7, 12, "ruim")],
        "employee_id long, field string, field_ord int, response_id long, original_text string")
    scored = comments.selectExpr("employee_id", "field", "response_id", "response_id / 10 AS sentiment_score",
                                 "0.5D AS confidence", "1.0D AS normalized_score")
    profile = spark.createDataFrame([(1, "IT", "Dev", None, "Y", "1"), (2, "HR", "Dev", "F", "Y", "1"), (3, "HR", "Dev", "F", "Y", "1")],
                                    "id long, department_name string, position_title string, gender string, "
                                    "generation string, company_tenure string")
    features, names = X.employee_features(scored, comments, profile, max_features=6)
    assert features.count() == 3 and {len(r.features) for r in features.collect()} == {len(names)}
    got = {(r.employee_id, r.feature): r.value for r in X.feature_rows(features, names).collect()}
    assert len(got) == 3 * (24 + 6 + 3 + 6)
    assert got[1, "sentiment_score_enps_comment"] == 1.0 and got[1, "comment_count"] == 2.0
    assert [got[e, "tfidf_ruim"] for e in (1, 2, 3)] == [0.0, 1.0, 0.0] and got[3, "tfidf_pad_5"] == 0.0
    assert [got[e, "department_HR"] for e in (1, 2, 3)] == [0.0, 1.0, 1.0] and got[1, "gender_F"] == 0.0
    z = {(r.employee_id, r.feature): r.z for r in X.feature_rows(X.standardize_arrays(features), names, "z").collect()}
    plain = X.standardize_features(X.feature_rows(features, names)).collect()
    assert len(z) == len(plain) and all(z[r.employee_id, r.feature] == pytest.approx(r.z) for r in plain)


def test_terms_are_counted_once_for_each_distinct_term_of_a_batch():
    """A row for every occurrence took several times the text."""
    import pyarrow as pa

    from clima.functions.kernels import term_frequencies, term_totals

    batch = pa.RecordBatch.from_pydict({"employee_id": pa.array([5, 6, 5], pa.int64()), "words": ["a b a b", "b", "b a"],
                                        "joint": [False, False, True]})
    totals, = term_totals([batch])
    assert {r["term"]: r["n"] for r in totals.to_pylist()} == {"a": 2, "b": 3, "a b": 2, "b a": 2}
    found, = term_frequencies([batch], ["b", "b a", "c"])
    assert [tuple(r.values()) for r in found.to_pylist()] == [(5, 0, 2), (5, 1, 1), (6, 0, 1), (5, 1, 1)]
