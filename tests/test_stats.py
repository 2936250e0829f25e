"""Statistical tests against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from clima.operators import stats as S


def test_anova_closed_form(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("b", 6), ("c", 7), ("c", 8), ("c", 9), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    r = S.anova_oneway(df, "v", "g").collect()[0]
    # Group means 2, 5, 8 around 5: between SS 54 on 2 df, within SS 6 on 6 df.
    assert (r["groups"], r["n"]) == (3, 9)
    assert r["f_statistic"] == pytest.approx(27.0)
    assert r["p_value"] == pytest.approx(0.001, abs=1e-4)


def test_chi_square_with_yates_at_one_dof(spark):
    table = spark.createDataFrame([("x", "Low", 10), ("x", "High", 20), ("y", "Low", 30), ("y", "High", 40)],
                                  "generation string, bucket string, response_count long")
    r = S.chi_square(table).collect()[0]
    assert r["dof"] == 1
    # Expected counts 12, 18, 28, 42; |o - e| = 2 reduced to 1.5 by Yates' correction.
    stat = 1.5 ** 2 * (1 / 12 + 1 / 18 + 1 / 28 + 1 / 42)
    assert r["statistic"] == pytest.approx(stat)
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-9)


def test_mann_whitney_mid_ranks(spark):
    rows = [("big", float(v)) for v in (1, 2, 2, 3, 5)] + [("small", float(v)) for v in (2, 4, 6)] + [("tiny", 9.0)]
    r = S.mann_whitney(spark.createDataFrame(rows, "g string, v double"), "v", "g").collect()[0]
    assert (r["group_1"], r["group_2"], r["n1"], r["n2"]) == ("big", "small", 5, 3)
    # Ranks of 1,2,2,2,3,4,5,6: big holds 1, 3, 3, 5, 7 = 19, so U = 19 - 15 = 4.
    assert r["u_statistic"] == pytest.approx(4.0)
    tie = (3 ** 3 - 3)
    sigma = math.sqrt(5 * 3 / 12 * ((8 + 1) - tie / (8 * 7)))
    z = (max(4.0, 11.0) - 7.5 - 0.5) / sigma
    assert r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_correlation_guards_constant_and_sparse(spark):
    rows = [(1, 1, 5, None), (2, 2, 5, 1), (3, 3, 5, None), (4, 5, 5, None)]
    df = spark.createDataFrame(rows, "id long, a int, b int, c int")
    m = {(r["score_a"], r["score_b"]): r for r in S.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "a")]["r"] == pytest.approx(1.0)
    assert m[("a", "b")]["r"] is None and m[("a", "c")]["r"] is None
    assert m[("a", "c")]["pairs"] == 1
    assert m[("a", "b")]["r"] == m[("b", "a")]["r"]


def test_quantile_buckets_refuse_equal_edges(spark):
    df = spark.createDataFrame([(i, 5) for i in range(6)], "id long, enps_score int")
    with pytest.raises(Exception):
        S.quantile_buckets(df).collect()
