"""Summaries of comments, segments and models on tables small enough to work out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clima.operators import features as X
from clima.operators import stats


def rows(df, *keys):
    """Rows by key, the rest as a tuple with rounded numbers."""
    short = lambda v: round(v, 6) if isinstance(v, float) else v
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]:
            tuple(short(v) for c, v in r.asDict().items() if c not in keys) for r in df.collect()}


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([
        (1, "feedback_comment", 1, "Sales", "positive", 0.9, 0.5, 2.0),
        (1, "enps_comment", 1, "Sales", "negative", 0.5, -0.5, -2.0),
        (2, "feedback_comment", 2, "Sales", "positive", 0.9, 0.3, 1.0),
        (3, "enps_comment", 3, "Plant", "neutral", 0.7, 0.0, 0.0),
        (4, "feedback_comment", 1, "Sales", "positive", 0.7, 0.1, 1.0),
    ], "response_id long, field string, employee_id long, department string, sentiment_label string, confidence double,"
       "normalized_score double, sentiment_score double")


@pytest.fixture(scope="module")
def segments(spark):
    return spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "employee_id long, cluster int")


def test_employee_features(scored):
    two = ["feedback_comment", "enps_comment"]
    assert rows(X.sentiment_features(scored, two), "employee_id", "field") == {
        (1, two[0]): (2.0, 0.9, 0.5), (1, two[1]): (-2.0, 0.5, -0.5), (2, two[0]): (1.0, 0.9, 0.3),
        (2, two[1]): (0.0, 0.0, 0.0), (3, two[0]): (0.0, 0.0, 0.0), (3, two[1]): (0.0, 0.7, 0.0)}
    # Scores 2, -2 and 1: the squared deviations add up to 26/3.
    assert rows(X.activity_features(scored), "employee_id") == {
        1: (round((13 / 3) ** 0.5, 6), 3, 0.7), 2: (0.0, 1, 0.9), 3: (0.0, 1, 0.7)}


def test_fit_of_predictions(spark):
    predicted = spark.createDataFrame([(1, 2.0), (3, 3.0), (5, 3.0)], "enps_score int, prediction double")
    fit = stats.regression_metrics(predicted).first()
    assert tuple(fit) == pytest.approx((3, 1 - 5 / 8, (5 / 3) ** 0.5))
    assert stats.regression_metrics(predicted.where("enps_score = 1")).first()["r2"] is None


def test_a_forest_finds_the_planted_predictor(spark):
    """The made-up eNPS follows one score alone."""
    scores = [F.pmod(F.xxhash64("response_id", F.lit(n)), F.lit(10)).cast("int").alias(c)
              for n, c in enumerate(stats.FOREST_SCORES)]
    wide = spark.range(600).withColumnRenamed("id", "response_id").select(
        "response_id", *scores, *[F.concat(F.lit("level "), F.pmod(F.xxhash64(F.lit(c), "response_id"), F.lit(3)).cast("string")).alias(c)
                                  for c in stats.FOREST_CATEGORIES]).withColumn("enps_score", F.col(stats.FOREST_SCORES[2]))
    split = stats.train_test_split(wide)
    assert 80 <= split.where("is_test").count() <= 160  # about a fifth
    model, names, predicted = stats.fit_enps_forest(wide, split, num_trees=5)
    assert len(names) == len(stats.FOREST_SCORES) + 2 * len(stats.FOREST_CATEGORIES)
    assert stats.forest_importance(spark, model, names).first()["feature"] == stats.FOREST_SCORES[2]
    assert stats.regression_metrics(predicted).first()["r2"] > 0.95


def test_trees_split_over_tasks_predict_as_whole_ones(spark):
    """Made-up answers; nodes above 40 rows are split from histograms, so no task or driver holds a whole tree."""
    value = lambda c, n: F.pmod(F.xxhash64("response_id", F.lit(c)), F.lit(n))
    wide = spark.range(500).withColumnRenamed("id", "response_id").select(
        "response_id", value("enps", 11).cast("int").alias("enps_score"), *[value(c, 9).cast("int").alias(c) for c in stats.FOREST_SCORES],
        *[value(c, 4).cast("string").alias(c) for c in stats.FOREST_CATEGORIES])
    split = stats.train_test_split(wide)
    whole, parts = (stats.fit_enps_forest(wide, split, num_trees=3, few=few) for few in (10_000, 40))
    assert parts[0].importances == pytest.approx(whole[0].importances) and sum(parts[0].importances) == pytest.approx(1)
    predicted = [{r["response_id"]: r["prediction"] for r in forest[2].collect()} for forest in (whole, parts)]
    assert len(predicted[0]) == split.where("is_test").count() and predicted[1] == pytest.approx(predicted[0])
