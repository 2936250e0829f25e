"""Exploratory statistics over the joined survey: descriptives, correlations,
group comparisons, tests, score segments and the eNPS model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.operators import clustering as K
from clima.operators import features as X
from clima.operators import relations as R
from clima.operators import stats as ops
from clima.session import materialize, new_run_dir
from clima.sources.tables import SurveyTables


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return R.survey_wide(SurveyTables.load(spark, root))


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return SurveyTables.load(spark, root).feedback_responses


def describe_scores(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of the eight response scores."""
    return ops.describe_scores(_responses(spark, root))


def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percents of gender, generation and location values."""
    return ops.category_frequencies(_wide(spark, root))


def score_histogram(spark: SparkSession, root: str, col: str = "enps_score", bins: int = 11) -> DataFrame:
    """Equal-width, zero-filled histogram of one score."""
    return ops.score_histogram(_responses(spark, root), col, bins)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlations of the eight scores."""
    return ops.correlation_matrix(_responses(spark, root))


def top_correlations(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Score pairs with the largest signed correlation."""
    return ops.top_correlations(ops.correlation_matrix(_responses(spark, root)), n)


def group_metrics(spark: SparkSession, root: str, by: str | None = None) -> DataFrame:
    """eNPS and related means per department, location and generation."""
    wide = _wide(spark, root)
    if by:
        return ops.group_metrics(wide, by)
    out = None
    for b in ("department", "location", "generation"):
        g = ops.group_metrics(wide, b)
        out = g if out is None else out.unionByName(g)
    return out


def group_score_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each score per department."""
    return ops.group_score_profile(_wide(spark, root), "department")


def anova_enps_by_department(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of eNPS across departments."""
    return ops.anova_oneway(_wide(spark, root), "enps_score", "department")


def quantile_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Low, Medium or High eNPS tertile bucket of each response."""
    return ops.quantile_buckets(_responses(spark, root))


def _with_bucket(spark: SparkSession, root: str) -> DataFrame:
    wide = _wide(spark, root)
    buckets = ops.quantile_buckets(_responses(spark, root)).select("response_id", "bucket")
    return wide.join(buckets, "response_id")


def contingency_table(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled counts by generation and eNPS bucket."""
    return ops.contingency_table(_with_bucket(spark, root))


def chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square independence test of generation and eNPS bucket."""
    return ops.chi_square(ops.contingency_table(_with_bucket(spark, root)))


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney U of eNPS between the two departments with most responses."""
    return ops.mann_whitney(_wide(spark, root), "enps_score", "department")


def train_test_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Reproducible 80/20 split of complete survey rows."""
    return ops.train_test_split(_wide(spark, root), test, seed)


def _forest(spark: SparkSession, root: str):
    wide = _wide(spark, root).cache()
    return ops.fit_enps_forest(wide, ops.train_test_split(wide))


def fit_enps_forest(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the 100-tree eNPS forest."""
    return _forest(spark, root)[2]


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R squared and RMSE of the forest's test predictions."""
    return ops.regression_metrics(_forest(spark, root)[2])


def forest_importance(spark: SparkSession, root: str) -> DataFrame:
    """Ten most important predictors of the eNPS forest."""
    model, names, _ = _forest(spark, root)
    return ops.forest_importance(spark, model, names)


def score_segments(spark: SparkSession, root: str, ks=range(2, 7), seed: int = 42) -> DataFrame:
    """Segments of responses on five standardised scores, k chosen by silhouette.

    Returns raw score means per segment (half-even, 2 places) with its size
    and the chosen k.
    """
    cols = ops.SEGMENT_SCORES
    wide = _wide(spark, root)
    rows = wide.select(F.col("response_id").alias("employee_id"), *cols).dropna(subset=cols).cache()
    long = rows.select("employee_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("feature_ord"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(cols)])).alias("x")).select("employee_id", "x.*")
    points = materialize(X.feature_arrays(X.standardize_features(long)), "points")
    metrics, labels = K.select_k(points, ks, seed=seed, n_init=10)
    k = metrics.where("chosen").select("k").first()["k"]
    seg = rows.join(labels, "employee_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("responses"), *[F.bround(F.avg(c), 2).alias(c) for c in cols])
    return seg.select(F.lit(k).alias("k"), "cluster", "responses", *cols).orderBy("cluster")


def explore_survey(spark: SparkSession, root: str) -> DataFrame:
    """Whole exploratory job; stores each result and returns the headline figures.

    Long form ``(section, name, value)``: score means, top correlations, the
    ANOVA, chi-square and Mann-Whitney statistics and the forest's fit.
    """
    out = new_run_dir(spark, "explore")
    wide = _wide(spark, root).cache()
    responses = _responses(spark, root)
    results = {
        "describe_scores": ops.describe_scores(responses),
        "category_frequencies": ops.category_frequencies(wide),
        "correlation_matrix": ops.correlation_matrix(responses),
        "group_metrics": group_metrics(spark, root),
        "anova": ops.anova_oneway(wide, "enps_score", "department"),
        "mann_whitney": ops.mann_whitney(wide, "enps_score", "department"),
        "chi_square": chi_square(spark, root),
    }
    _, _, preds = ops.fit_enps_forest(wide, ops.train_test_split(wide))
    results["regression_metrics"] = ops.regression_metrics(preds)
    for name, df in results.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    rd = spark.read.parquet
    parts = [
        rd(f"{out}/describe_scores").select(F.lit("mean").alias("section"), F.col("score").alias("name"),
                                            F.col("mean").alias("value")),
        ops.top_correlations(rd(f"{out}/correlation_matrix")).select(
            F.lit("top_correlation").alias("section"), F.concat_ws("~", "score_a", "score_b").alias("name"), "r"),
        rd(f"{out}/anova").select(F.lit("anova").alias("section"), F.lit("f_statistic").alias("name"),
                                  F.col("f_statistic").alias("value")),
        rd(f"{out}/chi_square").select(F.lit("chi_square").alias("section"), F.lit("statistic").alias("name"),
                                       F.col("statistic").alias("value")),
        rd(f"{out}/mann_whitney").select(F.lit("mann_whitney").alias("section"), F.lit("u_statistic").alias("name"),
                                         F.col("u_statistic").alias("value")),
        rd(f"{out}/regression_metrics").select(F.lit("forest").alias("section"), F.lit("r2").alias("name"),
                                               F.col("r2").alias("value")),
    ]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p.toDF("section", "name", "value"))
    return res
