"""Segmentation jobs: features, scaling, k-means, quality, importance and personas.

Queries over "stored segments" use ``segment_assignments`` as labels;
:func:`run_segmentation` is the whole job that fits its own segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.operators import clustering as K
from clima.operators import features as X
from clima.operators import personas as P
from clima.operators import relations as R
from clima.operators import risk as RK
from clima.operators.sentiment import score_comments
from clima.plans.sentiment import comments, scored_comments
from clima.session import materialize, new_run_dir
from clima.sources.tables import SurveyTables, read_segments


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return R.employee_profile(SurveyTables.load(spark, root))


def _features(spark: SparkSession, root: str, scored: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Stored, unscaled features of every employee, one row each, and the features' names."""
    kept = materialize(comments(spark, root), "comments")
    if scored is None:
        scored = materialize(score_comments(kept).select("employee_id", "field", "response_id", *X.MEASURES), "measures")
    rows, names = X.employee_features(scored, kept, _profile(spark, root))
    return materialize(rows, "features"), names


def features_long(spark: SparkSession, root: str, scored: DataFrame | None = None) -> DataFrame:
    """Assembled, unscaled features of every employee in long form.

    ``scored`` may pass a scored comment table the caller already stored.
    """
    return X.feature_rows(*_features(spark, root, scored))


def _labelled_long(rows: DataFrame, names: list[str], labels: DataFrame) -> DataFrame:
    """Features of segmented employees in long form with their ``cluster``, which is looked up once per employee."""
    return X.feature_rows(rows.join(labels.select("employee_id", F.col("cluster").cast("int")), "employee_id"), names)


def standardized_long(spark: SparkSession, root: str) -> DataFrame:
    rows, names = _features(spark, root)
    return X.feature_rows(X.standardize_arrays(rows), names, "z")


def _points(features: DataFrame) -> DataFrame:
    """Standardised feature arrays from stored features.

    They are written and read back: the clustering loops run many jobs over
    them, and a short lineage keeps each job's planning cheap.
    """
    return materialize(X.standardize_arrays(features).select("employee_id", F.col("features.value").alias("features")),
                       "points")


def _all_points(spark: SparkSession, root: str) -> DataFrame:
    return _points(_features(spark, root)[0])


def segment_points(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Standardised feature arrays of segmented employees, and their stored labels."""
    labels = read_segments(spark, root).select("employee_id", F.col("cluster").cast("int"))
    return _all_points(spark, root).join(labels.select("employee_id"), "employee_id"), labels


def sentiment_features(spark: SparkSession, root: str) -> DataFrame:
    """First comment's three measures per employee and field, zero where missing."""
    return X.sentiment_features(scored_comments(spark, root))


def employee_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's kept comments joined into one document."""
    return X.employee_documents(comments(spark, root))


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights of the 100 most frequent terms per employee."""
    return X.tfidf_features(comments(spark, root))


def activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Score deviation, comment count and mean confidence per employee."""
    return X.activity_features(scored_comments(spark, root))


def one_hot_profile(spark: SparkSession, root: str) -> DataFrame:
    """0/1 profile indicators per employee."""
    return X.one_hot_profile(_profile(spark, root))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """All features per employee aligned in long form, zero where missing."""
    return features_long(spark, root)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored features per employee."""
    return standardized_long(spark, root).select("employee_id", "feature", "z")


def silhouette_samples(spark: SparkSession, root: str) -> DataFrame:
    """Exact silhouette of every segmented employee under the stored segments."""
    pts, labels = segment_points(spark, root)
    return K.silhouette_samples(pts.cache(), labels)


def silhouette_score_sampled(spark: SparkSession, root: str, sample_size: int = 10000, seed: int = 42) -> DataFrame:
    """Mean silhouette of the stored segments from a seeded sample."""
    pts, labels = segment_points(spark, root)
    return K.silhouette_score_sampled(pts.cache(), labels, sample_size, seed)


def cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Inertia, Calinski-Harabasz and Davies-Bouldin of the stored segments."""
    pts, labels = segment_points(spark, root)
    return K.cluster_quality(pts, labels)


def kmeans_assign(spark: SparkSession, root: str, k: int = 9, n_init: int = 10, seed: int = 42) -> DataFrame:
    """k-means segments of all employees, best of seeded starts."""
    return K.kmeans_assign(_all_points(spark, root), k, seed, n_init)


def place_new_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employees without a stored segment, put into the one with the nearest centre.

    The stored assignments with the new ones added are written as a table.
    """
    stored = read_segments(spark, root)
    placed = materialize(K.place_in_segments(_all_points(spark, root), stored), "placed-employees")
    added = placed.select("employee_id", "cluster", F.lit("nearest centre").alias("run_id"))
    materialize(stored.unionByName(added, allowMissingColumns=True), "segment_assignments")
    return placed


def select_k(spark: SparkSession, root: str, ks=range(2, 11), n_init: int = 10) -> DataFrame:
    """Quality metrics per k from 2 to 10 and which k wins by silhouette."""
    metrics, _ = K.select_k(_all_points(spark, root), ks, n_init=n_init)
    return metrics


def cluster_stability(spark: SparkSession, root: str, runs: int = 10, k: int = 3) -> DataFrame:
    """Share of seeded k-means runs placing each employee in its modal (matched) segment."""
    return K.cluster_stability(_all_points(spark, root), runs, k)


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Two-component projection of standardised features, with stored segment."""
    labels = read_segments(spark, root).select("employee_id", "cluster")
    return K.pca_projection(_all_points(spark, root), labels)


def cluster_feature_importance(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top features per stored segment by departure from the overall mean."""
    return K.cluster_feature_importance(_labelled_long(*_features(spark, root), read_segments(spark, root)), n=n)


def importance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Importance grid of every segment and every top-5 feature."""
    labels = read_segments(spark, root)
    return K.importance_matrix(K.cluster_feature_importance(_labelled_long(*_features(spark, root), labels), n=5), labels)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members per stored segment."""
    return K.cluster_sizes(read_segments(spark, root))


def cluster_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Label shares, mean confidence and mean score per stored segment."""
    return P.cluster_sentiment_profile(scored_comments(spark, root), read_segments(spark, root))


def cluster_term_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted term counts per stored segment."""
    return P.cluster_term_scores(comments(spark, root), read_segments(spark, root))


def cluster_key_terms(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top non-overlapping key terms per stored segment."""
    return P.cluster_key_terms(P.cluster_term_scores(comments(spark, root), read_segments(spark, root)), n)


def cluster_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Member counts by attribute value per stored segment."""
    return P.cluster_demographics(_profile(spark, root), read_segments(spark, root))


def top_demographics(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Three most common values per segment and attribute."""
    return P.top_demographics(P.cluster_demographics(_profile(spark, root), read_segments(spark, root)), n)


def demographic_shares(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled value shares per segment for four attributes."""
    return P.demographic_shares(P.cluster_demographics(_profile(spark, root), read_segments(spark, root)))


def salient_feature_means(spark: SparkSession, root: str, min_abs: float = 0.1) -> DataFrame:
    """Per-field sentiment feature means above the threshold per segment."""
    return P.salient_feature_means(features_long(spark, root), read_segments(spark, root), min_abs)


def personas(spark: SparkSession, root: str, labels: DataFrame, with_risk: bool = True,
             scored: DataFrame | None = None, features: DataFrame | None = None) -> DataFrame:
    """Nested persona rows for ``labels`` (stored or freshly fitted segments).

    ``scored`` and ``features`` may pass tables the caller already stored.
    """
    t = SurveyTables.load(spark, root)
    scored = scored if scored is not None else scored_comments(spark, root)
    profile = R.employee_profile(t)
    risk = None
    if with_risk:
        risk = RK.persona_risk(RK.overall_risk(scored, t.employees, labels))
    return P.build_personas(
        labels, K.cluster_sizes(labels), P.cluster_demographics(profile, labels),
        P.cluster_sentiment_profile(scored, labels),
        P.cluster_key_terms(P.cluster_term_scores(comments(spark, root), labels)),
        P.salient_feature_means(features if features is not None else features_long(spark, root, scored), labels),
        risk)


def build_personas(spark: SparkSession, root: str) -> DataFrame:
    """One nested persona per stored segment, also written as JSON lines."""
    out = new_run_dir(spark, "personas") + "/personas"
    p = personas(spark, root, read_segments(spark, root))
    p.write.mode("overwrite").json(out)
    return spark.read.schema(p.schema).json(out).orderBy("cluster")


def run_segmentation(spark: SparkSession, root: str, out: str, ks=range(2, 11), n_init: int = 10) -> dict[str, str]:
    """Whole segmentation: features, scaling, k sweep, risk, personas and exports.

    The standardised features and the chosen labels are written before the
    later stages read them, which cuts lineage at the two points that every
    later stage depends on.
    """
    paths = {k: f"{out}/{k}" for k in ("features", "metrics", "labels", "risk_scores", "assignments",
                                       "personas", "importance")}
    scored = scored_comments(spark, root)
    rows, names = _features(spark, root, scored)
    features = X.feature_rows(rows, names)
    X.feature_rows(X.standardize_arrays(rows), names, "z").write.mode("overwrite").parquet(paths["features"])
    points = _points(rows)
    metrics, labels = K.select_k(points, ks, n_init=n_init)
    metrics.write.mode("overwrite").parquet(paths["metrics"])
    labels.write.mode("overwrite").parquet(paths["labels"])
    labels = spark.read.parquet(paths["labels"])
    t = SurveyTables.load(spark, root)
    risk = RK.overall_risk(scored, t.employees, labels)
    risk.write.mode("overwrite").option("header", True).csv(paths["risk_scores"])
    risk.select("employee_id", "cluster", "overall_risk").write.mode("overwrite").option(
        "header", True).csv(paths["assignments"])
    personas(spark, root, labels, scored=scored, features=features).write.mode("overwrite").json(paths["personas"])
    K.cluster_feature_importance(_labelled_long(rows, names, labels)).write.mode("overwrite").parquet(
        paths["importance"])
    return paths


def segment_employees(spark: SparkSession, root: str) -> DataFrame:
    """Whole segmentation job; returns ``(employee_id, cluster, overall_risk)`` for all employees."""
    paths = run_segmentation(spark, root, new_run_dir(spark, "segmentation"))
    return spark.read.option("header", True).schema(
        "employee_id long, cluster int, overall_risk double").csv(paths["assignments"])
