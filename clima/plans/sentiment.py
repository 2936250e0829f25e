"""Comment preparation and sentiment jobs over the stored survey tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.operators import comment_scores
from clima.operators import comments as C
from clima.operators import relations as R
from clima.operators import sentiment as S
from clima.operators import topics as T
from clima.schema import SURVEY_TABLES
from clima.session import materialize, new_run_dir
from clima.sources.tables import SurveyTables, publish_views, read_table


def comments(spark: SparkSession, root: str) -> DataFrame:
    """Kept comments of all responses with a known employee, department and position.

    They are dealt out evenly: a shared account can hold a tenth of all comments, which would otherwise stay in the
    task that looked up this employee and be scored there.
    """
    kept = C.unpivot_comments(R.feedback_context(SurveyTables.load(spark, root)))
    return kept.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "response_id", "field")


def scored_comments(spark: SparkSession, root: str) -> DataFrame:
    """Every kept comment scored and labelled (the sentiment results table), persisted.

    Scoring is the expensive step, so its result is persisted (memory, then
    local disk): the first action computes it and every later job of the
    session over the same tables reads the cached rows, the summaries, risk
    and feature jobs alike. A lost executor's blocks are recomputed from
    lineage. The cached table is also a leaf for the optimizer, which
    otherwise substitutes the long chain of scoring expressions into filters
    and projections above it.
    """
    return S.score_comments(comments(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)


def unpivot_comments(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept comment with employee, department and position."""
    return comments(spark, root)


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text of each kept comment."""
    return C.with_normalized(comments(spark, root)).select("response_id", "field", "normalized_text")


def comment_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Bigrams and trigrams of each kept comment's normalised words."""
    return C.comment_ngrams(C.with_normalized(comments(spark, root)))


def comment_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words of each kept comment with their position and stop-word flag."""
    return C.comment_tokens(C.with_normalized(comments(spark, root)))


def stem_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct comment word with its stem."""
    return C.stem_vocabulary(C.with_normalized(comments(spark, root)))


def mark_negations(spark: SparkSession, root: str) -> DataFrame:
    """Final tokens of each kept comment: stems, NOT_ markers and sinto_falta."""
    return C.mark_negations(C.with_normalized(comments(spark, root))).select("response_id", "field", "tokens")


def phrase_scores(spark: SparkSession, root: str) -> DataFrame:
    """Phrase and modifier scores of each kept comment."""
    return C.phrase_scores(C.with_normalized(comments(spark, root))).select(
        "response_id", "field", "phrase_score", "mod_score")


def score_comment_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Score every kept comment and store the results table; returns it as stored."""
    out = new_run_dir(spark, "sentiment") + "/sentiment_analysis.parquet"
    scored_comments(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sentiment_overview(spark: SparkSession, root: str) -> DataFrame:
    """Comment total, mean confidence and the count and share of each label."""
    return S.sentiment_overview(scored_comments(spark, root))


def label_mix(spark: SparkSession, root: str, by: str | None = None) -> DataFrame:
    """Zero-filled label counts and row percents per department and per field."""
    scored = scored_comments(spark, root)
    if by:
        return S.label_mix(scored, by)
    return S.label_mix(scored, "department").unionByName(S.label_mix(scored, "field"))


def sentiment_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Per-field comment totals, label counts and shares and means."""
    return S.sentiment_by_field(scored_comments(spark, root))


def sentiment_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Per-department comment totals, label counts and means."""
    return S.sentiment_by_department(scored_comments(spark, root))


def sentiment_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst field and department by mean normalised score."""
    scored = scored_comments(spark, root)
    return S.sentiment_extremes(S.sentiment_by_field(scored), S.sentiment_by_department(scored))


def attention_areas(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Fields whose negative share exceeds the threshold."""
    return S.attention_areas(S.sentiment_by_field(scored_comments(spark, root)), threshold)


def high_confidence_mix(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Label counts and shares among high-confidence comments."""
    return S.high_confidence_mix(scored_comments(spark, root), threshold)


def run_sentiment_report(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Score all comments, store them (nested and flat), and store the summaries.

    The scored table is written once and every summary reads it back, so
    scoring runs once however many summaries follow.
    """
    paths = {"sentiment_analysis": f"{out}/sentiment_analysis.parquet",
             "sentiment_analysis_flat": f"{out}/sentiment_analysis_flat.parquet"}
    scored_comments(spark, root).write.mode("overwrite").parquet(paths["sentiment_analysis"])
    scored = spark.read.parquet(paths["sentiment_analysis"])
    S.flatten_scored(scored).write.mode("overwrite").parquet(paths["sentiment_analysis_flat"])
    by_field = S.sentiment_by_field(scored)
    by_dept = S.sentiment_by_department(scored)
    summaries = {
        "overview": S.sentiment_overview(scored),
        "by_field": by_field,
        "by_department": by_dept,
        "label_mix": S.label_mix(scored, "department").unionByName(S.label_mix(scored, "field")),
        "extremes": S.sentiment_extremes(by_field, by_dept),
        "attention_areas": S.attention_areas(by_field),
        "high_confidence_mix": S.high_confidence_mix(scored),
    }
    for name, df in summaries.items():
        paths[name] = f"{out}/{name}.parquet"
        df.coalesce(1).write.mode("overwrite").parquet(paths[name])
    return paths


def sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole sentiment job; returns its report in long form ``(section, key, metric, value)``."""
    paths = run_sentiment_report(spark, root, new_run_dir(spark, "sentiment-report"))
    rd = spark.read.parquet
    ov = rd(paths["overview"]).select(F.lit("overview").alias("section"), F.col("sentiment_label").alias("key"),
                                      F.lit("pct").alias("metric"), F.col("pct").alias("value"))
    bf = rd(paths["by_field"]).select(F.lit("field").alias("section"), F.col("field").alias("key"),
                                      F.lit("avg_sentiment").alias("metric"), F.col("avg_sentiment").alias("value"))
    bd = rd(paths["by_department"]).select(F.lit("department").alias("section"), F.col("department").alias("key"),
                                           F.lit("avg_sentiment").alias("metric"), F.col("avg_sentiment").alias("value"))
    at = rd(paths["attention_areas"]).select(F.lit("attention").alias("section"), F.col("field").alias("key"),
                                             F.lit("negative_share").alias("metric"),
                                             F.col("negative_share").alias("value"))
    return ov.unionByName(bf).unionByName(bd).unionByName(at)


def comment_topics(spark: SparkSession, root: str, topics: int = 8) -> DataFrame:
    """The theme each kept comment belongs to, with the theme's strongest words."""
    words = materialize(T.comment_words(comments(spark, root)), "comment-words")
    described, placed = T.find_topics(words, topics)
    return placed.join(F.broadcast(described), "topic", "left").select("response_id", "field", "topic", "share", "terms")


def publish_survey_views(spark: SparkSession, root: str) -> DataFrame:
    """Make the stored tables, the scored comments and the two summaries readable from SQL by name.

    Returns each name with the rows and comments that SQL counts through it.
    """
    stored = SurveyTables.load(spark, root)
    scored = materialize(S.score_comments(comments(spark, root)), "sentiment_analysis")
    publish_views({
        **{name: getattr(stored, name) for name in SURVEY_TABLES}, "sentiment_analysis": scored,
        "sentiment_summary_by_field": materialize(S.sentiment_by_field(scored), "summary"),
        "sentiment_summary_by_department": materialize(S.sentiment_by_department(scored), "summary")})
    comment_counts = {"sentiment_analysis": "count(*)", "sentiment_summary_by_field": "coalesce(sum(total_comments), 0)",
                      "sentiment_summary_by_department": "coalesce(sum(total_comments), 0)"}
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count, {comment_counts.get(name, 'CAST(NULL AS BIGINT)')} "
        f"AS comment_count FROM {name}" for name in [*SURVEY_TABLES, *comment_counts]))


def learn_comment_scores(spark: SparkSession, root: str) -> DataFrame:
    """How positive every comment is, learned from other employees' comments and scores; the model is stored."""
    words = materialize(comment_scores.comment_words(read_table(spark, root, "feedback_responses")), "comment-words")
    weights = comment_scores.learn(words)
    comment_scores.save_model(spark, weights, new_run_dir(spark, "comment-scores") + "/model")
    return comment_scores.rate(words, weights)
