"""Survey tables, scored comments and summaries by name from SQL."""

from __future__ import annotations

from clima.plans import sentiment


def test_all_names_are_readable_and_can_be_published_again(spark, small):
    for _ in range(2):
        views = {r["view_name"]: r for r in sentiment.publish_survey_views(spark, small).collect()}
    assert len(views) == 9
    for name in ("departments", "positions", "locations", "organizational_units", "employees", "feedback_responses"):
        stored = spark.read.parquet(f"{small}/{name}.parquet")
        assert spark.sql(f"SELECT * FROM {name}").columns == stored.columns
        assert (views[name]["row_count"], views[name]["comment_count"]) == (stored.count(), None)
    kept = sentiment.unpivot_comments(spark, small).count()
    assert {r["comment_count"] for r in views.values()} == {None, kept}
    by_label = spark.sql("SELECT sum(positive_count + neutral_count + negative_count) FROM sentiment_summary_by_field")
    assert by_label.first()[0] == views["sentiment_analysis"]["row_count"] == kept
