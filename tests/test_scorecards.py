"""Trend and scorecard jobs against SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from clima.operators import scorecards
from clima.plans import survey
from clima.schema import SURVEY_TABLES


@pytest.mark.parametrize("job, sql", [(survey.enps_trend, scorecards.ENPS_TREND_SQL),
                                      (survey.engagement_scorecard, scorecards.ENGAGEMENT_SCORECARD_SQL),
                                      (survey.employee_report, scorecards.EMPLOYEE_REPORT_SQL)])
def test_jobs_equal_sql(spark, small, job, sql):
    db = duckdb.connect()
    for name in SURVEY_TABLES:
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    found = job(spark, small)
    expected = db.execute(sql)
    assert found.columns == [c[0] for c in expected.description]

    def rows(values):
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in values), key=str)

    assert rows(found.collect()) == rows(expected.fetchall())
