"""clima: employee-survey analytics on Spark.

Loads raw survey exports into validated tables, scores Portuguese free-text
comments for sentiment, builds per-employee features, segments employees,
scores risk, describes segments as personas and runs exploratory statistics.
Every operator is a ``DataFrame -> DataFrame`` function built on Spark SQL and
MLlib; whole jobs live in :mod:`clima.plans`.
"""

__version__ = "0.1.0"
