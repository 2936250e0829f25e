"""Exploratory statistics, hypothesis tests and the eNPS regression model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clima.functions.distributions import chi2_upper_tail, f_upper_tail, normal_two_sided
from clima.operators.common import pct, total_before
from clima.operators.forest import Forest, fit_forest
from clima.schema import SCORE_COLUMNS
from clima.session import materialize

FOREST_SCORES = ["career_clarity", "permanence_expectation", "position_interest", "manager_interaction",
                 "learning_development", "feedback_score"]
FOREST_CATEGORIES = ["department", "position", "location", "generation"]
SEGMENT_SCORES = ["enps_score", "career_clarity", "permanence_expectation", "position_interest", "manager_interaction"]


def _stack(df: DataFrame, cols: list[str], name: str = "score", value: str = "value") -> DataFrame:
    """Long form ``(name, value)`` of ``cols``, NULL values dropped."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(F.explode(arr).alias("_s")).select(f"_s.{name}", f"_s.{value}").where(F.col(value).isNotNull())


def describe_scores(responses: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, linear quartiles and max of each score column.

    One unpivot and one grouped pass; quartiles use Spark's exact
    ``percentile`` (linear interpolation at ``p*(n-1)``).
    """
    cols = cols or SCORE_COLUMNS
    long = _stack(responses, cols)
    agg = long.groupBy("score").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"), F.max("value").alias("max"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("score"))
    return agg.select("score", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max").orderBy(order)


def category_frequencies(wide: DataFrame, attributes=("gender", "generation", "location")) -> DataFrame:
    """Counts and percents (half-even, one place) of each non-null attribute value."""
    long = wide.select(F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                                           for a in attributes])).alias("a")).where(F.col("a.value").isNotNull())
    counts = long.groupBy("a.attribute", "a.value").agg(F.count(F.lit(1)).alias("response_count"))
    totals = counts.groupBy("attribute").agg(F.sum("response_count").alias("_t"))
    return counts.join(totals, "attribute").select(
        "attribute", "value", "response_count", F.bround(pct(F.col("response_count"), F.col("_t")), 1).alias("pct"))


def score_histogram(responses: DataFrame, col: str = "enps_score", bins: int = 11) -> DataFrame:
    """Equal-width histogram over the observed range, every bin present, the maximum in the last bin."""
    v = responses.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo = v.select(F.min("v")).scalar()
    hi = v.select(F.max("v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = v.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("value_count"))
    spark = responses.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("bin_start"), (lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count")).orderBy("bin")


def _pair_sums(a: str, b: str, i: int) -> list[Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return [F.count(x).alias(f"n_{i}"), F.sum(x).alias(f"sx_{i}"), F.sum(y).alias(f"sy_{i}"),
            F.sum(x * x).alias(f"sxx_{i}"), F.sum(y * y).alias(f"syy_{i}"), F.sum(x * y).alias(f"sxy_{i}")]


def correlation_matrix(responses: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered score pair on rows where both are present.

    All pairs come from one aggregation pass of masked sums; r is NULL with
    fewer than two pairs or a constant side.
    """
    cols = cols or SCORE_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    wide = responses.agg(*[c for i, (a, b) in enumerate(pairs) for c in _pair_sums(a, b, i)])
    rows = []
    for i, (a, b) in enumerate(pairs):
        n, sx, sy, sxx, syy, sxy = (F.col(f"{k}_{i}") for k in ("n", "sx", "sy", "sxx", "syy", "sxy"))
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        r = F.when((n >= 2) & (vx > 0) & (vy > 0), (n * sxy - sx * sy) / F.sqrt(vx * vy))
        r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            rows.append(F.struct(F.lit(x).alias("score_a"), F.lit(y).alias("score_b"), r.alias("r"),
                                 n.cast("long").alias("pairs")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def top_correlations(matrix: DataFrame, n: int = 5, cols: list[str] | None = None) -> DataFrame:
    """The ``n`` upper-triangle pairs with the highest signed r (ties by score_a, score_b)."""
    cols = cols or SCORE_COLUMNS
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    upper = matrix.where(F.element_at(pos, F.col("score_a")) < F.element_at(pos, F.col("score_b"))).where(
        F.col("r").isNotNull())
    w = Window.orderBy(F.desc("r"), "score_a", "score_b")
    top = upper.orderBy(F.desc("r"), "score_a", "score_b").limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "score_a", "score_b", "r")


def group_metrics(wide: DataFrame, by: str) -> DataFrame:
    """eNPS mean, deviation and count, mean clarity and permanence, row count (half-even, 2 places)."""
    g = wide.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.bround(F.avg("enps_score"), 2).alias("enps_mean"), F.bround(F.stddev_samp("enps_score"), 2).alias("enps_std"),
        F.count("enps_score").alias("enps_count"), F.bround(F.avg("career_clarity"), 2).alias("career_clarity_mean"),
        F.bround(F.avg("permanence_expectation"), 2).alias("permanence_mean"), F.count(F.lit(1)).alias("row_count"))
    return g.select(F.lit(by).alias("group_by"), F.col(by).alias("group_value"), "enps_mean", "enps_std",
                    "enps_count", "career_clarity_mean", "permanence_mean", "row_count")


def group_score_profile(wide: DataFrame, by: str = "department", cols: list[str] | None = None) -> DataFrame:
    """Mean of each score per group, long form ``(group, score, mean)``."""
    cols = cols or SCORE_COLUMNS
    g = wide.groupBy(by).agg(*[F.avg(c).alias(c) for c in cols])
    return g.select(by, F.explode(F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).alias("mean"))
                                            for c in cols])).alias("s")).select(by, "s.score", "s.mean")


def anova_oneway(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA F statistic and p-value of ``value`` across ``group`` values."""
    d = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    per = d.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"),
                             F.sum((F.col("v")) * F.col("v")).alias("ss"))
    gm = d.select(F.avg("v")).scalar()
    t = per.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"),
                F.sum(F.col("n") * (F.col("m") - gm) ** 2).alias("ssb"),
                F.sum(F.col("ss") - F.col("n") * F.col("m") * F.col("m")).alias("ssw"))
    k, n = F.col("k"), F.col("n")
    ok = (k >= 2) & (n > k) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return t.select(k.cast("long").alias("groups"), n.cast("long").alias("n"), f.alias("f_statistic"),
                    f_upper_tail(f, (k - 1).cast("double"), (n - k).cast("double")).alias("p_value"))


def quantile_edges(responses: DataFrame, col: str = "enps_score", q: int = 3) -> Column:
    """Scalar array of ``q + 1`` linear quantile edges of ``col``."""
    probs = [i / q for i in range(q + 1)]
    return responses.select(F.percentile(F.col(col).cast("double"), probs)).scalar()


def quantile_buckets(responses: DataFrame, col: str = "enps_score", labels=("Low", "Medium", "High"),
                     id_col: str = "id") -> DataFrame:
    """Label each row by right-closed quantile bins (the first also includes its left edge).

    The job fails when two edges are equal rather than guess a split.
    """
    q = len(labels)
    edges = quantile_edges(responses, col, q)
    v = F.col(col).cast("double")
    dup = F.lit(False)
    for i in range(1, q + 1):
        dup = dup | (F.element_at(edges, i) >= F.element_at(edges, i + 1))
    bucket = None
    for i, lab in enumerate(labels, start=1):
        cond = v <= F.element_at(edges, i + 1)
        bucket = F.when(cond, F.lit(lab)) if bucket is None else bucket.when(cond, F.lit(lab))
    bucket = F.when(dup, F.raise_error(F.lit("quantile edges are not distinct"))).when(v.isNotNull(), bucket)
    return responses.select(F.col(id_col).alias("response_id"), F.col(col), bucket.cast("string").alias("bucket"))


def contingency_table(wide_with_bucket: DataFrame, row: str = "generation", col: str = "bucket") -> DataFrame:
    """Zero-filled counts for every seen (row, column) value pair."""
    d = wide_with_bucket.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = d.groupBy(row, col).agg(F.count(F.lit(1)).alias("response_count"))
    cols = d.select(F.array_sort(F.collect_set(col))).scalar()
    grid = d.select(row).distinct().select(row, F.explode(cols).alias(col))
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce("response_count", F.lit(0)).cast("long").alias("response_count"))


def chi_square(table: DataFrame, row: str = "generation", col: str = "bucket") -> DataFrame:
    """Pearson chi-square independence test; Yates' correction at one degree of freedom."""
    rt = table.groupBy(row).agg(F.sum("response_count").alias("_r"))
    ct = table.groupBy(col).agg(F.sum("response_count").alias("_c"))
    total = table.select(F.sum("response_count")).scalar()
    n_rows = rt.select(F.count(F.lit(1))).scalar()
    n_cols = ct.select(F.count(F.lit(1))).scalar()
    dof = (n_rows - 1) * (n_cols - 1)
    e = table.join(rt, row).join(ct, col).select(
        "response_count", (F.col("_r") * F.col("_c") / total).alias("e"))
    diff = F.abs(F.col("response_count") - F.col("e"))
    diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stat = e.agg(F.sum(F.try_divide(diff * diff, F.col("e"))).alias("s")).select(
        F.when(dof > 0, F.col("s")).alias("statistic"))
    return stat.select("statistic", dof.cast("long").alias("dof"),
                       chi2_upper_tail(F.col("statistic"), dof.cast("double")).alias("p_value"))


def mann_whitney(df: DataFrame, value: str, group: str) -> DataFrame:
    """Mann-Whitney U between the two largest groups (ties by name); group 1 is the larger.

    Ranks are mid-ranks computed from per-value counts: the count of smaller
    values plus half the tied block, over the distinct values only.
    """
    d = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    # The two largest groups: a two-row result, brought to the driver as literals.
    top = d.groupBy("g").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "g").limit(2).collect()
    names = [r["g"] for r in top]
    g1 = F.lit(names[0] if names else None).cast("string")
    g2 = F.lit(names[1] if len(names) > 1 else None).cast("string")
    two = d.where(F.col("g").isin(*names)) if names else d.limit(0)
    per_v = two.groupBy("v").agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("g") == g1).alias("t1"))
    # Rows below each distinct value: a distributed running sum, not one ordered window.
    ranked = total_before(per_v, "v", "t").select("t", "t1", (F.col("before") + (F.col("t") + 1) / 2.0).alias("mr"))
    agg = ranked.agg(F.sum(F.col("t1") * F.col("mr")).alias("r1"), F.sum("t1").alias("n1"),
                     F.sum("t").alias("nn"), F.sum(F.col("t") ** 3 - F.col("t")).alias("tie"))
    n1, nn = F.col("n1"), F.col("nn")
    n2 = nn - n1
    u1 = F.col("r1") - n1 * (n1 + 1) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((nn + 1) - F.col("tie") / (nn * (nn - 1))))
    z = F.greatest(F.abs(u1 - n1 * n2 / 2.0) - 0.5, F.lit(0.0)) / sigma
    p = F.least(F.lit(1.0), normal_two_sided(z))
    return agg.select(g1.alias("group_1"), g2.alias("group_2"), n1.cast("long").alias("n1"),
                      n2.cast("long").alias("n2"), u1.alias("u_statistic"),
                      F.when(sigma > 0, p).alias("p_value"))


def complete_rows(wide: DataFrame) -> DataFrame:
    """Rows with the six predictor scores, eNPS and the four categories present."""
    cond = None
    for c in [*FOREST_SCORES, "enps_score", *FOREST_CATEGORIES]:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return wide.where(cond)


def train_test_split(wide: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Reproducible split: a row is a test row when its seeded key hash falls below ``test``.

    Depends only on the key and the seed, never on partitioning.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("response_id")), F.lit(1 << 30)) / float(1 << 30)
    return complete_rows(wide).select("response_id", (u < F.lit(float(test))).alias("is_test"))


def fit_enps_forest(wide: DataFrame, split: DataFrame, num_trees: int = 100, max_depth: int = 30, seed: int = 42,
                    few: int = 250_000):
    """Random forest of eNPS on six scores and drop-first one-hot categories.

    Trees grow until their leaves are pure, or to 30 levels. They are never
    gathered in one place: :mod:`clima.operators.forest` predicts the test
    rows while it grows them, nodes of at most ``few`` rows in one task each.

    Returns ``(forest, feature_names, predictions)``; predictions are the test
    rows ``(response_id, enps_score, prediction)``.
    """
    columns = [*FOREST_SCORES, *FOREST_CATEGORIES]
    rows = complete_rows(wide).join(split, "response_id").select("response_id", "enps_score", "is_test", *columns)
    levels = [list(v) for v in rows.agg(*[F.sort_array(F.collect_set(c)) for c in columns]).first()]  # the answers' values
    starts = np.cumsum([0, *map(len, levels)])
    bins = [F.array_position(F.lit(values), F.col(c)).cast("int") + int(first) - 1
            for c, values, first in zip(columns, levels, starts)]
    coded = materialize(rows.select(
        F.monotonically_increasing_id().alias("row"), F.xxhash64(F.lit(seed), F.lit("tree"), "response_id").alias("key"),
        F.col("enps_score").cast("double").alias("y"), "is_test", F.array(*bins).alias("bins"), "response_id", "enps_score"), "forest-rows")
    gains, found = fit_forest(coded.select("row", "key", "y", "is_test", "bins"), starts, len(FOREST_SCORES), num_trees, max_depth, few)
    shares = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
    # Drop-first: the first (alphabetical) level of each category is the baseline.
    parts = [(c, shares[a:b].sum()) for c, a, b in zip(FOREST_SCORES, starts, starts[1:])]
    for c, values, first in zip(FOREST_CATEGORIES, levels[len(FOREST_SCORES):], starts[len(FOREST_SCORES):]):
        parts += [(f"{c}_{level}", shares[first + n]) for n, level in enumerate(values) if n]
    preds = coded.where("is_test").join(found, "row").select("response_id", "enps_score", "prediction")
    return Forest(np.array([share for _, share in parts])), [name for name, _ in parts], preds


def regression_metrics(preds: DataFrame) -> DataFrame:
    """R squared and RMSE of predictions; R squared is NULL for a constant target."""
    y, p = F.col("enps_score").cast("double"), F.col("prediction")
    # One pass: the total sum of squares is sum(y^2) - sum(y)^2 / n.
    sums = preds.agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) ** 2).alias("sse"),
                     F.sum(y).alias("sy"), F.sum(y * y).alias("syy"), F.min(y).alias("lo"), F.max(y).alias("hi"))
    return sums.withColumn("sst", F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")).select(
        "n", F.when(F.col("hi") > F.col("lo"), 1 - F.col("sse") / F.col("sst")).alias("r2"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def forest_importance(spark, model, names: list[str], n: int = 10) -> DataFrame:
    """Top ``n`` impurity importances with feature names (a bounded, model-sized table)."""
    imp = model.importances
    rows = sorted(((names[i], float(v)) for i, v in enumerate(imp)), key=lambda r: (-r[1], r[0]))[:n]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")



_SCORE_LIST_SQL = ", ".join(SCORE_COLUMNS)

# Count, mean, sample deviation, minimum, linear quartiles and maximum per score.
DESCRIBE_SCORES_SQL = f"""
WITH long AS (UNPIVOT (SELECT {_SCORE_LIST_SQL} FROM feedback_responses) ON {_SCORE_LIST_SQL}
              INTO NAME score VALUE value)
SELECT score, COUNT(*) AS count, AVG(value::DOUBLE) AS mean, STDDEV_SAMP(value::DOUBLE) AS std,
       MIN(value)::DOUBLE AS min, QUANTILE_CONT(value::DOUBLE, 0.25) AS q25,
       QUANTILE_CONT(value::DOUBLE, 0.5) AS median, QUANTILE_CONT(value::DOUBLE, 0.75) AS q75,
       MAX(value)::DOUBLE AS max
FROM long GROUP BY score
"""

# Pearson correlation of every ordered pair of scores on pairwise-complete rows.
CORRELATION_MATRIX_SQL = f"""
WITH long AS (UNPIVOT (SELECT id, {_SCORE_LIST_SQL} FROM feedback_responses) ON {_SCORE_LIST_SQL}
              INTO NAME score VALUE value),
names AS (SELECT UNNEST([{", ".join(f"'{c}'" for c in SCORE_COLUMNS)}]) AS score),
agg AS (
  SELECT a.score AS score_a, b.score AS score_b, COUNT(*) AS pairs,
         CASE WHEN COUNT(*) >= 2 AND VAR_POP(a.value::DOUBLE) > 0 AND VAR_POP(b.value::DOUBLE) > 0
              THEN CORR(a.value::DOUBLE, b.value::DOUBLE) END AS r
  FROM long a JOIN long b ON a.id = b.id GROUP BY a.score, b.score)
SELECT x.score AS score_a, y.score AS score_b, agg.r, COALESCE(agg.pairs, 0) AS pairs
FROM names x CROSS JOIN names y
LEFT JOIN agg ON agg.score_a = x.score AND agg.score_b = y.score
"""

# Mean of each score per department over the six-table join.
GROUP_SCORE_PROFILE_SQL = f"""
WITH w AS (
  SELECT d.name AS department, {", ".join("r." + c for c in SCORE_COLUMNS)}
  FROM feedback_responses r
  JOIN employees e ON r.employee_id = e.id
  JOIN departments d ON e.department_id = d.id
  JOIN positions p ON e.position_id = p.id
  JOIN locations l ON e.location_id = l.id
  JOIN organizational_units o ON e.org_unit_id = o.id
)
""" + "\nUNION ALL\n".join(
    f"SELECT department, '{c}' AS score, AVG({c}::DOUBLE) AS mean FROM w GROUP BY department" for c in SCORE_COLUMNS)

_SURVEY_WIDE_SQL = """
SELECT r.*, e.gender, e.generation, d.name AS department, p.title AS position, l.name AS location
FROM feedback_responses r
JOIN employees e ON r.employee_id = e.id
JOIN departments d ON e.department_id = d.id
JOIN positions p ON e.position_id = p.id
JOIN locations l ON e.location_id = l.id
JOIN organizational_units o ON e.org_unit_id = o.id
"""

# Counts and percents (half to even, one place) of gender, generation and location values.
CATEGORY_FREQUENCIES_SQL = f"""
WITH w AS ({_SURVEY_WIDE_SQL}),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, {a} AS value, COUNT(*) AS response_count FROM w WHERE {a} IS NOT NULL GROUP BY {a}"
    for a in ("gender", "generation", "location")) + """)
SELECT attribute, value, response_count,
       ROUND_EVEN(100.0 * response_count / SUM(response_count) OVER (PARTITION BY attribute), 1)::DOUBLE AS pct
FROM c
"""

# eNPS mean, deviation and count, mean clarity and permanence and row count per
# department, location and generation (half to even, two places).
GROUP_METRICS_SQL = f"""
WITH w AS ({_SURVEY_WIDE_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{b}' AS group_by, {b} AS group_value, ROUND_EVEN(AVG(enps_score), 2)::DOUBLE AS enps_mean,
       ROUND_EVEN(STDDEV_SAMP(enps_score), 2)::DOUBLE AS enps_std, COUNT(enps_score) AS enps_count,
       ROUND_EVEN(AVG(career_clarity), 2)::DOUBLE AS career_clarity_mean,
       ROUND_EVEN(AVG(permanence_expectation), 2)::DOUBLE AS permanence_mean, COUNT(*) AS row_count
FROM w WHERE {b} IS NOT NULL GROUP BY {b}""" for b in ("department", "location", "generation"))

# Eleven equal-width bins of eNPS over its observed range, the maximum in the last bin.
SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT enps_score::DOUBLE AS v FROM feedback_responses WHERE enps_score IS NOT NULL),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 11.0 AS width FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                  ELSE LEAST(CAST(FLOOR((v.v - s.lo) / s.width) AS INTEGER) + 1, 11) END AS bin FROM v, s),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, s.lo + (g.bin - 1) * s.width AS bin_start, s.lo + g.bin * s.width AS bin_end,
       COALESCE(c.n, 0) AS value_count
FROM (SELECT UNNEST(RANGE(1, 12)) AS bin) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""

_TERTILE_BUCKETS_SQL = """
WITH e AS (SELECT QUANTILE_CONT(enps_score::DOUBLE, [0.0, 1.0 / 3, 2.0 / 3, 1.0]) AS q
           FROM feedback_responses WHERE enps_score IS NOT NULL),
b AS (SELECT r.id AS response_id, r.enps_score,
             CASE WHEN r.enps_score IS NULL THEN NULL WHEN r.enps_score <= e.q[2] THEN 'Low'
                  WHEN r.enps_score <= e.q[3] THEN 'Medium' WHEN r.enps_score <= e.q[4] THEN 'High' END AS bucket
      FROM feedback_responses r, e)
"""

# Low, Medium and High by linear tertile edges of eNPS, right-closed.
QUANTILE_BUCKETS_SQL = _TERTILE_BUCKETS_SQL + "SELECT response_id, enps_score, bucket FROM b"

# Zero-filled counts by generation and eNPS tertile bucket over the six-table join.
CONTINGENCY_TABLE_SQL = _TERTILE_BUCKETS_SQL + f"""
, w AS (SELECT x.generation, b.bucket FROM ({_SURVEY_WIDE_SQL}) x JOIN b ON b.response_id = x.id
        WHERE x.generation IS NOT NULL AND b.bucket IS NOT NULL),
c AS (SELECT generation, bucket, COUNT(*) AS n FROM w GROUP BY generation, bucket)
SELECT g.generation, k.bucket, COALESCE(c.n, 0) AS response_count
FROM (SELECT DISTINCT generation FROM w) g CROSS JOIN (SELECT DISTINCT bucket FROM w) k
LEFT JOIN c ON c.generation = g.generation AND c.bucket = k.bucket
"""

# The five upper-triangle score pairs with the highest signed correlation.
TOP_CORRELATIONS_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(SCORE_COLUMNS))}) t(score, i))
SELECT ROW_NUMBER() OVER (ORDER BY m.r DESC, m.score_a, m.score_b)::INTEGER AS rank, m.score_a, m.score_b, m.r
FROM m JOIN pos pa ON pa.score = m.score_a JOIN pos pb ON pb.score = m.score_b
WHERE pa.i < pb.i AND m.r IS NOT NULL
ORDER BY rank LIMIT 5
"""
