"""Per-employee features for segmentation: one array per employee, or long form ``(employee_id, feature, value)``.

Both keep the data-dependent feature set (TF-IDF vocabulary, one-hot levels)
out of the schema.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clima.functions.kernels import term_frequencies, term_totals, word_picker
from clima.operators.common import stddev_or_zero
from clima.schema import COMMENT_COLUMNS
from clima.session import materialize

MEASURES = ["sentiment_score", "confidence", "normalized_score"]
ACTIVITY = ["sentiment_std", "comment_count", "avg_confidence"]
ONE_HOT = [("department_name", "department"), ("position_title", "position"), ("gender", "gender"),
           ("generation", "generation"), ("company_tenure", "tenure")]


def english_stop_words() -> list[str]:
    """Spark's bundled English stop-word list, the default for term extraction."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def sentiment_features(scored: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per (employee with a comment, field): the first comment's three measures, 0.0 when missing.

    "First" is the smallest ``response_id``. Each employee is expanded over
    the eight fields from a literal array, so zero-filling needs no join with
    a grid of all employees and fields.
    """
    fields = fields or COMMENT_COLUMNS
    firsts = scored.groupBy("employee_id", "field").agg(
        F.min_by(F.struct(*MEASURES), "response_id").alias("m"))
    emps = scored.select("employee_id").distinct()
    grid = emps.select("employee_id", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return grid.join(firsts, ["employee_id", "field"], "left").select(
        "employee_id", "field", *[F.coalesce(F.col("m." + m), F.lit(0.0)).alias(m) for m in MEASURES])


def employee_documents(comments: DataFrame) -> DataFrame:
    """Each employee's kept comments joined by one space, by field order then response id.

    The document itself is the result, so an employee's comments meet in one
    row; TF-IDF does not build these documents (see :func:`tfidf_features`).
    """
    return comments.groupBy("employee_id").agg(
        F.array_sort(F.collect_list(F.struct("field_ord", "response_id", "original_text"))).alias("_c"),
        F.count(F.lit(1)).alias("comment_count"),
    ).select("employee_id", F.array_join(F.transform("_c", lambda x: x["original_text"]), " ").alias("document"),
             "comment_count")


def document_terms(comments: DataFrame, stop: list[str] | None = None, min_len: int = 2) -> DataFrame:
    """The words of each employee's document, ``(employee_id, words, joint)``, stored comment by comment.

    A document is its comments joined by spaces, so its tokens are the
    comments' tokens in order and its bigrams are each comment's bigrams plus
    one bigram across each pair of consecutive non-empty comments. Those pairs
    are rows of their own, marked ``joint``, whose two words count in their
    comments already. They come from a ``lag`` over each employee's short
    per-comment (first, last) token rows, which avoids assembling documents.
    Words stand in one text with single spaces; terms are counted where the
    text is, as a row for every term would take several times the text.
    """
    stop = english_stop_words() if stop is None else stop
    toks = materialize(comments.select("employee_id", "field_ord", "response_id", F.pandas_udf(
        word_picker(stop, min_len), "string")("original_text").alias("words")).where("words <> ''"), "comment-terms")
    edges = toks.select("employee_id", "field_ord", "response_id", F.substring_index("words", " ", 1).alias("first"),
                        F.substring_index("words", " ", -1).alias("last"))
    across = materialize(previous_last_token(edges).where(F.col("prev_last").isNotNull()).select(
        "employee_id", F.concat_ws(" ", "prev_last", "first").alias("words"), F.lit(True).alias("joint")), "joint-terms")
    return toks.select("employee_id", "words", F.lit(False).alias("joint")).unionByName(across)


# Response ids per block when looking up each comment's predecessor (see previous_last_token).
ORDER_BLOCK_BITS = 16


def previous_last_token(edges: DataFrame) -> DataFrame:
    """For each comment, the last token of the employee's previous comment in (field_ord, response_id) order.

    ``edges`` holds ``(employee_id, field_ord, response_id, first, last)``
    per comment. A window over each employee would put an employee's comments
    in one task, and one shared account can hold a large share of all
    comments. Instead comments are cut into blocks of consecutive response
    ids within (employee, field): the predecessor inside a block comes from a
    window over that block, and the first comment of a block takes the last
    token of the previous non-empty block, from a window over one summary
    row per block. Both windows are bounded: by the block width, and by the
    number of blocks of one employee. Returns ``edges`` plus ``prev_last``.
    """
    e = edges.withColumn("_blk", F.shiftright(F.col("response_id"), ORDER_BLOCK_BITS))
    keys = ["employee_id", "field_ord", "_blk"]
    # One shuffle serves both the in-block predecessor and each block's last row.
    in_block = Window.partitionBy(*keys).orderBy("response_id")
    inside = e.select("*", F.lag("last").over(in_block).alias("_prev"),
                      F.lead("response_id").over(in_block).isNull().alias("_tail"))
    blocks = inside.where("_tail").select(*keys, F.lag("last").over(
        Window.partitionBy("employee_id").orderBy("field_ord", "_blk")).alias("_before"))
    heads = inside.where(F.col("_prev").isNull()).join(blocks, keys).select(
        *edges.columns, F.col("_before").alias("prev_last"))
    rest = inside.where(F.col("_prev").isNotNull()).select(*edges.columns, F.col("_prev").alias("prev_last"))
    return heads.unionByName(rest)


def top_vocabulary(terms: DataFrame, max_features: int = 100) -> list[str]:
    """The ``max_features`` terms of :func:`document_terms` with the highest total count (ties by term), sorted.

    A grouped count followed by a top-k: the result has at most
    ``max_features`` rows, so it is brought to the driver as a literal list.
    """
    counted = terms.select("words", "joint").mapInArrow(term_totals, "term string, n long")
    top = counted.groupBy("term").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "term").limit(
        max_features).collect()
    return sorted(r["term"] for r in top)


def term_weights(comments: DataFrame, max_features: int = 100, stop: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """``employee_id, weights`` with each employee's TF-IDF weights by the number of the term, and the vocabulary.

    Lower-cased text, accents kept, tokens of two or more word characters,
    stop words removed before forming bigrams. The vocabulary is a top-k by
    total count (ties by term), bounded by ``max_features``. Weight
    ``tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per employee; terms
    that an employee never uses are omitted.
    """
    terms = document_terms(comments, stop)
    vocabulary = top_vocabulary(terms, max_features)
    counted = terms.mapInArrow(lambda batches: term_frequencies(batches, vocabulary), "employee_id long, term int, n long")
    counts = materialize(counted.where("employee_id IS NOT NULL").groupBy("employee_id", "term").agg(
        F.sum("n").alias("tf")).groupBy("employee_id").agg(F.collect_list(F.struct("term", "tf")).alias("counts")), "term-counts")
    n_docs = comments.select(F.countDistinct("employee_id")).first()[0]
    df = dict(counts.select(F.explode("counts.term").alias("term")).groupBy("term").count().collect())  # one row per term
    idf = F.array(*[F.lit(math.log((1 + n_docs) / (1 + df.get(n, 0))) + 1) for n in range(len(vocabulary))])
    raw = F.transform("counts", lambda c: F.struct(c["term"].alias("term"), (c["tf"] * idf[c["term"]]).alias("weight")))
    norm = lambda raw: F.sqrt(F.aggregate(raw, F.lit(0.0), lambda total, r: total + r["weight"] * r["weight"]))
    scaled = lambda raw, norm: F.map_from_entries(F.transform(raw, lambda r: F.struct(r["term"], r["weight"] / norm)))
    # As arguments of functions, the weights and their norm are computed once for each employee, not once for each term.
    weights = F.transform(F.array(raw), lambda raw: F.transform(F.array(norm(raw)), lambda norm: scaled(raw, norm))[0])[0]
    return counts.select("employee_id", weights.alias("weights")), vocabulary


def tfidf_features(comments: DataFrame, max_features: int = 100, stop: list[str] | None = None) -> DataFrame:
    """:func:`term_weights` in long form: ``employee_id, term, weight``."""
    weights, vocabulary = term_weights(comments, max_features, stop)
    return weights.select("employee_id", F.explode("weights").alias("n", "weight")).select(
        "employee_id", F.array(*map(F.lit, vocabulary)).cast("array<string>")[F.col("n")].alias("term"), "weight")


def activity_features(scored: DataFrame) -> DataFrame:
    """Sample deviation of raw scores (0 for one comment), comment count, mean confidence."""
    return scored.groupBy("employee_id").agg(
        stddev_or_zero(F.col("sentiment_score")).alias("sentiment_std"),
        F.count(F.lit(1)).alias("comment_count"),
        F.avg("confidence").alias("avg_confidence"))


def one_hot_levels(profile: DataFrame) -> DataFrame:
    """Sorted one-hot indicator names ``(feature, attr_col, level)`` seen in ``profile``."""
    parts = [profile.where(F.col(col).isNotNull()).select(
        F.lit(col).alias("attr"), F.col(col).alias("level")).distinct().select(
        F.concat(F.lit(prefix + "_"), F.col("level")).alias("feature"), "attr", "level")
        for col, prefix in ONE_HOT]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_hot_profile(profile: DataFrame) -> DataFrame:
    """0/1 indicators per employee for every level seen; NULL gives 0 for all levels.

    The level list is a small aggregate (distinct attribute values) passed to
    each employee row as one scalar array, so indicators come from a narrow
    ``explode`` rather than a join with a grid.
    """
    levels = one_hot_levels(profile)
    catalog = levels.select(F.array_sort(F.collect_list(F.struct("feature", "attr", "level")))).scalar()
    attr_value = F.create_map(*[x for col, _ in ONE_HOT for x in (F.lit(col), F.col(col))])
    return profile.select(F.col("id").alias("employee_id"), attr_value.alias("_a"), F.explode(catalog).alias("l")).select(
        "employee_id", F.col("l.feature").alias("feature"),
        F.when(F.try_element_at(F.col("_a"), F.col("l.attr")) == F.col("l.level"), 1.0).otherwise(0.0).alias("value"))


def employee_features(scored: DataFrame, comments: DataFrame, profile: DataFrame, max_features: int = 100,
                      stop: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """``employee_id, features`` with all features of each employee in one array, and the names of the features.

    An entry holds ``feature_ord``, which counts the names, and ``value``, 0.0 where missing. Groups in order: the 24
    ``<measure>_<field>`` sentiment values (sorted), ``tfidf_<term>`` for the vocabulary (sorted, padded with
    ``tfidf_pad_<i>`` to ``max_features``), the three activity values, and the one-hot names (sorted). Employees are
    the union of all parts. Each part has one row per employee, so no shuffle sees a row for every feature.
    Profile rows that share an id give an entry each.
    """
    weights, vocabulary = term_weights(comments, max_features, stop)
    levels = sorted((r.feature, r.attr, r.level) for r in one_hot_levels(profile).collect())  # the categories' values
    measured = sorted((f"{m}_{f}", m, f) for m in MEASURES for f in COMMENT_COLUMNS)
    names = [m[0] for m in measured] + [f"tfidf_{t}" for t in vocabulary] + [
        f"tfidf_pad_{i}" for i in range(len(vocabulary), max_features)] + ACTIVITY + [level[0] for level in levels]

    firsts = scored.groupBy("employee_id", "field").agg(F.min_by(F.struct(*MEASURES), "response_id").alias("m"))
    said = firsts.groupBy("employee_id").agg(*[
        F.max(F.when(F.col("field") == f, F.col("m"))).alias(f) for f in COMMENT_COLUMNS])
    people = profile.select(F.col("id").alias("employee_id"), F.struct(*[c for c, _ in ONE_HOT]).alias("p")).groupBy(
        "employee_id").agg(F.collect_list("p").alias("people"))
    rows = comments.select("employee_id").distinct()
    for part in (said, activity_features(scored), weights, people):
        rows = rows.join(part, "employee_id", "full")

    number = lambda value: F.coalesce(value.cast("double"), F.lit(0.0))
    single = F.concat(
        F.array(*[number(F.col(f)[m]) for _, m, f in measured]),
        F.transform(F.array(*map(F.lit, range(len(vocabulary)))).cast("array<int>"), lambda n: number(F.try_element_at("weights", n))),
        F.array_repeat(F.lit(0.0), max_features - len(vocabulary)), F.array(*[number(F.col(a)) for a in ACTIVITY]))
    entry = lambda ord_, value: F.struct(ord_.cast("int").alias("feature_ord"), value.alias("value"))
    people_ = F.coalesce("people", F.array(F.lit(None).cast(people.schema["people"].dataType.elementType)))

    def shown(n: int, attr: str, level: str) -> Column:
        return F.array_sort(F.transform(people_, lambda p: entry(F.lit(n), F.when(p[attr] == level, 1.0).otherwise(0.0))))

    indicators = [shown(n, attr, level) for n, (_, attr, level) in enumerate(levels, len(names) - len(levels))]
    return rows.select("employee_id", F.concat(F.transform(single, lambda v, i: entry(i, v)), *indicators).alias("features")), names


def feature_rows(features: DataFrame, names: list[str], value: str = "value") -> DataFrame:
    """One row ``employee_id, feature, feature_ord`` and ``value`` for each entry of :func:`employee_features`.

    Columns that were added to the employees, such as their segment, stay.
    """
    kept = [c for c in features.columns if c != "features"]
    return features.select(*kept, F.explode("features").alias("f")).select(
        *kept, F.array(*map(F.lit, names))[F.col("f.feature_ord")].alias("feature"), "f.feature_ord",
        F.col("f.value").alias(value))


def assemble_features(scored: DataFrame, comments: DataFrame, profile: DataFrame, max_features: int = 100,
                      stop: list[str] | None = None) -> DataFrame:
    """:func:`employee_features` in long form: ``employee_id, feature, feature_ord, value``."""
    return feature_rows(*employee_features(scored, comments, profile, max_features, stop))


def standardize_arrays(features: DataFrame) -> DataFrame:
    """:func:`employee_features` with z-scores, as :func:`standardize_features` gives them, for values."""
    stats = {r[0]: r[1:] for r in features.select(F.explode("features").alias("f")).groupBy("f.feature_ord").agg(
        F.avg("f.value"), F.stddev_pop("f.value")).collect()}  # one row per feature
    of = lambda n: F.array(*[F.lit(float(stats[i][n])) for i in range(len(stats))])
    if not stats:
        return features
    z = lambda f, mean, deviation: F.when(deviation > 0, (f["value"] - mean) / deviation).otherwise(F.lit(0.0))
    return features.withColumn("features", F.transform("features", lambda f: F.struct(
        f["feature_ord"].alias("feature_ord"), z(f, of(0)[f["feature_ord"]], of(1)[f["feature_ord"]]).alias("value"))))


def standardize_features(features: DataFrame) -> DataFrame:
    """Z-score per feature with the population deviation; 0.0 where it is 0.

    Per-feature means and deviations form a table bounded by the feature
    catalog, broadcast to the employee rows.
    """
    stats = features.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    return features.join(F.broadcast(stats), "feature").select(
        "employee_id", "feature", *(["feature_ord"] if "feature_ord" in features.columns else []),
        F.when(F.col("_s") > 0, (F.col("value") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0)).alias("z"))


def feature_vectors(long: DataFrame, value_col: str = "z") -> DataFrame:
    """``(employee_id, features vector)`` ordered by ``feature_ord``.

    Each employee's row gathers at most the catalog's size of values.
    """
    return long.groupBy("employee_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_ord", F.col(value_col).alias("v")))).alias("_x")
    ).select("employee_id", array_to_vector(F.transform("_x", lambda e: e["v"])).alias("features"))


def feature_arrays(long: DataFrame, value_col: str = "z") -> DataFrame:
    """Like :func:`feature_vectors` but as ``array<double>``."""
    return long.groupBy("employee_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_ord", F.col(value_col).alias("v")))).alias("_x")
    ).select("employee_id", F.transform("_x", lambda e: e["v"]).alias("features"))


_PROFILE_SQL = """
SELECT e.id, d.name AS department_name, p.title AS position_title, e.gender, e.generation, e.company_tenure
FROM employees e JOIN departments d ON e.department_id = d.id JOIN positions p ON e.position_id = p.id
"""

# 0/1 indicator per employee for every attribute value seen; NULL gives 0.
ONE_HOT_PROFILE_SQL = f"""
WITH prof AS ({_PROFILE_SQL}),
levels AS (
""" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{prefix}_' || {col} AS feature, '{col}' AS attr, {col} AS level FROM prof "
    f"WHERE {col} IS NOT NULL" for col, prefix in ONE_HOT) + """
)
SELECT p.id AS employee_id, l.feature,
       CASE WHEN COALESCE(CASE l.attr """ + " ".join(
    f"WHEN '{col}' THEN p.{col} = l.level" for col, _ in ONE_HOT) + """ END, FALSE) THEN 1.0 ELSE 0.0 END::DOUBLE
       AS value
FROM prof p CROSS JOIN levels l
"""
