"""How positive a comment is, learned from the scores beside the comments.

A ridge regression on the words of a comment and its question. Employees are dealt into groups, and the comments of a
group are rated by a model that learned from the other groups only, so nobody's own words or scores enter their rating.
Training needs one pass: the sums it takes are whole numbers, so they are exact and a second run gives the same model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clima.functions.scores import is_placeholder
from clima.functions.text import normalize_text, split_words
from clima.schema import QUESTIONS

#: Words are dealt into this many features by their hash.
WORD_FEATURES = 512
GROUPS = 5
#: Strength of the pull of the weights towards zero, in comments.
RIDGE = 5.0
#: Ratings start from the middle of the scale.
MIDDLE = 5
RATED = "response_id long, field string, score int, predicted double"


def comment_words(responses: DataFrame) -> DataFrame:
    """``response_id, field, score, team, features`` of every comment; ``score`` is NULL unless it is on the scale.

    ``features`` are the numbers of the comment's question and words; ``team`` is the group of its employee.
    """
    said = F.array(*[F.struct(
        F.lit(comment).alias("field"), F.lit(i).alias("question"), F.col(comment).alias("text"),
        F.when(F.col(score).between(0 if score == "enps_score" else 1, 10), F.col(score)).cast("int").alias("score"))
        for i, (_, _, score, comment) in enumerate(QUESTIONS)])
    team = F.pmod(F.xxhash64(F.coalesce("employee_id", F.lit(-1))), F.lit(GROUPS)).cast("int")
    rows = responses.select(F.col("id").alias("response_id"), team.alias("team"), F.explode(said).alias("c"))
    words = F.transform(split_words(normalize_text(F.col("c.text"))), lambda w: (
        F.pmod(F.xxhash64(w), F.lit(WORD_FEATURES)) + len(QUESTIONS)).cast("int"))
    return rows.where(F.col("c.text").isNotNull() & ~is_placeholder(F.col("c.text"))).select(
        "response_id", "c.field", "c.score", "team", F.array_distinct(F.concat(F.array("c.question"), words)).alias("features"))


def _kernels(width: int, middle: int):
    """The two passes over comments: summing what the regression needs, and rating."""
    def matrix(features: pd.Series) -> np.ndarray:
        table = np.zeros((len(features), width))
        table[np.repeat(np.arange(len(features)), features.map(len)), np.concatenate(features.to_numpy())] = 1.0
        return table

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for team, part in rows.groupby("team"):
                x = matrix(part["features"])
                y = part["score"].to_numpy(float)[:, None] - middle
                sums[team] = sums.get(team, 0) + x.T @ np.hstack([x, y])
        for team, total in sums.items():
            row, column = np.nonzero(total)
            yield pd.DataFrame({"team": team, "row": row, "col": column, "total": total[row, column].astype("int64")})

    def rate(weights: np.ndarray):
        def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    own = (matrix(rows["features"]) * weights[rows["team"]]).sum(axis=1)
                    yield rows[["response_id", "field", "score"]].assign(
                        score=rows["score"].astype("Int32"), predicted=np.clip(middle + own, 0, 10))
        return rated
    return add_up, rate


def learn(comments: DataFrame) -> np.ndarray:
    """Weights for each group of employees, learned from all other groups, and in the last row from everyone.

    ``comments`` is from :func:`comment_words`. The driver gets sums of a fixed number of features, not comments.
    """
    width = WORD_FEATURES + len(QUESTIONS)
    add_up, _ = _kernels(width, MIDDLE)
    parts = comments.where("score IS NOT NULL").select("team", "features", "score").mapInPandas(
        add_up, "team int, row int, col int, total long").groupBy("team", "row", "col").agg(F.sum("total").alias("total"))
    found = parts.toPandas()  # at most groups x features x features numbers
    sums = np.zeros((GROUPS + 1, width, width + 1))
    sums[found["team"], found["row"], found["col"]] = found["total"]
    everyone = sums.sum(axis=0)
    return np.stack([np.linalg.solve(s[:, :-1] + RIDGE * np.eye(width), s[:, -1]) for s in everyone - sums])


def rate(comments: DataFrame, weights: np.ndarray) -> DataFrame:
    """``response_id, field, score, predicted`` of every comment, by the weights of its group."""
    return comments.select("response_id", "field", "score", "team", "features").mapInPandas(
        _kernels(weights.shape[1], MIDDLE)[1](weights), RATED)


def save_model(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Store the weights learned from everyone."""
    spark.createDataFrame([(weights[-1].tolist(),)], "weights array<double>").coalesce(1).write.parquet(path)


def rate_new(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Rate the comments of responses that the stored model has not seen."""
    weights = np.array(spark.read.parquet(path).first()["weights"])
    return rate(comment_words(responses), np.tile(weights, (GROUPS, 1)))
