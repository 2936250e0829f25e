"""Shared steps of the vector searches: which vectors take part, and meeting every query with every shard.

Vectors are dealt into shards of bounded size and queries into blocks of bounded size; each (shard, block) pair is
one task-sized piece of work, so no task and no driver ever holds all vectors or all queries. Vectors only meet
vectors of their own length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
#: Small tables are still dealt into this many shards, to keep a cluster's cores busy.
LEAST_SHARDS = 12
#: Queries that search a shard together.
BATCH = 256


def finite(vector: Column) -> Column:
    """True for a vector that is not null or empty and has neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def search_in_shards(vectors: DataFrame, is_query: Column, k: int,
                     search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame],
                     score_type: str) -> DataFrame:
    """The ``k`` best candidates of each query over all shards: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``id`` and ``vector``. ``search(ids, rows, query_ids, queries)`` returns the best of one shard
    as ``query_id, vec_id, score``; higher scores come first and ties go to the smaller id. Rows that share an id
    are separate candidates, but never answers to a query with that id.
    """
    n, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(LEAST_SHARDS, -(-n // SHARD_ROWS))
    blocks = max(1, -(-asked // BLOCK_ROWS))
    vectors = vectors.withColumn("size", F.size("vector"))
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = vectors.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    queries = vectors.where(is_query).withColumn("block", deal(blocks)).withColumn("shard", every(shards))

    def searched(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()),
                      queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy()))

    key = ["size", "shard", "block"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        searched, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def rank_found(who: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query in ``who``, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, who))
    who, ids, scores = who[order], ids[order], scores[order]
    starts = np.flatnonzero(np.r_[True, who[1:] != who[:-1]])
    place = np.arange(len(who)) - np.repeat(starts, np.diff(np.r_[starts, len(who)]))
    return who[place < k], ids[place < k], scores[place < k]
