"""Approximate nearest neighbours with multi-index hashing.

A rotation is learned on a bounded sample so that the signs of the rotated components keep neighbours close in
Hamming distance (iterative quantisation; several rotations give longer codes). Every vector's code is split into
16-bit substrings and each substring is an index of its own. Two codes within ``radius`` bits agree in at least one
substring up to radius / (number of substrings) bits, so opening the buckets within that distance retrieves every
code within the radius. What is found is ranked by the inner product of the original vectors.

Rows: vectors that are null, empty, all zero or hold null or non-finite components take no part. Queries for which
the radius holds fewer than ``k`` codes search again with a wider one. Vectors of a length other than the sample's
commonest are coded by an untrained rotation. Ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.llm.vectors import BATCH, finite, rank_found, search_in_shards

#: Rows on which rotations and the radius are fitted; all rows are indexed.
SAMPLE_ROWS = 2048
ROTATIONS = 2
#: Share of the sample's true neighbours that the radius must hold.
HELD = 0.97


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 20) -> np.ndarray:
    """An orthogonal matrix under which the signs of ``sample`` lose little (iterative quantisation)."""
    size = sample.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(steps if len(sample) > 1 else 0):
        signs = np.where(sample @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ signs)
        turn = left @ right
    return turn


def encode(rows: np.ndarray, turns: list[np.ndarray]) -> np.ndarray:
    """Codes as 16-bit substrings, one row per vector."""
    signs = np.concatenate([rows @ t >= 0 for t in turns], axis=1)
    packed = np.packbits(signs, axis=1)
    packed = np.pad(packed, ((0, 0), (0, packed.shape[1] % 2)))
    return np.ascontiguousarray(packed).view(np.uint16)


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Differing bits of each code in ``left`` and each in ``right``."""
    wide = lambda codes: np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4))).view(np.uint64)
    return sum(np.bitwise_count(a[:, None] ^ b).astype(np.uint16) for a, b in zip(wide(left).T, wide(right).T))


def fit_radius(sample: np.ndarray, turns: list[np.ndarray], k: int) -> int:
    """Bits within which the given share of the sample's ``k`` nearest rows lies. Neighbours in the whole table are
    at least as near as those in a sample."""
    if len(sample) < 2:
        return 0
    codes, asked = encode(sample, turns), sample[:256]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    return int(np.quantile(np.take_along_axis(hamming(codes[:len(asked)], codes), near, axis=1), HELD))


class SubstringIndex:
    """For each substring of the codes, the rows of every value that occurs."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.buckets = [np.unique(column, return_inverse=True) for column in codes.T]

    def within(self, asked: np.ndarray, radius: int) -> np.ndarray:
        """For a batch of codes, which rows differ from each in at most ``radius`` bits: (row, query) flags."""
        found = np.zeros((len(self.codes), len(asked)), bool)
        for (values, bucket), part in zip(self.buckets, asked.T):
            found |= (np.bitwise_count(values[:, None] ^ part) <= radius // asked.shape[1])[bucket]
        return found & (hamming(self.codes, asked) <= radius)


def _search(k: int, models: dict[int, tuple[list[np.ndarray], int]]):
    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> pd.DataFrame:
        size = rows.shape[1]
        turns, radius = models.get(size) or ([learn_rotation(rows[:0], i) for i in range(ROTATIONS)], size // 2)
        index, bits, out = SubstringIndex(encode(rows, turns)), size * len(turns), []
        codes = encode(queries, turns)
        for at in range(0, len(queries), BATCH):
            left, wide = np.arange(at, min(len(queries), at + BATCH)), radius
            while len(left):
                row, who = np.nonzero(index.within(codes[left], wide))
                other = ids[row] != query_ids[left[who]]
                row, who = row[other], who[other]
                enough = (np.bincount(who, minlength=len(left)) >= k) | (wide >= bits)
                row, who = row[enough[who]], left[who[enough[who]]]
                hit, place = np.unique(row, return_inverse=True)
                scores = (rows[hit] @ queries[at:at + BATCH].T)[place, who - at]
                who, found, scores = rank_found(who, ids[row], scores, k)
                out.append(pd.DataFrame({"query_id": query_ids[who], "vec_id": found, "score": scores}))
                left, wide = left[~enough], wide + max(4, bits // 16)
        return pd.concat(out)
    return search


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows with the largest inner product for each row for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``; scores are exact inner products in double precision.
    """
    real = finite(F.col(vector_col)) & F.exists(F.col(vector_col), lambda x: x != 0)
    rows = vectors.where(real).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    models = {}
    if len(sample):
        size = int(sample.map(len).mode()[0])
        fit = np.stack(sample[sample.map(len) == size].to_numpy())
        turns = [learn_rotation(fit, seed) for seed in range(ROTATIONS)]
        models[size] = turns, fit_radius(fit, turns, k)
    return search_in_shards(rows, F.col("asks"), k, _search(k, models), "double")
