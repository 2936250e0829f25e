"""Exact top-k by inner product with an M-tree.

A search for the largest inner product becomes a nearest-neighbour search in a metric space: each vector gets one
more component, sqrt(M^2 - |v|^2) with M the longest length in its shard, after which Euclidean distance falls as
the inner product with a query rises. Each shard is a tree of pages. An entry stores its distance to the page's
parent, and an entry for a page also its covering radius. The search always opens the page with the smallest
possible distance, skips entries whose stored distances alone rule them out by the triangle inequality, and ends
when no page can hold a better vector. Answers are exact; the bounds only save work.

Rows: vectors that are null, empty or hold null or non-finite components take no part, as query or as candidate. An
empty table, or one without queries, gives an empty result. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clima.llm.vectors import BATCH, finite, rank_found, search_in_shards

LEAF_ROWS = 256
FANOUT = 16


@dataclass
class Page:
    """A page of the tree. Its entries are the vectors of one stretch of rows, or, above the leaves, pages."""

    rows: slice  # everything below this page, in the tree's order
    to_parent: np.ndarray  # distance of each entry to the page's own routing vector
    routing: np.ndarray | None = None  # routing vectors of the pages below
    radius: np.ndarray | None = None  # their covering radii
    children: list[Page] | None = None


def _distance(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(rows - point).sum(axis=1))


class InnerProductTree:
    """An M-tree over ``rows``, ordered by inner product. ``ids`` break ties."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT):
        lengths = np.square(rows.astype(float)).sum(axis=1)
        self.longest = float(lengths.max())
        self.leaf_rows, self.fanout = leaf_rows, fanout
        self.order: list[np.ndarray] = []  # rows of the leaves, page after page
        self.placed = 0
        points = np.column_stack([rows, np.sqrt(self.longest - lengths)])
        self.root = self._page(points, np.arange(len(rows)), points[0])
        order = np.concatenate(self.order)
        self.ids, self.rows = ids[order], rows[order]

    def _page(self, points: np.ndarray, rows: np.ndarray, parent: np.ndarray) -> Page:
        start = self.placed
        if len(rows) <= self.leaf_rows:
            self.order.append(rows)
            self.placed += len(rows)
            return Page(slice(start, self.placed), _distance(points[rows], parent))
        # Routing vectors: different rows at even steps through the page; each entry goes to the nearest.
        own = points[rows]
        count = min(self.fanout, -(-2 * len(rows) // self.leaf_rows))
        spread = np.linspace(0, len(rows) - 1, count).astype(np.int64)
        heads = [int(i) for i in spread[np.sort(np.unique(own[spread], axis=0, return_index=True)[1])]]
        if len(heads) == 1 and (apart := _distance(own, own[0])).max() > 0:
            heads.append(int(apart.argmax()))
        owner = np.stack([_distance(own, own[h]) for h in heads]).argmin(axis=0)
        if len(heads) == 1:  # copies of one vector: any cut is as good
            parts = np.array_split(np.arange(len(rows)), min(self.fanout, -(-len(rows) // self.leaf_rows)))
            heads = [int(p[0]) for p in parts]
        else:
            parts = [np.flatnonzero(owner == i) for i in range(len(heads))]
        radius = np.array([_distance(own[p], own[h]).max() for p, h in zip(parts, heads)])
        children = [self._page(points, rows[p], own[h]) for p, h in zip(parts, heads)]
        return Page(slice(start, self.placed), _distance(own[heads], parent), own[heads], radius, children)

    def best(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a batch of queries, the ``k`` rows each with the largest inner product, without rows of its own id.

        The batch walks the tree together; at every page only the queries that it can still serve go on. Returns
        (position of the query, id, score), best first, ties to the smaller id.
        """
        points = np.column_stack([queries.astype(float), np.zeros(len(queries))])
        length = np.square(points).sum(axis=1)
        slack = 1e-6 * (1.0 + np.sqrt(self.longest) + np.sqrt(length))
        limit = np.full(len(queries), np.inf)  # farthest distance that still counts, per query
        top = np.full((len(queries), k), -np.inf)  # best scores so far, unordered
        own_row = np.flatnonzero(np.isin(self.ids, query_ids))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        everyone = np.arange(len(queries))
        queue, pushed = [(0.0, 0, self.root, everyone, np.zeros(len(queries)), None)], 0
        while queue:
            _, _, page, asks, nearest, from_parent = heapq.heappop(queue)
            going = nearest <= limit[asks]
            asks = asks[going]
            if not len(asks):
                continue
            possible = np.ones((len(asks), len(page.to_parent)), bool)
            if from_parent is not None:  # what stored distances alone rule out
                reach = limit[asks][:, None] + (0.0 if page.children is None else page.radius)
                possible = np.abs(from_parent[going][:, None] - page.to_parent) <= reach
            if page.children is not None:
                for i in np.flatnonzero(possible.any(axis=0)):
                    some = asks[possible[:, i]]
                    distance = _distance(points[some], page.routing[i])
                    bound = np.maximum(0.0, distance - page.radius[i])
                    pushed += 1
                    heapq.heappush(queue, (bound.min(), pushed, page.children[i], some, bound, distance))
                continue
            at = page.rows.start + np.flatnonzero(possible.any(axis=0))
            if not len(at):
                continue
            scores = (queries[asks] @ self.rows[at].T).astype(self.rows.dtype)
            good = scores >= np.where(np.isinf(top[asks].min(axis=1)), scores.min(), top[asks].min(axis=1))[:, None]
            for row in own_row[(own_row >= at[0]) & (own_row <= at[-1])]:
                good[np.ix_(query_ids[asks] == self.ids[row], at == row)] = False
            if not good.any():
                continue
            better = np.flatnonzero(good.any(axis=1))
            who, what = np.nonzero(good)
            found.append((asks[who], self.ids[at[what]], scores[who, what]))
            merged = np.concatenate([top[asks[better]], np.where(good[better], scores[better], -np.inf)], axis=1)
            top[asks[better]] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
            worst = top[asks[better]].min(axis=1)
            room = np.sqrt(np.maximum(0.0, length[asks[better]] + self.longest - 2.0 * worst))
            limit[asks[better]] = room + slack[asks[better]]
        if not found:
            return everyone[:0], self.ids[:0], self.rows[:0, 0]
        return rank_found(*(np.concatenate(x) for x in zip(*found)), k)


def _search(k: int):
    def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> pd.DataFrame:
        # Sums of products stay exact in doubles below 2^53; beyond, integers are used.
        exact = float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1] < 2.0 ** 53
        kind = float if exact else np.int64
        tree, out = InnerProductTree(ids, rows.astype(kind)), []
        for at in range(0, len(queries), BATCH):
            who, found, scores = tree.best(queries[at:at + BATCH].astype(kind), query_ids[at:at + BATCH], k)
            out.append(pd.DataFrame({"query_id": query_ids[at:at + BATCH][who], "vec_id": found,
                                     "score": scores.astype(np.int64)}))
        return pd.concat(out)
    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each row for which ``is_query`` holds.

    Components become floor(``scale`` * x). Returns ``query_id, rank, vec_id, score``.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(finite(F.col(vector_col))).select(
        F.col(id_col).alias("id"), whole.alias("vector"), is_query.alias("asks"))
    return search_in_shards(rows, F.col("asks"), k, _search(k), "long")
