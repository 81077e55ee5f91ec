"""Approximate nearest neighbours from a few stable random projections.

Gaussian projections keep distances up to a chi-square factor: for a vector at
distance d, the squared distance of the projections over d squared follows the
chi-square distribution with as many degrees of freedom as projections. A
kd-tree over the projections gives candidates nearest first. Each is verified on
the original vectors, and the search ends when a better one would have shown up
already with the wanted probability. Vectors without structure let few searches end
early, so queries that want the same leaf of the tree are compared with it together.

The largest inner product becomes the smallest distance by giving each vector one
more component that brings all of them to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written
from freightlens.llm.exact_top_k import BestRows
from freightlens.llm.vectors import is_query, query_blocks, ranked, usable

PROJECTIONS = 12
# Probability that a true neighbour is found before the search ends.
CONFIDENCE = 0.97
LEAF_ROWS = 64
# Vectors per kd-tree, and leaves that every query reads before its next stopping test; then it reads as many again.
TREE_ROWS = 20_000
LEAVES_AT_ONCE = 4
# Share of the longest possible inner product by which rounding may change one.
ROUNDING = 1e-12
# Found rows that wait until they are ranked.
WAITING = 500_000


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Inverse of the chi-square distribution for an even number of ``degrees``."""
    low, high = 0.0, 50.0 * degrees
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** n / math.factorial(n) for n in range(degrees // 2))
        low, high = (x, high) if below < probability else (low, x)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves: halve the widest side until ``LEAF_ROWS`` remain."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        open_nodes += [order[:len(rows) // 2], order[len(rows) // 2:]]
    return leaves


class ProjectedIndex:
    """kd-tree over the projections of some vectors, searched by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, projections: np.ndarray):
        self.longest, self.projections = longest, projections
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        points = np.c_[vectors, lift] @ projections
        leaves = kd_leaves(points)
        self.low = np.array([points[rows].min(axis=0) for rows in leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves])
        self.leaves = [(ids[rows], vectors[rows]) for rows in leaves]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: BestRows, confidence: float) -> None:
        """Add the rows found here to the ``best`` of each query so far."""
        length = np.sqrt((queries ** 2).sum(axis=1))
        seen_from = np.c_[queries * (self.longest / length)[:, None], np.zeros(len(queries))] @ self.projections
        away = sum(np.maximum(np.maximum(self.low[:, n] - seen_from[:, n, None],
                                         seen_from[:, n, None] - self.high[:, n]), 0) ** 2
                   for n in range(self.projections.shape[1]))
        order = np.argsort(away, axis=1)
        away = np.take_along_axis(away, order, axis=1)
        limit = chi_square_quantile(confidence, self.projections.shape[1])
        start, end = 0, LEAVES_AT_ONCE
        while start < len(self.leaves):
            # Squared distance of the k-th best so far, on vectors of equal length.
            reach = 2 * self.longest ** 2 - 2 * self.longest * best.scores[:, -1] / length
            wanted = np.zeros(away.shape, dtype=bool)
            np.put_along_axis(wanted, order[:, start:end], away[:, start:end] < limit * reach[:, None], axis=1)
            if not wanted.any():
                break
            self.read(wanted, query_ids, queries, best, ROUNDING * self.longest * length)
            start, end = end, 2 * end

    def read(self, wanted: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: BestRows,
             rounding: np.ndarray) -> None:
        """Compare each leaf with all queries that want it."""
        found, waiting = [], 0
        for (ids, vectors), asked in zip(self.leaves, wanted.T):
            asked = np.flatnonzero(asked)
            enough = queries[asked] @ vectors.T >= (best.scores[asked, -1] - rounding[asked])[:, None]
            query, row = np.nonzero(enough & (query_ids[asked, None] != ids))
            query = asked[query]
            # Added up in one order for all rows, so that equal vectors tie.
            found.append((query, ids[row], (queries[query] * vectors[row]).sum(axis=1)))
            waiting += len(query)
            if waiting >= WAITING:
                best.add(*map(np.concatenate, zip(*found)))
                found, waiting = [], 0
        if waiting:
            best.add(*map(np.concatenate, zip(*found)))


def nearest_vectors(vectors: DataFrame, k: int = 20, every: int = 20, confidence: float = CONFIDENCE,
                    seed: int = 11) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; queries are the rows whose id
    is divisible by ``every``. Returns ``query_id``, ``rank``, ``vec_id`` and the
    exact ``score`` of those found; ties go to the smaller id, and a query with
    fewer candidates lists them all. Vectors that are NULL, zero or hold a NULL
    or non-finite component take no part; a query's own id is no candidate; an
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, zero=False)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest, width = rows.agg(F.sqrt(F.max(square)), F.max(F.size("embedding"))).first()
    results = []
    if longest:
        projections = np.random.default_rng(seed).standard_normal((width + 1, PROJECTIONS))
    for query_ids, queries in query_blocks(rows.where(is_query(F.col("vec_id"), every)).dropDuplicates(["vec_id"])):
        shared = spark.sparkContext.broadcast((query_ids, queries))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            query_ids, queries = shared.value
            best = BestRows(len(query_ids), k, -np.inf)
            for part in trees_of(batches):
                index = ProjectedIndex(part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy()),
                                       longest, projections)
                index.search(query_ids, queries, best, confidence)
            yield best.frame(query_ids)

        found = rows.mapInPandas(search, "query_id long, vec_id long, score double")
        results.append(written(ranked(found, k), "nearest"))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, results, empty)


def trees_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join batches until they fill a tree."""
    kept, size = [], 0
    for batch in batches:
        kept.append(batch)
        size += len(batch)
        if size >= TREE_ROWS:
            yield pd.concat(kept)
            kept, size = [], 0
    if size:
        yield pd.concat(kept)
