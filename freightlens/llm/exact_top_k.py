"""Exact top-k search by inner product in three phases with a uniform threshold.

A score is the sum of partial scores over slices of the components. First each
task gathers its best rows of every slice and their full scores; the k-th best of
them all is a safe cutoff, since the true k-th best cannot be lower. A row that
reaches the cutoff must reach an equal share of it in at least one slice, so with
the cutoff broadcast each task collects just those rows, resolves their remaining
slices exactly and returns the ones that reach the cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written
from freightlens.llm.vectors import ROW_BLOCK, is_query, query_blocks, ranked, usable

SLICES = 4
SCALE = 64
NOTHING = np.iinfo(np.int64).min
FOUND = "query_id long, vec_id long, score long"


def stepped(values: np.ndarray) -> np.ndarray:
    """Components as whole steps: floor(64 x)."""
    return np.floor(SCALE * values)


def row_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        batch = batch.sort_values("vec_id")
        for at in range(0, len(batch), ROW_BLOCK):
            part = batch.iloc[at:at + ROW_BLOCK]
            yield part["vec_id"].to_numpy(), stepped(np.stack(part["embedding"].to_numpy()))


class BestRows:
    """Each query's ``k`` best rows so far, ties to the smaller id; free places score ``nothing``."""

    def __init__(self, queries: int, k: int, nothing: float = NOTHING):
        self.k, self.nothing = k, nothing
        self.scores = np.full((queries, k), nothing)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in single entries, in any order."""
        old, slot = np.nonzero(self.scores != self.nothing)
        kept = np.isin(old, query)
        query = np.concatenate([query, old[kept]])
        ids = np.concatenate([ids, self.ids[old[kept], slot[kept]]])
        scores = np.concatenate([scores, self.scores[old[kept], slot[kept]]])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        best = nth < self.k
        self.scores[query[best], nth[best]], self.ids[query[best], nth[best]] = scores[best], ids[best]

    def frame(self, query_ids: np.ndarray) -> pd.DataFrame:
        query, slot = np.nonzero(self.scores != self.nothing)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": self.ids[query, slot],
                             "score": self.scores[query, slot]})


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    edges = [queries.shape[1] * n // SLICES for n in range(SLICES + 1)]
    return [queries[:, a:b] @ rows[:, a:b].T for a, b in zip(edges, edges[1:])]


def exact_top_k(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; queries are the rows whose id
    is divisible by ``every``, and components count in whole 64ths, rounded
    down. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer candidates lists them all. Vectors that
    are NULL or hold a NULL or non-finite component take no part; a query's own
    id is no candidate, also if it repeats; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    results = []
    for ids, values in query_blocks(rows.where(is_query(F.col("vec_id"), every)).dropDuplicates(["vec_id"])):
        queries = spark.sparkContext.broadcast((ids, stepped(values)))

        def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            query_ids, wanted = queries.value
            best = BestRows(len(query_ids), k)
            for row_ids, block in row_blocks(batches):
                parts = partial_scores(wanted, block)
                seen = np.zeros(parts[0].shape, dtype=bool)
                for part in parts:
                    most = min(k, part.shape[1])
                    np.put_along_axis(seen, np.argpartition(-part, most - 1, axis=1)[:, :most], True, axis=1)
                query, row = np.nonzero(seen & (query_ids[:, None] != row_ids))
                scores = sum(part[query, row] for part in parts).astype(np.int64)
                reach = scores >= best.scores[query, -1]
                best.add(query[reach], row_ids[row[reach]], scores[reach])
            yield best.frame(query_ids)

        lists = ranked(rows.mapInPandas(gather, FOUND), k).where(F.col("rank") == k)
        cutoff = {r["query_id"]: (r["score"], r["vec_id"]) for r in lists.collect()}
        least = np.array([cutoff.get(i, (NOTHING, 0))[0] for i in ids.tolist()])
        last = np.array([cutoff.get(i, (NOTHING, 0))[1] for i in ids.tolist()])
        limits = spark.sparkContext.broadcast((least, last))

        def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            (query_ids, wanted), (least, last) = queries.value, limits.value
            best = BestRows(len(query_ids), k)
            for row_ids, block in row_blocks(batches):
                parts = partial_scores(wanted, block)
                share = least[:, None] / SLICES
                enough = reduce(np.logical_or, (part >= share for part in parts)) & (query_ids[:, None] != row_ids)
                query, row = np.nonzero(enough)
                scores = sum(part[query, row] for part in parts).astype(np.int64)
                reach = (scores > least[query]) | ((scores == least[query]) & (row_ids[row] <= last[query]))
                best.add(query[reach], row_ids[row[reach]], scores[reach])
            yield best.frame(query_ids)

        results.append(written(ranked(rows.mapInPandas(resolve, FOUND), k), "top-k"))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, results, empty)
