"""Helpers for searches of a query set over a table of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries answered in one pass over the table; their vectors are broadcast.
QUERY_BLOCK = 2048
# Vectors compared with a query block at a time.
ROW_BLOCK = 1024


def usable(vectors: DataFrame, zero: bool = True) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without NULL or non-finite components.

    Vectors of another length than most are left out too, and so are those of
    length zero unless ``zero``.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select("vec_id", values.alias("embedding")).where(F.coalesce(finite, F.lit(False)))
    if not zero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    width = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(width or 0))


def query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of all queries in blocks of about ``QUERY_BLOCK``."""
    blocks = -(-queries.count() // QUERY_BLOCK)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if rows:
            yield np.array([r[0] for r in rows], dtype=np.int64), np.array([r[1] for r in rows], dtype=float)


def is_query(vec_id: Column, every: int = 20) -> Column:
    """The standing query set: every row whose id is divisible by ``every``."""
    return vec_id % every == 0


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
