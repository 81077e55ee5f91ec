"""Whiten embeddings with distributed block matrices.

Rows are indexed into dense blocks. The blocks times their own transpose give the
scatter of all rows, whose eigenvectors are found on the driver, since it is only
as large as a vector is long. Another block multiplication projects every row.

The matrices here are very tall and one block wide, and a product of such shape
would be dealt to few tasks. So blocks are laid out in a square grid: for the
scatter each cell of the product sums its own share of the blocks, and for the
projection each block meets its own copy of the small whitening matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written
from freightlens.llm.vectors import usable

SCALE = 64
ROWS_PER_BLOCK = 1000
# Blocks whose scatter is summed in one cell of the product.
BLOCKS_PER_CELL = 16
BLOCKS = "task int, number int, ids array<long>, steps binary, sums array<long>"
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def row_blocks(rows: DataFrame) -> DataFrame:
    """``vec_id`` and whole-number ``steps`` of up to ``ROWS_PER_BLOCK`` rows in each row, numbered from 0."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BLOCK):
                part = batch.slice(at, ROWS_PER_BLOCK)
                steps = part.column("steps").flatten().to_numpy().reshape(part.num_rows, -1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([task], pa.int32()), pa.array([number], pa.int32()),
                    pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([steps.tobytes()], pa.binary()),
                    pa.array([steps.sum(axis=0)], pa.list_(pa.int64())),
                ], names=["task", "number", "ids", "steps", "sums"])
                number += 1

    blocks = written(rows.mapInArrow(packed, BLOCKS), "whitening")
    firsts, first = [], 0
    for task, count in blocks.groupBy("task").count().orderBy("task").collect():
        firsts.append((task, first))
        first += count
    starts = blocks.sparkSession.createDataFrame(firsts, "task int, first long")
    return blocks.join(F.broadcast(starts), "task").withColumn("index", F.col("first") + F.col("number"))


def centred(steps: bytes, centre: np.ndarray) -> np.ndarray:
    return np.frombuffer(steps, dtype=np.int64).reshape(-1, len(centre)) - centre


def dense_block(steps: bytes, centre: np.ndarray) -> DenseMatrix:
    """Centred rows as a full block; rows of zeros fill it up."""
    rows = centred(steps, centre)
    full = np.zeros((ROWS_PER_BLOCK, len(centre)))
    full[:len(rows)] = rows
    return DenseMatrix(ROWS_PER_BLOCK, len(centre), full.ravel(), True)


def scatter_matrix(blocks: DataFrame, count: int, centre: np.ndarray) -> np.ndarray:
    """Transpose of all centred rows times themselves. Whole numbers, so the sum is exact up to 2^53."""
    width, side = len(centre), math.ceil(math.sqrt(count / BLOCKS_PER_CELL))
    cells = blocks.select("index", "steps").rdd

    def laid_out(column) -> BlockMatrix:
        placed = cells.map(lambda r: ((r[0], column(r[0])), dense_block(r[1], centre)))
        return BlockMatrix(placed, ROWS_PER_BLOCK, width, count * ROWS_PER_BLOCK, side * width)

    product = laid_out(lambda n: n % side).transpose().multiply(laid_out(lambda n: n // side % side))
    return product.blocks.map(lambda block: block[1].toArray()).treeReduce(np.add)


def projected_blocks(blocks: DataFrame, count: int, centre: np.ndarray, whitening: np.ndarray) -> DataFrame:
    """``index`` of each block and its centred rows times ``whitening``."""
    (width, components), side = whitening.shape, math.ceil(math.sqrt(count))
    spark = blocks.sparkSession
    grid = BlockMatrix(
        blocks.select("index", "steps").rdd.map(
            lambda r: ((r[0] // side, r[0] % side), dense_block(r[1], centre))),
        ROWS_PER_BLOCK, width, -(-count // side) * ROWS_PER_BLOCK, side * width)
    small = DenseMatrix(width, components, whitening.ravel(), True)
    diagonal = BlockMatrix(spark.sparkContext.parallelize(range(side)).map(lambda n: ((n, n), small)),
                           width, components, side * width, side * components)
    products = grid.multiply(diagonal).blocks.map(
        lambda block: (block[0][0] * side + block[0][1], bytearray(block[1].toArray().tobytes())))
    return spark.createDataFrame(products, "index long, whitened binary")


def squared_deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over the components of (n x - sums)^2 for each row; None beyond 64 bits."""
    largest = n * int(np.abs(rows).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest ** 2 * len(sums) < 2 ** 63:
        return ((n * rows - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * rows.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [value if value < 2 ** 63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the first whitened principal components.

    ``vectors`` needs ``vec_id`` and ``embedding``; components count in whole
    64ths, rounded down. Mean and covariance come from the distinct vectors, each
    once, so copies don't pull them. Returns one row per vector and component, numbered
    from 1 by falling variance: ``whitened``; ``explained``, the component's share of
    all variance; ``n``, the number of distinct vectors; ``deviation``, the sum over
    the dimensions of (n x - sum)^2, NULL if it exceeds 64 bits; and
    ``identity_error``, how far the covariance of the whitened vectors is from the
    identity. Vectors that are NULL, hold a NULL or non-finite component or differ in length from
    most take no part; repeated rows stay; an empty table gives an empty result.
    A component without variance has NULL in ``whitened``.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda c: F.floor(c * SCALE)).alias("steps"))
    fit = row_blocks(rows.select("steps").distinct().withColumn("vec_id", F.lit(None).cast("long")))
    fit_blocks, n = fit.agg(F.count(F.lit(1)), F.sum(F.size("ids"))).first()
    if not n:
        return spark.createDataFrame([], WHITENED)
    sums = np.array([r[1] for r in fit.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col"))
                    .orderBy("pos").collect()], dtype=np.int64)
    # Centred on whole numbers, products are exact; the rest of the mean, at most a half, is taken off after them.
    centre = (2 * sums + n) // (2 * n)
    left = sums - n * centre
    rest = left / n
    covariance = scatter_matrix(fit, fit_blocks, centre) / n - np.outer(rest, rest)
    variance, vectors_ = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:components]
    variance, axes = variance[order], vectors_[:, order]
    total = np.trace(covariance)
    varies = variance > total * len(sums) * np.finfo(float).eps
    whitening = np.where(varies, axes / np.sqrt(np.where(varies, variance, 1)), 0)
    error = float(np.abs(whitening.T @ covariance @ whitening - np.diag(varies.astype(float))).max())
    explained = np.where(varies, variance / (total or 1), 0)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, steps, values in zip(*(batch.column(c) for c in ("ids", "steps", "whitened"))):
                own = centred(steps.as_py(), centre)
                found = np.frombuffer(values.as_py()).reshape(-1, len(order))[:len(own)] - rest @ whitening
                each = np.repeat(np.arange(len(own)), len(order))
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(order) + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(each), n)),
                    pa.array(squared_deviations(own, n, left), pa.int64()).take(pa.array(each)),
                    pa.array(found.ravel(), mask=np.tile(~varies, len(own))),
                    pa.array(np.tile(explained, len(own))), pa.array(np.full(len(each), error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    blocks = row_blocks(rows)
    found = projected_blocks(blocks, blocks.count(), centre, whitening)
    return blocks.join(found, "index").select("ids", "steps", "whitened").mapInArrow(unpacked, WHITENED)
