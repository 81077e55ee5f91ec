"""Charge loads that arrive as a stream, kept as plain Parquet with one partition per batch.

Nothing is updated or deleted. Readers merge the batches, where the latest version
of each charge wins, so a batch that is replayed after a failure only adds rows
that merge away. ``fold_batches`` is an ordinary job for the scheduler: it merges all
batches so far into one folder, which readers then use in their place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freightlens.config import CHARGE_KEY
from freightlens.operators.current import latest_per_key
from freightlens.schemas import CHARGES_NAMES, CHARGES_SCHEMA

STORED = T.StructType([*CHARGES_SCHEMA.fields, T.StructField("batch", T.LongType())])
# How rows of one charge that were loaded at the same time are ranked, so that every merge keeps the same one.
TIE_BREAK = tuple(c for c in CHARGES_NAMES if c not in (*CHARGE_KEY, "loaded_at"))


def save_result(result: DataFrame, root: str, batch_id: int) -> str:
    """Store the result of a batch below ``root``; it counts once its path is recorded, in a single file."""
    spark, path = result.sparkSession, f"{root}/results/{uuid.uuid4().hex}"
    result.write.parquet(path)
    spark.createDataFrame([(batch_id, path)], "batch long, path string").coalesce(1).write.mode("append").parquet(
        f"{root}/recorded")
    return path


def last_result(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Batch and path of the newest result below ``root``, or of the newest of an earlier batch than ``before``."""
    try:
        recorded = spark.read.schema("batch long, path string").parquet(f"{root}/recorded")
    except AnalysisException:
        return None
    if before is not None:
        recorded = recorded.filter(F.col("batch") < before)
    newest = recorded.agg(F.max(F.struct("batch", "path"))).first()[0]
    return tuple(newest) if newest else None


def keep_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    batch.select(*CHARGES_NAMES).write.mode("append").parquet(f"{root}/charges/batch={batch_id}")


def kept_charges(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """All charge rows that arrived, or those of earlier batches than ``before``, older versions partly merged away."""
    try:
        rows = spark.read.schema(STORED).parquet(f"{root}/charges")
    except AnalysisException:
        return spark.createDataFrame([], CHARGES_SCHEMA)
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    folded = last_result(spark, f"{root}/folded", before)
    if not folded:
        return rows.drop("batch")
    last, path = folded
    return rows.filter(F.col("batch") > last).drop("batch").unionByName(spark.read.schema(CHARGES_SCHEMA).parquet(path))


def fold_batches(spark: SparkSession, root: str) -> None:
    """Merge all batches into one folder, deletions included. Run it while no stream writes to ``root``."""
    last = spark.read.schema(STORED).parquet(f"{root}/charges").agg(F.max("batch")).first()[0]
    save_result(latest_per_key(kept_charges(spark, root), tie_break=TIE_BREAK), f"{root}/folded", last)


def start_stream(spark: SparkSession, source: str, apply: Callable[[DataFrame, int], None], checkpoint: str,
                 max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start passing the charge files arriving under ``source`` to ``apply``, batch by batch.

    With ``processing_time`` (for example ``"5 minutes"``) the query keeps
    running and picks up new files on that schedule; without it, it processes
    the files present now and stops. Progress is kept in ``checkpoint``: a
    restarted query continues after the last batch that ``apply`` completed.
    """
    reader = spark.readStream.schema(CHARGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
