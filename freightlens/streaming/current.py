"""Streaming job: keep the current charges up to date as loads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.functions.columns import not_deleted
from freightlens.operators.current import latest_per_key
from freightlens.plans.base import CURRENT_CTE, with_ctes
from freightlens.schemas import CHARGES_NAMES
from freightlens.session import run_dir
from freightlens.sources.tables import stream_path
from freightlens.streaming.loads import TIE_BREAK, keep_batch, kept_charges, start_stream


def streamed_charges(spark: SparkSession, root: str) -> DataFrame:
    """The current charges of the loads kept below ``root``, one row per charge key."""
    latest = latest_per_key(kept_charges(spark, root), tie_break=TIE_BREAK)
    return latest.filter(not_deleted("delete_flag")).select(*CHARGES_NAMES)


def upsert_charges(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the charge files under ``source`` into the loads below ``root`` and return the current charges.

    Running it again continues from the checkpoint below ``root``.
    """
    start_stream(spark, source, lambda batch, n: keep_batch(batch, root, n), f"{root}/checkpoint",
                 max_files_per_trigger).awaitTermination()
    return streamed_charges(spark, root)


def stream_current_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the folder's charges into a fresh set of loads and return the current charges.

    Reports read them when the session setting ``freightlens.current_stream_path``
    names the job's folder.
    """
    return upsert_charges(spark, stream_path(source_dir, "charges"), run_dir(spark, "stream_current_charges"))


STREAM_CURRENT_CHARGES_SQL = with_ctes(CURRENT_CTE) + f"SELECT {', '.join(CHARGES_NAMES)} FROM current_charges"
