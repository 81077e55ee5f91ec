"""Streaming job: running units and accrued cost per fiscal quarter and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.base import IN_SCOPE_CTE, items_cte, with_ctes
from freightlens.session import run_dir
from freightlens.sources.tables import stream_path
from freightlens.streaming.loads import start_stream
from freightlens.streaming.restate import apply_load, read_totals, stored_totals

DIMENSIONS = ("fiscal_quarter", "dest_region")
MEASURES = ("units", "accrual_usd_total")


def add_to_totals(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Restate the totals below ``root`` for the items of one load."""
    path = apply_load(batch, batch_id, root, (*DIMENSIONS, *MEASURES), lambda items: items, DIMENSIONS, MEASURES)
    return read_totals(batch.sparkSession, path)


def stream_totals(spark: SparkSession, source: str, root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the charge files under ``source`` into the totals below ``root`` and return them.

    Running it again continues from the checkpoint below ``root``.
    """
    start_stream(spark, source, lambda batch, n: add_to_totals(batch, n, root), f"{root}/checkpoint",
                 max_files_per_trigger).awaitTermination()
    totals = stored_totals(spark, root)
    if totals is None:
        return spark.createDataFrame([], "fiscal_quarter string, dest_region string, units long, "
                                         "accrual_usd_total decimal(38,6)")
    return totals


def stream_quarter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the folder's charges and return units and accrued cost per quarter and region."""
    return stream_totals(spark, stream_path(source_dir, "charges"),
                         run_dir(spark, "stream_quarter_totals"))


STREAM_QUARTER_TOTALS_SQL = with_ctes(IN_SCOPE_CTE, items_cte()) + """
SELECT fiscal_quarter, dest_region, coalesce(sum(units), 0) AS units,
       coalesce(sum(accrual_usd_total), 0)::DECIMAL(38,6) AS accrual_usd_total
FROM items GROUP BY fiscal_quarter, dest_region"""
