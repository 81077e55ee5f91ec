"""Closing ship-point gaps that the model migration left.

``ship_point_type_backfill`` fills missing ship-point types from a ship-point
master and re-applies the direct-to-retail override.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.operators import rules
from freightlens.plans.base import classified
from freightlens.sources.tables import load_charges, read_table

# Ship-point origins that turn a DIRECT ship point into a retail store.
RETAIL_ORIGINS = ("IDL", "SFS")


def ship_point_master(charges: DataFrame) -> DataFrame:
    """Ship-point master derived from charge rows: each code's most frequent stored type.

    Ties go to the greatest type. The ``origin`` attribute that drives the
    direct-to-retail override is not in the charges, so it is NULL here; a
    real master table with the same columns can be passed instead.
    """
    typed = (charges.filter(F.col("raw_ship_point_type").isNotNull())
             .groupBy("ship_point", F.upper("raw_ship_point_type").alias("ship_point_type"))
             .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("ship_point").orderBy(F.desc("_n"), F.desc("ship_point_type"))
    return (typed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
                 .select("ship_point", "ship_point_type", F.lit(None).cast("string").alias("origin")))


def backfill(items: DataFrame, master: DataFrame,
             retail_origins: Sequence[str] = RETAIL_ORIGINS) -> DataFrame:
    """Fill NULL ship-point types from ``master`` and apply the direct-to-retail override.

    Adds ``backfilled_type`` and ``fill_source`` (``stored``, ``master``,
    ``override`` or NULL when nothing is known).
    """
    m = master.select(F.col("ship_point").alias("_sp"), F.col("ship_point_type").alias("_mtype"),
                      F.col("origin").alias("_morigin"))
    joined = items.join(m, F.col("ship_point") == F.col("_sp"), "left")
    override = (F.upper(F.col("raw_ship_point_type")) == "DIRECT") & F.col("_morigin").isin(*retail_origins)
    filled = (F.when(override, F.lit(config.RETAIL_STORE))
               .when(F.col("ship_point_type").isNotNull(), F.col("ship_point_type"))
               .otherwise(F.when(F.col("_mtype") == "DIRECT", "OEM").otherwise(F.col("_mtype"))))
    source = (F.when(override, "override")
               .when(F.col("ship_point_type").isNotNull(), "stored")
               .when(F.col("_mtype").isNotNull(), "master"))
    return (joined.withColumn("backfilled_type", filled).withColumn("fill_source", source)
                  .drop("_sp", "_mtype", "_morigin"))


def ship_point_type_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with their ship-point type, the backfilled type and where it came from.

    Codes that the ship-point master lacks take their most frequent stored type.
    Deployment is derived again only where a type was filled.
    """
    listed = read_table(spark, source_dir, "ship_points").select(
        "ship_point", F.upper("ship_point_type").alias("listed_type"), F.col("origin").alias("listed_origin"))
    master = ship_point_master(load_charges(spark, source_dir)).join(listed, "ship_point", "full").select(
        "ship_point", F.coalesce("listed_type", "ship_point_type").alias("ship_point_type"),
        F.upper("listed_origin").alias("origin"))
    filled = backfill(classified(spark, source_dir), master)
    return filled.select(*config.ITEM_KEY, "ship_point", "ship_point_type", "backfilled_type",
                         "fill_source",
                         F.when(F.col("fill_source").isin("master", "override"),
                                rules.deployment("backfilled_type", "ship_point"))
                         .otherwise(F.col("deployment")).alias("backfilled_deployment"))
