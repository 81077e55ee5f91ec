"""Item-level jobs: the pivot, the classification rules and the enrichment.

Each job takes a Spark session and the folder holding the tables and returns
one row per item (or per enriched item row). ``*_SQL`` constants state the
same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.config import ITEM_KEY
from freightlens.operators import rules
from freightlens.operators.enrich import attach_origin
from freightlens.operators.pivot import CARRIER_FIELDS, COST_FIELDS, DIMENSION_FIELDS, UNIT_WEIGHT_FIELDS
from freightlens.plans.base import IN_SCOPE_CTE, classified, enriched, items, items_cte, with_ctes
from freightlens.sources.tables import read_table

KEY = list(ITEM_KEY)


def item_units_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, accrual weight, and billed and rated weight per leg bucket, per item."""
    return items(spark, source_dir, UNIT_WEIGHT_FIELDS)


def item_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued and contract-rate cost per leg bucket and the all-leg accrued total, per item."""
    return items(spark, source_dir, COST_FIELDS)


def item_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier and carrier type of the first segment, line haul (first leg) and final leg."""
    return items(spark, source_dir, CARRIER_FIELDS)


def item_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned value per descriptive field of each item."""
    return items(spark, source_dir, DIMENSION_FIELDS)


def _ship_points(spark: SparkSession, source_dir: str, directions=("OB",)) -> DataFrame:
    fields = ["raw_ship_point_type", "ship_point", "direction", "dest_region", "source_country",
              "dest_country", "source_city", "channel_detail"]
    return rules.classify_ship_points(items(spark, source_dir, fields, directions=directions))


def ship_point_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship-point type and deployment of each item, by ordered rules."""
    return _ship_points(spark, source_dir).select(*KEY, "ship_point_type", "deployment")


def shipment_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment mode of each item by region-specific rules."""
    return rules.classify_routes(_ship_points(spark, source_dir)).select(*KEY, "shipment_mode")


def channel_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales channel of each item."""
    return rules.classify_routes(_ship_points(spark, source_dir)).select(*KEY, "channel")


def transfer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-transfer label of each item, over both directions."""
    out = rules.classify_routes(_ship_points(spark, source_dir, directions=None))
    return out.select(*KEY, "direction", "transfer_type")


def bulk_parcel(spark: SparkSession, source_dir: str) -> DataFrame:
    """``BULK`` or ``PARCEL`` per item."""
    return classified(spark, source_dir).select(*KEY, rules.bulk_parcel().alias("bulk_parcel"))


def store_pickup_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units picked up in retail stores, per item."""
    return classified(spark, source_dir).select(
        *KEY, rules.store_pickup_units().alias("store_pickup_units"))


def origin_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin of each item: mapped forecast origin, else DC_OUTBOUND for stores and hubs.

    An item matching several origin rows gives one row per match.
    """
    out = attach_origin(classified(spark, source_dir), read_table(spark, source_dir, "origins"))
    return out.select(*KEY, rules.origin().alias("origin"))


def deployment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite routing label of each costed item (one row per origin match)."""
    out = attach_origin(classified(spark, source_dir), read_table(spark, source_dir, "origins"))
    out = out.withColumns({"origin": rules.origin(), "bulk_parcel": rules.bulk_parcel()})
    return out.select(*KEY, rules.deployment_mix().alias("deployment_mix"))


def item_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product group, program, forecast country and centre, origin and known-carrier flag."""
    return enriched(spark, source_dir).select(
        *KEY, "product_group", "program_code", "forecast_country", "forecast_dc",
        "forecast_origin", "known_carrier_flag")


ITEM_UNITS_WEIGHTS_SQL = with_ctes(IN_SCOPE_CTE, items_cte()) + f"""
SELECT {', '.join(KEY + list(UNIT_WEIGHT_FIELDS))} FROM items"""

ITEM_COSTS_SQL = with_ctes(IN_SCOPE_CTE, items_cte()) + f"""
SELECT {', '.join(KEY + list(COST_FIELDS))} FROM items"""

ITEM_CARRIERS_SQL = with_ctes(IN_SCOPE_CTE, items_cte()) + f"""
SELECT {', '.join(KEY + list(CARRIER_FIELDS))} FROM items"""

ITEM_DIMENSIONS_SQL = with_ctes(IN_SCOPE_CTE, items_cte()) + f"""
SELECT {', '.join(KEY + list(DIMENSION_FIELDS))} FROM items"""
