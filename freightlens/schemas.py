"""Schemas of the charge source and of the freight report."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
TOTAL = T.DecimalType(38, 6)

# The 40 columns of the charge source, in stored order, with Spark types.
CHARGES_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("delivery_id", T.StringType()),
    ("item_nr", T.IntegerType()),
    ("product_id", T.StringType()),
    ("direction", T.StringType()),
    ("costed_flag", T.StringType()),
    ("fiscal_qtr_year", T.StringType()),
    ("fiscal_year", T.StringType()),
    ("fiscal_quarter", T.StringType()),
    ("po_type", T.StringType()),
    ("delivery_type", T.StringType()),
    ("dest_region", T.StringType()),
    ("dest_country", T.StringType()),
    ("source_country", T.StringType()),
    ("source_city", T.StringType()),
    ("ship_point", T.StringType()),
    ("channel_detail", T.StringType()),
    ("pickup_category", T.StringType()),
    ("charter_deal_type", T.StringType()),
    ("charter_flag", T.StringType()),
    ("rate_type", T.StringType()),
    ("raw_ship_point_type", T.StringType()),
    ("leg_type", T.StringType()),
    ("carrier", T.StringType()),
    ("carrier_type", T.StringType()),
    ("quantity", T.LongType()),
    ("billed_kg", MONEY),
    ("billed_final_kg", MONEY),
    ("accrual_kg", MONEY),
    ("accrual_usd", MONEY),
    ("rated_kg", MONEY),
    ("rated_usd", MONEY),
    ("rolling_quarter", T.IntegerType()),
    ("charge_name", T.StringType()),
    ("charge_category", T.StringType()),
    ("leg_count", T.IntegerType()),
    ("fuel_rate", MONEY),
    ("fuel_charge_type", T.StringType()),
    ("reporting_flag", T.StringType()),
    ("delete_flag", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

CHARGES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CHARGES_COLUMNS])
CHARGES_NAMES = tuple(n for n, _ in CHARGES_COLUMNS)

_S = T.StringType()

# The previous model's pre-pivoted item rows, in stored order.
LEGACY_ITEM_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("delivery_id", _S), ("item_nr", T.IntegerType()), ("product_id", _S),
    ("costed_flag", _S), ("fiscal_qtr_year", _S), ("fiscal_year", _S), ("fiscal_quarter", _S),
    ("delivery_type", _S), ("region_cd", _S), ("dest_country", _S), ("source_country", _S),
    ("source_city_name", _S), ("ship_point", _S), ("ship_point_type", _S),
    ("channel_detail", _S), ("pickup_category", _S),
    ("seg1_carrier", _S), ("lh_carrier", _S), ("fl_carrier", _S),
    ("seg1_carrier_type", _S), ("lh_carrier_type", _S), ("fl_carrier_type", _S),
    ("delivery_qty", T.LongType()),
    ("seg1_billed_kg", MONEY), ("lh_billed_kg", MONEY), ("fl_billed_kg", MONEY),
    ("accrual_kg", MONEY),
    ("seg1_accrual_usd", MONEY), ("lh_accrual_usd", MONEY), ("fl_accrual_usd", MONEY),
    ("accrual_total_usd", MONEY),
    ("seg1_rated_kg", MONEY), ("lh_rated_kg", MONEY), ("fl_rated_kg", MONEY),
    ("seg1_std_usd", MONEY), ("lh_std_usd", MONEY), ("fl_std_usd", MONEY),
    ("fuel_surcharge_usd", MONEY), ("rolling_quarter", T.IntegerType()),
)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Declared schemas of all tables; reading
# with them skips schema inference and fixes the types a job relies on.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "charges": CHARGES_SCHEMA,
    "group_members": _strings("product_id", "group_code", "scope_id"),
    "group_scopes": _strings("group_code", "scope_id", "scope_type"),
    "group_defs": _strings("group_code", "group_name", "owner"),
    "carriers": _strings("carrier"),
    "programs": _strings("product_group", "program_code"),
    "countries": _strings("country", "forecast_country", "forecast_dc"),
    "origins": _strings("source_city", "ship_point_type", "forecast_origin"),
    "proxies": _strings("from_country", "to_country", "to_region"),
    "legacy_members": _strings("product_id", "group_code", "hierarchy"),
    "legacy_groups": _strings("group_code", "hierarchy", "category", "group_name"),
    "deliveries": T.StructType([T.StructField("delivery_id", _S), T.StructField("ship_date", T.DateType())]),
    "ship_points": _strings("ship_point", "ship_point_type", "origin"),
    "fiscal_calendar": T.StructType([
        T.StructField("region", _S), T.StructField("calendar_date", T.DateType()),
        T.StructField("fiscal_year", T.IntegerType()), T.StructField("fiscal_quarter", T.IntegerType())]),
    "legacy_items": T.StructType([T.StructField(n, t, True) for n, t in LEGACY_ITEM_COLUMNS]),
}

# Columns without which no report can run.
REQUIRED_CHARGE_COLUMNS = (
    "delivery_id", "item_nr", "product_id", "direction", "costed_flag",
    "delivery_type", "rolling_quarter", "leg_type", "charge_name", "loaded_at",
)

# The report: 37 dimensions and 17 measures, in published order.
REPORT_COLUMNS = (
    "direction", "costed_flag", "fiscal_qtr_year", "fiscal_quarter", "po_type",
    "delivery_type", "product_group", "dest_region", "dest_country",
    "source_country", "source_city", "ship_point", "ship_point_type",
    "deployment", "shipment_mode", "rate_type", "channel_detail", "channel",
    "carrier_sg", "carrier_lh", "carrier_fl",
    "carrier_type_sg", "carrier_type_lh", "carrier_type_fl",
    "charter_deal_type", "charter_flag", "pickup_category", "transfer_type",
    "units", "billed_kg_sg", "billed_kg_lh", "billed_kg_fl", "accrual_kg",
    "accrual_usd_fl", "accrual_usd_lh", "accrual_usd_sg", "accrual_usd_total",
    "rated_kg_sg", "rated_kg_lh", "rated_kg_fl",
    "rated_usd_sg", "rated_usd_lh", "rated_usd_fl", "fuel_surcharge_usd",
    "dataset_tag", "known_carrier_flag", "program_code", "forecast_country",
    "forecast_dc", "origin", "bulk_parcel", "deployment_mix",
    "store_pickup_units", "proxy_flag",
)

REPORT_MEASURES = (
    "units", "billed_kg_sg", "billed_kg_lh", "billed_kg_fl", "accrual_kg",
    "accrual_usd_fl", "accrual_usd_lh", "accrual_usd_sg", "accrual_usd_total",
    "rated_kg_sg", "rated_kg_lh", "rated_kg_fl",
    "rated_usd_sg", "rated_usd_lh", "rated_usd_fl", "fuel_surcharge_usd",
    "store_pickup_units",
)

REPORT_DIMENSIONS = tuple(c for c in REPORT_COLUMNS if c not in REPORT_MEASURES)

# Integer measures; the others are decimal(38,6).
COUNT_MEASURES = ("units", "store_pickup_units")
