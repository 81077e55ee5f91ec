"""Builders of small charge tables for operator tests.

All values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from freightlens.schemas import CHARGES_NAMES, CHARGES_SCHEMA

DEFAULTS = {
    "delivery_id": "D1", "item_nr": 10, "product_id": "P1", "direction": "OB", "costed_flag": "Y",
    "fiscal_qtr_year": "Q4 FY26", "fiscal_year": "FY26", "fiscal_quarter": "Q4", "po_type": "STD",
    "delivery_type": "ZF", "dest_region": "AMR", "dest_country": "US", "source_country": "US",
    "source_city": "AUSTIN", "ship_point": "H001", "channel_detail": "ONLINE:ONLINE",
    "pickup_category": "$NA", "charter_deal_type": "", "charter_flag": "N", "rate_type": "C",
    "raw_ship_point_type": "HUB", "leg_type": "FL", "carrier": "CCCC", "carrier_type": "PARCEL",
    "quantity": 3, "billed_kg": None, "billed_final_kg": None, "accrual_kg": None,
    "accrual_usd": None, "rated_kg": None, "rated_usd": None, "rolling_quarter": 0,
    "charge_name": "BASE FREIGHT", "charge_category": "FRT", "leg_count": 1, "fuel_rate": None,
    "fuel_charge_type": None, "reporting_flag": "Y", "delete_flag": "",
    "loaded_at": datetime(2026, 7, 1, 12, 0, 0),
}

DECIMALS = ("billed_kg", "billed_final_kg", "accrual_kg", "accrual_usd", "rated_kg", "rated_usd",
            "fuel_rate")


def row(**values) -> tuple:
    """One charge row: the defaults overridden by ``values``; numbers become decimals."""
    merged = {**DEFAULTS, **values}
    for c in DECIMALS:
        if merged[c] is not None and not isinstance(merged[c], Decimal):
            merged[c] = Decimal(str(merged[c]))
    return tuple(merged[c] for c in CHARGES_NAMES)


def charges(spark, *rows_):
    return spark.createDataFrame(list(rows_), CHARGES_SCHEMA)


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.000001"))
