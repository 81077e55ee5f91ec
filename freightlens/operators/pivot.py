"""Long-to-wide pivot: charge rows to one row per delivery item.

One ``groupBy(item key).agg(...)`` computes every item field with
conditional aggregates, rather than ``pivot()``: the leg buckets differ per
measure, the line-haul carrier reads one leg only, and the cost total spans
all legs. Partial aggregation runs before the shuffle, so a hot item or
product is combined on the map side. Jobs select the fields they need and
Catalyst drops the other aggregates and their input columns.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import (
    clean_city, fiscal_label, max_on_legs, sum_on_legs, sum_or_zero, zero,
)
from freightlens.schemas import TOTAL

SG = config.LEG_BUCKETS["sg"]
LH = config.LEG_BUCKETS["lh"]
FL = config.LEG_BUCKETS["fl"]

# Descriptive fields taken as their greatest value per item, unchanged.
PLAIN_FIELDS = ("direction", "costed_flag", "fiscal_qtr_year", "po_type", "delivery_type",
                "dest_country", "source_country", "ship_point", "pickup_category", "rate_type",
                "rolling_quarter")

DIMENSION_FIELDS = ("direction", "costed_flag", "fiscal_qtr_year", "fiscal_quarter",
                    "po_type", "delivery_type", "dest_region", "dest_country",
                    "source_country", "source_city", "ship_point", "channel_detail",
                    "pickup_category", "charter_deal_type", "charter_flag", "rate_type")

UNIT_WEIGHT_FIELDS = ("units", "accrual_kg", "billed_kg_sg", "billed_kg_lh", "billed_kg_fl",
                      "rated_kg_sg", "rated_kg_lh", "rated_kg_fl")

COST_FIELDS = ("accrual_usd_sg", "accrual_usd_lh", "accrual_usd_fl", "accrual_usd_total",
               "rated_usd_sg", "rated_usd_lh", "rated_usd_fl", "fuel_surcharge_usd")

CARRIER_FIELDS = ("carrier_sg", "carrier_lh", "carrier_fl",
                  "carrier_type_sg", "carrier_type_lh", "carrier_type_fl")


def item_aggregates(leg: str = "leg_type") -> dict[str, Callable[[], F.Column]]:
    """Every item-level aggregate, by output name, as a builder of its column."""
    aggs: dict[str, Callable[[], F.Column]] = {c: (lambda c=c: F.max(c)) for c in PLAIN_FIELDS}
    aggs.update({
        "fiscal_quarter": lambda: F.max(fiscal_label("fiscal_year", "fiscal_quarter")),
        "dest_region": lambda: F.trim(F.max("dest_region")),
        "source_city": lambda: clean_city(F.max("source_city")),
        "channel_detail": lambda: F.upper(F.max("channel_detail")),
        "charter_deal_type": lambda: F.upper(F.max("charter_deal_type")),
        "charter_flag": lambda: F.upper(F.max("charter_flag")),
        "raw_ship_point_type": lambda: F.max("raw_ship_point_type"),
        # Quantity and accrual weight repeat on every leg: count them once.
        "units": lambda: F.max("quantity"),
        "accrual_kg": lambda: F.coalesce(F.max("accrual_kg").cast(TOTAL), zero()),
        "billed_kg_sg": lambda: sum_on_legs(leg, SG, "billed_kg"),
        "billed_kg_lh": lambda: sum_on_legs(leg, LH, "billed_kg"),
        # The final leg reports its billed weight in a column of its own.
        "billed_kg_fl": lambda: sum_on_legs(leg, FL, "billed_final_kg"),
        "rated_kg_sg": lambda: sum_on_legs(leg, SG, "rated_kg"),
        "rated_kg_lh": lambda: sum_on_legs(leg, LH, "rated_kg"),
        "rated_kg_fl": lambda: sum_on_legs(leg, FL, "rated_kg"),
        "accrual_usd_sg": lambda: sum_on_legs(leg, SG, "accrual_usd"),
        "accrual_usd_lh": lambda: sum_on_legs(leg, LH, "accrual_usd"),
        "accrual_usd_fl": lambda: sum_on_legs(leg, FL, "accrual_usd"),
        # The total spans every row: unknown and NULL legs, every charge name.
        "accrual_usd_total": lambda: sum_or_zero("accrual_usd"),
        "rated_usd_sg": lambda: sum_on_legs(leg, SG, "rated_usd"),
        "rated_usd_lh": lambda: sum_on_legs(leg, LH, "rated_usd"),
        "rated_usd_fl": lambda: sum_on_legs(leg, FL, "rated_usd"),
        "carrier_sg": lambda: max_on_legs(leg, SG, "carrier"),
        # Carrier and carrier type of the line haul come from its first leg only.
        "carrier_lh": lambda: max_on_legs(leg, (config.LEG_LINE_HAUL_PRIMARY,), "carrier"),
        "carrier_fl": lambda: max_on_legs(leg, FL, "carrier"),
        "carrier_type_sg": lambda: max_on_legs(leg, SG, F.upper("carrier_type")),
        "carrier_type_lh": lambda: max_on_legs(leg, (config.LEG_LINE_HAUL_PRIMARY,), F.upper("carrier_type")),
        "carrier_type_fl": lambda: max_on_legs(leg, FL, F.upper("carrier_type")),
    })
    return aggs


@functools.cache
def item_aggregate(name: str, leg: str = "leg_type") -> F.Column:
    """The aggregate column of one item field, built once and reused.

    A column is an unresolved expression, so one instance serves every
    DataFrame with the charge columns.
    """
    return item_aggregates(leg)[name]().alias(name)


def pivot_items(charges: DataFrame, fields: Sequence[str] | None = None,
                keys: Sequence[str] = config.ITEM_KEY) -> DataFrame:
    """Collapse charge rows to one row per item with the requested fields.

    ``fields`` defaults to all of them. ``fuel_surcharge_usd`` is always 0.
    """
    wanted = list(fields) if fields is not None else [*item_aggregates(), "fuel_surcharge_usd"]
    exprs = [item_aggregate(f) for f in wanted if f != "fuel_surcharge_usd"]
    grouped = charges.groupBy(*keys)
    out = grouped.agg(*exprs) if exprs else charges.select(*keys).distinct()
    if "fuel_surcharge_usd" in wanted:
        out = out.withColumn("fuel_surcharge_usd", zero())
    return out.select(*keys, *wanted)
