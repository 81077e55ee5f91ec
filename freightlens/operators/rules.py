"""Ordered business rules that classify pivoted items.

Each rule is a function returning a ``Column``; the first matching branch
wins and a comparison with NULL does not match. ``classify`` adds the rules
in dependency order to an item DataFrame.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import col, first_match, map_values


def ship_point_type(raw_type: str | Column = "raw_ship_point_type",
                    code: str | Column = "ship_point") -> Column:
    """Store code with no type is a retail store; ``DIRECT`` is ``OEM``; else the upper-cased type."""
    t, c = col(raw_type), col(code)
    return first_match([
        (t.isNull() & c.rlike(config.STORE_CODE_PATTERN), config.RETAIL_STORE),
        (F.upper(t) == "DIRECT", "OEM"),
    ], F.upper(t))


def deployment(raw_type: str | Column = "raw_ship_point_type",
               code: str | Column = "ship_point") -> Column:
    """``FD`` (hub-routed) or ``DS`` (direct ship), from the raw, case-sensitive type."""
    t, c = col(raw_type), col(code)
    return first_match([
        (t.startswith("HUB"), "FD"),
        (t.startswith("OEM"), "DS"),
        (c.startswith("V"), "DS"),
        (F.upper(t) == "DIRECT", "DS"),
    ], "FD")


def shipment_mode(region: str | Column = "dest_region", dep: str | Column = "deployment",
                  source: str | Column = "source_country", dest: str | Column = "dest_country",
                  city: str | Column = "source_city") -> Column:
    """``DC_Outbound``, ``LOCAL`` or ``AIR`` by region; other regions give NULL."""
    r, d, s, t, c = col(region), col(dep), col(source), col(dest), col(city)
    hub_routed = d == "FD"
    same_country = s == t
    pac = first_match([
        (hub_routed, "DC_Outbound"),
        (same_country, "LOCAL"),
        ((t == "HK") & (c == "SHENZHEN"), "LOCAL"),
    ], "AIR")
    amr = first_match([
        (hub_routed, "DC_Outbound"),
        (same_country, "LOCAL"),
        ((t == "US") & (s == "BR"), "LOCAL"),
    ], "AIR")
    euro = first_match([
        (s == "IE", "LOCAL"),
        (hub_routed, "DC_Outbound"),
        (same_country, "LOCAL"),
    ], "AIR")
    return first_match([(r == "PAC", pac), (r == "AMR", amr), (r == "EURO", euro)])


def channel(channel_detail: str | Column = "channel_detail",
            mapping: dict[str, str] = config.CHANNELS) -> Column:
    """Sales channel of an upper-cased channel-detail code; unmapped codes give NULL."""
    return map_values(channel_detail, mapping)


def transfer_type(spt: str | Column = "ship_point_type",
                  direction: str | Column = "direction") -> Column:
    """``STO`` for inbound hub shipments, else ``NON-STO``."""
    return first_match([((col(spt) == "HUB") & (col(direction) == "IB"), "STO")], "NON-STO")


def origin(mapped: str | Column = "forecast_origin",
           spt: str | Column = "ship_point_type") -> Column:
    """The mapped forecast origin, or ``DC_OUTBOUND`` for unmapped stores and hubs."""
    return F.coalesce(col(mapped),
                      F.when(col(spt).isin(*config.HUB_TYPES), F.lit(config.DC_OUTBOUND)))


def bulk_parcel(region: str | Column = "dest_region",
                carrier_type_fl: str | Column = "carrier_type_fl",
                sales_channel: str | Column = "channel") -> Column:
    """``PARCEL`` or ``BULK``: by final-leg carrier type in AMR, by channel elsewhere."""
    amr = first_match([(col(carrier_type_fl).isin(*config.PARCEL_CARRIER_TYPES), "PARCEL")], "BULK")
    other = first_match([(col(sales_channel) == "ONLINE", "PARCEL")], "BULK")
    return first_match([(col(region) == "AMR", amr)], other)


def deployment_mix(costed: str | Column = "costed_flag", org: str | Column = "origin",
                   mode: str | Column = "shipment_mode", dep: str | Column = "deployment",
                   bp: str | Column = "bulk_parcel", sales_channel: str | Column = "channel",
                   source: str | Column = "source_country",
                   dest: str | Column = "dest_country") -> Column:
    """Composite routing label of a costed item; any NULL part makes it NULL."""
    tail = [F.lit("_"), col(dep), F.lit("_"), col(bp), F.lit("_"), col(sales_channel)]
    label = first_match([
        (col(org) == config.DC_OUTBOUND,
         F.concat(F.lit("OUTBOUND_"), col(bp), F.lit("_"), col(sales_channel))),
        (col(mode) == "LOCAL", F.concat(F.lit("LOCAL"), *tail)),
        (col(source) != col(dest), F.concat(F.lit("INTERNATIONAL"), *tail)),
        (col(source) == col(dest), F.concat(F.lit("LOCAL"), *tail)),
    ])
    return F.when(col(costed) == config.COSTED, label)


def store_pickup_units(units: str | Column = "units", spt: str | Column = "ship_point_type",
                       category: str | Column = "pickup_category") -> Column:
    """Units of a store ship point with a real pickup category, else 0."""
    picked = (col(spt) == config.RETAIL_STORE) & ~col(category).isin(config.NO_PICKUP)
    return F.coalesce(F.when(picked, col(units)), F.lit(0).cast("long"))


# The rule columns over the standard column names, built once per process:
# a column is an unresolved expression that any DataFrame can use.

@functools.cache
def _ship_point_columns() -> dict[str, Column]:
    return {"ship_point_type": ship_point_type(), "deployment": deployment()}


@functools.cache
def _route_columns() -> dict[str, Column]:
    return {"shipment_mode": shipment_mode(), "channel": channel(), "transfer_type": transfer_type()}


@functools.cache
def _origin_columns() -> dict[str, Column]:
    return {"origin": origin(), "bulk_parcel": bulk_parcel()}


@functools.cache
def _mix_columns() -> dict[str, Column]:
    return {"deployment_mix": deployment_mix(), "store_pickup_units": store_pickup_units()}


def classify_ship_points(items: DataFrame) -> DataFrame:
    """Add ship-point type and deployment (needs the raw type and the code)."""
    return items.withColumns(_ship_point_columns())


def classify_routes(items: DataFrame) -> DataFrame:
    """Add shipment mode, channel and transfer type to items with deployment."""
    return items.withColumns(_route_columns())


def classify_mix(items: DataFrame) -> DataFrame:
    """Add origin, bulk or parcel, deployment mix and pickup units.

    Needs ``forecast_origin`` from the origin lookup plus the earlier rules.
    """
    return items.withColumns(_origin_columns()).withColumns(_mix_columns())
