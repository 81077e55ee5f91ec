"""Ship-point backfill against hand-worked cases."""

from __future__ import annotations

from freightlens.plans.migration import backfill, ship_point_master
from rows import charges, row


def test_master_takes_most_frequent_type_and_greatest_on_ties(spark):
    df = charges(spark,
                 row(ship_point="S1", raw_ship_point_type="hub", leg_type="FL"),
                 row(ship_point="S1", raw_ship_point_type="HUB", leg_type="SEG1"),
                 row(ship_point="S1", raw_ship_point_type="OEM", leg_type="LH1"),
                 row(ship_point="S2", raw_ship_point_type="OEM", leg_type="FL"),
                 row(ship_point="S2", raw_ship_point_type="DIRECT", leg_type="SEG1"),
                 row(ship_point="S3", raw_ship_point_type=None, leg_type="FL"))
    got = {r.ship_point: r.ship_point_type for r in ship_point_master(df).collect()}
    assert got == {"S1": "HUB", "S2": "OEM"}


def test_backfill_fills_gaps_and_applies_the_retail_override(spark):
    items = spark.createDataFrame([
        ("I1", "S1", None, None),          # no type: filled from the master
        ("I2", "S1", "HUB", "HUB"),        # typed: kept
        ("I3", "S4", "direct", "OEM"),     # direct at a retail-origin ship point: store
        ("I4", "S5", None, None),          # master says DIRECT: shown as OEM
        ("I5", "S9", None, None),          # unknown everywhere
        ("I6", None, None, None),          # no code at all
    ], "item string, ship_point string, raw_ship_point_type string, ship_point_type string")
    master = spark.createDataFrame([("S1", "HUB", None), ("S4", "DIRECT", "IDL"), ("S5", "DIRECT", None)],
                                   "ship_point string, ship_point_type string, origin string")
    got = {r.item: (r.backfilled_type, r.fill_source) for r in backfill(items, master).collect()}
    assert got == {"I1": ("HUB", "master"), "I2": ("HUB", "stored"), "I3": ("RETAIL STORE", "override"),
                   "I4": ("OEM", "master"), "I5": (None, None), "I6": (None, None)}
