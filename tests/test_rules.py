"""Every branch of the classification rules, on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.operators import rules

SHIP_POINTS = [
    # raw type, code, ship-point type, deployment
    (None, "R123", "RETAIL STORE", "FD"),
    (None, "R12345", None, "FD"),
    (None, "R12\n", None, "FD"),
    (None, "V001", None, "DS"),
    ("HUB", "V001", "HUB", "FD"),
    ("hub", "V001", "HUB", "DS"),
    ("HUB-RETURN", "H001", "HUB-RETURN", "FD"),
    ("OEM", "P001", "OEM", "DS"),
    ("oem", "P001", "OEM", "FD"),
    ("direct", "P001", "OEM", "DS"),
    (None, None, None, "FD"),
]


def test_ship_point_type_and_deployment(spark):
    df = spark.createDataFrame(SHIP_POINTS, "raw string, code string, want_type string, want_dep string")
    got = df.select("want_type", "want_dep",
                    rules.ship_point_type("raw", "code").alias("t"),
                    rules.deployment("raw", "code").alias("dep")).collect()
    for r in got:
        assert (r.t, r.dep) == (r.want_type, r.want_dep), r


MIX = [
    # region, deployment, source, dest, city, origin, channel, final-leg type, mode, mix
    ("PAC", "DS", "CN", "HK", "SHENZHEN", "EAST", "ONLINE", "", "LOCAL", "LOCAL_DS_PARCEL_ONLINE"),
    ("PAC", "DS", "CN", "JP", "X", "EAST", "RETAIL", "", "AIR", "INTERNATIONAL_DS_BULK_RETAIL"),
    ("AMR", "DS", "BR", "US", "X", "SOUTH", "RESELLER", "POSTAL", "LOCAL", "LOCAL_DS_PARCEL_RESELLER"),
    ("AMR", "FD", "US", "US", "X", "DC_OUTBOUND", "ONLINE", "", "DC_Outbound", "OUTBOUND_BULK_ONLINE"),
    ("EURO", "FD", "IE", "DE", "X", "WEST", "RETAIL", "", "LOCAL", "LOCAL_FD_BULK_RETAIL"),
    ("EURO", "FD", "NL", "DE", "X", "WEST", "RESELLER", "", "DC_Outbound", "INTERNATIONAL_FD_BULK_RESELLER"),
    ("EURO", "FD", "DE", "DE", "X", "WEST", "EDUCATION", "", "DC_Outbound", "LOCAL_FD_BULK_EDUCATION"),
    ("EURO", "DS", None, "DE", "X", "WEST", "RETAIL", "", "AIR", None),
    ("PAC", "DS", "CN", "JP", "X", "EAST", None, "", "AIR", None),
    ("OTHER", "DS", "CN", "ZA", "X", None, "ONLINE", "", None, "INTERNATIONAL_DS_PARCEL_ONLINE"),
    (None, "DS", "CN", "ZA", "X", None, "ONLINE", "", None, "INTERNATIONAL_DS_PARCEL_ONLINE"),
    ("amr", "FD", "US", "US", "X", None, "RETAIL", "PARCEL", None, "LOCAL_FD_BULK_RETAIL"),
    ("AMR", "DS", "CA", "US", "X", None, "ONLINE", "BULK", "AIR", "INTERNATIONAL_DS_BULK_ONLINE"),
]

MIX_SCHEMA = ("dest_region string, deployment string, source_country string, dest_country string, "
              "source_city string, origin string, channel string, carrier_type_fl string, "
              "want_mode string, want_mix string")


def test_shipment_mode_bulk_parcel_and_mix(spark):
    df = spark.createDataFrame(MIX, MIX_SCHEMA).withColumn("costed_flag", F.lit("Y"))
    out = (df.withColumn("shipment_mode", rules.shipment_mode())
             .withColumn("bulk_parcel", rules.bulk_parcel())
             .withColumn("deployment_mix", rules.deployment_mix()))
    for r in out.collect():
        assert r.shipment_mode == r.want_mode, r
        assert r.deployment_mix == r.want_mix, r
        assert r.bulk_parcel in ("BULK", "PARCEL")


def test_uncosted_items_have_no_mix(spark):
    df = spark.createDataFrame(MIX[:1], MIX_SCHEMA).withColumn("costed_flag", F.lit("N"))
    out = df.withColumn("bulk_parcel", rules.bulk_parcel()).withColumn(
        "shipment_mode", F.col("want_mode")).select(rules.deployment_mix().alias("m"))
    assert out.first().m is None


@pytest.mark.parametrize("detail,channel", [
    ("ONLINE:ONLINE", "ONLINE"), ("RETAIL:RETAIL", "RETAIL"),
    ("RETAIL RPLN:RETAIL REPLENISH", "RETAIL"), ("INTRCO:INTERCOMPANY", "RESELLER"),
    ("RSLR:RESELLER", "RESELLER"), ("EDU:EDUCATION", "EDUCATION"),
    ("ONLINE:ONLINE ", None), ("OTHER", None), (None, None),
])
def test_channel(spark, detail, channel):
    df = spark.createDataFrame([(detail,)], "channel_detail string")
    assert df.select(rules.channel().alias("c")).first().c == channel


@pytest.mark.parametrize("spt,direction,want", [
    ("HUB", "IB", "STO"), ("HUB", "OB", "NON-STO"), ("HUB-RETURN", "IB", "NON-STO"),
    (None, "IB", "NON-STO"), ("HUB", None, "NON-STO"),
])
def test_transfer_type(spark, spt, direction, want):
    df = spark.createDataFrame([(spt, direction)], "ship_point_type string, direction string")
    assert df.select(rules.transfer_type().alias("t")).first().t == want


@pytest.mark.parametrize("mapped,spt,want", [
    ("EAST", "HUB", "EAST"), (None, "HUB", "DC_OUTBOUND"), (None, "RETAIL STORE", "DC_OUTBOUND"),
    (None, "HUB-RETURN", "DC_OUTBOUND"), (None, "OEM", None), (None, None, None),
])
def test_origin(spark, mapped, spt, want):
    df = spark.createDataFrame([(mapped, spt)], "forecast_origin string, ship_point_type string")
    assert df.select(rules.origin().alias("o")).first().o == want


@pytest.mark.parametrize("spt,category,units,want", [
    ("RETAIL STORE", "P1", 3, 3), ("RETAIL STORE", "$NA", 3, 0), ("RETAIL STORE", None, 3, 0),
    ("HUB", "P1", 3, 0), ("RETAIL STORE", "P1", None, 0),
])
def test_store_pickup_units(spark, spt, category, units, want):
    df = spark.createDataFrame([(spt, category, units)],
                               "ship_point_type string, pickup_category string, units long")
    assert df.select(rules.store_pickup_units().alias("u")).first().u == want
