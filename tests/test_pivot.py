"""The item pivot on hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.operators import quality
from freightlens.operators.current import current_charges
from freightlens.operators.pivot import pivot_items
from freightlens.operators.scope import in_scope
from rows import charges, d, row

LEGS = [
    dict(leg_type="SEG1", carrier="AAAA", billed_kg=2, billed_final_kg=99, accrual_usd=10, rated_kg=2.5, rated_usd=9),
    dict(leg_type="LH1", carrier="BBBB", billed_kg=3, billed_final_kg=99, accrual_usd=20, rated_kg=3.5, rated_usd=19),
    dict(leg_type="LH2", carrier="ZZZZ", billed_kg=4, billed_final_kg=99, accrual_usd=None, rated_kg=4.5, rated_usd=29),
    dict(leg_type="FL", carrier="CCCC", billed_kg=99, billed_final_kg=5, accrual_usd=5, rated_kg=5.5, rated_usd=4),
]


def legs(spark, extra=()):
    return charges(spark, *[row(quantity=3, accrual_kg=7, **leg) for leg in [*LEGS, *extra]])


def item(spark, df):
    return pivot_items(in_scope(current_charges(df))).collect()


def test_buckets_carriers_and_totals(spark):
    (r,) = item(spark, legs(spark))
    assert (r.carrier_sg, r.carrier_lh, r.carrier_fl) == ("AAAA", "BBBB", "CCCC")
    assert (r.billed_kg_sg, r.billed_kg_lh, r.billed_kg_fl) == (d(2), d(7), d(5))
    assert (r.accrual_usd_sg, r.accrual_usd_lh, r.accrual_usd_fl) == (d(10), d(20), d(5))
    assert r.accrual_usd_total == d(35)
    assert (r.rated_kg_sg, r.rated_kg_lh, r.rated_kg_fl) == (d(2.5), d(8), d(5.5))
    assert (r.rated_usd_sg, r.rated_usd_lh, r.rated_usd_fl) == (d(9), d(48), d(4))
    assert r.units == 3 and r.accrual_kg == d(7) and r.fuel_surcharge_usd == d(0)


def test_line_haul_conflict_lists_leg_carriers(spark):
    rows = legs(spark).filter("leg_type IN ('LH1', 'LH2', 'LH3')")
    label = F.concat("leg_type", F.lit(":"), "carrier")
    (r,) = quality.find_conflicts(rows, ["delivery_id", "item_nr"], "carrier", "carrier_count",
                                  label=label).collect()
    assert r.carrier_count == 2 and r.legs == "LH1:BBBB; LH2:ZZZZ"


def test_unknown_leg_adds_to_total_only(spark):
    df = legs(spark, [dict(leg_type="XD", carrier="XXXX", accrual_usd=1, charge_name="ACCESSORIAL")])
    (r,) = item(spark, df)
    assert r.accrual_usd_total == d(36)
    assert (r.accrual_usd_sg, r.accrual_usd_lh, r.accrual_usd_fl) == (d(10), d(20), d(5))
    items = pivot_items(in_scope(current_charges(df)))
    (check,) = quality.check_additive(items, ["accrual_usd_sg", "accrual_usd_lh", "accrual_usd_fl"],
                                      "accrual_usd_total").collect()
    assert (check.total_items, check.mismatches) == (1, 1)


def test_open_accruals_read_as_zero(spark):
    df = charges(spark,
                 row(leg_type="SEG1", carrier="AAAA", accrual_usd=None, reporting_flag="N"),
                 row(leg_type="FL", carrier="CCCC", accrual_usd=None, reporting_flag="N"))
    (r,) = item(spark, df)
    assert r.units == 3 and r.accrual_usd_total == d(0) and r.accrual_usd_fl == d(0)
    assert r.carrier_lh is None and r.accrual_kg == d(0)


def test_repeated_charge_row_changes_nothing(spark):
    once = item(spark, legs(spark))
    twice = item(spark, legs(spark).unionByName(legs(spark)))
    assert once == twice


def test_dimensions_are_cleaned_after_max(spark):
    nbsp = "\u00a0"
    df = charges(spark,
                 row(leg_type="SEG1", source_city=f"{nbsp} austin {nbsp}", dest_region=" AMR ",
                     channel_detail="online:online", fiscal_year=" FY26", fiscal_quarter="Q4 "),
                 row(leg_type="FL", source_city=None, dest_region=None, channel_detail=None),
                 row(item_nr=20, leg_type="FL", source_city=f" {nbsp}dallas"))
    got = {r.item_nr: r for r in pivot_items(
        df, ["source_city", "dest_region", "channel_detail", "fiscal_quarter"]).collect()}
    r = got[10]
    assert r.source_city == "AUSTIN"
    assert r.dest_region == "AMR" and r.channel_detail == "ONLINE:ONLINE"
    assert r.fiscal_quarter == "FY26Q4"
    # A no-break space behind an ordinary space survives: the ends are stripped in order.
    assert got[20].source_city == f"{nbsp}DALLAS"


def test_carrier_type_is_upper_cased_and_blank_kept(spark):
    df = charges(spark, row(leg_type="FL", carrier_type="parcel"),
                 row(leg_type="SEG1", carrier_type=" "), row(leg_type="LH1", carrier_type=""))
    (r,) = pivot_items(df, ["carrier_type_sg", "carrier_type_lh", "carrier_type_fl"]).collect()
    assert (r.carrier_type_sg, r.carrier_type_lh, r.carrier_type_fl) == (" ", "", "PARCEL")


def test_checks_come_back_in_reading_order(spark):
    df = charges(spark, row(leg_type="FL"), row(leg_type=None), row(leg_type="SEG1"),
                 row(leg_type="XD"), row(leg_type="LH2"), row(leg_type="LH1"))
    ordered = quality.in_leg_order(df.select("leg_type"), ["SEG1", "LH1", "LH2", "LH3", "FL"])
    assert [r.leg_type for r in ordered.collect()] == ["SEG1", "LH1", "LH2", "FL", "XD", None]
    counts = quality.by_count(quality.value_counts(df, ["leg_type"]), "row_count", ["leg_type"])
    assert [r.row_count for r in counts.collect()] == [1] * 6
