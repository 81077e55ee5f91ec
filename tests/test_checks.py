"""Each check finds a planted violation; report totals obey their invariants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from freightlens.operators import quality
from freightlens.operators.current import current_charges
from freightlens.operators.enrich import exclude_groups
from freightlens.operators.scope import in_scope
from freightlens.plans import base
from freightlens.plans.reconcile import item_diff, unequal_lanes
from conftest import data_dir
from rows import charges, row


def test_duplicate_item_keys_found(spark):
    df = charges(spark, row(product_id="P1"), row(product_id="P2"), row(item_nr=20))
    items = in_scope(current_charges(df)).select("delivery_id", "item_nr", "product_id").distinct()
    (r,) = quality.find_duplicates(items, ["delivery_id", "item_nr"]).collect()
    assert (r.delivery_id, r.item_nr, r.row_count) == ("D1", 10, 2)


def test_accrual_weight_conflict_found(spark):
    df = charges(spark, row(leg_type="FL", accrual_kg=7), row(leg_type="SEG1", accrual_kg=8),
                 row(leg_type="LH1", accrual_kg=None), row(item_nr=20, leg_type="FL", accrual_kg=7),
                 row(item_nr=20, leg_type="SEG1", accrual_kg=7.0))
    got = quality.find_conflicts(df, ["delivery_id", "item_nr"], "accrual_kg", "weight_count").collect()
    assert [(r.item_nr, r.weight_count) for r in got] == [(10, 2)]


def test_null_audit_counts_and_empty_input(spark):
    df = spark.createDataFrame([("A", None), (None, None), ("B", "x")], "a string, b string")
    (r,) = quality.null_audit(df, {"null_a": "a", "null_b": "b"}).collect()
    assert (r.total_items, r.null_a, r.null_b) == (3, 1, 2)
    (e,) = quality.null_audit(df.limit(0), {"null_a": "a"}).collect()
    assert (e.total_items, e.null_a) == (0, 0)


def test_quantity_audit_finds_flag_gaps(spark):
    df = charges(spark,
                 row(leg_type="FL", quantity=3, reporting_flag="Y"),
                 row(leg_type="SEG1", quantity=3, reporting_flag="N"),
                 row(item_nr=20, leg_type="FL", quantity=3, reporting_flag="Y"),
                 row(item_nr=20, leg_type="SEG1", quantity=3, reporting_flag="Y"),
                 row(item_nr=30, leg_type="FL", quantity=None, reporting_flag="Y"),
                 row(item_nr=40, leg_type="FL", quantity=2, reporting_flag="Y"))
    got = {r.item_nr: (r.max_quantity, r.flagged_quantity)
           for r in quality.audit_quantity(df, ["delivery_id", "item_nr", "product_id"]).collect()}
    assert got == {20: (3, 6), 30: (None, 0)}


def test_domain_check_marks_other_and_null_names(spark):
    df = charges(spark, row(charge_name="BASE FREIGHT"), row(leg_type="SEG1", charge_name=None),
                 row(leg_type="LH1", charge_name="FUEL SURCHARGE"))
    got = {r.charge_name: r.allowed for r in quality.check_domain(df, "charge_name", ["BASE FREIGHT"]).collect()}
    assert got == {"BASE FREIGHT": True, None: False, "FUEL SURCHARGE": False}


def test_pattern_labels_first_match(spark):
    codes = [("V12", "V_PREFIX"), ("LU30", "HUB_CODE"), ("lu30", "HUB_CODE"), ("LU30\n", "OTHER"),
             ("8402", "NUMERIC"), ("MIT7", "MIT"), ("332A", "OTHER"), (None, None)]
    from freightlens.plans.quality import SHIP_POINT_PATTERNS
    df = spark.createDataFrame(codes, "ship_point string, want string")
    for r in df.select("want", quality.pattern_label("ship_point", SHIP_POINT_PATTERNS).alias("got")).collect():
        assert r.got == r.want


def test_main_branch_totals_equal_item_totals_when_lookup_keys_are_unique(spark):
    folder = data_dir("sf0.01")
    lk = base.lookups(spark, folder)
    unique = {"programs": lk.tables["programs"].dropDuplicates(["product_group"]),
              "countries": lk.tables["countries"].dropDuplicates(["country"]),
              "origins": lk.tables["origins"].withColumn(
                  "_k", F.coalesce("ship_point_type", F.lit("NULL"))).dropDuplicates(["source_city", "_k"]).drop("_k"),
              "carriers": lk.tables["carriers"].dropDuplicates(["carrier"]),
              "proxies": lk.tables["proxies"]}
    groups = lk.groups.dropDuplicates(["product_id"])
    rows = exclude_groups(base.enriched(spark, folder, lk=base.Lookups(groups, unique)))
    by_rows = {r.fiscal_quarter: r.units for r in
               rows.groupBy("fiscal_quarter").agg(F.sum("units").alias("units")).collect()}
    by_items = {r.fiscal_quarter: r.units for r in
                base.items(spark, folder, ["fiscal_quarter", "units"]).groupBy("fiscal_quarter")
                .agg(F.sum("units").alias("units")).collect()}
    assert by_rows == by_items


def test_only_lanes_that_differ_are_compared_item_by_item(spark):
    columns = ("delivery_id string, item_nr int, product_id string, quarter string, region string, source_country string, "
               "dest_country string, units long, accrual_usd decimal(38,6)")

    def side(*changed):
        rows = {n: [f"D{n}", 10, "P", f"Q{n % 3}", None, "US", "DE", n, Decimal(n)] for n in range(30)}
        for n, column, value in changed:
            rows[n][column] = value
        return spark.createDataFrame([r for r in rows.values() if r[0]], columns)

    assert unequal_lanes(side(), side()).count() == 0 and item_diff(side(), side()).count() == 0
    # Within the tolerance, other units, on one side only, and moved to another quarter.
    new, old = side((3, 8, Decimal("3.01")), (6, 7, 99)), side((9, 0, None), (4, 3, "Q9"))
    assert {r.quarter for r in unequal_lanes(new, old).collect()} == {"Q0", "Q1", "Q9"}
    assert {(r.delivery_id, r.status) for r in item_diff(new, old).collect()} == {("D6", "units_differ"), ("D9", "legacy_missing")}
