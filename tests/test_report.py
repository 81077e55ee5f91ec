"""Joins, exclusion, proxy copies, roll-up and reconciliation on hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.operators import rules
from freightlens.operators.current import current_charges
from freightlens.operators.enrich import attach_origin, enrich_items, exclude_groups
from freightlens.operators.hierarchy import product_groups
from freightlens.operators.pivot import pivot_items
from freightlens.operators.scope import in_scope
from freightlens.plans.reconcile import reconcile
from rows import charges, row

# Made-up lookups for the tests.
LOOKUP_SCHEMAS = {
    "programs": "product_group string, program_code string",
    "countries": "country string, forecast_country string, forecast_dc string",
    "origins": "source_city string, ship_point_type string, forecast_origin string",
    "carriers": "carrier string",
}


def lookups(spark, **tables):
    out = {name: spark.createDataFrame(tables.get(name, []), schema)
           for name, schema in LOOKUP_SCHEMAS.items()}
    return out


def groups(spark, rows_=()):
    return spark.createDataFrame(list(rows_), "product_id string, product_group string")


def items_of(spark, *rows_):
    it = pivot_items(in_scope(current_charges(charges(spark, *rows_))))
    return rules.classify_routes(rules.classify_ship_points(it))


def enriched(spark, it, lk, grp=()):
    return rules.classify_mix(enrich_items(it, groups(spark, grp), lk))


# An EURO hub item from NL to DE: its mix is INTERNATIONAL_FD_BULK_RESELLER.
NL_DE = dict(dest_region="EURO", source_country="NL", dest_country="DE", source_city="AMSTERDAM",
             raw_ship_point_type="HUB", ship_point="H001", channel_detail="RSLR:RESELLER")


def test_origin_null_type_matches_null_and_text_null(spark):
    it = items_of(spark, row(raw_ship_point_type=None, ship_point="P9", source_city="X"),
                  row(item_nr=20, raw_ship_point_type=None, ship_point="P9", source_city=None))
    origins = spark.createDataFrame([("X", None, "NORTH"), ("X", "NULL", "SOUTH"), (None, None, "NONE")],
                                    LOOKUP_SCHEMAS["origins"])
    got = sorted((r.item_nr, r.forecast_origin) for r in attach_origin(it, origins).collect())
    assert got == [(10, "NORTH"), (10, "SOUTH"), (20, None)]


def test_unclassified_product_is_kept_and_exclusion_is_case_sensitive(spark):
    it = items_of(spark, row(product_id="P1"), row(product_id="P2", item_nr=20), row(product_id="P3", item_nr=30))
    grp = [("P2", "OPH_SOFTWARE_OTHER"), ("P3", "OPH_Software_Other")]
    e = enriched(spark, it, lookups(spark), grp)
    kept = sorted((r.product_id, r.product_group) for r in exclude_groups(e).collect())
    assert kept == [("P1", None), ("P2", "OPH_SOFTWARE_OTHER")]
    kept_ci = sorted(r.product_id for r in exclude_groups(e, ignore_case=True).collect())
    assert kept_ci == ["P1"]


def test_product_groups_filters_scope_owner_and_prefix(spark):
    members = spark.createDataFrame(
        [("P1", "G1", "S1"), ("P1", "G1", "S1"), ("P2", "G2", "S1"), ("P3", "G3", "S2"), ("P4", "G4", "S1")],
        "product_id string, group_code string, scope_id string")
    scopes = spark.createDataFrame([("G1", "S1", "OPH"), ("G2", "S1", "OPH"), ("G3", "S2", "MKT"),
                                    ("G4", "S1", "OPH")], "group_code string, scope_id string, scope_type string")
    defs = spark.createDataFrame([("G1", "OPH_Desk", "Ops Finance"), ("G2", "oph_lamp", "Ops Finance"),
                                  ("G3", "OPH_X", "Ops Finance"), ("G4", "OPH_Y", "Other")],
                                 "group_code string, group_name string, owner string")
    got = sorted(tuple(r) for r in product_groups(members, scopes, defs).collect())
    assert got == [("P1", "OPH_DESK"), ("P1", "OPH_DESK")]


def test_reconcile_aggregates_each_side_first(spark):
    new = spark.createDataFrame([("Q1", 1), ("Q1", 1), ("Q1", 1), (None, 4)], "q string, units long")
    old = spark.createDataFrame([("Q1", 1), ("Q1", 2), ("Q2", 5)], "q string, units long")
    n = new.groupBy("q").agg(F.sum("units").alias("units"))
    o = old.groupBy("q").agg(F.sum("units").alias("units"))
    got = {r.q: (r.new_units, r.old_units) for r in reconcile(n, o, "q", [("units", "units", "units")]).collect()}
    assert got == {"Q1": (3, 3), "Q2": (None, 5), None: (4, None)}


def test_lookups_too_large_to_broadcast_give_the_same_rows(spark):
    from freightlens.plans import base
    from conftest import data_dir, spark_rows

    small = spark_rows(base.enriched(spark, data_dir("sf0.001")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = base.enriched(spark, data_dir("sf0.001"))
        assert spark_rows(shuffled) == small
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def classified_and_lookups(spark, folder):
    from freightlens.operators.current import current_charges
    from freightlens.operators.pivot import pivot_items
    from freightlens.operators.scope import in_scope
    from freightlens.plans import base
    from freightlens.sources.tables import read_table

    current = current_charges(read_table(spark, folder, "charges"))
    return base.classify_items(pivot_items(in_scope(current))), base.lookups(spark, folder)
