"""Current charges: the laws of the merge, the scope and the quarantine."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from freightlens.config import CHARGE_KEY
from freightlens.operators.current import current_charges, split_quarantine
from freightlens.operators.scope import in_scope
from freightlens.sources.tables import load_charges
from conftest import data_dir
from rows import charges, row

T0 = datetime(2026, 7, 1)


def keys(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*CHARGE_KEY).collect())


def test_latest_version_wins_and_delete_removes_key(spark):
    df = charges(spark,
                 row(leg_type="FL", accrual_usd=None, loaded_at=T0),
                 row(leg_type="FL", accrual_usd=5, loaded_at=T0 + timedelta(days=30)),
                 row(leg_type="SEG1", loaded_at=T0),
                 row(leg_type="SEG1", delete_flag=" d ", loaded_at=T0 + timedelta(days=1)),
                 row(leg_type="LH1", delete_flag="D", loaded_at=T0),
                 row(leg_type="LH1", delete_flag="N", loaded_at=T0 - timedelta(days=1)))
    got = {r.leg_type: r for r in current_charges(df).collect()}
    assert set(got) == {"FL"}
    assert float(got["FL"].accrual_usd) == 5.0


def test_null_key_parts_equal_each_other(spark):
    df = charges(spark, row(leg_type=None, loaded_at=T0, quantity=1),
                 row(leg_type=None, loaded_at=T0 + timedelta(hours=1), quantity=2))
    (r,) = current_charges(df).collect()
    assert r.quantity == 2


def test_reload_and_order_do_not_matter(spark):
    src = load_charges(spark, data_dir("sf0.001"))
    once = current_charges(src)
    twice = current_charges(src.unionByName(src))
    shuffled = current_charges(src.repartition(7, "loaded_at").orderBy(F.rand(3)))
    assert keys(once) == keys(twice) == keys(shuffled)
    assert once.count() == once.select(*CHARGE_KEY).distinct().count()


def test_current_rows_are_latest_stored_rows(spark):
    src = load_charges(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    cur = current_charges(src)
    latest = src.groupBy(*[F.col(k).alias(k) for k in CHARGE_KEY]).agg(F.max("loaded_at").alias("m"))
    joined = cur.join(latest, [cur[k].eqNullSafe(latest[k]) for k in CHARGE_KEY], "left")
    assert joined.filter(F.col("m").isNull() | (F.col("loaded_at") != F.col("m"))).count() == 0
    # Every current row is a stored row, not deleted.
    assert cur.exceptAll(src).count() == 0
    assert cur.filter(F.upper(F.trim("delete_flag")) == "D").count() == 0


def test_scope_drops_null_and_out_of_window_rows(spark):
    df = charges(spark,
                 row(leg_type="FL", delivery_type=None),
                 row(leg_type="SEG1", rolling_quarter=-6),
                 row(leg_type="LH1", rolling_quarter=1),
                 row(leg_type="LH2", rolling_quarter=None),
                 row(leg_type="LH3", delivery_type="NLCC"),
                 row(leg_type="XD", direction="IB"),
                 row(leg_type="FL", item_nr=20, costed_flag=None),
                 row(leg_type="FL", item_nr=30, rolling_quarter=-5))
    (r,) = in_scope(current_charges(df)).collect()
    assert (r.item_nr, r.rolling_quarter) == (30, -5)


def test_quarantine_reasons_in_order(spark):
    df = charges(spark,
                 row(leg_type=None, rolling_quarter=None),
                 row(leg_type="fl", quantity=None),
                 row(leg_type="SEG1", rolling_quarter=None, quantity=None),
                 row(leg_type="LH1", quantity=None),
                 row(leg_type="FL"))
    passing, quarantined = split_quarantine(current_charges(df))
    reasons = {r.leg_type: r.reason for r in quarantined.collect()}
    assert reasons == {None: "leg_type", "fl": "leg_type", "SEG1": "rolling_quarter", "LH1": "quantity"}
    assert [r.leg_type for r in passing.collect()] == ["FL"]


def test_hot_key_with_many_versions(spark):
    hot = [row(leg_type="FL", accrual_usd=i, loaded_at=T0 + timedelta(minutes=i)) for i in range(400)]
    cold = [row(delivery_id=f"C{i}", leg_type="FL", accrual_usd=1) for i in range(50)]
    df = charges(spark, *hot, *hot[:100], *cold).repartition(8)
    got = {r.delivery_id: float(r.accrual_usd) for r in current_charges(df).collect()}
    assert got["D1"] == 399.0 and len(got) == 51


def test_deterministic_ties_keep_the_same_row_whatever_the_order(spark):
    src = load_charges(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    from conftest import spark_rows

    first = spark_rows(current_charges(src, deterministic=True))
    again = spark_rows(current_charges(src.repartition(5).orderBy(F.rand(9)), deterministic=True))
    assert first == again


def test_ties_are_broken_by_the_other_columns(spark):
    df = charges(spark, row(leg_type="FL", accrual_usd=5), row(leg_type="FL", accrual_usd=3),
                 row(leg_type="FL", accrual_usd=None))
    (r,) = current_charges(df, deterministic=True).collect()
    assert r.accrual_usd is None
