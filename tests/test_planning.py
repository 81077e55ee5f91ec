"""Planning jobs on hand-worked charges, made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from freightlens.plans import planning
from conftest import data_dir
from rows import charges, row


def folder_with(spark, *rows_) -> str:
    folder = tempfile.mkdtemp(prefix="freightlens-planning-")
    charges(spark, *rows_).write.parquet(os.path.join(folder, "charges.parquet"))
    for name in ("countries", "origins", "legacy_items"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_switch_savings_take_the_cheapest_rate(spark):
    folder = folder_with(
        spark, row(delivery_id="A", carrier="AAAA", rated_kg=10, rated_usd=20),
        row(delivery_id="B", carrier="BBBB", rated_kg=30, rated_usd=90),
        row(delivery_id="C", carrier="BBBB", rated_kg=0, rated_usd=5),
        row(delivery_id="D", carrier=None, rated_kg=5, rated_usd=5),
        row(delivery_id="E", leg_type="SEG1", carrier="BBBB", rated_kg=3, rated_usd=1))
    got = {r.leg_type: r for r in planning.carrier_switch_savings(spark, folder).collect()}
    lane = got["FL"]
    assert (lane.carrier_count, lane.best_carrier, lane.best_usd_per_kg) == (2, "AAAA", 2.0)
    assert (lane.best_share, lane.saving_usd) == (0.25, 30.0)
    assert (got["SEG1"].carrier_count, got["SEG1"].saving_usd) == (1, 0.0)


def test_embedded_fuel_is_part_of_the_accrued_cost(spark):
    folder = folder_with(
        spark, row(delivery_id="A", fiscal_qtr_year="QX", accrual_usd=110, fuel_rate=0.1),
        row(delivery_id="B", fiscal_qtr_year="QX", accrual_usd=50, fuel_rate=None),
        row(delivery_id="C", fiscal_qtr_year="QX", accrual_usd=-7, fuel_rate=-0.1))
    got = {r.fiscal_qtr_year: r for r in planning.embedded_fuel_estimate(spark, folder).collect()}
    assert (float(got["QX"].accrued_usd), float(got["QX"].covered_usd)) == (153, 110)
    assert got["QX"].fuel_usd == pytest.approx(10)
    assert got["QX"].legacy_fuel_usd is None
    assert all(r.accrued_usd is None for q, r in got.items() if q != "QX")


def test_forecast_continues_a_straight_line(spark):
    folder = folder_with(spark, *[
        row(delivery_id=f"D{q}", rolling_quarter=q, quantity=60 + 10 * q, rated_usd=6 + q, dest_country="ZZ")
        for q in range(-5, 1)])
    rows = planning.freight_forecast(spark, folder).collect()
    assert {(r.forecast_units, r.forecast_usd, r.backtest_units, r.actual_units) for r in rows} == {(70.0, 7.0, 60.0, 60)}


def test_close_estimate_falls_back_to_the_leg_rate(spark):
    folder = folder_with(
        spark, row(delivery_id="A", accrual_usd=20, rated_kg=10),
        row(delivery_id="B", accrual_usd=None, rated_kg=5),
        row(delivery_id="C", costed_flag=None, accrual_usd=999, rated_kg=3, dest_country="CA"),
        row(delivery_id="D", accrual_usd=None, rated_kg=None),
        row(delivery_id="E", accrual_usd=None, rated_kg=4, leg_type="SEG1"))
    (got,) = planning.quarter_close_estimate(spark, folder).collect()
    assert (float(got.accrued_usd), got.pending_usd, got.uncosted_usd) == (20, 10, 6)
    assert (got.unestimated_count, got.expected_usd) == (2, 36)


def test_bridge_splits_the_change(spark):
    rows = spark.createDataFrame([
        ("AMR", "FY26Q1", "US", "US", 10, 100.0), ("AMR", "FY26Q1", "US", "CA", 10, 300.0),
        ("AMR", "FY26Q2", "US", "US", 30, 360.0), ("AMR", "FY26Q2", "MX", "CA", 10, 50.0),
        ("AMR", None, "US", "US", 5, 5.0), (None, "FY26Q2", "US", "US", 5, 5.0),
        ("PAC", "FY26Q1", "US", "US", 0, 5.0), ("PAC", "FY26Q3", "US", "US", 5, 9.0),
    ], "dest_region string, fiscal_quarter string, source_country string, dest_country string, units long, usd double")
    got = {r.dest_region: r for r in planning.cost_bridge(rows).collect()}
    amr = got["AMR"]
    # 20 units more at 20 each; 30 units on the lane of both quarters cost 2 more each; the rest is mix.
    assert (float(amr.change_usd), amr.volume_usd, amr.rate_usd, amr.mix_usd) == (10, 400, 60, -450)
    assert (got["PAC"].prev_quarter, float(got["PAC"].change_usd), got["PAC"].volume_usd) == ("FY26Q1", 4, None)
    assert got["PAC"].rate_usd is None and got["PAC"].mix_usd is None and None not in got
