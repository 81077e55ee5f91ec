"""Routing jobs on hand-worked charges, made up for the tests, and their totals on whole tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from freightlens.plans import history, routing
from freightlens.schemas import TABLE_SCHEMAS
from conftest import data_dir
from rows import charges, row

BULK = {"dest_region": "PAC", "source_country": "CN", "channel_detail": "RETAIL:RETAIL"}


def folder_with(spark, *rows_, **tables) -> str:
    """A folder with these charges and the rows given for other tables, which are empty otherwise."""
    folder = tempfile.mkdtemp(prefix="freightlens-routing-")
    charges(spark, *rows_).write.parquet(os.path.join(folder, "charges.parquet"))
    for name in ("group_members", "group_scopes", "group_defs", "origins", "proxies", "ship_points"):
        spark.createDataFrame(tables.get(name, []), TABLE_SCHEMAS[name]).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hub_units_carry_the_transfer_cost(spark):
    folder = folder_with(
        spark, row(delivery_id="A", raw_ship_point_type="OEM", quantity=10, rated_usd=50),
        row(delivery_id="B", quantity=4, rated_usd=12), row(delivery_id="C", direction="IB", dest_country="CA", quantity=2, rated_usd=3),
        row(delivery_id="D", dest_country="MX", quantity=None, rated_usd=7))
    got = {r.dest_country: tuple(r)[2:] for r in routing.direct_vs_hub_cost(spark, folder).collect()}
    assert got == {"US": (10, 4, 5.0, 3.0, 1.5, -2.0), "MX": (0, 0, None, None, 1.5, None)}


def test_an_item_counts_in_each_of_its_groups_once(spark):
    folder = folder_with(
        spark, row(quantity=4, rated_usd=12),
        group_members=[("P1", "G1", "S"), ("P1", "G2", "S"), ("P1", "G3", "S")],
        group_scopes=[(g, "S", "OPH") for g in ("G1", "G2", "G3")],
        group_defs=[("G1", "OPH_A", "Ops Finance"), ("G2", "OPH_a", "Ops Finance"), ("G3", "OPH_B", "Ops Finance")])
    got = {r.product_group: r.hub_units for r in routing.direct_vs_hub_cost(spark, folder).collect()}
    assert got == {"OPH_A": 4, "OPH_B": 4}


def test_passed_on_cost_follows_the_demand_of_the_proxies(spark):
    bulk = {**BULK, "raw_ship_point_type": "HUBX", "accrual_usd": 90, "rated_usd": 30}
    local = {**BULK, "raw_ship_point_type": "OEM", "accrual_usd": 5}
    folder = folder_with(
        spark, row(delivery_id="A", dest_country="JP", **bulk), row(delivery_id="B", dest_country="KR", quantity=2, **local),
        row(delivery_id="C", dest_country="TW", quantity=1, **local), row(delivery_id="D", dest_country="SG", **bulk),
        row(delivery_id="E", dest_country="AU", **bulk),
        origins=[("AUSTIN", "HUBX", "O1"), ("AUSTIN", "HUBX", "O2")],
        proxies=[("JP", "KR", "r"), ("JP", "TW", "r"), ("JP", "TW", "s"), ("SG", "MY", "r"), ("SG", "JP", "r"), ("NZ", "KR", "r")])
    got = {(r.from_country, r.to_country): (r.share, r.accrual_usd, r.rated_usd)
           for r in routing.proxy_cost_allocation(spark, folder).collect()}
    assert got == {("JP", "KR"): pytest.approx((2 / 3, 60, 20)), ("JP", "TW"): pytest.approx((1 / 3, 30, 10)),
                   ("SG", "MY"): (0.5, 45, 15), ("SG", "JP"): (0.5, 45, 15)}


def test_master_types_move_items_between_mixes(spark):
    folder = folder_with(
        spark, row(delivery_id="A", ship_point="X1", raw_ship_point_type=None, **BULK),
        row(delivery_id="B", ship_point="X2", raw_ship_point_type="Direct", **BULK),
        row(delivery_id="C", ship_point="X3", raw_ship_point_type=None, channel_detail=None, accrual_usd=2),
        ship_points=[("X1", "OEM", None), ("X2", None, "IDL")])
    got = {(r.old_mix, r.new_mix): (r.item_count, r.units, float(r.accrual_usd))
           for r in routing.ship_point_master_impact(spark, folder).collect()}
    assert got == {("INTERNATIONAL_FD_BULK_RETAIL", "INTERNATIONAL_DS_BULK_RETAIL"): (1, 3, 0),
                   ("INTERNATIONAL_DS_BULK_RETAIL", "OUTBOUND_BULK_RETAIL"): (1, 3, 0), (None, None): (1, 3, 2)}


def test_rollforward_moves_a_charge_between_quarters(spark):
    def load(month: int, **values) -> tuple:
        return row(loaded_at=datetime(2026, month, 28), **values)

    loaded = charges(
        spark, load(1, accrual_usd=None), load(2, accrual_usd=10), load(3, accrual_usd=10), load(4, accrual_usd=12),
        load(5, accrual_usd=12, fiscal_qtr_year=None), load(7, accrual_usd=12, delete_flag="D", fiscal_qtr_year=None))
    got = {(r.month, r.fiscal_qtr_year): tuple(map(float, r[2:])) for r in history.rollforward(loaded).collect()}
    assert got == {("2026-02", "Q4 FY26"): (0, 10, 0, 0, 10), ("2026-04", "Q4 FY26"): (10, 0, 2, 0, 12),
                   ("2026-05", "Q4 FY26"): (12, 0, 0, -12, 0), ("2026-05", None): (0, 12, 0, 0, 12),
                   ("2026-07", None): (12, 0, 0, -12, 0)}
    assert history.rollforward(loaded.limit(0)).count() == 0
