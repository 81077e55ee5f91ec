"""Random charge tables, odd rows included: merge and pivot against a brute-force Python version."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from freightlens.operators.current import current_charges
from freightlens.operators.pivot import pivot_items
from freightlens.operators.scope import in_scope
from rows import charges, row

T0 = datetime(2026, 7, 1)

charge_rows = st.lists(st.fixed_dictionaries({
    "delivery_id": st.sampled_from(["D1", "D2"]),
    "item_nr": st.sampled_from([10, 20]),
    "leg_type": st.sampled_from(["SEG1", "LH1", "LH2", "LH3", "FL", "XD", None]),
    "charge_name": st.sampled_from(["BASE FREIGHT", "ACCESSORIAL", None]),
    "carrier": st.sampled_from(["AAAA", "BBBB", None]),
    "quantity": st.sampled_from([1, 2, 5, None]),
    "accrual_usd": st.sampled_from([None, Decimal("1.5"), Decimal("-2"), Decimal("10")]),
    "delete_flag": st.sampled_from(["", "N", "D", " d", None]),
    "rolling_quarter": st.sampled_from([0, -1, -6, None]),
    "hours": st.integers(0, 5),
}), min_size=1, max_size=25)


def brute_force(rows_):
    """Latest row per charge key (first in input order on ties), then scope, then per-item sums."""
    latest = {}
    for r in rows_:
        key = (r["delivery_id"], r["item_nr"], "P1", r["leg_type"], r["charge_name"])
        if key not in latest or r["hours"] > latest[key]["hours"]:
            latest[key] = r
    out = defaultdict(lambda: {"units": None, "total": Decimal(0), "lh": None})
    for r in latest.values():
        if (r["delete_flag"] or "").strip().upper() == "D":
            continue
        if r["rolling_quarter"] is None or not -5 <= r["rolling_quarter"] <= 0:
            continue
        item = out[(r["delivery_id"], r["item_nr"])]
        if r["quantity"] is not None:
            item["units"] = max(item["units"] or r["quantity"], r["quantity"])
        item["total"] += r["accrual_usd"] or Decimal(0)
        if r["leg_type"] == "LH1" and r["carrier"] is not None:
            item["lh"] = max(item["lh"] or r["carrier"], r["carrier"])
    return {k: (v["units"], v["total"], v["lh"]) for k, v in out.items()}


def unique_latest(rows_):
    """Drop inputs where two different rows of one key share the latest time (either may win)."""
    seen = defaultdict(set)
    for r in rows_:
        seen[(r["delivery_id"], r["item_nr"], r["leg_type"], r["charge_name"], r["hours"])].add(
            tuple(sorted((k, str(v)) for k, v in r.items())))
    return all(len(v) == 1 for v in seen.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(charge_rows)
def test_merge_and_pivot_match_brute_force(spark, rows_):
    if not unique_latest(rows_):
        return
    df = charges(spark, *[row(**{k: v for k, v in r.items() if k != "hours"},
                              loaded_at=T0 + timedelta(hours=r["hours"])) for r in rows_])
    got = {(r.delivery_id, r.item_nr): (r.units, r.accrual_usd_total, r.carrier_lh)
           for r in pivot_items(in_scope(current_charges(df)),
                                ["units", "accrual_usd_total", "carrier_lh"]).collect()}
    want = brute_force(rows_)
    assert got == want
