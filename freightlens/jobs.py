"""Catalogue of the freight jobs by name, for the command line and schedulers.

Every job is a function ``(spark, folder) -> DataFrame`` over the tables in
``folder``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans import (
    analytics, calendar, charges, hierarchy, history, items, migration, planning, quality, reconcile, release, report,
    routing,
)
from freightlens.streaming import current as stream_current
from freightlens.streaming import report as stream_report
from freightlens.streaming import totals as stream_totals

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job for job in (
        charges.current_charges, charges.in_scope_charges, charges.charge_row_quarantine,
        charges.charge_schema_check, charges.leg_type_values, charges.charge_name_counts,
        charges.item_inspection, charges.charge_domain_check,
        items.item_units_weights, items.item_costs, items.item_carriers, items.item_dimensions,
        items.ship_point_classification, items.shipment_mode, items.channel_mapping,
        items.transfer_type, items.bulk_parcel, items.store_pickup_units, items.origin_fallback,
        items.deployment_mix, items.item_enrichment,
        hierarchy.product_group_lookup, hierarchy.legacy_product_groups,
        hierarchy.hierarchy_assignment_diff, hierarchy.product_match_rate,
        hierarchy.unclassified_products, hierarchy.product_group_exclusion,
        quality.line_haul_carrier_conflicts, quality.accrual_weight_conflicts, quality.null_audit,
        quality.cost_additivity_check, quality.duplicate_item_keys, quality.quantity_flag_audit,
        quality.lookup_key_duplicates, quality.unclassified_ship_points, quality.unmapped_lookup_keys,
        reconcile.legacy_quarter_totals, reconcile.report_reconciliation, reconcile.report_row_counts,
        reconcile.legacy_item_diff, reconcile.legacy_report,
        history.pending_accruals, history.accrual_restatement, history.accrual_as_of,
        history.accrual_load_lag, history.accrual_rollforward,
        analytics.lane_cost_per_kg, analytics.top_lanes_by_cost, analytics.carrier_quarter_trend,
        analytics.known_carrier_share, analytics.carrier_rate_outliers,
        planning.carrier_switch_savings, planning.embedded_fuel_estimate, planning.freight_forecast,
        planning.quarter_close_estimate, planning.quarter_cost_bridge, release.report_release,
        routing.direct_vs_hub_cost, routing.proxy_cost_allocation, routing.ship_point_master_impact,
        report.proxy_expansion, report.quarter_region_leg_costs, report.main_branch_totals,
        report.deployment_mix_totals, report.freight_rollup, report.freight_report,
        report.report_publish, report.inbound_outbound_report,
        calendar.fiscal_calendar_attach, calendar.quarter_cutoff_audit, migration.ship_point_type_backfill,
        stream_current.stream_current_charges, stream_totals.stream_quarter_totals,
        stream_report.report_refresh,
    )
}
