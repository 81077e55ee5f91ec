"""Release of the freight report: build it, check it, and publish it only if its totals hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import sum_or_zero
from freightlens.operators.enrich import exclude_groups
from freightlens.operators.quality import find_duplicates
from freightlens.operators.summary import publish_files
from freightlens.plans import charges, hierarchy, quality
from freightlens.plans.base import Lookups, classified, enrich, lookups, merged_once
from freightlens.plans.report import original_totals, rollup, rows_of_items
from freightlens.session import run_dir


def quarters_that_differ(report: DataFrame, totals: DataFrame) -> DataFrame:
    """Fiscal quarters whose units or accrued cost differ between a report and its totals.

    Proxy copies are left out. A quarter that one side lacks differs; a NULL
    quarter is a quarter of its own.
    """
    measures = ["fiscal_quarter", "units", "accrual_usd_total"]
    own = report.filter(F.col("proxy_flag") == 0).groupBy("fiscal_quarter").agg(
        sum_or_zero("units", "long").alias("units"), sum_or_zero("accrual_usd_total").alias("accrual_usd_total"))
    sides = own.select(*measures, F.lit(1).alias("side")).unionByName(totals.select(*measures, F.lit(2).alias("side")))
    return sides.groupBy("fiscal_quarter").agg(
        F.count(F.lit(1)).alias("sides"), *[(F.min(c) != F.max(c)).alias(c) for c in measures[1:]]
    ).filter((F.col("sides") < 2) | F.col("units") | F.col("accrual_usd_total"))


def conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many costed outbound items have several line-haul carriers, and how many several accrual weights."""
    line_haul = F.when(F.col("leg_type").isin(*config.LEG_LINE_HAUL), F.col("carrier"))
    weight = F.col("accrual_kg")
    items = quality.costed_outbound(spark, source_dir).groupBy(*config.DELIVERY_ITEM).agg(
        (F.min(line_haul) < F.max(line_haul)).alias("carriers"), (F.min(weight) < F.max(weight)).alias("weights"))
    return items.agg(F.count_if("carriers").alias("carriers"), F.count_if("weights").alias("weights"))


def release_checks(spark: SparkSession, source_dir: str, items: DataFrame, lk: Lookups, report: DataFrame) -> DataFrame:
    """Violations of every check on the report and its source; only ``totals`` blocks a release.

    ``items`` are the classified items that the report was made from.
    """
    def check(name: str, found: DataFrame, violations: Column | None = None) -> DataFrame:
        counted = F.count(F.lit(1)) if violations is None else F.coalesce(F.sum(violations), F.lit(0))
        return found.agg(counted.cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations", F.lit(name == "totals").alias("blocking"))

    nulls, conflicting = quality.count_unclassified(items), conflicts(spark, source_dir)
    matched = F.when(F.col("metric") == "source_products", F.col("value")).otherwise(-F.col("value"))
    return reduce(DataFrame.unionByName, [
        check("totals", quarters_that_differ(report, original_totals(exclude_groups(enrich(items, lk))))),
        check("charge_names", charges.charge_domain_check(spark, source_dir).filter(~F.col("allowed")), F.col("row_count")),
        check("line_haul_carriers", conflicting, F.col("carriers")),
        check("accrual_weights", conflicting, F.col("weights")),
        check("item_keys", find_duplicates(items, list(config.DELIVERY_ITEM))),
        check("unclassified_products", hierarchy.product_match_rate(spark, source_dir), matched),
        *[check(name, nulls, F.col(f"null_{name}")) for name in ("ship_point_type", "shipment_mode", "channel")],
        check("cost_additivity", quality.count_uneven_costs(items), F.col("mismatches")),
    ])


def report_release(spark: SparkSession, source_dir: str, table: str = "freight_report") -> DataFrame:
    """Build the freight report, check it and its source, and replace ``table`` if its totals hold.

    Returns one row per check. A blocking violation, a missing source column or a
    failure at any point leaves the table as it was. Charges are merged once, and
    items pivoted and stored once, for the report and all checks. (Metrics observed
    on the way would count a task twice that runs again after a lost executor.) The
    product hierarchy is stored too: Spark then knows its size before it joins the items,
    and does not shuffle them for a small one. The table reads the report that was checked.
    """
    path, lk = run_dir(spark, "release"), lookups(spark, source_dir)
    with merged_once(spark, source_dir):
        lk.groups.write.parquet(f"{path}/groups")
        lk = Lookups(spark.read.parquet(f"{path}/groups"), lk.tables)
        classified(spark, source_dir).write.option("compression", "zstd").parquet(f"{path}/items")
        items = spark.read.parquet(f"{path}/items")
        rollup(rows_of_items(items, lk)).write.parquet(f"{path}/report")
        report = spark.read.parquet(f"{path}/report")
        release_checks(spark, source_dir, items, lk, report).coalesce(1).write.parquet(f"{path}/checks")
    checks = spark.read.parquet(f"{path}/checks")
    if checks.filter(F.col("blocking") & (F.col("violations") > 0)).isEmpty():
        publish_files(spark, f"{path}/report", table)
    return checks
