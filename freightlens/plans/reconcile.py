"""Migration reconciliation: the item-level model against the legacy model.

Each side is aggregated before the two are matched, so no side is multiplied
by the other's rows, and quarters present on one side only are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import clean_city, fiscal_label, sum_or_zero
from freightlens.operators import rules
from freightlens.operators.summary import conform, summarize
from freightlens.plans.base import IN_SCOPE_CTE, items, with_ctes
from freightlens.schemas import TOTAL
from freightlens.session import run_dir
from freightlens.sources.tables import read_table


def legacy_items_in_window(legacy_items: DataFrame,
                           quarters: tuple[int, int] = config.QUARTERS) -> DataFrame:
    """Distinct legacy item rows of the reporting window."""
    lo, hi = quarters
    return legacy_items.filter(F.col("rolling_quarter").between(lo, hi)).distinct()


def legacy_totals(legacy_items: DataFrame, quarters: tuple[int, int] = config.QUARTERS) -> DataFrame:
    """Quarterly units, accrued total and item rows of the legacy model."""
    return legacy_items_in_window(legacy_items, quarters).groupBy("fiscal_qtr_year").agg(
        sum_or_zero("delivery_qty", "long").alias("units"),
        sum_or_zero("accrual_total_usd").alias("accrual_total_usd"),
        F.count(F.lit(1)).alias("item_rows"))


def reconcile(new: DataFrame, old: DataFrame, key: str, measures: Sequence[tuple[str, str, str]]
              ) -> DataFrame:
    """Match two per-key aggregates with a full outer join; NULL keys match each other.

    ``measures`` lists (output name, new-side column, old-side column).
    """
    n = new.select(F.col(key).alias("_key_new"), *[F.col(c).alias(f"new_{o}") for o, c, _ in measures])
    o = old.select(F.col(key).alias("_key_old"), *[F.col(c).alias(f"old_{o}") for o, _, c in measures])
    joined = n.join(o, F.col("_key_new").eqNullSafe(F.col("_key_old")), "full")
    return joined.withColumn(key, F.coalesce("_key_new", "_key_old")).drop("_key_new", "_key_old")


# Report columns of the legacy model: report name -> legacy item column.
LEGACY_REPORT_MAPPING = {
    "costed_flag": "costed_flag", "fiscal_qtr_year": "fiscal_qtr_year",
    "delivery_type": "delivery_type", "dest_country": "dest_country",
    "source_country": "source_country", "ship_point": "ship_point",
    "ship_point_type": "ship_point_type", "pickup_category": "pickup_category",
    "carrier_sg": "seg1_carrier", "carrier_lh": "lh_carrier", "carrier_fl": "fl_carrier",
    "units": "delivery_qty", "billed_kg_sg": "seg1_billed_kg", "billed_kg_lh": "lh_billed_kg",
    "billed_kg_fl": "fl_billed_kg", "accrual_kg": "accrual_kg",
    "accrual_usd_sg": "seg1_accrual_usd", "accrual_usd_lh": "lh_accrual_usd",
    "accrual_usd_fl": "fl_accrual_usd", "accrual_usd_total": "accrual_total_usd",
    "rated_kg_sg": "seg1_rated_kg", "rated_kg_lh": "lh_rated_kg", "rated_kg_fl": "fl_rated_kg",
    "rated_usd_sg": "seg1_std_usd", "rated_usd_lh": "lh_std_usd", "rated_usd_fl": "fl_std_usd",
    "fuel_surcharge_usd": "fuel_surcharge_usd",
}

LEGACY_REPORT_DIMENSIONS = (
    "costed_flag", "fiscal_qtr_year", "fiscal_quarter", "delivery_type", "dest_region",
    "dest_country", "source_country", "source_city", "ship_point", "ship_point_type",
    "channel_detail", "channel", "carrier_sg", "carrier_lh", "carrier_fl",
    "carrier_type_sg", "carrier_type_lh", "carrier_type_fl", "pickup_category",
)

LEGACY_REPORT_MEASURES = (
    "units", "billed_kg_sg", "billed_kg_lh", "billed_kg_fl", "accrual_kg",
    "accrual_usd_sg", "accrual_usd_lh", "accrual_usd_fl", "accrual_usd_total",
    "rated_kg_sg", "rated_kg_lh", "rated_kg_fl", "rated_usd_sg", "rated_usd_lh", "rated_usd_fl",
    "fuel_surcharge_usd",
)


def legacy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy model rolled up to the report's columns, for reconciliation at any grain.

    Legacy item rows of the reporting window (exact repeats once) are
    projected onto report names, cleaned the way the new pivot cleans its
    fields, classified to a sales channel, and summed by the dimensions the
    legacy model carries.
    """
    rows = legacy_items_in_window(read_table(spark, source_dir, "legacy_items"))
    conformed = conform(rows, {
        **LEGACY_REPORT_MAPPING,
        "fiscal_quarter": fiscal_label("fiscal_year", "fiscal_quarter"),
        "dest_region": F.trim("region_cd"),
        "source_city": clean_city("source_city_name"),
        "channel_detail": F.upper("channel_detail"),
        "carrier_type_sg": F.upper("seg1_carrier_type"),
        "carrier_type_lh": F.upper("lh_carrier_type"),
        "carrier_type_fl": F.upper("fl_carrier_type"),
    })
    classified = conformed.withColumn("channel", rules.channel())
    return summarize(classified, LEGACY_REPORT_DIMENSIONS, LEGACY_REPORT_MEASURES,
                     count_measures=("units",))


def legacy_quarter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy model's quarterly totals, the old side of every reconciliation."""
    return legacy_totals(read_table(spark, source_dir, "legacy_items"))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and accrued cost per fiscal quarter, new model against legacy model."""
    new_items = items(spark, source_dir, ["fiscal_qtr_year", "units", "accrual_usd_total"])
    new = new_items.groupBy("fiscal_qtr_year").agg(
        F.sum("units").alias("units"), F.sum("accrual_usd_total").cast(TOTAL).alias("accrual_usd"))
    old = legacy_quarter_totals(spark, source_dir)
    out = reconcile(new, old, "fiscal_qtr_year",
                    [("units", "units", "units"), ("accrual_usd", "accrual_usd", "accrual_total_usd")])
    return (out.select("fiscal_qtr_year", "new_units", "old_units", "new_accrual_usd",
                       "old_accrual_usd", (F.col("new_units") - F.col("old_units")).alias("unit_diff"))
               .orderBy(F.asc_nulls_last("fiscal_qtr_year")))


def report_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery items held by the legacy model and by the new model, one row per side."""
    new = items(spark, source_dir, []).agg(F.count(F.lit(1)).alias("row_count"))
    old = legacy_items_in_window(read_table(spark, source_dir, "legacy_items")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return (old.select(F.lit("old").alias("side"), "row_count")
               .unionByName(new.select(F.lit("new").alias("side"), "row_count")))


# What both models' items are first compared by: quarter, region and lane.
LANE = ("quarter", "region", "source_country", "dest_country")
COMPARED = ("units", "accrual_usd")


def unequal_lanes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Quarters, regions and lanes whose items differ between two sides, by checksum.

    A lane's checksum adds up its items' hashes, one side's counted negative, so a lane
    with the same items and values on both sides comes out at zero.
    """
    digest = F.xxhash64(*config.ITEM_KEY, *COMPARED).cast("decimal(38,0)")
    sides = new.select(*LANE, digest.alias("digest"), F.lit(1).alias("items")).unionByName(
        old.select(*LANE, (-digest).alias("digest"), F.lit(-1).alias("items")))
    return sides.groupBy(*LANE).agg(F.sum("digest").alias("digest"), F.sum("items").alias("items")).filter(
        (F.col("digest") != 0) | (F.col("items") != 0)).select(*LANE)


def item_diff(new: DataFrame, old: DataFrame, tolerance: str = config.COST_TOLERANCE) -> DataFrame:
    """``legacy_item_diff`` over two stored sides; only items of lanes that differ are matched."""
    lanes, key = unequal_lanes(new, old), list(config.ITEM_KEY)

    def suspects(side: DataFrame, name: str) -> DataFrame:
        same = [side[c].eqNullSafe(lanes[c]) for c in LANE]
        return side.join(lanes, same, "left_semi").select(
            *key, *[F.col(c).alias(f"{name}_{c}") for c in ("quarter", *COMPARED)])

    both = suspects(new, "new").join(suspects(old, "old"), key, "full")
    gap = F.abs(F.col("new_accrual_usd") - F.col("old_accrual_usd")) > F.lit(Decimal(tolerance))
    status = (F.when(F.col("old_accrual_usd").isNull(), "legacy_missing")
               .when(F.col("new_accrual_usd").isNull(), "new_missing")
               .when(~F.col("new_units").eqNullSafe(F.col("old_units")), "units_differ")
               .when(gap, "cost_differs"))
    return (both.withColumn("status", status).filter(F.col("status").isNotNull())
                .select(*key, F.coalesce("new_quarter", "old_quarter").alias("fiscal_qtr_year"),
                        "new_units", "old_units", "new_accrual_usd", "old_accrual_usd", "status"))


def legacy_item_diff(spark: SparkSession, source_dir: str, tolerance: str = config.COST_TOLERANCE
                     ) -> DataFrame:
    """Items that differ between the new model and the legacy model.

    Both sides are summed per item (the legacy side over its distinct rows of
    the reporting window) and stored. Checksums then tell which lanes of which quarter
    differ, and only their items are matched with each other.
    ``status`` is ``legacy_missing`` (the item is only in the new model),
    ``new_missing`` (only in the legacy model), ``units_differ`` or
    ``cost_differs`` (accrued cost apart by more than ``tolerance``); items
    that agree are absent.
    """
    key, path = list(config.ITEM_KEY), run_dir(spark, "legacy_item_diff")
    items(spark, source_dir, ["fiscal_qtr_year", "dest_region", "source_country", "dest_country", "units",
                              "accrual_usd_total"]).select(
        *key, F.col("fiscal_qtr_year").alias("quarter"), F.col("dest_region").alias("region"), "source_country",
        "dest_country", "units", F.col("accrual_usd_total").alias("accrual_usd")).write.parquet(f"{path}/new")
    legacy_items_in_window(read_table(spark, source_dir, "legacy_items")).groupBy(*key).agg(
        F.max("fiscal_qtr_year").alias("quarter"), F.trim(F.max("region_cd")).alias("region"),
        F.max("source_country").alias("source_country"), F.max("dest_country").alias("dest_country"),
        F.sum("delivery_qty").alias("units"),
        sum_or_zero("accrual_total_usd").alias("accrual_usd")).write.parquet(f"{path}/old")
    return item_diff(spark.read.parquet(f"{path}/new"), spark.read.parquet(f"{path}/old"), tolerance)


_LEGACY_TOTALS = """
SELECT fiscal_qtr_year, coalesce(sum(delivery_qty), 0) AS units,
       coalesce(sum(accrual_total_usd), 0)::DECIMAL(38,6) AS accrual_total_usd, count(*) AS item_rows
FROM (SELECT DISTINCT * FROM legacy_items WHERE rolling_quarter BETWEEN -5 AND 0)
GROUP BY fiscal_qtr_year"""

LEGACY_QUARTER_TOTALS_SQL = _LEGACY_TOTALS

REPORT_RECONCILIATION_SQL = with_ctes(IN_SCOPE_CTE) + """,
new_items AS (
    SELECT delivery_id, item_nr, product_id, max(fiscal_qtr_year) AS fiscal_qtr_year,
           max(quantity) AS units, coalesce(sum(accrual_usd), 0) AS accrual_usd
    FROM in_scope GROUP BY delivery_id, item_nr, product_id),
new_side AS (
    SELECT fiscal_qtr_year, sum(units) AS units, sum(accrual_usd)::DECIMAL(38,6) AS accrual_usd
    FROM new_items GROUP BY fiscal_qtr_year),
old_side AS (""" + _LEGACY_TOTALS + """)
SELECT coalesce(n.fiscal_qtr_year, o.fiscal_qtr_year) AS fiscal_qtr_year,
       n.units AS new_units, o.units AS old_units, n.accrual_usd AS new_accrual_usd,
       o.accrual_total_usd AS old_accrual_usd, n.units - o.units AS unit_diff
FROM new_side n FULL JOIN old_side o ON n.fiscal_qtr_year IS NOT DISTINCT FROM o.fiscal_qtr_year"""

REPORT_ROW_COUNTS_SQL = with_ctes(IN_SCOPE_CTE) + """
SELECT 'old' AS side, count(*) AS row_count
FROM (SELECT DISTINCT * FROM legacy_items WHERE rolling_quarter BETWEEN -5 AND 0)
UNION ALL
SELECT 'new', count(*) FROM (SELECT DISTINCT delivery_id, item_nr, product_id FROM in_scope)"""

LEGACY_ITEM_DIFF_SQL = with_ctes(IN_SCOPE_CTE) + """,
new_side AS (
    SELECT delivery_id, item_nr, product_id, max(fiscal_qtr_year) AS new_quarter,
           max(quantity) AS new_units, coalesce(sum(accrual_usd), 0)::DECIMAL(38,6) AS new_accrual_usd
    FROM in_scope GROUP BY delivery_id, item_nr, product_id),
old_side AS (
    SELECT delivery_id, item_nr, product_id, max(fiscal_qtr_year) AS old_quarter,
           sum(delivery_qty) AS old_units,
           coalesce(sum(accrual_total_usd), 0)::DECIMAL(38,6) AS old_accrual_usd
    FROM (SELECT DISTINCT * FROM legacy_items WHERE rolling_quarter BETWEEN -5 AND 0)
    GROUP BY delivery_id, item_nr, product_id),
matched AS (
    SELECT coalesce(n.delivery_id, o.delivery_id) AS delivery_id,
           coalesce(n.item_nr, o.item_nr) AS item_nr,
           coalesce(n.product_id, o.product_id) AS product_id,
           coalesce(n.new_quarter, o.old_quarter) AS fiscal_qtr_year,
           n.new_units, o.old_units, n.new_accrual_usd, o.old_accrual_usd,
           CASE WHEN o.old_accrual_usd IS NULL THEN 'legacy_missing'
                WHEN n.new_accrual_usd IS NULL THEN 'new_missing'
                WHEN n.new_units IS DISTINCT FROM o.old_units THEN 'units_differ'
                WHEN abs(n.new_accrual_usd - o.old_accrual_usd) > 0.01 THEN 'cost_differs'
           END AS status
    FROM new_side n FULL JOIN old_side o
      ON n.delivery_id = o.delivery_id AND n.item_nr = o.item_nr AND n.product_id = o.product_id)
SELECT * FROM matched WHERE status IS NOT NULL"""

LEGACY_REPORT_SQL = """
WITH rows AS (
    SELECT costed_flag, fiscal_qtr_year,
        trim(fiscal_year, ' ') || trim(fiscal_quarter, ' ') AS fiscal_quarter,
        delivery_type, trim(region_cd, ' ') AS dest_region, dest_country, source_country,
        upper(trim(trim(source_city_name, chr(160)), ' ')) AS source_city, ship_point, ship_point_type,
        upper(channel_detail) AS channel_detail,
        seg1_carrier AS carrier_sg, lh_carrier AS carrier_lh, fl_carrier AS carrier_fl,
        upper(seg1_carrier_type) AS carrier_type_sg, upper(lh_carrier_type) AS carrier_type_lh,
        upper(fl_carrier_type) AS carrier_type_fl, pickup_category,
        delivery_qty, seg1_billed_kg, lh_billed_kg, fl_billed_kg, accrual_kg, seg1_accrual_usd,
        lh_accrual_usd, fl_accrual_usd, accrual_total_usd, seg1_rated_kg, lh_rated_kg, fl_rated_kg,
        seg1_std_usd, lh_std_usd, fl_std_usd, fuel_surcharge_usd
    FROM (SELECT DISTINCT * FROM legacy_items WHERE rolling_quarter BETWEEN -5 AND 0))
SELECT costed_flag, fiscal_qtr_year, fiscal_quarter, delivery_type, dest_region, dest_country,
    source_country, source_city, ship_point, ship_point_type, channel_detail,
    CASE WHEN upper(channel_detail) = 'ONLINE:ONLINE' THEN 'ONLINE'
         WHEN upper(channel_detail) IN ('RETAIL:RETAIL', 'RETAIL RPLN:RETAIL REPLENISH') THEN 'RETAIL'
         WHEN upper(channel_detail) IN ('INTRCO:INTERCOMPANY', 'RSLR:RESELLER') THEN 'RESELLER'
         WHEN upper(channel_detail) = 'EDU:EDUCATION' THEN 'EDUCATION' END AS channel,
    carrier_sg, carrier_lh, carrier_fl, carrier_type_sg, carrier_type_lh, carrier_type_fl,
    pickup_category,
    coalesce(sum(delivery_qty), 0) AS units,
    coalesce(sum(seg1_billed_kg), 0)::DECIMAL(38,6) AS billed_kg_sg,
    coalesce(sum(lh_billed_kg), 0)::DECIMAL(38,6) AS billed_kg_lh,
    coalesce(sum(fl_billed_kg), 0)::DECIMAL(38,6) AS billed_kg_fl,
    coalesce(sum(accrual_kg), 0)::DECIMAL(38,6) AS accrual_kg,
    coalesce(sum(seg1_accrual_usd), 0)::DECIMAL(38,6) AS accrual_usd_sg,
    coalesce(sum(lh_accrual_usd), 0)::DECIMAL(38,6) AS accrual_usd_lh,
    coalesce(sum(fl_accrual_usd), 0)::DECIMAL(38,6) AS accrual_usd_fl,
    coalesce(sum(accrual_total_usd), 0)::DECIMAL(38,6) AS accrual_usd_total,
    coalesce(sum(seg1_rated_kg), 0)::DECIMAL(38,6) AS rated_kg_sg,
    coalesce(sum(lh_rated_kg), 0)::DECIMAL(38,6) AS rated_kg_lh,
    coalesce(sum(fl_rated_kg), 0)::DECIMAL(38,6) AS rated_kg_fl,
    coalesce(sum(seg1_std_usd), 0)::DECIMAL(38,6) AS rated_usd_sg,
    coalesce(sum(lh_std_usd), 0)::DECIMAL(38,6) AS rated_usd_lh,
    coalesce(sum(fl_std_usd), 0)::DECIMAL(38,6) AS rated_usd_fl,
    coalesce(sum(fuel_surcharge_usd), 0)::DECIMAL(38,6) AS fuel_surcharge_usd
FROM rows
GROUP BY ALL"""
