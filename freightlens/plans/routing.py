"""Routing jobs: what hubs cost, who pays for bulk passed on, and what better ship-point types would move.

Charges become items once; everything after that works on sums per country,
product group or routing label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import list_distinct, sum_or_zero
from freightlens.operators import rules
from freightlens.operators.enrich import attach_origin, attach_product_group
from freightlens.plans.analytics import ratio
from freightlens.plans.base import classified, hierarchy, items
from freightlens.plans.migration import RETAIL_ORIGINS
from freightlens.plans.planning import contract_cost
from freightlens.sources.tables import read_table


def direct_vs_hub_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a unit costs shipped direct and through hubs, per product group and destination.

    Hub shipments also carry the product group's cost of stock transfers into the hubs.
    ``saving_usd`` is what shipping the hub units direct would save, below 0 where hubs are
    cheaper and NULL where a rate is unknown. An item in several product groups counts in each.
    """
    rows = attach_product_group(classified(spark, source_dir, directions=None), hierarchy(spark, source_dir).distinct())
    outbound = F.col("direction") == "OB"
    parts = {"direct": outbound & (F.col("deployment") == "DS"), "hub": outbound & (F.col("deployment") == "FD"),
             "transfer": F.col("transfer_type") == "STO"}
    sums = rows.groupBy("product_group", "dest_country").agg(
        F.count_if(outbound).alias("outbound"),
        *[sum_or_zero(F.when(part, F.col("units")), "long").alias(f"{name}_units") for name, part in parts.items()],
        *[sum_or_zero(F.when(part, contract_cost())).alias(f"{name}_usd") for name, part in parts.items()])
    group = Window.partitionBy("product_group")
    transfer = F.coalesce(ratio(F.sum("transfer_usd").over(group), F.sum("transfer_units").over(group)), F.lit(0.0))
    rates = sums.withColumns({
        "direct_usd_per_unit": ratio("direct_usd", "direct_units"), "hub_usd_per_unit": ratio("hub_usd", "hub_units"),
        "transfer_usd_per_unit": transfer}).filter(F.col("outbound") > 0)
    saving = F.col("hub_units") * (F.col("hub_usd_per_unit") + F.col("transfer_usd_per_unit") - F.col("direct_usd_per_unit"))
    return rates.select("product_group", "dest_country", "direct_units", "hub_units", "direct_usd_per_unit",
                        "hub_usd_per_unit", "transfer_usd_per_unit", saving.alias("saving_usd"))


def allocate_to_proxies(item_rows: DataFrame, proxies: DataFrame) -> DataFrame:
    """Move the cost of passed-on items from their country to its proxies, by the proxies' own demand.

    ``item_rows`` has one row per item with ``fiscal_quarter``, ``dest_country``, ``passed_on``,
    ``units``, ``accrual_usd`` and ``rated_usd``. Demand is the units of items that are not passed
    on; where no proxy has any, all get equal shares. Every quarter's cost is moved once and in full.
    """
    countries = item_rows.groupBy("fiscal_quarter", "dest_country").agg(
        F.count_if("passed_on").alias("items"),
        sum_or_zero(F.when(~F.col("passed_on") & (F.col("units") > 0), F.col("units")), "long").alias("demand"),
        *[sum_or_zero(F.when(F.col("passed_on"), F.col(c))).alias(c) for c in ("accrual_usd", "rated_usd")])
    # A country's row serves each route that starts there with its cost and each that ends there with its demand.
    ends = F.array(*[F.struct(F.col(c).alias("country"), F.lit(c == "from_country").alias("starts"))
                     for c in ("from_country", "to_country")])
    routes = proxies.select("from_country", "to_country").distinct().select("*", F.inline(ends))

    def total(column: str, starts: bool) -> Column:
        return F.sum(F.when(F.col("starts") == starts, F.col(column)).otherwise(0)).alias(column)

    moved = (countries.join(routes, F.col("dest_country") == F.col("country"))
             .groupBy("fiscal_quarter", "from_country", "to_country")
             .agg(total("demand", False), *[total(c, True) for c in ("items", "accrual_usd", "rated_usd")]))
    # A proxy without any item of the quarter has no demand row, yet its route has the cost's row.
    source = Window.partitionBy("fiscal_quarter", "from_country")
    share = F.coalesce(ratio("demand", F.sum("demand").over(source)), 1 / F.count(F.lit(1)).over(source))
    return (moved.filter(F.col("items") > 0).withColumn("share", share)
            .select("fiscal_quarter", "from_country", "to_country", "share",
                    *[(F.col(c).cast("double") * F.col("share")).alias(c) for c in ("accrual_usd", "rated_usd")]))


def proxy_cost_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight cost of international hub-routed bulk, moved to the proxy destinations it is meant for.

    Unlike the report's proxy copies, which repeat the cost under each proxy, the parts add up
    to the cost. An item with several origins counts once.
    """
    rows = attach_origin(classified(spark, source_dir), read_table(spark, source_dir, "origins"))
    rows = rows.withColumns({"origin": rules.origin(), "bulk_parcel": rules.bulk_parcel()})
    matches = F.coalesce(rules.deployment_mix().like(config.PROXY_PATTERN), F.lit(False))
    item_rows = rows.groupBy(*config.ITEM_KEY).agg(
        F.bool_or(matches).alias("passed_on"), F.max("fiscal_quarter").alias("fiscal_quarter"),
        F.max("dest_country").alias("dest_country"), F.max("units").alias("units"),
        F.max("accrual_usd_total").alias("accrual_usd"), F.max(contract_cost()).alias("rated_usd"))
    return allocate_to_proxies(item_rows, read_table(spark, source_dir, "proxies"))


MIX_FIELDS = ("raw_ship_point_type", "ship_point", "direction", "costed_flag", "dest_region", "source_country",
              "dest_country", "source_city", "channel_detail", "carrier_type_fl", "units", "accrual_usd_total")


def ship_point_master_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, units and cost by deployment mix now and with the ship-point master's types.

    The master fills missing types and turns direct ship points of its retail origins into
    stores, whose deployment still follows the raw type. An item with several origins has
    several mixes, which are listed together, so each item counts once.
    """
    master = read_table(spark, source_dir, "ship_points").select(
        F.col("ship_point").alias("code"), F.col("ship_point_type").alias("listed_type"), F.col("origin").alias("listed_origin"))
    rows = items(spark, source_dir, MIX_FIELDS).join(master, F.col("ship_point") == F.col("code"), "left")
    filled = F.when(rules.ship_point_type().isNull(), F.col("listed_type")).otherwise(F.col("raw_ship_point_type"))
    # Each item once as it is and once repaired, so that one pass classifies both.
    rows = rows.withColumn("filled", filled).withColumn("repaired", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumn("raw_ship_point_type", F.when(F.col("repaired"), F.col("filled")).otherwise(F.col("raw_ship_point_type")))
    store = F.col("repaired") & (F.upper("raw_ship_point_type") == "DIRECT") & F.col("listed_origin").isin(*RETAIL_ORIGINS)
    rows = rules.classify_ship_points(rows).withColumn(
        "ship_point_type", F.when(store, config.RETAIL_STORE).otherwise(F.col("ship_point_type")))
    rows = attach_origin(rules.classify_routes(rows), read_table(spark, source_dir, "origins"))
    rows = rows.withColumns({"origin": rules.origin(), "bulk_parcel": rules.bulk_parcel()}).withColumn("mix", rules.deployment_mix())

    def mixes(repaired: bool) -> Column:
        listed = list_distinct(F.when(F.col("repaired") == repaired, F.col("mix")))
        return F.when(F.count(F.when(F.col("repaired") == repaired, F.col("mix"))) > 0, listed)

    item_rows = rows.groupBy(*config.ITEM_KEY).agg(
        mixes(False).alias("old_mix"), mixes(True).alias("new_mix"),
        F.max("units").alias("units"), F.max("accrual_usd_total").alias("accrual_usd"))
    return item_rows.groupBy("old_mix", "new_mix").agg(
        F.count(F.lit(1)).alias("item_count"), sum_or_zero("units", "long").alias("units"),
        sum_or_zero("accrual_usd").alias("accrual_usd"))
