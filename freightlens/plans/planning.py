"""Planning jobs: savings, fuel, forecasts, quarter close and what moved costs.

Each job reduces the charges or items to sums per lane, quarter or carrier
first; rates, trends and comparisons then work on those small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import sum_or_zero
from freightlens.operators import rules
from freightlens.operators.enrich import attach_country, attach_origin
from freightlens.operators.scope import in_scope
from freightlens.plans.analytics import ratio
from freightlens.plans.base import classified, current, items, scoped
from freightlens.sources.tables import read_table

BASE_CHARGE = "BASE FREIGHT"
LANE = ("source_country", "dest_country", "leg_type")


def contract_cost() -> Column:
    """An item's contract-rate cost over its three leg buckets."""
    return F.col("rated_usd_sg") + F.col("rated_usd_lh") + F.col("rated_usd_fl")


def carrier_switch_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lane and leg: contract cost saved if all weight moved at the cheapest carrier's rate.

    Only base freight with a carrier, a contract cost and a rated weight above 0
    counts. ``best_share`` is the cheapest carrier's part of the lane's weight: a
    saving that rests on little weight is less certain.
    """
    rated = scoped(spark, source_dir).filter(
        (F.col("charge_name") == BASE_CHARGE) & F.col("carrier").isNotNull()
        & F.col("rated_usd").isNotNull() & (F.col("rated_kg") > 0))
    carriers = rated.groupBy(*LANE, "carrier").agg(
        sum_or_zero("rated_kg").alias("kg"), sum_or_zero("rated_usd").alias("usd"))
    lanes = carriers.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("carrier_count"),
        sum_or_zero("kg").alias("rated_kg"), sum_or_zero("usd").alias("rated_usd"),
        F.min(F.struct(ratio("usd", "kg").alias("rate"), "carrier", "kg")).alias("best"))
    saving = F.round(F.col("rated_usd").cast("double") - F.col("rated_kg").cast("double") * F.col("best.rate"), 2)
    return lanes.select(
        *LANE, "carrier_count", "rated_kg", "rated_usd", F.col("best.carrier").alias("best_carrier"),
        F.col("best.rate").alias("best_usd_per_kg"), ratio(F.col("best.kg"), "rated_kg").alias("best_share"),
        F.when(saving > 0, saving).otherwise(0.0).alias("saving_usd"))


def embedded_fuel_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuel cost embedded in base freight per quarter, beside the previous model's surcharge.

    The fuel rate is a share of the cost before fuel, so a cost that includes fuel
    holds ``rate / (1 + rate)`` of it. A quarter that one side lacks is NULL there.
    """
    covered = F.col("fuel_rate") >= 0
    fuel = F.col("accrual_usd").cast("double") * F.col("fuel_rate").cast("double") / (1 + F.col("fuel_rate").cast("double"))
    new = (scoped(spark, source_dir).filter(F.col("charge_name") == BASE_CHARGE).groupBy("fiscal_qtr_year").agg(
        sum_or_zero("accrual_usd").alias("accrued_usd"),
        sum_or_zero(F.when(covered, F.col("accrual_usd"))).alias("covered_usd"),
        F.coalesce(F.sum(F.when(covered, fuel)), F.lit(0.0)).alias("fuel_usd")))
    legacy = (read_table(spark, source_dir, "legacy_items").distinct()
              .filter(F.col("rolling_quarter").between(*config.QUARTERS))
              .groupBy("fiscal_qtr_year").agg(sum_or_zero("fuel_surcharge_usd").alias("legacy_fuel_usd")))
    amounts = ["accrued_usd", "covered_usd", "fuel_usd", "legacy_fuel_usd"]
    # Each side has one row per quarter, so the greatest value is the only one.
    return (new.unionByName(legacy, allowMissingColumns=True).groupBy("fiscal_qtr_year")
            .agg(*[F.max(c).alias(c) for c in amounts]))


def trend(sums: dict[int, Column], at: int) -> Column:
    """The least-squares line through ``sums`` (quarter to value), read at quarter ``at``.

    Values below 0 become 0; the result is rounded to cents.
    """
    middle = sum(sums) / len(sums)
    spread = sum((x - middle) ** 2 for x in sums)
    value = sum((y.cast("double") * F.lit(1 / len(sums) + (x - middle) * (at - middle) / spread)
                 for x, y in sums.items()), F.lit(0.0))
    return F.round(F.when(value > 0, value).otherwise(0.0), 2)


def freight_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next quarter's units and contract cost per forecast country and deployment mix.

    A straight line through the six quarters of the report window, with a backtest
    that predicts the current quarter from the five before it. An item counts once
    for each different pair of country and mix.
    """
    rows = attach_country(classified(spark, source_dir), read_table(spark, source_dir, "countries"))
    rows = attach_origin(rows, read_table(spark, source_dir, "origins"))
    rows = rows.withColumns({"origin": rules.origin(), "bulk_parcel": rules.bulk_parcel()})
    pair = ["forecast_country", "deployment_mix"]
    counted = rows.select(*config.ITEM_KEY, "forecast_country", rules.deployment_mix().alias("deployment_mix"),
                          "rolling_quarter", "units", contract_cost().alias("usd")).distinct()
    first, last = config.QUARTERS
    quarters = range(first, last + 1)

    def in_quarter(column: str, quarter: int) -> Column:
        return F.when(F.col("rolling_quarter") == quarter, F.col(column))

    sums = counted.groupBy(*pair).agg(
        *[sum_or_zero(in_quarter("units", q), "long").alias(f"units_{q - first}") for q in quarters],
        *[sum_or_zero(in_quarter("usd", q)).alias(f"usd_{q - first}") for q in quarters])
    units = {q: F.col(f"units_{q - first}") for q in quarters}
    usd = {q: F.col(f"usd_{q - first}") for q in quarters}
    earlier = {q: value for q, value in units.items() if q < last}
    return sums.select(*pair, trend(units, last + 1).alias("forecast_units"), trend(usd, last + 1).alias("forecast_usd"),
                       trend(earlier, last).alias("backtest_units"), units[last].alias("actual_units"))


def quarter_close_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each quarter's full freight cost at close: accrued, still to accrue and uncosted.

    Charges without an accrued cost are estimated from their rated weight at the
    lane's accrued cost per kilogram, or the leg's where the lane has none. Charges
    are summed per quarter and lane before any rate is applied.
    """
    rows = in_scope(current(spark, source_dir), costed=None)
    costed = F.coalesce(F.col("costed_flag") == config.COSTED, F.lit(False))
    accrued = costed & F.col("accrual_usd").isNotNull()
    pending = costed & F.col("accrual_usd").isNull()
    weighed = F.col("rated_kg").isNotNull()
    sums = rows.groupBy("fiscal_qtr_year", *LANE).agg(
        sum_or_zero(F.when(accrued, F.col("accrual_usd"))).alias("accrued"),
        sum_or_zero(F.when(accrued & weighed, F.col("accrual_usd"))).alias("usd"),
        sum_or_zero(F.when(accrued, F.col("rated_kg"))).alias("kg"),
        sum_or_zero(F.when(pending, F.col("rated_kg"))).alias("pending_kg"),
        sum_or_zero(F.when(~costed, F.col("rated_kg"))).alias("uncosted_kg"),
        F.count_if(~accrued).alias("open_count"),
        F.count_if(~accrued & ~weighed).alias("unweighed_count"))

    def rate(*keys: str) -> Column:
        over = Window.partitionBy(*keys)
        kg = F.sum("kg").over(over)
        return F.when(kg > 0, F.sum("usd").over(over).cast("double") / kg.cast("double"))

    rated = sums.withColumn("rate", F.coalesce(rate(*LANE), rate("leg_type")))
    out = rated.groupBy("fiscal_qtr_year").agg(
        sum_or_zero("accrued").alias("accrued_usd"),
        *[F.coalesce(F.sum(F.col(f"{part}_kg").cast("double") * F.col("rate")), F.lit(0.0)).alias(f"{part}_usd")
          for part in ("pending", "uncosted")],
        F.sum(F.when(F.col("rate").isNull(), F.col("open_count")).otherwise(F.col("unweighed_count")))
        .alias("unestimated_count"))
    return out.withColumn("expected_usd", F.col("accrued_usd").cast("double") + F.col("pending_usd")
                          + F.col("uncosted_usd"))


def cost_bridge(item_rows: DataFrame, lane: Sequence[str] = ("source_country", "dest_country")) -> DataFrame:
    """Split each region's cost change between quarters into volume, rate and lane mix.

    ``item_rows`` needs ``dest_region``, ``fiscal_quarter``, the ``lane`` columns, ``units``
    and ``usd``. Rows without a quarter are left out. The windows see one row per
    region, quarter and lane.
    """
    lanes = item_rows.filter(F.col("fiscal_quarter").isNotNull()).groupBy("dest_region", "fiscal_quarter", *lane).agg(
        sum_or_zero("units", "long").alias("units"), sum_or_zero("usd").alias("usd"))
    lanes = lanes.withColumn("turn", F.dense_rank().over(Window.partitionBy("dest_region").orderBy("fiscal_quarter")))
    before = Window.partitionBy("dest_region", *lane).orderBy("turn")
    change = F.col("units") * (ratio("usd", "units") - F.lag(ratio("usd", "units")).over(before))
    follows = F.lag("turn").over(before) == F.col("turn") - 1
    quarters = lanes.withColumn("rate", F.when(follows, change)).groupBy("dest_region", "fiscal_quarter").agg(
        sum_or_zero("units", "long").alias("units"), sum_or_zero("usd").alias("usd"),
        F.coalesce(F.sum("rate"), F.lit(0.0)).alias("rate"))
    by_quarter = Window.partitionBy("dest_region").orderBy("fiscal_quarter")
    pairs = quarters.withColumns({f"prev_{c}": F.lag(c).over(by_quarter) for c in ("fiscal_quarter", "units", "usd")})
    volume = (F.col("units") - F.col("prev_units")) * ratio("prev_usd", "prev_units")
    moved = F.col("usd") - F.col("prev_usd")
    return pairs.filter(F.col("prev_fiscal_quarter").isNotNull()).select(
        "dest_region", "fiscal_quarter", F.col("prev_fiscal_quarter").alias("prev_quarter"),
        moved.cast("decimal(38,6)").alias("change_usd"), F.round(volume, 2).alias("volume_usd"),
        F.round(F.when(F.col("prev_units") != 0, F.col("rate")), 2).alias("rate_usd"),
        F.round(moved.cast("double") - volume - F.col("rate"), 2).alias("mix_usd"))


def quarter_cost_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's change in contract cost from quarter to quarter by volume, rate and lane mix."""
    it = items(spark, source_dir, ["dest_region", "fiscal_quarter", "source_country", "dest_country", "units",
                                   "rated_usd_sg", "rated_usd_lh", "rated_usd_fl"])
    return cost_bridge(it.withColumn("usd", contract_cost()))
