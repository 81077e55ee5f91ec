"""Load-history jobs: open accruals, restatements and figures as of a past load."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import not_deleted, sum_or_zero
from freightlens.operators.current import current_charges
from freightlens.operators.pivot import pivot_items
from freightlens.operators.scope import in_scope, scope_condition
from freightlens.plans.base import IN_SCOPE_CTE, items_cte, scoped, with_ctes
from freightlens.schemas import TOTAL
from freightlens.sources.tables import load_charges

# Default audit point of the as-of job.
DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def pending_accruals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fiscal quarter: in-scope charges, those not yet accrued and their contract value."""
    pending = F.col("accrual_usd").isNull()
    return scoped(spark, source_dir).groupBy("fiscal_qtr_year").agg(
        F.count(F.lit(1)).alias("charge_count"),
        F.count_if(pending).alias("pending_count"),
        sum_or_zero(F.when(pending, F.col("rated_usd"))).alias("pending_rated_usd"))


def accrual_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accrued cost per quarter as first loaded against the current value.

    One aggregation per charge key finds the first and the latest version and
    whether its stored rows differ, by a hash of all columns and of which are
    NULL; keys whose latest version is in scope and not deleted are kept.
    """
    charges = load_charges(spark, source_dir)
    content = F.xxhash64(*charges.columns, *[F.isnull(c) for c in charges.columns])
    latest_fields = ["fiscal_qtr_year", "accrual_usd", "delete_flag", "costed_flag",
                     "delivery_type", "direction", "rolling_quarter"]
    per_key = charges.groupBy(*config.CHARGE_KEY).agg(
        F.min_by("accrual_usd", "loaded_at").alias("first_accrual_usd"),
        F.max_by(F.struct(*latest_fields), "loaded_at").alias("latest"),
        (F.min(content) != F.max(content)).alias("restated"))
    flat = per_key.select("first_accrual_usd", "restated", "latest.*")
    kept = flat.filter(not_deleted("delete_flag") & scope_condition())
    return kept.groupBy("fiscal_qtr_year").agg(
        sum_or_zero("first_accrual_usd").alias("first_accrual_usd"),
        sum_or_zero("accrual_usd").alias("current_accrual_usd"),
        F.count_if("restated").alias("restated_charges"))


def accrual_load_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late accruals arrive: per quarter, charges accrued after their first load and the lag.

    Per charge key of the load log: the first load
    time and the first load carrying an accrual. Keys whose current version
    is in scope are kept and grouped by its fiscal quarter label:
    ``accrued_charges`` have an accrual by now, ``late_charges`` got it in a
    later load, ``avg_lag_days`` averages first-load-to-accrual days over
    the late ones. One aggregation per key, then one per quarter.
    """
    charges = load_charges(spark, source_dir)
    latest_fields = ["fiscal_qtr_year", "delete_flag", "costed_flag", "delivery_type", "direction",
                     "rolling_quarter"]
    per_key = charges.groupBy(*config.CHARGE_KEY).agg(
        F.min("loaded_at").alias("first_load"),
        F.min(F.when(F.col("accrual_usd").isNotNull(), F.col("loaded_at"))).alias("accrued_load"),
        F.max_by(F.struct(*latest_fields), "loaded_at").alias("latest"))
    kept = per_key.select("first_load", "accrued_load", "latest.*").filter(
        not_deleted("delete_flag") & scope_condition())
    lag_days = (F.col("accrued_load").cast("double") - F.col("first_load").cast("double")) / 86400.0
    late = F.col("accrued_load") > F.col("first_load")
    return kept.groupBy("fiscal_qtr_year").agg(
        F.count_if(F.col("accrued_load").isNotNull()).alias("accrued_charges"),
        F.count_if(late).alias("late_charges"),
        F.avg(F.when(late, lag_days)).alias("avg_lag_days"))


def rollforward(loaded: DataFrame) -> DataFrame:
    """Accrued cost per fiscal quarter from month to month: added, restated and removed.

    A charge's state at the end of a month is its latest version loaded by then, and counts
    if it is in scope, not deleted and accrued. A charge that moves to another fiscal quarter
    is removed from the old and added to the new one. Months (UTC) in which nothing of a
    quarter changed have no row, so each row opens with the closing balance of the one before.
    Rows without a load time belong to no month and are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    fields = ["fiscal_qtr_year", "accrual_usd", "delete_flag", "costed_flag", "delivery_type", "direction", "rolling_quarter"]
    states = (loaded.filter(F.col("loaded_at").isNotNull())
              .groupBy(*config.CHARGE_KEY, F.date_format(day, "yyyy-MM").alias("month"))
              .agg(F.max_by(F.struct(*fields), "loaded_at").alias("latest"))
              .select(*config.CHARGE_KEY, "month", "latest.*"))
    counts = not_deleted("delete_flag") & scope_condition() & F.col("accrual_usd").isNotNull()
    state = F.when(counts, F.struct(F.col("fiscal_qtr_year").alias("quarter"), F.col("accrual_usd").alias("usd")))
    before = F.lag("after").over(Window.partitionBy(*config.CHARGE_KEY).orderBy("month"))
    steps = states.select(*config.CHARGE_KEY, "month", state.alias("after")).withColumn("before", before)
    stays = F.coalesce(F.col("before").isNotNull() & F.col("after").isNotNull()
                       & F.col("before.quarter").eqNullSafe(F.col("after.quarter")), F.lit(False))

    def change(quarter: str, **usd: Column) -> Column:
        return F.struct(F.col(quarter).alias("fiscal_qtr_year"), *[
            usd.get(c, F.lit(0)).cast("decimal(20,6)").alias(c) for c in ("added_usd", "restated_usd", "removed_usd")])

    restated = F.when(stays & (F.col("before.usd") != F.col("after.usd")),
                      change("after.quarter", restated_usd=F.col("after.usd") - F.col("before.usd")))
    added = F.when(~stays & F.col("after").isNotNull(), change("after.quarter", added_usd=F.col("after.usd")))
    removed = F.when(~stays & F.col("before").isNotNull(), change("before.quarter", removed_usd=-F.col("before.usd")))
    changes = steps.select("month", F.inline(F.array_compact(F.array(restated, added, removed))))
    moved = ("added_usd", "restated_usd", "removed_usd")
    months = changes.groupBy("month", "fiscal_qtr_year").agg(*[sum_or_zero(c).alias(c) for c in moved])
    net = F.col("added_usd") + F.col("restated_usd") + F.col("removed_usd")
    closing = F.sum(net).over(Window.partitionBy("fiscal_qtr_year").orderBy("month")).cast(TOTAL)
    return months.withColumn("closing_usd", closing).select(
        "month", "fiscal_qtr_year", (F.col("closing_usd") - net).cast(TOTAL).alias("opening_usd"), *moved, "closing_usd")


def accrual_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly roll-forward of accrued cost per fiscal quarter, for the books."""
    return rollforward(load_charges(spark, source_dir))


def accrual_as_of(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quarterly units and accrued cost from the charges loaded up to ``as_of``.

    The load-time filter reaches the Parquet scan, so later loads are not read.
    """
    loaded = load_charges(spark, source_dir).filter(F.col("loaded_at") <= F.lit(as_of))
    item_rows = pivot_items(in_scope(current_charges(loaded)),
                            ["fiscal_qtr_year", "units", "accrual_usd_total"])
    return item_rows.groupBy("fiscal_qtr_year").agg(
        sum_or_zero("units", "long").alias("units"),
        sum_or_zero("accrual_usd_total").alias("accrual_usd_total"))


PENDING_ACCRUALS_SQL = with_ctes(IN_SCOPE_CTE) + """
SELECT fiscal_qtr_year, count(*) AS charge_count,
       count(*) FILTER (WHERE accrual_usd IS NULL) AS pending_count,
       coalesce(sum(rated_usd) FILTER (WHERE accrual_usd IS NULL), 0)::DECIMAL(38,6) AS pending_rated_usd
FROM in_scope GROUP BY fiscal_qtr_year"""

ACCRUAL_RESTATEMENT_SQL = with_ctes(IN_SCOPE_CTE) + """,
stored AS (SELECT DISTINCT * FROM charges),
first_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY delivery_id, item_nr, product_id, leg_type, charge_name
            ORDER BY loaded_at) AS first_rank
        FROM stored)
    WHERE first_rank = 1),
versions AS (
    SELECT delivery_id, item_nr, product_id, leg_type, charge_name, count(*) AS n
    FROM stored GROUP BY ALL)
SELECT c.fiscal_qtr_year,
       coalesce(sum(f.accrual_usd), 0)::DECIMAL(38,6) AS first_accrual_usd,
       coalesce(sum(c.accrual_usd), 0)::DECIMAL(38,6) AS current_accrual_usd,
       count(*) FILTER (WHERE v.n > 1) AS restated_charges
FROM in_scope c
JOIN first_rows f ON f.delivery_id = c.delivery_id AND f.item_nr = c.item_nr
    AND f.product_id = c.product_id AND f.leg_type IS NOT DISTINCT FROM c.leg_type
    AND f.charge_name IS NOT DISTINCT FROM c.charge_name
JOIN versions v ON v.delivery_id = c.delivery_id AND v.item_nr = c.item_nr
    AND v.product_id = c.product_id AND v.leg_type IS NOT DISTINCT FROM c.leg_type
    AND v.charge_name IS NOT DISTINCT FROM c.charge_name
GROUP BY c.fiscal_qtr_year"""

ACCRUAL_AS_OF_SQL = with_ctes(
    IN_SCOPE_CTE.replace("FROM charges)", "FROM charges WHERE loaded_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')"),
    items_cte()) + """
SELECT fiscal_qtr_year, coalesce(sum(units), 0) AS units,
       coalesce(sum(accrual_usd_total), 0)::DECIMAL(38,6) AS accrual_usd_total
FROM items GROUP BY fiscal_qtr_year"""

ACCRUAL_LOAD_LAG_SQL = with_ctes(IN_SCOPE_CTE) + """,
stored AS (SELECT DISTINCT * FROM charges),
loads AS (
    SELECT delivery_id, item_nr, product_id, leg_type, charge_name, min(loaded_at) AS first_load,
           min(loaded_at) FILTER (WHERE accrual_usd IS NOT NULL) AS accrued_load
    FROM stored GROUP BY ALL)
SELECT c.fiscal_qtr_year,
       count(*) FILTER (WHERE l.accrued_load IS NOT NULL) AS accrued_charges,
       count(*) FILTER (WHERE l.accrued_load > l.first_load) AS late_charges,
       avg((epoch(l.accrued_load) - epoch(l.first_load)) / 86400.0)
           FILTER (WHERE l.accrued_load > l.first_load) AS avg_lag_days
FROM in_scope c
JOIN loads l ON l.delivery_id = c.delivery_id AND l.item_nr = c.item_nr
    AND l.product_id = c.product_id AND l.leg_type IS NOT DISTINCT FROM c.leg_type
    AND l.charge_name IS NOT DISTINCT FROM c.charge_name
GROUP BY c.fiscal_qtr_year"""


# Both states of every charge and month, each ranked anew from the loads up to then.
ACCRUAL_ROLLFORWARD_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at) AS start FROM charges),
states AS (
    SELECT start, delivery_id, item_nr, product_id, leg_type, charge_name, at_end,
           fiscal_qtr_year AS quarter, accrual_usd AS usd
    FROM (
        SELECT m.start, e.at_end, c.*, row_number() OVER (
            PARTITION BY m.start, e.at_end, delivery_id, item_nr, product_id, leg_type, charge_name
            ORDER BY loaded_at DESC) AS version_rank
        FROM months m CROSS JOIN (VALUES (true), (false)) e(at_end)
        JOIN charges c ON c.loaded_at < CASE WHEN e.at_end THEN m.start + INTERVAL 1 MONTH ELSE m.start END)
    WHERE version_rank = 1 AND coalesce(upper(trim(delete_flag, ' ')) <> 'D', true) AND costed_flag = 'Y'
      AND delivery_type NOT IN ('NL', 'NLCC', 'LR') AND direction = 'OB' AND rolling_quarter BETWEEN -5 AND 0
      AND accrual_usd IS NOT NULL),
changes AS (
    SELECT start, quarter, max(usd) FILTER (WHERE NOT at_end) AS old, max(usd) FILTER (WHERE at_end) AS new
    FROM states GROUP BY start, quarter, delivery_id, item_nr, product_id, leg_type, charge_name)
SELECT strftime(start, '%Y-%m') AS month, quarter AS fiscal_qtr_year,
       coalesce(sum(old), 0)::DECIMAL(38,6) AS opening_usd,
       coalesce(sum(new) FILTER (WHERE old IS NULL), 0)::DECIMAL(38,6) AS added_usd,
       coalesce(sum(new - old), 0)::DECIMAL(38,6) AS restated_usd,
       coalesce(-sum(old) FILTER (WHERE new IS NULL), 0)::DECIMAL(38,6) AS removed_usd,
       coalesce(sum(new), 0)::DECIMAL(38,6) AS closing_usd
FROM changes GROUP BY ALL HAVING bool_or(old IS DISTINCT FROM new)"""
