"""Charge-level jobs: current charges, scope, quarantine and source checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.operators import quality
from freightlens.operators.current import split_quarantine
from freightlens.plans.base import (
    CURRENT_CTE, IN_SCOPE_CTE, current, read_current, scoped, with_ctes, write_current,
)
from freightlens.schemas import CHARGES_NAMES
from freightlens.session import run_dir
from freightlens.sources.schema_check import schema_drift
from freightlens.sources.tables import load_charges, stored_schemas

# Last two quarters of outbound charges, the window of the source checks.
RECENT_QUARTERS = (-1, 0)

INSPECTION_COLUMNS = ("delivery_id", "item_nr", "product_id", "leg_type", "charge_name", "carrier",
                      "carrier_type", "quantity", "accrual_usd", "rated_usd", "rated_kg",
                      "billed_kg", "billed_final_kg", "accrual_kg", "fuel_rate",
                      "fuel_charge_type", "reporting_flag", "leg_count")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into a folder this run created."""
    df.write.mode("errorifexists").parquet(path)


def current_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current charge table (latest version per charge key) and return it.

    The table goes to a fresh folder below the shared folder, so readers of an
    earlier run keep a consistent copy. It is partitioned by relative quarter;
    setting ``freightlens.current_charges_path`` to its folder makes every report
    over the same source read it instead of merging the load log again.
    """
    return read_current(spark, write_current(spark, source_dir), source_dir)


def in_scope_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current charges the report covers, with all 40 columns."""
    return scoped(spark, source_dir).select(*CHARGES_NAMES)


def charge_row_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write current charges with unusable keys or leg types to a quarantine table.

    Passing rows go to the table ``passing`` beside it, for the report. Returns
    the quarantine table.
    """
    passing, quarantined = split_quarantine(current(spark, source_dir))
    path = run_dir(spark, "charge_quarantine")
    write_table(passing.select(*CHARGES_NAMES), f"{path}/passing")
    write_table(quarantined.select(*config.CHARGE_KEY, "reason"), f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def charge_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, added and retyped columns of the charge source against the documented 40."""
    return schema_drift(spark, stored_schemas(spark, source_dir, "charges"))


def _recent_outbound(spark: SparkSession, source_dir: str) -> DataFrame:
    return current(spark, source_dir).filter(
        (F.col("direction") == "OB") & F.col("rolling_quarter").isin(*RECENT_QUARTERS))


def leg_type_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct leg types of recent outbound charges, as stored, in transport order."""
    values = quality.distinct_values(_recent_outbound(spark, source_dir), ["leg_type"])
    return quality.in_leg_order(values, config.KNOWN_LEGS)


def charge_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charge rows per charge name and category, recent outbound charges, largest first."""
    counts = quality.value_counts(_recent_outbound(spark, source_dir),
                                  ["charge_name", "charge_category"])
    return quality.by_count(counts, "row_count", ["charge_name", "charge_category"])


def busiest_item(charges: DataFrame) -> DataFrame:
    """The delivery item with the most rows (ties: lowest key), as one row."""
    counts = charges.groupBy("delivery_id", "item_nr").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.desc("_rows"), "delivery_id", "item_nr").limit(1).drop("_rows")


def item_inspection(spark: SparkSession, source_dir: str, delivery_id: str | None = None,
                    item_nr: int | None = None) -> DataFrame:
    """Every current charge row of one delivery item, for a spot check.

    Without an explicit item, the item with the most loaded charge rows is
    shown; it is found by a partial aggregate over the load log.
    """
    cur = current(spark, source_dir)
    if delivery_id is not None:
        rows = quality.inspect_item(cur, {"delivery_id": delivery_id, "item_nr": item_nr},
                                    INSPECTION_COLUMNS)
    else:
        chosen = F.broadcast(busiest_item(load_charges(spark, source_dir)))
        rows = cur.join(chosen, ["delivery_id", "item_nr"], "left_semi").select(*INSPECTION_COLUMNS)
    return quality.in_leg_order(rows, config.KNOWN_LEGS, then=["product_id", "charge_name"])


def charge_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every charge name in scope with its count and whether it is the base charge, largest first."""
    checked = quality.check_domain(scoped(spark, source_dir), "charge_name", [config.BASE_CHARGE])
    return quality.by_count(checked, "row_count", ["charge_name"])


_COLUMNS = ", ".join(CHARGES_NAMES)

CURRENT_CHARGES_SQL = with_ctes(CURRENT_CTE) + f"SELECT {_COLUMNS} FROM current_charges"

IN_SCOPE_CHARGES_SQL = with_ctes(IN_SCOPE_CTE) + f"SELECT {_COLUMNS} FROM in_scope"

CHARGE_ROW_QUARANTINE_SQL = with_ctes(CURRENT_CTE) + """
SELECT delivery_id, item_nr, product_id, leg_type, charge_name,
    CASE WHEN leg_type IS NULL OR leg_type NOT IN ('SEG1', 'LH1', 'LH2', 'LH3', 'FL') THEN 'leg_type'
         WHEN rolling_quarter IS NULL THEN 'rolling_quarter'
         WHEN quantity IS NULL THEN 'quantity' END AS reason
FROM current_charges
WHERE leg_type IS NULL OR leg_type NOT IN ('SEG1', 'LH1', 'LH2', 'LH3', 'FL')
   OR rolling_quarter IS NULL OR quantity IS NULL"""

_RECENT_SQL = with_ctes(CURRENT_CTE.rstrip() + """,
recent AS (SELECT * FROM current_charges WHERE direction = 'OB' AND rolling_quarter IN (-1, 0))""")

LEG_TYPE_VALUES_SQL = _RECENT_SQL + "SELECT DISTINCT leg_type FROM recent"

CHARGE_NAME_COUNTS_SQL = _RECENT_SQL + """
SELECT charge_name, charge_category, count(*) AS row_count FROM recent
GROUP BY charge_name, charge_category"""

ITEM_INSPECTION_SQL = with_ctes(CURRENT_CTE.rstrip() + """,
chosen AS (
    SELECT delivery_id, item_nr FROM charges GROUP BY delivery_id, item_nr
    ORDER BY count(*) DESC, delivery_id, item_nr LIMIT 1)""") + f"""
SELECT {', '.join(INSPECTION_COLUMNS)} FROM current_charges
WHERE (delivery_id, item_nr) IN (SELECT (delivery_id, item_nr) FROM chosen)"""

CHARGE_DOMAIN_CHECK_SQL = with_ctes(IN_SCOPE_CTE) + """
SELECT charge_name, count(*) AS row_count, coalesce(charge_name = 'BASE FREIGHT', false) AS allowed
FROM in_scope GROUP BY charge_name"""
