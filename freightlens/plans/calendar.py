"""Jobs that date charges by the stored fiscal calendar instead of trusting their labels.

The calendar lists every day with its fiscal year and quarter, and regions start
their quarters on different days. One region's calendar holds for all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import sum_or_zero
from freightlens.plans.base import IN_SCOPE_CTE, current, items, items_cte, with_ctes
from freightlens.sources.tables import load_charges, read_table

# The region whose calendar applies to every row.
CALENDAR_REGION = "AMR"
# Day in the quarter treated as current (relative quarter 0).
DEFAULT_AS_OF = date(2026, 8, 15)


def region_calendar(calendar: DataFrame, region: str = CALENDAR_REGION) -> DataFrame:
    """One row per day of a region: ``calendar_date``, ``fiscal_year`` and ``fiscal_quarter``.

    A day listed in several quarters belongs to the earliest.
    """
    quarter = F.min(F.struct("fiscal_year", "fiscal_quarter")).alias("q")
    return calendar.filter(F.col("region") == region).groupBy("calendar_date").agg(quarter).select("calendar_date", "q.*")


def period_labels() -> tuple[Column, Column]:
    """Year (``FY26``) and quarter (``Q3``) of a calendar row as text."""
    year = F.concat(F.lit("FY"), F.lpad((F.col("fiscal_year") % 100).cast("string"), 2, "0"))
    return year, F.concat(F.lit("Q"), F.col("fiscal_quarter").cast("string"))


def attach_calendar(df: DataFrame, calendar: DataFrame, date_col: str, as_of: date = DEFAULT_AS_OF,
                    region: str = CALENDAR_REGION) -> DataFrame:
    """Add the fiscal period that the calendar gives each row's date, and the relative quarter.

    Adds ``cal_fiscal_year`` (``FY26``), ``cal_fiscal_quarter`` (``Q3``),
    ``cal_fiscal_qtr_year`` (``Q3 FY26``) and ``relative_quarter``, counted from the
    quarter that the calendar gives ``as_of``. All are NULL for a date that the
    calendar lacks, the last one also if it lacks ``as_of``.
    """
    days = region_calendar(calendar, region)
    number = F.col("fiscal_year") * 4 + F.col("fiscal_quarter")
    now = days.filter(F.col("calendar_date") == F.lit(as_of)).select(number).scalar()
    year, quarter = period_labels()
    labelled = days.select(
        F.col("calendar_date").alias("_day"), year.alias("cal_fiscal_year"), quarter.alias("cal_fiscal_quarter"),
        F.concat(quarter, F.lit(" "), year).alias("cal_fiscal_qtr_year"),
        (number - now).cast("int").alias("relative_quarter"))
    return df.join(labelled, F.col(date_col) == F.col("_day"), "left").drop("_day")


def fiscal_calendar_attach(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Current charges with the fiscal period of their ship date and the relative quarter.

    Where the ship date is unknown, the day the delivery's first charge was loaded
    stands in for it, which late loads do not move. Stored labels are kept beside
    the calendar's for comparison.
    """
    first_loads = (load_charges(spark, source_dir).groupBy("delivery_id")
                   .agg(F.to_date(F.min("loaded_at")).alias("first_load")))
    shipped = read_table(spark, source_dir, "deliveries").select("delivery_id", "ship_date")
    dates = first_loads.join(shipped, "delivery_id", "left").select(
        "delivery_id", F.coalesce("ship_date", "first_load").alias("ship_date"))
    # Deliveries are dated before their charges join them, so the calendar meets each once.
    dated = attach_calendar(dates, read_table(spark, source_dir, "fiscal_calendar"), "ship_date", as_of)
    return current(spark, source_dir).join(dated, "delivery_id", "left").select(
        *config.CHARGE_KEY, "ship_date", "cal_fiscal_year", "cal_fiscal_quarter", "cal_fiscal_qtr_year",
        "relative_quarter", "fiscal_qtr_year", "rolling_quarter")


def quarter_cutoff_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, units and costs by the quarter they are booked in and the one they shipped in.

    Where the two differ, a quarter's cut-off took in cost of another one. The
    shipped quarter is NULL if the ship date is unknown or outside the calendar.
    """
    booked = items(spark, source_dir, ["fiscal_quarter", "units", "accrual_usd_total",
                                       "rated_usd_sg", "rated_usd_lh", "rated_usd_fl"])
    year, quarter = period_labels()
    days = region_calendar(read_table(spark, source_dir, "fiscal_calendar")).select(
        F.col("calendar_date").alias("ship_date"), F.concat(year, quarter).alias("shipped_quarter"))
    shipped = read_table(spark, source_dir, "deliveries").join(days, "ship_date").select("delivery_id", "shipped_quarter")
    rated = F.col("rated_usd_sg") + F.col("rated_usd_lh") + F.col("rated_usd_fl")
    return (booked.join(shipped, "delivery_id", "left")
            .groupBy(F.col("fiscal_quarter").alias("booked_quarter"), "shipped_quarter")
            .agg(F.count(F.lit(1)).alias("item_count"), sum_or_zero("units", "long").alias("units"),
                 sum_or_zero("accrual_usd_total").alias("accrual_usd"), sum_or_zero(rated).alias("rated_usd")))


QUARTER_CUTOFF_AUDIT_SQL = with_ctes(IN_SCOPE_CTE, items_cte(), """
days AS (
    SELECT calendar_date, min(fiscal_year * 10 + fiscal_quarter) AS q
    FROM fiscal_calendar WHERE region = 'AMR' GROUP BY calendar_date
)""") + """
SELECT fiscal_quarter AS booked_quarter,
       'FY' || right((q // 10)::VARCHAR, 2) || 'Q' || (q % 10)::VARCHAR AS shipped_quarter,
       count(*) AS item_count, coalesce(sum(units), 0) AS units,
       sum(accrual_usd_total)::DECIMAL(38,6) AS accrual_usd,
       sum(rated_usd_sg + rated_usd_lh + rated_usd_fl)::DECIMAL(38,6) AS rated_usd
FROM items LEFT JOIN deliveries USING (delivery_id) LEFT JOIN days ON calendar_date = ship_date
GROUP BY ALL"""
