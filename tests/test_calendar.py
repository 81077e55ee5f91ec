"""Dating charges by the stored fiscal calendar. All rows are made up."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from conftest import data_dir
from freightlens.plans.calendar import attach_calendar, fiscal_calendar_attach, quarter_cutoff_audit
from freightlens.schemas import TABLE_SCHEMAS
from rows import charges, row


def calendar_of(spark, *rows):
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS["fiscal_calendar"])


def test_uneven_quarters_come_from_the_calendar(spark):
    calendar = calendar_of(
        spark, ("AMR", date(2025, 9, 27), 2025, 4), ("AMR", date(2025, 9, 28), 2026, 1), ("AMR", date(2026, 1, 3), 2026, 1),
        ("AMR", date(2026, 1, 4), 2026, 2), ("AMR", date(2026, 1, 4), 2026, 3), ("EURO", date(2026, 1, 3), 2026, 2))
    days = spark.createDataFrame([(date(2025, 9, 27),), (date(2025, 9, 28),), (date(2026, 1, 3),), (date(2026, 1, 4),),
                                  (date(2026, 1, 5),), (None,)], "day date")
    got = {r.day: tuple(r)[1:] for r in attach_calendar(days, calendar, "day", as_of=date(2026, 1, 3)).collect()}
    assert got == {date(2025, 9, 27): ("FY25", "Q4", "Q4 FY25", -1), date(2025, 9, 28): ("FY26", "Q1", "Q1 FY26", 0),
                   date(2026, 1, 3): ("FY26", "Q1", "Q1 FY26", 0), date(2026, 1, 4): ("FY26", "Q2", "Q2 FY26", 1),
                   date(2026, 1, 5): (None,) * 4, None: (None,) * 4}
    outside = attach_calendar(days, calendar, "day", as_of=date(2030, 1, 1)).filter(F.col("cal_fiscal_year").isNotNull())
    assert outside.count() == 4 and outside.filter(F.col("relative_quarter").isNotNull()).count() == 0


def test_every_delivery_has_the_quarter_of_the_table(spark):
    folder = data_dir("sf0.01")
    listed = {r.calendar_date: (r.fiscal_year, r.fiscal_quarter) for r in
              spark.read.parquet(f"{folder}/fiscal_calendar.parquet").filter("region = 'AMR'").collect()}
    dated = fiscal_calendar_attach(spark, folder).select(
        "delivery_id", "ship_date", "cal_fiscal_qtr_year", "relative_quarter").distinct().collect()
    year, quarter = listed[date(2026, 8, 15)]
    for r in dated:
        y, q = listed.get(r.ship_date, (None, None))
        assert r.cal_fiscal_qtr_year == (y and f"Q{q} FY{y % 100}"), r
        assert r.relative_quarter == (y and (y - year) * 4 + q - quarter), r
    assert len({r.cal_fiscal_qtr_year for r in dated}) > 4


def test_late_loads_do_not_move_a_charge_to_a_later_quarter(spark):
    folder = tempfile.mkdtemp(prefix="freightlens-test-")
    charges(spark, row(loaded_at=datetime(2026, 6, 20)), row(loaded_at=datetime(2026, 8, 2), accrual_usd=1),
            row(delivery_id="D2")).write.parquet(f"{folder}/charges.parquet")
    spark.createDataFrame([("D2", date(2026, 1, 5))], TABLE_SCHEMAS["deliveries"]).write.parquet(f"{folder}/deliveries.parquet")
    calendar_of(spark, ("AMR", date(2026, 1, 5), 2026, 2)).write.parquet(f"{folder}/fiscal_calendar.parquet")
    got = {r.delivery_id: (r.ship_date, r.cal_fiscal_quarter) for r in fiscal_calendar_attach(spark, folder).collect()}
    assert got == {"D1": (date(2026, 6, 20), None), "D2": (date(2026, 1, 5), "Q2")}
