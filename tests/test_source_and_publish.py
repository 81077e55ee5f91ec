"""Damaged sources stop jobs, and failed runs leave published results alone. All rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from freightlens.plans import base, charges as charge_jobs, migration, quality, release
from freightlens.sources import footers
from freightlens.sources.tables import load_charges
from freightlens.streaming.totals import stream_totals
from rows import charges, row


def test_many_files_are_checked_together(spark):
    folder = tempfile.mkdtemp(prefix="freightlens-test-")
    path = os.path.join(folder, "charges.parquet")
    charges(spark, *[row(delivery_id=f"D{n}") for n in range(300)]).repartition(300).write.parquet(path)
    files = spark.read.parquet(path).inputFiles()
    assert len(files) > 100 and footers.one_per_layout(spark, files) == [min(files)]
    assert load_charges(spark, folder).count() == 300
    # One file of another type and one without the column: the column is reported once.
    changed = charges(spark, row()).withColumn("quantity", F.lit(1))
    changed.coalesce(1).write.mode("append").parquet(path)
    changed.drop("quantity").withColumn("extra", F.lit(1)).coalesce(1).write.mode("append").parquet(path)
    found = [tuple(r) for r in charge_jobs.charge_schema_check(spark, folder).collect()]
    assert sorted(found) == [("extra", "added", None, "int"), ("quantity", "missing", "bigint", None)]
    with pytest.raises(ValueError, match="quantity"):
        load_charges(spark, folder)


def test_partition_columns_count_as_stored(spark):
    folder = tempfile.mkdtemp(prefix="freightlens-test-")
    charges(spark, row(), row(rolling_quarter=-1)).write.partitionBy("rolling_quarter").parquet(f"{folder}/charges.parquet")
    assert load_charges(spark, folder).count() == 2 and charge_jobs.charge_schema_check(spark, folder).count() == 0


def test_a_store_that_only_spark_opens_is_left_to_spark():
    assert footers.footer_layout("viewfs://cluster/part-0.parquet") == "viewfs://cluster/part-0.parquet"


def test_current_table_keeps_empty_directions_and_its_source(spark):
    folder = tempfile.mkdtemp(prefix="freightlens-test-")
    charges(spark, row(direction=""), row(delivery_id="D2", rolling_quarter=None)).write.parquet(f"{folder}/charges.parquet")
    table = charge_jobs.current_charges(spark, folder)
    assert {(r.direction, r.rolling_quarter) for r in table.collect()} == {("", 0), ("OB", None)}
    with pytest.raises(ValueError, match="not of"):
        base.read_current(spark, table.inputFiles()[0].rsplit("/charges/", 1)[0], data_dir("sf0.001"))


def test_current_table_has_few_files(spark):
    table = charge_jobs.current_charges(spark, data_dir("sf0.01"))
    assert len(table.inputFiles()) <= table.select("rolling_quarter").distinct().count()


def test_a_release_publishes_the_report_it_checked_without_a_copy(spark):
    release.report_release(spark, data_dir("sf0.001"), "released_once")
    files = spark.table("released_once").inputFiles()
    assert files and all("/release/run-" in file for file in files)


def test_charges_merged_for_one_release_are_shuffled_once(spark):
    source, before = data_dir("sf0.001"), spark_rows(base.current(spark, data_dir("sf0.001")))
    with base.merged_once(spark, source):
        merged = base.current(spark, source)
        assert not any("rolling_quarter=" in file for file in merged.inputFiles())
        assert spark_rows(merged) == before


def test_a_search_for_one_delivery_reads_few_rows(spark):
    spark.conf.set("parquet.page.row.count.limit", "100")
    try:
        table = charge_jobs.current_charges(spark, data_dir("sf0.01"))
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    some = table.select("delivery_id", "rolling_quarter").orderBy("delivery_id").first()
    found = table.filter(F.col("delivery_id") == some.delivery_id)
    assert found.count() > 0
    rows = found.select("delivery_id", "carrier")
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    read = sum(scans.apply(n).metrics().apply("numOutputRows").value() for n in range(scans.size()))
    assert 0 < read < table.count() / 10


def test_stream_accepts_a_batch_with_nothing_in_scope(spark):
    scratch = tempfile.mkdtemp(prefix="freightlens-test-")
    landing = os.path.join(scratch, "landing")
    charges(spark, row(direction="IB")).coalesce(1).write.parquet(landing)
    assert stream_totals(spark, landing, os.path.join(scratch, "job")).count() == 0
    charges(spark, row(delivery_id="D2", accrual_usd=5)).coalesce(1).write.mode("append").parquet(landing)
    got = stream_totals(spark, landing, os.path.join(scratch, "job")).collect()
    assert [(r.units, float(r.accrual_usd_total)) for r in got] == [(3, 5.0)]


def test_unmapped_countries_count_each_item_once(spark):
    folder = data_dir("sf0.01")
    known = [r.country for r in spark.read.parquet(f"{folder}/countries.parquet").select("country").distinct().collect()]
    items = base.classified(spark, folder).where(F.coalesce(~F.col("dest_country").isin(known), F.lit(True)))
    want = items.groupBy(F.coalesce("dest_country", F.lit("NULL")).alias("k")).agg(F.count("*"), F.sum("units"))
    got = quality.unmapped_lookup_keys(spark, folder).where("lookup = 'countries'").drop("lookup")
    assert spark_rows(got) == spark_rows(want)


def test_backfill_leaves_typed_items_as_they_are(spark):
    folder = data_dir("sf0.01")
    before = base.classified(spark, folder).select("delivery_id", "item_nr", "product_id", "deployment")
    after = migration.ship_point_type_backfill(spark, folder).where("fill_source = 'stored'")
    changed = after.join(before, ["delivery_id", "item_nr", "product_id"]).where(
        ~F.col("deployment").eqNullSafe(F.col("backfilled_deployment")))
    assert after.count() > 0 and changed.count() == 0
