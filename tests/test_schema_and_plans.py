"""Source schema drift, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.plans import charges as charge_jobs
from freightlens.plans import items as item_jobs
from freightlens.sources.schema_check import drift_rows, require_columns
from freightlens.sources.tables import read_table
from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_source_has_no_drift(spark):
    assert charge_jobs.charge_schema_check(spark, data_dir("sf0.01")).count() == 0


def test_drift_lists_missing_added_and_retyped(spark):
    src = read_table(spark, data_dir("sf0.001"), "charges")
    kept = [c for c in src.columns if c not in ("leg_count", "quantity")]
    drifted = src.select(*kept, F.col("quantity").cast("int").alias("QUANTITY"),
                         F.lit(1).alias("extra_col"))
    got = {r[0]: r[1:] for r in drift_rows(drifted.schema)}
    assert got == {"leg_count": ("missing", "int", None),
                   "quantity": ("type_changed", "bigint", "int"),
                   "extra_col": ("added", None, "int")}
    with pytest.raises(ValueError):
        require_columns(src.drop("loaded_at"))
    assert require_columns(src.drop("leg_count")) is not None


def test_item_scan_is_pruned_and_dedup_is_reduced_before_the_shuffle(spark):
    df = item_jobs.item_costs(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and "source_city" not in " ".join(read)
    assert "WindowGroupLimit" in plan


def test_as_of_bound_reaches_the_scan(spark):
    from freightlens.plans import history

    plan = plan_of(history.accrual_as_of(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("PushedFilters" in s and "loaded_at" in s.split("PushedFilters")[1] for s in scans)


def test_reports_read_a_materialised_current_table_with_partition_pruning(spark):
    from freightlens.plans.base import CURRENT_TABLE_SETTING
    from conftest import assert_same_rows, duck_connection

    written = charge_jobs.current_charges(spark, data_dir("sf0.01"))
    folder = written.inputFiles()[0].rsplit("/charges/", 1)[0]
    spark.conf.set(CURRENT_TABLE_SETTING, folder)
    try:
        df = item_jobs.item_costs(spark, data_dir("sf0.01"))
        plan = plan_of(df)
        assert "PartitionFilters" in plan and "rolling_quarter" in plan.split("PartitionFilters")[1]
        assert "Window" not in plan
        assert_same_rows(df, duck_connection(data_dir("sf0.01")), item_jobs.ITEM_COSTS_SQL)
    finally:
        spark.conf.unset(CURRENT_TABLE_SETTING)


def test_merging_by_item_shuffles_charges_once(spark):
    from conftest import spark_rows
    from freightlens.plans.base import BY_ITEM_SETTING

    two = item_jobs.item_costs(spark, data_dir("sf0.01"))
    spark.conf.set(BY_ITEM_SETTING, "true")
    try:
        one = item_jobs.item_costs(spark, data_dir("sf0.01"))
    finally:
        spark.conf.unset(BY_ITEM_SETTING)
    assert [plan_of(df).count("Exchange hashpartitioning") for df in (one, two)] == [1, 2]
    assert spark_rows(one) == spark_rows(two)


def test_readers_use_declared_schemas(spark):
    from freightlens.schemas import TABLE_SCHEMAS
    from freightlens.sources.tables import load_legacy, load_lookups

    for name, df in {**load_lookups(spark, data_dir("sf0.001")),
                     **load_legacy(spark, data_dir("sf0.001"))}.items():
        assert df.schema == TABLE_SCHEMAS[name]
        assert df.count() > 0


def test_scale_conf_sizes_partitions_by_input():
    from freightlens.session import scale_conf

    assert scale_conf(10 * 1024 ** 2)["spark.sql.shuffle.partitions"] == "8"
    assert scale_conf(100 * 1024 ** 3)["spark.sql.shuffle.partitions"] == "400"
    assert scale_conf(10 ** 18)["spark.sql.shuffle.partitions"] == "100000"
