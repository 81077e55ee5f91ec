"""Streaming upsert: any batch split, restarts and replayed batches give the batch result."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightlens.operators.current import current_charges
from freightlens.plans.base import lookups
from freightlens.schemas import CHARGES_NAMES
from freightlens.sources.tables import load_charges
from freightlens.streaming import loads
from freightlens.streaming.current import streamed_charges, upsert_charges
from freightlens.streaming.totals import add_to_totals
from conftest import data_dir, spark_rows
from rows import charges, row


def split_by_load_time(spark, source, folder, parts):
    """Write ``source`` as ``parts`` files in load order, returning the file folders."""
    ranked = source.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p:02d}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, landing, upto):
    """Move the first ``upto`` files into the landing folder, as loads arriving."""
    for path in paths[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, os.path.basename(path) + f)):
                os.link(os.path.join(path, f), os.path.join(landing, os.path.basename(path) + f))


def test_restarted_stream_equals_batch_current_charges(spark):
    scratch = tempfile.mkdtemp(prefix="freightlens-stream-")
    source = load_charges(spark, data_dir("sf0.001"))
    paths = split_by_load_time(spark, source, os.path.join(scratch, "parts"), 5)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "job")
    stage(paths, landing, 2)
    upsert_charges(spark, landing, root, max_files_per_trigger=1)
    stage(paths, landing, 5)
    got = upsert_charges(spark, landing, root, max_files_per_trigger=1)
    want = current_charges(source).select(*CHARGES_NAMES)
    assert spark_rows(got) == spark_rows(want)


def test_replayed_batches_and_folding_change_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="freightlens-replay-"), "job")
    source = load_charges(spark, data_dir("sf0.001"))
    first, second = source.randomSplit([0.5, 0.5], seed=7)
    loads.keep_batch(first, root, 0)
    loads.keep_batch(second, root, 1)
    want = spark_rows(current_charges(source))
    assert spark_rows(streamed_charges(spark, root)) == want
    loads.keep_batch(second, root, 1)
    assert spark_rows(streamed_charges(spark, root)) == want
    loads.fold_batches(spark, root)
    assert loads.kept_charges(spark, root).count() < source.count()
    assert spark_rows(streamed_charges(spark, root)) == want
    newer = row(delivery_id="NEW", loaded_at=datetime(2027, 1, 1))
    loads.keep_batch(charges(spark, newer), root, 2)
    assert streamed_charges(spark, root).count() == sum(want.values()) + 1
    assert loads.kept_charges(spark, root, before=2).filter("delivery_id = 'NEW'").count() == 0


def totals_of(rows_):
    return {(r.fiscal_quarter, r.dest_region): (r.units, float(r.accrual_usd_total)) for r in rows_.collect()}


def test_loads_restate_totals_in_place(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="freightlens-restate-"), "job")
    later = datetime(2026, 8, 1)
    got = [totals_of(add_to_totals(charges(spark, *load), n, root)) for n, load in enumerate([
        [row(accrual_usd=None), row(delivery_id="D2", quantity=4, dest_region="PAC")],
        [row(accrual_usd=7, loaded_at=later)],                                      # a late accrual
        [row(accrual_usd=None)],                                                    # an old row again
        [row(delivery_id="D2", quantity=4, dest_region="EURO", loaded_at=later)],   # moves to another region
        [row(delete_flag="D", loaded_at=datetime(2026, 9, 1))],
    ])]
    first = {("FY26Q4", "AMR"): (3, 0.0), ("FY26Q4", "PAC"): (4, 0.0)}
    accrued = first | {("FY26Q4", "AMR"): (3, 7.0)}
    moved = {("FY26Q4", "AMR"): (3, 7.0), ("FY26Q4", "EURO"): (4, 0.0)}
    assert got == [first, accrued, accrued, moved, {("FY26Q4", "EURO"): (4, 0.0)}]


def test_reports_read_the_streamed_current_table(spark):
    from freightlens.plans.base import CURRENT_STREAM_SETTING
    from freightlens.plans.items import item_costs

    scratch = tempfile.mkdtemp(prefix="freightlens-streamed-")
    source = load_charges(spark, data_dir("sf0.001"))
    paths = split_by_load_time(spark, source, os.path.join(scratch, "parts"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    stage(paths, landing, 3)
    root = os.path.join(scratch, "job")
    upsert_charges(spark, landing, root, max_files_per_trigger=1)
    want = spark_rows(item_costs(spark, data_dir("sf0.001")))
    spark.conf.set(CURRENT_STREAM_SETTING, root)
    try:
        assert spark_rows(item_costs(spark, data_dir("sf0.001"))) == want
    finally:
        spark.conf.unset(CURRENT_STREAM_SETTING)
