"""Jobs that keep tables: what a second run on the same target leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tiffin.jobs import io as io_jobs
from tiffin.jobs import orders as order_jobs
from tiffin.sources import tables
from tiffin.storage import add_batch, read_batches, read_stored, replace_stored
from tiffin.streaming.common import DROPS_SCHEMA, LOADS_SCHEMA


def test_replaced_table_holds_the_last_content_and_spares_readers(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    first = replace_stored(spark.range(3), table)
    replace_stored(spark.range(5), table)
    assert read_stored(spark, table).count() == 5
    assert first.count() == 3


def test_a_failed_write_leaves_the_old_content(spark, scratch_dir):
    table = f"{scratch_dir}/kept"
    replace_stored(spark.range(3), table)
    with pytest.raises(Exception, match="broken on purpose"):
        replace_stored(spark.range(5).select(F.raise_error(F.lit("broken on purpose")).cast("long").alias("id")), table)
    assert read_stored(spark, table).count() == 3


def test_master_is_replaced(spark, data_dir, scratch_dir):
    table = f"{scratch_dir}/master"
    order_jobs.build_restaurant_master(spark, f"{data_dir}/sf0.001", table)
    listed = order_jobs.build_restaurant_master(spark, f"{data_dir}/odd", table)
    assert as_bag(read_stored(spark, table).collect()) == as_bag(listed.collect())


def test_quarantine_keeps_passing_rows(spark, data_dir, scratch_dir):
    base, target = f"{data_dir}/odd", f"{scratch_dir}/quarantine"
    for _ in range(2):
        failed = order_jobs.quarantine_raw_orders(spark, base, target)
    passed = read_stored(spark, f"{target}/passed")
    assert as_bag(failed.collect()) == as_bag(read_stored(spark, f"{target}/failed").collect())
    assert passed.where("raw_order_id is null or raw_restaurant_name is null or raw_order_date is null").isEmpty()
    # Each failing row fails one check or more.
    missing = tables.order_loads(spark, base).count() - passed.count()
    assert 0 < missing <= failed.count()


def test_deliveries_are_added_and_counted(spark, data_dir, scratch_dir):
    target = f"{scratch_dir}/deliveries"
    for _ in range(2):
        loaded = io_jobs.load_order_drops(spark, f"{data_dir}/odd", target).count()
    assert read_batches(spark, target, "orders_raw").count() == 2 * loaded
    assert [r.rows_loaded for r in read_batches(spark, target, "loads").collect()] == [loaded, loaded]


def test_a_part_may_be_worked_out_from_parts_written_before(spark, scratch_dir):
    counted = {"rows": spark.range(7), "count": lambda version: spark.read.parquet(f"{version}/rows").groupBy().count()}
    version = add_batch(counted, f"{scratch_dir}/counted")
    assert spark.read.parquet(f"{version}/count").first()[0] == 7
