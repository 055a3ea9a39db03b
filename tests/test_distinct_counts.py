"""Distinct counts from stored bitmaps, against counts over the rows themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import as_bag
from tiffin.jobs import io as io_jobs
from tiffin.plans import distinct_counts as D
from tiffin.sources import tables
from tiffin.storage import read_batches, stored_versions


def test_files_added_in_steps_count_like_all_rows(spark, data_dir, scratch_dir):
    loads, table = tables.order_loads(spark, f"{data_dir}/odd"), f"{scratch_dir}/bitmaps"
    for until in ("orders_2025-09", "orders_2026-02", "orders_9"):
        fresh = D.new_files(loads.where(F.col("source_file") < until), table)
        assert not fresh.isEmpty()
        D.add_files(fresh, table)
    assert D.new_files(loads, table).isEmpty()
    numbers = read_batches(spark, table, "numbers")
    assert numbers.count() == numbers.select("number").distinct().count()
    bitmaps = read_batches(spark, table, "bitmaps")
    for groups in ([], ["source_file"]):
        want = loads.groupBy(*groups).agg(*(F.count_distinct(c).alias(c) for c in D.COLUMNS))
        want = want.unpivot(groups, list(D.COLUMNS), "column", "n").where("n > 0")
        assert as_bag(D.distinct_counts(bitmaps, *groups).collect()) == as_bag(want.collect())


def test_a_second_run_reads_no_file_again(spark, data_dir, scratch_dir):
    base, table = f"{data_dir}/sf0.001", f"{scratch_dir}/monthly_bitmaps"
    first = as_bag(io_jobs.distinct_values_by_load_month(spark, base, table).collect())
    assert as_bag(io_jobs.distinct_values_by_load_month(spark, base, table).collect()) == first
    assert len(stored_versions(spark, table)) == 1
