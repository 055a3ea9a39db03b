"""Reruns change nothing: delivery merges, full rebuilds and restarted streams."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import as_bag
from tiffin.plans import rebuild
from tiffin.settings import RAW_LOAD_COLUMNS
from tiffin.sources import tables
from tiffin.streaming import common, counts, dedup


def test_rebuild_rerun_gives_the_same_outputs(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    root = f"{scratch_dir}/rebuild"
    args = (tables.order_loads(spark, base), tables.name_aliases(spark, base), tables.delivery_zones(spark, base))
    first = rebuild.rebuild(spark, *args, root).collect()
    report_a = as_bag(spark.read.parquet(f"{root}/reports/lateness_by_area").collect())
    second = rebuild.rebuild(spark, *args, root).collect()
    report_b = as_bag(spark.read.parquet(f"{root}/reports/lateness_by_area").collect())
    assert first == second and report_a == report_b
    assert first[0].rows_loaded == args[0].count()
    expected = {"orders_raw", "reports", "restaurant_master"} | ({"orders_clean"} if first[0].published else set())
    assert set(os.listdir(root)) == expected


def _load(i, oid, minutes, t):
    # Made-up raw order load.
    return (oid, "2026-01-01", "C1", "Old Mill", "Name", "10", minutes, f"f{i}.csv", t)


def test_streaming_dedup_survives_restarts(spark, scratch_dir):
    root = f"{scratch_dir}/stream_dedup"
    t0 = dt.datetime(2026, 1, 2, 2, 0)
    batches = [
        [_load(1, "A", "50", t0 + dt.timedelta(minutes=5)), _load(1, "A", "20", t0), _load(1, "B", "30", t0)],
        [_load(2, "A", "10", t0 + dt.timedelta(days=1)), _load(2, "C", "47", t0 + dt.timedelta(days=1))],
        [_load(3, None, "10", t0 + dt.timedelta(days=2)), _load(3, "C", "99", t0 + dt.timedelta(days=2))],
    ]
    schema = common.LOADS_SCHEMA
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/landing")
        stream = common.parquet_stream(spark, f"{root}/landing", schema)
        common.drain(dedup.start_dedup(stream, f"{root}/out", f"{root}/checkpoint"))
        common.drain(counts.start_area_counts(stream, f"{root}/counts", f"{root}/counts_checkpoint"))
    out = {r.raw_order_id: r.raw_delivery_time for r in spark.read.parquet(f"{root}/out").collect()}
    assert out == {"A": "20", "B": "30", "C": "47"}
    (row,) = spark.read.parquet(f"{root}/counts").collect()
    assert (row.area, row.loads, row.late_loads) == ("OLD MILL", 7, 3)
    assert list(RAW_LOAD_COLUMNS) == schema.names


def _dated(oid, day, minutes, area="Old Mill"):
    # Made-up raw order load for one order day.
    return (oid, day, "C1", area, "Name", "10", minutes, "f.csv", dt.datetime(2026, 1, 20))


def test_day_windows_drop_rows_behind_the_watermark(spark, scratch_dir):
    root = f"{scratch_dir}/stream_windows"
    batches = [
        [_dated("A", "2026-01-01", "50"), _dated("B", "2026-01-01", "20"), _dated("C", "2026-01-02", "30")],
        [_dated("D", "2026-01-10", "60")],
        # 2026-01-01 is now more than three days behind the latest order day.
        [_dated("E", "2026-01-01", "70"), _dated("F", "2026-01-10", "10")],
        [_dated("G", "2026-01-20", "10")],
    ]
    schema = common.LOADS_SCHEMA
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/landing")
        stream = common.parquet_stream(spark, f"{root}/landing", schema)
        common.drain(counts.start_day_window(stream, f"{root}/out", f"{root}/checkpoint", "3 days"))
    got = {(str(r.order_day), r.loads, r.late_loads, r.late_pct) for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {("2026-01-01", 2, 1, 50.0), ("2026-01-02", 1, 0, 0.0), ("2026-01-10", 2, 1, 50.0)}
