"""Plans whose memory, disk and time must not run away on large tables."""

from __future__ import annotations

import re

from tiffin.jobs import io as io_jobs
from tiffin.jobs import orders as order_jobs
from tiffin.operators import history


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_read_stored_features(spark, data_dir):
    scored = order_jobs.predict_reorder(spark, f"{data_dir}/sf0.001")
    assert "Exchange" not in plan_of(scored)  # histories are not worked out again


def test_first_loads_are_not_sorted_before_they_move(spark, data_dir):
    plan = plan_of(order_jobs.dedup_order_loads(spark, f"{data_dir}/sf0.001"))
    assert "Sort" not in plan[plan.index("Exchange") :]


def test_restatement_compares_versions_without_moving_unchanged_orders(spark, data_dir):
    plan = plan_of(io_jobs.restate_reports_after_deliveries(spark, f"{data_dir}/sf0.001"))
    assert "Join" not in plan


def test_large_tables_get_more_partitions(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    jobs = order_jobs.clean_orders, order_jobs.dedup_order_loads, order_jobs.label_repeat_same_restaurant
    want = [sorted(map(str, job(spark, base).collect())) for job in jobs]
    monkeypatch.setattr(history, "_PART_BYTES", 1000)  # as if the tables were large
    got = [job(spark, base) for job in jobs]
    assert [sorted(map(str, df.collect())) for df in got] == want
    for df in got:
        parts = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_of(df))
        assert parts and min(map(int, parts)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_follow_up_revenue_sorts_large_tables_in_more_parts(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    want = {(r.area, r.late_orders) for r in order_jobs.revenue_lost_to_late_deliveries(spark, base).collect()}
    monkeypatch.setattr(history, "_PART_BYTES", 1000)  # as if the tables were large
    got = order_jobs.revenue_lost_to_late_deliveries(spark, base)
    assert {(r.area, r.late_orders) for r in got.collect()} == want
    parts = re.findall(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan_of(got))
    assert parts and min(map(int, parts)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
