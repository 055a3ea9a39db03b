"""Bucketed tables: equal results, and plans that leave the stored rows where they are."""

from __future__ import annotations

import pytest

from tests.conftest import as_bag
from tiffin.jobs import orders as order_jobs
from tiffin.sources import buckets


@pytest.fixture(scope="module")
def folder(spark, data_dir, scratch_dir):
    path = f"{scratch_dir}/order_buckets"
    order_jobs.store_order_buckets(spark, f"{data_dir}/odd", path)
    return path


def moved_columns(df) -> list[set[str]]:
    """Column names that each shuffle of a plan carries."""
    found = []
    plan = df._jdf.queryExecution().executedPlan()
    left = [plan.inputPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan]
    while left:
        node = left.pop()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            output = node.output()
            found.append({output.apply(i).name() for i in range(output.size())})
        children = node.children()
        left += [children.apply(i) for i in range(children.size())]
    return found


@pytest.fixture(params=[True, False])
def broadcasts(spark, request):
    """Once as it is, and once with joins as they are between large tables."""
    if request.param:
        yield
    else:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dedup_moves_no_rows(spark, data_dir, folder):
    found = order_jobs.dedup_order_loads(spark, "", folder)
    assert moved_columns(found) == []
    assert as_bag(found.collect()) == as_bag(order_jobs.dedup_order_loads(spark, f"{data_dir}/odd").collect())


def test_next_orders_move_only_days(spark, data_dir, folder, broadcasts):
    found = order_jobs.next_order_per_customer(spark, "", folder)
    assert all("order_id" not in columns for columns in moved_columns(found))
    assert as_bag(found.collect()) == as_bag(order_jobs.next_order_per_customer(spark, f"{data_dir}/odd").collect())


def test_another_session_finds_the_layout(spark, folder):
    path = f"{folder}/loads_by_id"
    rows = as_bag(buckets.open_buckets(spark, path).collect())
    spark.sql(f"DROP TABLE {buckets._name(path)}")  # the files stay
    again = order_jobs.dedup_order_loads(spark, "", folder)
    assert moved_columns(again) == []
    assert as_bag(buckets.open_buckets(spark, path).collect()) == rows
