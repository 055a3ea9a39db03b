"""Laws that hold whatever the data: totals reconcile and partitioning changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tiffin.functions.parsing import parse_amount
from tiffin.jobs import orders as order_jobs
from tiffin.sources import tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_resolved_orders_are_raw_rows_with_a_name(spark, odd):
    raw = tables.order_loads(spark, odd)
    golden = order_jobs.revenue_by_golden_name(spark, odd)
    named = raw.where(F.col("raw_restaurant_name").isNotNull()).count()
    assert golden.agg(F.sum("orders")).first()[0] == named
    by_raw = order_jobs.revenue_by_raw_name(spark, odd)
    assert by_raw.agg(F.sum("orders")).first()[0] == raw.count()


def test_reconciliation_matches_the_revenue_reports(spark, odd):
    rec = order_jobs.revenue_reconciliation(spark, odd).first()
    raw = tables.order_loads(spark, odd)
    unrounded = raw.agg(F.sum(parse_amount("raw_amount"))).first()[0]
    assert rec.raw_revenue == pytest.approx(unrounded)
    named = raw.where(F.col("raw_restaurant_name").isNotNull()).agg(F.sum(parse_amount("raw_amount"))).first()[0]
    assert rec.resolved_revenue == pytest.approx(named)
    clean = order_jobs.clean_orders(spark, odd)
    assert rec.clean_rows == clean.count()
    assert rec.clean_revenue == pytest.approx(clean.agg(F.sum("amount_inr")).first()[0])
