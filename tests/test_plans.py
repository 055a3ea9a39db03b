"""Physical plans: scans read only needed columns, filters reach the scan, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import re

from tiffin.jobs import assistant as assistant_jobs
from tiffin.jobs import orders as order_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_raw_revenue_reads_two_columns(spark, data_dir):
    df = order_jobs.revenue_by_raw_name(spark, f"{data_dir}/sf0.001")
    schemas = _read_schemas(_formatted(df))
    assert schemas == ["raw_restaurant_name:string,raw_amount:string"]


def test_lateness_report_skips_history_and_prunes(spark, data_dir):
    df = order_jobs.lateness_by_area(spark, f"{data_dir}/sf0.001")
    text = _formatted(df)
    assert "lead(" not in text
    assert "PushedFilters: [IsNotNull(raw_order_id), IsNotNull(raw_restaurant_name)]" in text


def test_clean_model_has_no_python_and_no_single_partition(spark, data_dir):
    df = order_jobs.clean_orders(spark, f"{data_dir}/sf0.001")
    text = _plan(df)
    assert "SinglePartition" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_reply_parsing_stays_in_the_jvm(spark, data_dir):
    df = assistant_jobs.extract_reply_sql(spark, f"{data_dir}/sf0.001")
    text = _plan(df)
    assert "Python" not in text
    assert "Exchange" not in text


def test_profile_is_one_aggregation_over_needed_columns(spark, data_dir):
    df = order_jobs.profile_raw_orders(spark, f"{data_dir}/sf0.001")
    text = _formatted(df)
    (schema,) = _read_schemas(text)
    assert set(schema.split(",")) == {
        "raw_order_id:string", "raw_order_date:string", "raw_area:string", "raw_amount:string"
    }


def test_area_report_reads_only_what_it_uses(spark, data_dir):
    text = _formatted(order_jobs.lateness_by_area(spark, f"{data_dir}/sf0.001"))
    loads = next(s for s in _read_schemas(text) if "raw_order_id" in s)
    assert not {"raw_customer", "raw_amount", "raw_order_date"} & {c.split(":")[0] for c in loads.split(",")}


def test_reorder_report_copies_only_keys_dates_and_month(spark, data_dir):
    text = _formatted(order_jobs.reorder_rate_by_month(spark, f"{data_dir}/sf0.001"))
    read = {c.split(":")[0] for s in _read_schemas(text) for c in s.split(",")}
    assert not {"area", "restaurant", "amount_inr", "delivery_minutes", "is_late"} & read
