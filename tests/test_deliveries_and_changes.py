"""The nightly run over deliveries, and reports that compare versions, promises or months."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tiffin.jobs import io as io_jobs
from tiffin.jobs import orders as order_jobs
from tiffin.operators import assistant, master, reports
from tiffin import storage
from tiffin.plans import  nightly, restate
from tiffin.settings import LATE_LABEL, ON_TIME_LABEL
from tiffin.storage import read_batches, read_stored, stored_versions
from tiffin.streaming import deliveries
from tiffin.streaming.common import DROPS_SCHEMA, LOADS_SCHEMA, drain, parquet_stream

HEADER = "Order ID,Order Date,Customer,Area,Restaurant Name,Amount,Delivery Time"


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_coverage_matches_spellings_exactly(spark):
    # Made-up loads: only the exact spelling "Pho" is known.
    loads = spark.createDataFrame(
        [("f1", "Pho"), ("f1", "Pho"), ("f1", "pho"), ("f1", None), ("f2", "Pho "), ("f3", "Pho")],
        "source_file string, raw_restaurant_name string",
    )
    known = spark.createDataFrame([("Pho", "Pho"), (None, None)], "source_name string, golden_name string")
    assert _rows(master.coverage_by_file(loads, known)) == {("f1", 4, 2, 2), ("f2", 1, 0, 1), ("f3", 1, 1, 0)}


def test_master_changes(spark):
    # Made-up spellings: one stays, one is remapped, one goes, one comes.
    loads = spark.createDataFrame([("a",), ("a",), ("b",), ("N ",), (None,)], "raw_restaurant_name string")
    aliases = spark.createDataFrame([("b", "Bee")], "alias_key string, golden_name string")
    old = spark.createDataFrame(
        [("a", "a"), ("b", "b"), ("gone", "Gone"), (None, None)], "source_name string, golden_name string"
    )
    assert _rows(master.master_changes(old, master.counted_master(loads, aliases))) == {
        ("a", "a", "a", "unchanged", 2),
        ("b", "b", "Bee", "remapped", 1),
        ("gone", "Gone", None, "removed", 0),
        ("N ", None, "N", "added", 1),
    }


def test_refreshing_twice_changes_nothing(spark, data_dir, scratch_dir):
    base, table = f"{data_dir}/sf0.001", f"{scratch_dir}/refreshed"
    order_jobs.build_restaurant_master(spark, f"{data_dir}/odd", table)
    order_jobs.refresh_restaurant_master(spark, base, table)
    again = order_jobs.refresh_restaurant_master(spark, base, table)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert again.count() == read_stored(spark, table).count()


def test_lateness_against_promise(spark):
    # Made-up orders: kept on the minute, missed though under 45, no promise, unknown minutes.
    clean = spark.createDataFrame(
        [("1", "A", 40, 0, 1), ("2", "A", 41, 0, 0), ("3", "A", 50, 1, None), ("4", "A", None, 0, 1), ("5", None, 30, 0, None)],
        "order_id string, area string, delivery_minutes int, is_late int, reordered_within_30_days int",
    )
    promises = spark.createDataFrame(
        [("1", 40), ("2", 40), ("4", 30), ("5", 35), ("9", 30)], "order_id string, promised_minutes int"
    )
    assert _rows(reports.lateness_against_promise(clean, promises)) == {
        ("A", "kept", 1, 0, 0.0, 100.0),
        ("A", "missed", 1, 0, 1.0, 0.0),
        ("A", "unknown", 2, 1, None, 100.0),
        (None, "kept", 1, 0, -5.0, None),
    }


def test_change_effects_against_plain_python(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["2026-01", "2026-02", "2026-03", None]), rng.choice(["A", "B", None]), rng.randint(0, 1), rng.choice([0, 1, 1, None]))
        for _ in range(300)
    ]
    rows += [("2026-01", "only first", 0, 1), ("2026-03", "only last", 1, 0)]
    clean = spark.createDataFrame(rows, "order_month string, area string, is_late int, reordered_within_30_days int")

    total, cells = Counter(), defaultdict(list)
    for month, area, late, label in rows:
        if month and label is not None:
            total[month] += 1
            cells[month, area, LATE_LABEL if late else ON_TIME_LABEL].append(label)
    mean = lambda values: sum(values) / len(values)
    whole = {m: mean([x for (n, *_), v in cells.items() if n == m for x in v]) for m in total}
    expected = {}
    for month in ("2026-02", "2026-03"):
        for group in {k[1:] for k in cells if k[0] in ("2026-01", month)}:
            now, then = cells.get((month, *group), []), cells.get(("2026-01", *group), [])
            s, s0 = len(now) / total[month], len(then) / total["2026-01"]
            r, r0 = mean(now or then), mean(then or now)
            middle = (whole[month] + whole["2026-01"]) / 2
            expected[month, *group] = (len(now), 100 * (s - s0) * ((r + r0) / 2 - middle), 100 * (r - r0) * (s + s0) / 2)

    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.reorder_change_effects(clean).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)
    change = sum(share + rate for (month, *_), (_, share, rate) in got.items() if month == "2026-03")
    assert change == pytest.approx(100 * (whole["2026-03"] - whole["2026-01"]))


def test_change_effects_without_labelled_orders(spark):
    none = spark.createDataFrame([], "order_month string, area string, is_late int, reordered_within_30_days int")
    assert reports.reorder_change_effects(none).collect() == []


def test_restated_months(spark):
    def version(rows):
        return spark.createDataFrame(
            [(i, i, None, month, "C", "A", "R", amount, 20, 0, label) for i, month, amount, label in rows],
            "_raw_id string, order_id string, order_date date, order_month string, customer_id string, area string,"
            "restaurant string, amount_inr double, delivery_minutes int, is_late int, reordered_within_30_days int",
        )

    # Made-up orders: a stays, b gets another price, c moves to March, d goes, e comes undated, f is relabelled.
    before = version([("a", "2026-01", 1.0, 0), ("b", "2026-01", None, 0), ("c", "2026-01", 1.0, 1), ("d", "2026-02", 1.0, None), ("f", "2026-01", 1.0, 0)])
    after = version([("a", "2026-01", 1.0, 0), ("b", "2026-01", 2.0, 0), ("c", "2026-03", 1.0, 1), ("e", None, 1.0, None), ("f", "2026-01", 1.0, 1)])
    assert _rows(restate.restated_months(before, after)) == {
        ("2026-01", 4, 3, 0, 1, 1, 1, 25.0, 33.3),
        ("2026-02", 1, 0, 0, 1, 0, 0, None, None),
        ("2026-03", 0, 1, 1, 0, 0, 0, None, 100.0),
        (None, 0, 1, 1, 0, 0, 0, None, None),
    }


def test_restatement_starts_from_the_clean_model(spark, data_dir):
    base = f"{data_dir}/odd"
    months = io_jobs.restate_reports_after_deliveries(spark, base).collect()
    assert sum(r.orders_before for r in months) == order_jobs.clean_orders(spark, base).count()
    assert all(r.orders_after == r.orders_before + r.added - r.removed for r in months)


def test_published_reports_equal_the_single_reports(spark, data_dir, scratch_dir):
    path = f"{scratch_dir}/published_model"
    order_jobs.clean_orders(spark, f"{data_dir}/odd").write.parquet(path)
    model = spark.read.parquet(path)
    # The other folder's raw tables must not matter once a model is named.
    got = io_jobs.reports_from_published_model(spark, f"{data_dir}/sf0.001", path)

    def part(name, *columns):
        return as_bag(got.where(got.report == name).select(*columns).collect())

    assert part("reorder_rate_by_month", "group_value", "pct") == as_bag(reports.reorder_rate_by_month(model).collect())
    assert part("reorder_rate_by_lateness", "group_value", "orders", "pct") == as_bag(
        reports.reorder_rate_by_lateness(model).collect()
    )
    assert part("lateness_by_area", "group_value", "avg_delivery_min", "pct") == as_bag(
        reports.lateness_by_area(model).collect()
    )


def test_rehearsed_needs_enough_tries_that_all_ran(spark):
    # Made-up answers.
    rows = [("Top areas?", "m", "ok"), ("top  areas", "m", "ok"), ("Top areas", "n", "ok"), ("Sales", "m", "ok"), ("sales", "m", "no_sql")]
    answered = spark.createDataFrame(rows, "question string, model string, status string")
    got = {(r.question_norm, r.model): (r.tries, r.runs, r.keep) for r in assistant.rehearsed(answered, 2).collect()}
    assert got == {("top areas", "m"): (2, 2, True), ("top areas", "n"): (1, 1, False), ("sales", "m"): (2, 1, False)}


def _line(order_id, amount=100):
    return f"{order_id},2026-01-01,C1,Old Mill,Name,{amount},20"


def _files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names)


def test_nights_without_news_write_nothing(spark, data_dir, scratch_dir):
    base, root = f"{data_dir}/sf0.001", f"{scratch_dir}/quiet_nights"
    first = as_bag(io_jobs.process_order_deliveries(spark, base, root).collect())
    before = _files(root)
    assert as_bag(io_jobs.process_order_deliveries(spark, base, root).collect()) == first
    assert _files(root) == before


def test_a_model_that_is_read_stays(spark, scratch_dir):
    folder = f"{storage.add_batch({'orders': spark.range(5)}, f'{scratch_dir}/read_table')}/orders"
    with storage.reading(spark, folder) as rows:
        assert not storage.remove_made(spark, folder)
        assert rows.count() == 5
    assert storage.remove_made(spark, folder) and not os.path.exists(folder)
    assert not storage.remove_made(spark, folder)


def test_keeping_versions_twice_changes_nothing(spark, data_dir, scratch_dir):
    runs = [as_bag(io_jobs.keep_order_versions(spark, f"{data_dir}/odd", f"{scratch_dir}/versions").collect()) for _ in range(2)]
    assert runs[0] == runs[1]


def test_stream_loads_each_name_once_across_restarts(spark, scratch_dir):
    root = f"{scratch_dir}/delivery_stream"
    at = lambda day: dt.datetime(2026, 7, day)
    # Made-up deliveries: x.csv comes twice at first and once more later; the last round brings nothing new.
    rounds = [
        [(2, "x.csv", at(2), f"{HEADER}\n{_line('B')}\nshort"), (1, "x.csv", at(3), f"{HEADER}\n{_line('C')}")],
        [(3, "x.csv", at(4), f"{HEADER}\n{_line('D')}"), (4, "y.csv", at(4), f"{HEADER}\n{_line('E')}")],
        [(5, "y.csv", at(5), f"{HEADER}\n{_line('F')}")],
    ]
    for arrived in rounds:
        spark.createDataFrame(arrived, DROPS_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        stream = parquet_stream(spark, f"{root}/landing", DROPS_SCHEMA)
        drain(deliveries.start_loading(stream, f"{root}/out", f"{root}/bad", f"{root}/checkpoint"))
    assert {(r.drop_id, r.raw_order_id) for r in spark.read.parquet(f"{root}/out").collect()} == {(2, "B"), (4, "E")}
    assert [r.line for r in spark.read.parquet(f"{root}/bad").collect()] == ["short"]
