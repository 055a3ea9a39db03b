"""Rolling retention, revenue lost to lateness and dashboard panels, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tiffin.functions.text import sql_shape
from tiffin.jobs import orders as order_jobs
from tiffin.operators import assistant, customers


def test_rolling_retention_counts_sets_of_customers(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(rng.choice([rng.randint(0, 150), rng.randint(60, 75)]))
    rows = [(rng.choice(["A", "B", None]), rng.choice([*"abcdefghij", None]), rng.choice([day(), day(), None])) for _ in range(250)]
    facts = spark.createDataFrame(rows, "area string, customer_id string, order_date date")
    seen = defaultdict(set)
    for area, customer, date in rows:
        if customer and date:
            seen[area].add((customer, date))

    def active(area, last):
        return {c for c, d in seen[area] if 0 <= (last - d).days < 30}

    want = set()
    for area, pairs in seen.items():
        for date in {d for _, d in pairs}:
            now, before = active(area, date), active(area, date - dt.timedelta(30))
            want.add((area, date, len(now), len(before), len(now & before)))
    assert {tuple(r) for r in customers.rolling_retention(facts).collect()} == want


def test_lost_revenue(spark, data_dir):
    columns = ["order_id", "order_date", "customer_id", "area", "amount_inr", "is_late"]
    rows = order_jobs.order_facts(spark, f"{data_dir}/odd", keep_raw_id=True, columns=columns).collect()
    histories = defaultdict(list)
    for r in rows:
        if r.order_date and r.customer_id and r.customer_id != "GUEST":
            histories[r.customer_id].append(r)
    after = defaultdict(lambda: ([], []))
    for history in histories.values():
        history.sort(key=lambda r: (r.order_date, r.order_id, r._raw_id))
        for r, following in zip(history, [*history[1:], None]):
            soon = following and (following.order_date - r.order_date).days <= 30
            if r.order_date <= dt.date(2026, 5, 31):
                after[r.area][r.is_late].append((soon and following.amount_inr) or 0)
    mean = lambda x: sum(x) / len(x) if x else None
    got = order_jobs.revenue_lost_to_late_deliveries(spark, f"{data_dir}/odd").collect()
    assert {r.area for r in got} == after.keys()
    for r in got:
        on_time, late = after[r.area]
        lost = len(late) * (mean(on_time) - mean(late)) if late and on_time else (None if late else 0)
        assert (r.late_orders, r.after_late_inr, r.after_on_time_inr, r.lost_revenue_inr) == (
            len(late), pytest.approx(mean(late)), pytest.approx(mean(on_time)), pytest.approx(lost),
        )


def test_query_shapes(spark):
    # Made-up queries.
    shapes = {
        "SELECT  a\n FROM t WHERE b = 'It''s; \\' 5' LIMIT 10 ; ": "select a from t where b = ? limit ?",
        'SELECT 1.5e3, .5, x1, `Col 2` FROM t2 WHERE c = "X" AND d > -3': "select ?, ?, x1, `col 2` from t2 where c = ? and d > -?",
        "SELECT t.a1 + 2 FROM t": "select t.a1 + ? from t",
        "": "",
    }
    rows = spark.createDataFrame([(s,) for s in shapes], "sql string")
    assert {r.sql: r.shape for r in rows.select("sql", sql_shape("sql").alias("shape")).collect()} == shapes


def test_panels_cover_requests(spark):
    # Made-up answers: two shapes ran, one request failed.
    rows = [("Top?", "SELECT 1", True, 5, 1), ("top", "select 2", True, 1, 1), ("x", "SELECT a", True, 1, 0), ("y", "SELECT 3", False, 9, 9)]
    answered = spark.createDataFrame(rows, "question string, sql string, ran boolean, tokens_in long, tokens_out long")
    assert [tuple(r) for r in assistant.query_panels(answered).orderBy("panel").collect()] == [
        (1, "select ?", 2, 1, 8, 50.0), (2, "select a", 1, 1, 1, 75.0),
    ]
