"""Jobs without reference SQL, checked against plain-Python computations."""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tiffin.jobs import assistant as assistant_jobs
from tiffin.jobs import io as io_jobs
from tiffin.jobs import orders as order_jobs
from tiffin.operators import profile
from tiffin.settings import CSV_HEADER, RAW_LOAD_COLUMNS, RAW_TEXT_COLUMNS


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_sample_is_exact_size_and_independent_of_partitioning(spark, odd):
    raw = spark.read.parquet(f"{odd}/order_loads.parquet").select(*RAW_LOAD_COLUMNS)
    a = as_bag(profile.sample_rows(raw, 10, 7).collect())
    b = as_bag(profile.sample_rows(raw.repartition(13), 10, 7).collect())
    c = as_bag(profile.sample_rows(raw.coalesce(1), 10, 7).collect())
    other = as_bag(profile.sample_rows(raw, 10, 8).collect())
    assert len(a) == 10 and a == b == c and a != other
    population = Counter(as_bag(raw.collect()))
    assert all(population[row] >= n for row, n in Counter(a).items())
    few = raw.limit(4)
    assert len(profile.sample_rows(few, 10, 7).collect()) == 4


def _norm_question(q):
    q = re.sub(r"\s+", " ", q.lower().strip())
    return re.sub(r"[?.! ]+$", "", q)


def test_cost_projection_is_mean_of_request_costs(spark, odd):
    costs = assistant_jobs.token_cost(spark, odd)
    reqs = spark.read.parquet(f"{odd}/model_requests.parquet").select("request_id", "model")
    mean = {
        (r.model, r.plan): (r.n, r.c)
        for r in costs.join(reqs, "request_id").groupBy("model", "plan").agg(
            F.count(F.lit(1)).alias("n"), F.avg("cost_usd").alias("c")
        ).collect()
    }
    proj = assistant_jobs.cost_projection(spark, odd).collect()
    assert len(proj) == len(mean)
    for r in proj:
        n, c = mean[(r.model, r.plan)]
        assert r.questions == n
        if c is None:
            assert r.cost_per_question_usd is None and r.yearly_usd is None
        else:
            assert r.cost_per_question_usd == pytest.approx(c, rel=1e-9)
            assert r.daily_usd == pytest.approx(c * 50_000, rel=1e-9)
            assert r.yearly_usd == pytest.approx(c * 50_000 * 365, rel=1e-9)


def _python_files(drops):
    out = {}
    for r in drops:
        text = r.content[1:] if r.content.startswith("﻿") else r.content
        parts = [p[:-1] if p.endswith("\r") else p for p in text.split("\n")]
        if parts and parts[-1] == "":
            parts = parts[:-1]
        header = next(csv.reader([parts[0]]))
        lines = parts[1:]
        bad = sum(1 for line in lines if line.count('"') % 2 or len(next(csv.reader([line]))) != len(header))
        out[r.drop_id] = (header, lines, bad)
    return out


def test_header_validation_matches_python_csv(spark, odd):
    drops = spark.read.parquet(f"{odd}/order_drops.parquet").collect()
    files = _python_files(drops)
    got = {r.drop_id: r for r in io_jobs.validate_drop_headers(spark, odd).collect()}
    assert set(got) == set(files)
    for drop_id, (header, lines, bad) in files.items():
        r = got[drop_id]
        ok = all(header.count(n) == 1 for n in CSV_HEADER)
        assert r.header_ok == ok
        assert r.reordered == (ok and [h for h in header if h in CSV_HEADER] != list(CSV_HEADER))
        assert r.extra_columns == sum(1 for h in header if h not in CSV_HEADER)
        assert (r.data_lines, r.bad_lines) == (len(lines), bad)


def test_csv_round_trip_job_returns_the_stored_rows(spark, odd):
    back = io_jobs.csv_round_trip(spark, odd)
    raw = spark.read.parquet(f"{odd}/order_loads.parquet").select(*RAW_TEXT_COLUMNS)
    assert as_bag(back.collect()) == as_bag(raw.collect())


def test_forecast_matches_least_squares(spark, odd):
    # The forecast's own columns: of loads that tie on time and file, the columns read decide which is kept.
    used = ["area", "order_month", "order_date", "delivery_minutes"]
    facts = order_jobs.order_facts(spark, odd, columns=used).where(
        "area IS NOT NULL AND order_date IS NOT NULL AND delivery_minutes IS NOT NULL"
    )
    monthly = defaultdict(dict)
    for r in facts.groupBy("area", "order_month").agg(F.avg("delivery_minutes").alias("m")).collect():
        y, mth = map(int, r.order_month.split("-"))
        monthly[r.area][(y - 2025) * 12 + (mth - 7)] = r.m
    got = {r.area: r for r in order_jobs.forecast_area_delivery_minutes(spark, odd).collect()}
    want_areas = {a for a, pts in monthly.items() if len(pts) >= 2}
    assert set(got) == want_areas
    for area in want_areas:
        xs = np.array(sorted(monthly[area]), dtype=float)
        ys = np.array([monthly[area][int(x)] for x in xs])
        b, a = np.polyfit(xs, ys, 1)
        assert got[area].months == len(xs)
        assert got[area].slope_min_per_month == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[area].forecast_2026_07 == pytest.approx(a + 12 * b, rel=1e-6)


def test_answered_log_costs_match_token_cost(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    answered = io_jobs.answer_logged_questions(spark, base).collect()
    costs = {(r.request_id, r.plan): r.cost_usd for r in assistant_jobs.token_cost(spark, base).collect()}
    reqs = spark.read.parquet(f"{base}/model_requests.parquet").count()
    assert len(answered) == reqs
    for r in answered:
        assert (r.result_rows is not None) == r.ran == (r.error is None)
        for plan, cost in r.costs_usd.items():
            want = costs[(r.request_id, plan)]
            assert (cost is None and want is None) or cost == pytest.approx(want)
