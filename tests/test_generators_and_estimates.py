"""Dirty-data generators, spelling clusters, approximate statistics and the reorder model."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tiffin.functions.parsing import parse_amount, parse_date
from tiffin.jobs import orders as order_jobs
from tiffin.jobs import synth as synth_jobs


def _h(salt, key):
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) % 1000


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_corrupted_texts_read_back_to_the_clean_values(spark, small):
    orders = spark.read.parquet(f"{small}/orders.parquet")
    out = synth_jobs.corrupt_columns(spark, small)
    back = out.join(orders, "o_orderkey").select(
        "o_orderkey",
        "amount_text",
        (parse_date("order_date_text") == F.to_date("o_orderdate")).alias("date_ok"),
        (parse_amount("amount_text") == F.floor(F.col("o_totalprice") / 1000) + 80).alias("amount_ok"),
    ).collect()
    assert len(back) == orders.count()
    for r in back:
        assert r.date_ok
        assert r.amount_ok or (r.amount_text is None and _h("amount", r.o_orderkey) < 20)


def test_weighted_labels_follow_the_bands(spark, small):
    rows = synth_jobs.assign_weighted(spark, small).collect()
    bands = [(82, "Nina's Diner"), (144, "NINAS DINER"), (202, "Nina's Diner - Central"), (240, "ninas diner "),
             (390, "Harbor Grill"), (520, "Rice & Co"), (620, "Corner Cafe"), (720, "Snack Stop"),
             (830, "Stone Oven"), (920, "Spice Route"), (1000, "Leaf Bar")]
    for r in rows:
        h = _h("name", r.o_orderkey)
        assert r.restaurant_name == next(label for bound, label in bands if h < bound)


def test_injected_duplicates_collapse_to_the_input(spark, small):
    orders = spark.read.parquet(f"{small}/orders.parquet")
    doubled = synth_jobs.inject_duplicates(spark, small)
    assert as_bag(doubled.distinct().collect()) == as_bag(orders.collect())
    expected = sum(2 if _h("dup", r.o_orderkey) < 20 else 1 for r in orders.select("o_orderkey").collect())
    assert doubled.count() == expected


def test_sequence_ids_number_the_whole_table_in_date_order(spark, small):
    orders = spark.read.parquet(f"{small}/orders.parquet").select("o_orderkey", "o_orderdate").collect()
    want = {
        k: f"ORD-{i:05d}"
        for i, (k, _) in enumerate(sorted(((r.o_orderkey, r.o_orderdate) for r in orders), key=lambda t: (t[1], t[0])), 1)
    }
    got = {r.o_orderkey: r.order_id for r in synth_jobs.assign_sequence_ids(spark, small).collect()}
    assert got == want


def test_dirty_orders_clean_up(spark, small):
    dirty = synth_jobs.make_dirty_orders(spark, small)
    n = spark.read.parquet(f"{small}/orders.parquet").count()
    assert n <= dirty.count() <= int(n * 1.05)
    parsed = dirty.select(parse_date("raw_order_date").alias("d")).where("d IS NULL").count()
    assert parsed == 0


def _brute_clusters(names):
    import re
    import unicodedata

    def key(s):
        s = s.lower()
        s = "".join(ch for ch in s if ch.isalnum() or ch.isspace() or unicodedata.category(ch).startswith("Z"))
        return re.sub(r"\s+", " ", s).strip()

    keys = {n: key(n) for n in names}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in names:
        for b in names:
            ka, kb = keys[a], keys[b]
            if ka == kb or (ka and kb.startswith(ka + " ")):
                parent[find(a)] = find(b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_spelling_clusters_match_a_pairwise_union(spark, data_dir):
    base = f"{data_dir}/odd"
    names = [r[0] for r in spark.read.parquet(f"{base}/order_loads.parquet").select("raw_restaurant_name").distinct().collect() if r[0] is not None]
    # Made-up extra spellings to exercise prefixes, punctuation and chains.
    extra = ["Mira", "mira's kitchen - central - east", "Café", "Cafe", "A.B", "ab", "ab x", "\tab  x y"]
    rows = spark.createDataFrame([(n,) for n in names + extra], "raw_restaurant_name string")
    from tiffin.operators.spellings import cluster_spellings

    got = {r.restaurant_name: (r.cluster_name, r.cluster_size) for r in cluster_spellings(rows).collect()}
    assert got == _brute_clusters(names + extra)


def test_approximate_quantiles_within_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r.area: r for r in order_jobs.approx_delivery_quantiles_by_area(spark, base).collect()}
    vals = {}
    for r in order_jobs.clean_model(spark, base).select("area", "delivery_minutes").collect():
        if r.delivery_minutes is not None:
            vals.setdefault(r.area, []).append(r.delivery_minutes)
    for area, row in approx.items():
        xs = sorted(vals.get(area, []))
        n = len(xs)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            if n == 0:
                assert v is None
                continue
            assert v in xs
            below = sum(1 for x in xs if x < v)
            at_most = sum(1 for x in xs if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_approximate_distinct_customers(spark, data_dir):
    for folder in ("odd", "sf0.01"):
        base = f"{data_dir}/{folder}"
        approx = {r.order_month: r for r in order_jobs.approx_distinct_customers_by_month(spark, base).collect()}
        exact = {
            r.order_month: (r.n, r.c)
            for r in order_jobs.clean_model(spark, base).groupBy("order_month").agg(
                F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")
            ).collect()
        }
        assert set(approx) == set(exact)
        for m, (n, c) in exact.items():
            assert approx[m].orders == n
            if c < 100:
                assert approx[m].customers_approx == c
            else:
                assert abs(approx[m].customers_approx - c) <= 0.02 * c


def test_frequent_names_bounds(spark, data_dir):
    base = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{base}/order_loads.parquet")
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("raw_restaurant_name").count().collect() if r[0] is not None}
    got = {r.restaurant_name: r.rows_approx for r in order_jobs.approx_frequent_restaurant_names(spark, base).collect()}
    for name, c in exact.items():
        if c >= 0.05 * n:
            assert name in got
        if c < 0.04 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.005 * n


def test_reorder_model_beats_chance_on_later_months(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pred = order_jobs.predict_reorder(spark, base)
    clean = order_jobs.clean_model(spark, base)
    truth = clean.where(F.col("order_date").between(F.lit(dt.date(2026, 3, 1)), F.lit(dt.date(2026, 5, 31)))).where(
        F.col("reordered_within_30_days").isNotNull()
    )
    assert pred.count() == truth.count()
    joined = pred.join(
        truth.select("order_id", "customer_id", "order_date", F.col("reordered_within_30_days").cast("double").alias("label")),
        ["order_id", "customer_id", "order_date"],
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_reorder", labelCol="label").evaluate(joined)
    assert auc >= 0.6
    assert pred.where((F.col("p_reorder") < 0) | (F.col("p_reorder") > 1)).count() == 0


def test_dirty_orders_round_trip_through_the_parsers(spark, small):
    from tiffin.functions.parsing import normalize_area, parse_minutes
    from tiffin.operators import synth

    orders = spark.read.parquet(f"{small}/orders.parquet")
    dirty = synth.make_dirty_orders(orders)
    assert dirty.columns == [
        "raw_order_id", "raw_order_date", "raw_customer", "raw_area",
        "raw_restaurant_name", "raw_amount", "raw_delivery_time",
    ]
    keyed = dirty.where(F.col("raw_order_id").isNotNull()).withColumn(
        "o_orderkey", F.regexp_extract(F.trim("raw_order_id"), r"ORD-([0-9]+)", 1).cast("long")
    )
    back = keyed.join(orders, "o_orderkey").select(
        "o_orderkey",
        (parse_date("raw_order_date") == F.to_date("o_orderdate")).alias("date_ok"),
        F.coalesce(parse_amount("raw_amount") == F.floor(F.col("o_totalprice") / 1000) + 80, F.col("raw_amount").isNull()).alias("amount_ok"),
        normalize_area("raw_area").alias("area"),
        F.upper(F.element_at(F.array(*[F.lit(a) for a in synth.DEFAULT_AREAS]), (F.pmod("o_custkey", F.lit(8)) + 1).cast("int"))).alias("want_area"),
        parse_minutes("raw_delivery_time").alias("minutes"),
        F.col("raw_delivery_time"),
    ).collect()
    assert back
    for r in back:
        assert r.date_ok and r.amount_ok and r.area == r.want_area
        assert (r.minutes is None) == (r.raw_delivery_time is None)
        assert r.minutes is None or 18 <= r.minutes <= 59


def test_reorders_are_predicted_after_a_query_was_observed(spark, small):
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("n")).collect()
    scored = order_jobs.predict_reorder(spark, small).collect()
    assert scored and all(0 < r.p_reorder < 1 for r in scored)
