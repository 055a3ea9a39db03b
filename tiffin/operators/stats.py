"""Exact and approximate distribution statistics, trends and forecasts.

Exact quantiles are read from a value histogram (one row per area and
distinct value) rather than by sorting every order in one group, so a large
area never lands in a single task. The approximate forms use Spark's
mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    qs: Sequence[tuple[str, float]] = (("p50", 0.5), ("p90", 0.9)),
) -> DataFrame:
    """Lower nearest-rank quantiles per group: smallest v with count(<= v) >= q * n.

    ``n`` counts non-NULL values; quantiles are NULL when n is 0.
    """
    # NULL stays in the histogram with a count of 0, so groups without values are kept.
    hist = df.groupBy(group, value).agg(F.count(value).alias("_k"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_k").over(w))
    w_n = Window.partitionBy(group)
    hist = hist.withColumn("_n", F.sum("_k").over(w_n))
    return hist.groupBy(group).agg(
        F.max("_n").alias("n"),
        *[
            # q * n compared in exact integer arithmetic on a 1e6 scale.
            F.min(
                F.when(
                    F.col("_cum") * F.lit(1_000_000) >= F.col("_n") * F.lit(int(round(q * 1_000_000))),
                    F.col(value),
                )
            ).alias(name)
            for name, q in qs
        ],
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    qs: Sequence[tuple[str, float]] = (("p50", 0.5), ("p90", 0.9)),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    Each returned value is one of the group's values with rank error at most
    ``1 / accuracy`` of the group's count.
    """
    probs = [q for _, q in qs]
    agg = df.groupBy(group).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(
        group,
        "n",
        *[F.col("_q")[i].cast(df.schema[value].dataType).alias(name) for i, (name, _) in enumerate(qs)],
    )


def approx_distinct_by(df: DataFrame, group: str, value: str, lg_k: int = 16) -> DataFrame:
    """Exact row counts and an approximate distinct count of ``value`` per group.

    The estimate comes from a mergeable DataSketches HLL sketch with 2^lg_k
    buckets: relative standard error about 1.04 / sqrt(2^lg_k), 0.4% at the
    default, and small counts are held exactly in the sketch's list mode.
    Sketches merge across partitions, so a group of any size costs one
    fixed-size sketch per task.
    """
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias("_est"),
    )
    return agg.select(group, "orders", F.col("_est").cast("long").alias("customers_approx"))


def frequent_values(df: DataFrame, value: str, min_share: float = 0.05, report_share: float = 0.045) -> DataFrame:
    """Values carrying at least ``min_share`` of all rows, with their row counts.

    Counts are combined per value before the shuffle, so the work is one
    partial aggregation; values at or above ``report_share`` are reported,
    which includes every value at ``min_share``.
    """
    total = df.select(F.count(F.lit(1)).alias("_n"))
    per = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("rows_approx"))
    )
    n = total.scalar()
    return per.where(F.col("rows_approx") >= F.lit(report_share) * n)


def monthly_trend_forecast(
    df: DataFrame, group: str, month_start: str, value: str, origin: str, ahead: int
) -> DataFrame:
    """Least-squares line through monthly means per group, and its forecast.

    x is whole months since ``origin`` (a 'yyyy-MM' month); each month weighs
    the same. Groups need at least two months. Output: months, slope, and the
    line's value ``ahead`` months after origin.
    """
    monthly = df.groupBy(group, month_start).agg(F.avg(value).alias("_m"))
    origin_date = F.to_date(F.lit(origin + "-01"))
    monthly = monthly.withColumn(
        "_x", F.months_between(F.col(month_start), origin_date).cast("double")
    )
    s = monthly.groupBy(group).agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("_x").alias("_sx"),
        F.sum("_m").alias("_sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum(F.col("_x") * F.col("_m")).alias("_sxy"),
    ).where(F.col("_k") >= 2)
    k = F.col("_k").cast("double")
    slope = (k * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / (
        k * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    )
    s = s.withColumn("_b", slope).withColumn("_a", (F.col("_sy") - F.col("_b") * F.col("_sx")) / k)
    return s.select(
        group,
        F.col("_k").cast("int").alias("months"),
        F.col("_b").alias("slope_min_per_month"),
        (F.col("_a") + F.col("_b") * F.lit(float(ahead))).alias("forecast"),
    )
