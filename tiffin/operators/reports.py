"""Revenue, retention and lateness reports over the raw table and the clean model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin import storage
from tiffin.functions.parsing import normalize_area, parse_amount, round_half_away
from tiffin.operators.master import resolve_names
from tiffin.settings import DEFAULT_CONFIG, LATE_LABEL, ON_TIME_LABEL


def _pct(mean_col: F.Column) -> F.Column:
    """100 times a mean of a 0/1 column, one decimal, halves away from zero."""
    return round_half_away(F.lit(100.0) * mean_col, 1)


def revenue_by_raw_name(raw: DataFrame, sign: str = DEFAULT_CONFIG.currency_sign) -> DataFrame:
    """Orders and whole-rupee revenue per exact raw spelling, highest revenue first.

    Every raw row counts: repeated loads, rows with no id, unreadable amounts.
    NULL spellings form one row.
    """
    return (
        raw.groupBy(F.col("raw_restaurant_name").alias("restaurant"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.sum(parse_amount("raw_amount", sign))).alias("revenue_inr"),
        )
        .orderBy(F.col("revenue_inr").desc_nulls_last(), F.col("restaurant").asc_nulls_last())
    )


def revenue_by_golden_name(
    raw: DataFrame, master: DataFrame, config=DEFAULT_CONFIG
) -> DataFrame:
    """Orders and whole-rupee revenue per golden name after resolving spellings.

    Raw rows with a NULL spelling drop out in the join; repeats stay.
    """
    resolved = resolve_names(
        raw.select("raw_restaurant_name", "raw_amount"),
        master,
    )
    return (
        resolved.groupBy(F.col("golden_name").alias("restaurant"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.sum(parse_amount("raw_amount", config.currency_sign))).alias("revenue_inr"),
        )
        .orderBy(F.col("revenue_inr").desc_nulls_last(), F.col("restaurant").asc_nulls_last())
    )


def spellings_per_restaurant(
    raw: DataFrame, master: DataFrame, config=DEFAULT_CONFIG
) -> DataFrame:
    """Per golden name: spellings, orders, revenue and the best single spelling's revenue.

    Aggregates per spelling first (few rows), then per golden name.
    """
    per_spelling = (
        raw.where(F.col("raw_restaurant_name").isNotNull())
        .groupBy("raw_restaurant_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(parse_amount("raw_amount", config.currency_sign)).alias("revenue"),
        )
    )
    resolved = resolve_names(per_spelling, master)
    return resolved.groupBy("golden_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue_inr"),
        F.max("revenue").alias("best_spelling_revenue_inr"),
    )


def revenue_reconciliation(
    raw: DataFrame, clean: DataFrame, sign: str = DEFAULT_CONFIG.currency_sign
) -> DataFrame:
    """One row reconciling raw, name-resolved and clean revenue totals, unrounded."""
    amount = parse_amount("raw_amount", sign)
    raw_side = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(amount).alias("raw_revenue"),
        F.sum(F.when(F.col("raw_restaurant_name").isNotNull(), amount)).alias("resolved_revenue"),
        F.lit(None).cast("long").alias("clean_rows"),
        F.lit(None).cast("double").alias("clean_revenue"),
    )
    clean_side = clean.agg(
        F.lit(None).cast("long").alias("raw_rows"),
        F.lit(None).cast("double").alias("raw_revenue"),
        F.lit(None).cast("double").alias("resolved_revenue"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum("amount_inr").alias("clean_revenue"),
    )
    # Two one-row aggregates stacked and folded into one row.
    both = raw_side.unionByName(clean_side)
    return both.agg(*[F.max(c).alias(c) for c in raw_side.columns])


def _labelled(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("reordered_within_30_days").isNotNull())


def reorder_rate_by_month(clean: DataFrame) -> DataFrame:
    """Reorder rate per order month over labelled orders, months ascending."""
    return (
        _labelled(clean)
        .groupBy("order_month")
        .agg(_pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"))
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def delivery_group(is_late: str = "is_late") -> F.Column:
    return F.when(F.col(is_late) == 1, F.lit(LATE_LABEL)).otherwise(F.lit(ON_TIME_LABEL))


def reorder_rate_by_lateness(clean: DataFrame) -> DataFrame:
    """Reorder rate after late against on-time deliveries, over labelled orders."""
    return (
        _labelled(clean)
        .groupBy(delivery_group().alias("delivery"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"),
        )
    )


def lateness_by_area(clean: DataFrame) -> DataFrame:
    """Mean minutes and late share per area over all clean orders, worst first."""
    return (
        clean.groupBy("area")
        .agg(
            round_half_away(F.avg("delivery_minutes"), 1).alias("avg_delivery_min"),
            _pct(F.avg("is_late")).alias("late_pct"),
        )
        .orderBy(F.col("late_pct").desc_nulls_last(), F.col("area").asc_nulls_last())
    )


def most_late_areas(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` areas with the most late orders; ties by area, NULL last."""
    return (
        clean.groupBy("area")
        .agg(F.sum("is_late").cast("long").alias("late_orders"))
        .orderBy(F.col("late_orders").desc(), F.col("area").asc_nulls_last())
        .limit(n)
    )


def top_restaurants(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` restaurants with the highest clean revenue (ranked unrounded)."""
    return (
        clean.groupBy("restaurant")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_inr").alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_last(), F.col("restaurant").asc_nulls_last())
        .limit(n)
        .select("restaurant", "orders", round_half_away("_rev", 1).alias("revenue_inr"))
    )


def delivery_trend_for_area(clean: DataFrame, area: str = "Old Mill") -> DataFrame:
    """Orders and mean minutes per month for one area (argument case and padding ignored)."""
    wanted = normalize_area(F.lit(area))
    return (
        clean.where(F.col("area") == wanted)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.avg("delivery_minutes"), 1).alias("avg_delivery_min"),
        )
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def delivery_trend_by_area(clean: DataFrame) -> DataFrame:
    """Orders, mean minutes and late share for every (area, month) pair."""
    return clean.groupBy("area", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_away(F.avg("delivery_minutes"), 1).alias("avg_delivery_min"),
        _pct(F.avg("is_late")).alias("late_pct"),
    )


def reorder_rate_by_area_month(clean: DataFrame) -> DataFrame:
    """Reorder rate per (area, month) over labelled orders."""
    return _labelled(clean).groupBy("area", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        _pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"),
    )


def late_share_by_restaurant(clean: DataFrame) -> DataFrame:
    """Orders, mean minutes and late share per golden restaurant, worst first."""
    return (
        clean.groupBy("restaurant")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.avg("delivery_minutes"), 1).alias("avg_delivery_min"),
            _pct(F.avg("is_late")).alias("late_pct"),
        )
        .orderBy(F.col("late_pct").desc_nulls_last(), F.col("restaurant").asc_nulls_last())
    )


def rolling_late_rate(clean: DataFrame, days: int = 7) -> DataFrame:
    """Late share per area over a trailing window of ``days`` days ending on each order day.

    Orders are first counted per (area, day), so the window runs over one row
    per area and day rather than over orders.
    """
    daily = (
        clean.where(F.col("order_date").isNotNull())
        .groupBy("area", "order_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("is_late").alias("_late"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    w = Window.partitionBy("area").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "area",
        "order_date",
        F.sum("_n").over(w).cast("long").alias("orders_7d"),
        F.sum("_late").over(w).cast("long").alias("late_7d"),
    ).withColumn(
        "late_pct_7d",
        round_half_away(F.lit(100.0) * F.col("late_7d") / F.col("orders_7d"), 1),
    )


def reorder_rate_by_restaurant(clean: DataFrame) -> DataFrame:
    """Orders and reorder rate per golden restaurant over labelled orders, worst first."""
    return (
        _labelled(clean)
        .groupBy("restaurant")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"),
        )
        .orderBy(F.col("reorder_rate_pct").asc_nulls_last(), F.col("restaurant").asc_nulls_last())
    )


def area_month_slowdown(clean: DataFrame) -> DataFrame:
    """Mean delivery minutes per area and month, and the change from the area's previous month.

    Months are compared in calendar order among the months the area has; the
    window runs over the small (area, month) table, not over orders.
    """
    monthly = (
        clean.where(F.col("order_month").isNotNull() & F.col("delivery_minutes").isNotNull())
        .groupBy("area", "order_month")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("delivery_minutes").alias("_m"))
    )
    w = Window.partitionBy("area").orderBy("order_month")
    prev = F.lag("_m").over(w)
    return monthly.select(
        "area",
        "order_month",
        "orders",
        round_half_away("_m", 1).alias("avg_delivery_min"),
        round_half_away(F.col("_m") - prev, 1).alias("change_from_prev_month"),
    )


def late_rate_by_restaurant_area(clean: DataFrame) -> DataFrame:
    """Orders, mean minutes and late share per golden restaurant and area.

    A restaurant late everywhere points at the kitchen; one late only in some
    areas points at the zone.
    """
    return clean.groupBy("restaurant", "area").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_away(F.avg("delivery_minutes"), 1).alias("avg_delivery_min"),
        _pct(F.avg("is_late")).alias("late_pct"),
    )


def lateness_against_promise(clean: DataFrame, promises: DataFrame) -> DataFrame:
    """Orders per area by whether their own promised time was kept, and how customers return.

    ``late_orders`` counts those over the fixed limit, for comparison. An order
    without a promise, or with unknown minutes, is ``unknown``.
    """
    promised = promises.select(F.col("order_id").alias("_promised_id"), "promised_minutes")
    over = F.col("delivery_minutes") - F.col("promised_minutes")
    return (
        clean.join(promised, F.col("order_id") == F.col("_promised_id"), "left")
        .groupBy("area", F.when(over > 0, "missed").when(over <= 0, "kept").otherwise("unknown").alias("promise"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("is_late") == 1).alias("late_orders"),
            round_half_away(F.avg(over), 1).alias("avg_minutes_over"),
            _pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"),
        )
    )


def analyst_totals(clean: DataFrame, sign: int = 1) -> DataFrame:
    """Sums and counts behind the analyst reports, in one pass: per report and group, whole numbers that can be added.

    ``sign`` -1 gives the totals to take away when orders leave the model.
    """
    groups = F.expr(
        f"""stack(3,
            'reorder_rate_by_month', order_month, reordered_within_30_days, cast(null as int),
            'reorder_rate_by_lateness', if(is_late = 1, '{LATE_LABEL}', '{ON_TIME_LABEL}'), reordered_within_30_days, null,
            'lateness_by_area', area, is_late, delivery_minutes) as (report, group_value, hit, minutes)"""
    )
    counted = {"orders": F.count("hit"), "hits": F.sum("hit"), "timed": F.count("minutes"), "minutes": F.sum("minutes")}
    return (
        clean.select(groups)
        .where("hit is not null")
        .groupBy("report", "group_value")
        .agg(*((F.coalesce(total, F.lit(0)) * sign).cast("long").alias(name) for name, total in counted.items()))
    )


def added_totals(*totals: DataFrame) -> DataFrame:
    """The sum of several ``analyst_totals``; groups without orders go."""
    every = reduce(DataFrame.unionByName, totals)
    summed = every.groupBy("report", "group_value").agg(*(F.sum(c).alias(c) for c in ("orders", "hits", "timed", "minutes")))
    return summed.where("orders > 0")


def reports_from_totals(totals: DataFrame) -> DataFrame:
    """The analyst reports that follow from their totals."""
    return totals.select(
        "report",
        "group_value",
        "orders",
        _pct(F.col("hits") / F.col("orders")).alias("pct"),
        round_half_away(F.try_divide("minutes", "timed"), 1).alias("avg_delivery_min"),
    )


def analyst_reports(clean: DataFrame) -> DataFrame:
    """The monthly and late-delivery reorder rates and the lateness per area, as one long table.

    ``orders`` counts the rows behind ``pct``: labelled orders for reorder
    rates, all orders for areas.
    """
    return reports_from_totals(analyst_totals(clean))


def reorder_change_effects(clean: DataFrame) -> DataFrame:
    """Each month's change in reorder rate since the earliest month, split by area and lateness.

    ``share_effect`` is the part due to a group's changed share of the orders,
    ``rate_effect`` the part due to its customers returning more or less often;
    both in percentage points. A month's effects add up to its whole change.
    Orders are counted once; the rest works on one row per month and group.
    """
    counts = storage.snapshot(
        _labelled(clean)
        .where(F.col("order_month").isNotNull())
        .groupBy("order_month", "area", delivery_group().alias("delivery"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("reordered_within_30_days").alias("again"))
    )
    by_month = counts.groupBy("order_month").agg(F.sum("n").alias("n"), F.sum("again").alias("again"))
    months = by_month.agg(F.array_sort(F.collect_list(F.struct("order_month", "n", "again")))).scalar()
    groups = counts.groupBy("area", "delivery").agg(
        F.map_from_entries(F.collect_list(F.struct("order_month", F.struct("n", "again")))).alias("_seen")
    )
    pairs = (
        groups.withColumn("_months", months)
        .withColumn("_first", F.try_element_at("_months", F.lit(1)))
        .withColumn("_month", F.explode(F.slice("_months", 2, F.greatest(F.size("_months") - 1, F.lit(0)))))
        .withColumn("_now", F.try_element_at("_seen", F.col("_month.order_month")))
        .withColumn("_then", F.try_element_at("_seen", F.col("_first.order_month")))
        .where(F.col("_now").isNotNull() | F.col("_then").isNotNull())
    )

    def share(group: str, month: str) -> F.Column:
        return F.coalesce(F.col(f"{group}.n") / F.col(f"{month}.n"), F.lit(0.0))

    def rate(counted: str) -> F.Column:
        return F.col(f"{counted}.again") / F.col(f"{counted}.n")

    s, s0 = share("_now", "_month"), share("_then", "_first")
    r, r0 = F.coalesce(rate("_now"), rate("_then")), F.coalesce(rate("_then"), rate("_now"))
    overall = (rate("_month") + rate("_first")) / 2
    return pairs.select(
        F.col("_month.order_month").alias("order_month"),
        "area",
        "delivery",
        F.coalesce("_now.n", F.lit(0)).cast("long").alias("orders"),
        (100 * (s - s0) * ((r + r0) / 2 - overall)).alias("share_effect"),
        (100 * (r - r0) * (s + s0) / 2).alias("rate_effect"),
    )
