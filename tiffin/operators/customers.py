"""Customer-level views of the clean model: cohorts, lifetimes, gaps, top spenders.

A shared account (guest checkout) can hold a large share of all orders, so
every per-customer step aggregates first (Spark combines partial aggregates
before the shuffle) and windows run over small per-customer-month tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.parsing import round_half_away
from tiffin.operators.history import by_key
from tiffin.operators.reports import _pct, delivery_group
from tiffin.settings import DEFAULT_CONFIG


def retention_cohorts(clean: DataFrame) -> DataFrame:
    """Monthly retention by first-order cohort.

    Works on distinct (customer, month) pairs: at most one row per customer
    and month, however many orders a customer has.
    """
    months = (
        clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("_m"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    months = months.withColumn("_cohort", F.min("_m").over(w))
    active = months.groupBy("_cohort", "_m").agg(F.count(F.lit(1)).alias("active_customers"))
    w_c = Window.partitionBy("_cohort")
    out = active.withColumn(
        "cohort_customers",
        F.sum(F.when(F.col("_m") == F.col("_cohort"), F.col("active_customers"))).over(w_c),
    )
    return out.select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("_m", "_cohort").cast("int").alias("months_since"),
        "active_customers",
        F.col("cohort_customers").cast("long").alias("cohort_customers"),
        round_half_away(
            F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers"), 1
        ).alias("retention_pct"),
    )


def first_order_lateness(clean: DataFrame) -> DataFrame:
    """Reorder rate of new customers whose first order was late against on time.

    The first order (smallest date, then smallest id) is picked with a
    min-by aggregate, which combines partially before the shuffle.
    """
    firsts = (
        clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min_by(
                F.struct("is_late", "reordered_within_30_days"),
                F.struct("order_date", "order_id"),
            ).alias("_first")
        )
        .select("_first.*")
        .where(F.col("reordered_within_30_days").isNotNull())
    )
    return firsts.groupBy(delivery_group().alias("delivery")).agg(
        F.count(F.lit(1)).alias("customers"),
        _pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"),
    )


def top_customers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest clean revenue; NULL revenue last."""
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_inr").alias("_rev"))
        .orderBy(F.col("_rev").desc_nulls_last(), F.col("customer_id").asc())
        .limit(n)
        .select("customer_id", "orders", round_half_away("_rev", 1).alias("revenue_inr"))
    )


def lifetime_summary(clean: DataFrame, cutoff=DEFAULT_CONFIG.cutoff) -> DataFrame:
    """One row per customer: orders, first/last date, revenue, late orders, churned."""
    agg = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("amount_inr").alias("revenue_inr"),
            F.sum("is_late").cast("long").alias("late_orders"),
        )
    )
    churned = (
        F.when(F.col("last_order_date").isNull(), F.lit(None).cast("int"))
        .when(F.col("last_order_date") <= F.lit(cutoff), F.lit(1))
        .otherwise(F.lit(0))
    )
    return agg.withColumn("churned", churned)


def gap_distribution(next_orders: DataFrame) -> DataFrame:
    """Number of consecutive-order pairs per gap in days."""
    pairs = next_orders.where(
        F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("next_order_date").isNotNull()
    )
    return pairs.groupBy(
        F.datediff("next_order_date", "order_date").cast("int").alias("gap_days")
    ).agg(F.count(F.lit(1)).alias("pairs"))


def orders_per_customer(clean: DataFrame) -> DataFrame:
    """How many customers placed exactly k orders, for every k that occurs."""
    per = (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return per.groupBy("orders").agg(F.count(F.lit(1)).alias("customers"))


def reorder_rate_by_late_streak(clean: DataFrame) -> DataFrame:
    """Reorder rate of labelled orders by the customer's late streak before the order.

    A customer's order days are taken in date order; a day is late when all
    of that day's deliveries were late. ``late_streak_days`` is the number of
    consecutive late days immediately before the order's day (0 when the day
    before was on time or there is none). The streak is computed on the small
    per-customer-day table and joined back, so no window runs over orders.
    Customers with no id and undated orders are left out.
    """
    dated = clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = dated.groupBy("customer_id", "order_date").agg(F.min("is_late").alias("_all_late"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_idx", F.row_number().over(w)).withColumn(
        "_last_on_time", F.max(F.when(F.col("_all_late") == 0, F.col("_idx"))).over(upto)
    )
    days = days.withColumn("_run", F.col("_idx") - F.coalesce(F.col("_last_on_time"), F.lit(0)))
    days = days.withColumn(
        "late_streak_days", F.coalesce(F.lag("_run").over(w), F.lit(0)).cast("int")
    ).select("customer_id", "order_date", "late_streak_days")
    labelled = dated.where(F.col("reordered_within_30_days").isNotNull())
    joined = labelled.join(days, ["customer_id", "order_date"], "inner")
    return joined.groupBy("late_streak_days").agg(
        F.count(F.lit(1)).alias("orders"),
        _pct(F.avg("reordered_within_30_days")).alias("reorder_rate_pct"),
    )


def rolling_retention(facts: DataFrame, days: int = 30) -> DataFrame:
    """Per area and order day: customers of the last ``days``, of as many days before, and of both.

    Counts are exact. An order keeps its customer active for a number of days, or until
    their next order in the area; the days on which customers come and go are summed
    per area, so windows run over at most one row per area and day. Customers
    of both stretches are those of either stretch less those of the two together.
    """
    seen = facts.where("order_date is not null and customer_id is not null").select("area", "customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("area", "customer_id").orderBy("order_date"))
    moves = seen.select("area", "order_date", following.alias("_next")).select(
        "area",
        F.expr(
            f"""stack(3, order_date, 1, 1, true,
                least(date_add(order_date, {days}), _next), -1, 0, false,
                least(date_add(order_date, {2 * days}), _next), 0, -1, false) as (order_date, one, two, ordered)"""
        ),
    )
    by_day = moves.groupBy("area", "order_date").agg(F.sum("one").alias("one"), F.sum("two").alias("two"), F.max("ordered").alias("ordered"))
    until = Window.partitionBy("area").orderBy(F.unix_date("order_date"))
    active = F.sum("one").over(until.rangeBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum("one").over(until.rangeBetween(Window.unboundedPreceding, -days)), F.lit(0))
    either = F.sum("two").over(until.rangeBetween(Window.unboundedPreceding, 0))
    counted = by_day.select("area", "order_date", "ordered", active.alias("a"), before.alias("b"), either.alias("e"))
    return counted.where("ordered").select(
        "area", "order_date", F.col("a").alias(f"active_{days}d"), F.col("b").alias(f"before_{days}d"), F.expr("a + b - e").alias(f"kept_{days}d")
    )


def revenue_lost_to_lateness(facts: DataFrame, config=DEFAULT_CONFIG, shared_account: str = "GUEST") -> DataFrame:
    """Per area: late orders, mean follow-up revenue after late and after other orders, and the revenue lost.

    Follow-up revenue is what the customer's next order brings if it comes within the
    horizon, else 0. ``facts`` carry ``_raw_id`` to order equal ids. The shared account is left
    out, so no customer's history is large.
    """
    own = facts.where(F.col("order_date").isNotNull() & (F.col("customer_id") != shared_account))
    by_customer = Window.partitionBy("customer_id").orderBy("order_date", F.col("order_id").asc_nulls_first(), "_raw_id")
    own = by_key(own, "customer_id").withColumn("_next", F.lead(F.struct("order_date", "amount_inr")).over(by_customer))
    soon = F.col("_next.order_date") <= F.date_add("order_date", config.horizon_days)
    counted = own.where(F.col("order_date") <= F.lit(config.cutoff)).withColumn(
        "_follow_up", F.coalesce(F.when(soon, F.col("_next.amount_inr")), F.lit(0.0))
    )
    late = F.col("is_late") == 1
    found = counted.groupBy("area").agg(
        F.count_if(late).alias("late_orders"),
        F.avg(F.when(late, F.col("_follow_up"))).alias("after_late_inr"),
        F.avg(F.when(~late, F.col("_follow_up"))).alias("after_on_time_inr"),
    )
    lost = F.col("late_orders") * (F.col("after_on_time_inr") - F.col("after_late_inr"))
    return found.withColumn("lost_revenue_inr", F.when(F.col("late_orders") == 0, 0.0).otherwise(lost))
