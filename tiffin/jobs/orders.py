"""Jobs over the raw order loads and the clean order model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import storage
from tiffin.operators import checks, customers, learn, master, model, profile, reports, spellings, stats
from tiffin.operators.history import entity_day_keys
from tiffin.settings import DEFAULT_CONFIG, RAW_LOAD_COLUMNS
from tiffin.sources import buckets, tables


def stored_master(spark: SparkSession, base: str) -> DataFrame:
    """The name master built from the raw loads and the alias list, frozen.

    The snapshot lives in the shared checkpoint folder: its size is known
    before any join decides whether to broadcast it.
    """
    raw = tables.order_loads(spark, base)
    return storage.snapshot(master.build_master(raw, tables.name_aliases(spark, base)))


def clean_model(
    spark: SparkSession, base: str, config=DEFAULT_CONFIG, columns: Sequence[str] = model.FACT_COLUMNS
) -> DataFrame:
    """The labelled clean model, or only some ``columns`` and the label (computes per-customer histories).

    Names resolve row by row through the alias list, which gives exactly the
    golden names of a master built from the same loads, without building it.
    """
    raw = tables.order_loads(spark, base)
    return model.clean_orders(raw, None, config, tables.name_aliases(spark, base), columns)


def order_facts(
    spark: SparkSession,
    base: str,
    config=DEFAULT_CONFIG,
    keep_raw_id: bool = False,
    columns: Sequence[str] = model.FACT_COLUMNS,
) -> DataFrame:
    """The clean model's rows without the reorder label, for reports that never use it."""
    raw = tables.order_loads(spark, base)
    return model.order_facts(raw, None, config, tables.name_aliases(spark, base), keep_raw_id, columns)


def profile_raw_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row of seven dirt counts over every raw load: missing and repeated ids, missing and rupee-signed amounts, slash and month-name dates, area spellings."""
    return profile.quality_profile(tables.order_loads(spark, base))


def profile_by_load_file(spark: SparkSession, base: str) -> DataFrame:
    """The seven dirt counts per nightly load file, to find the files that bring the dirt."""
    return profile.profile_by_file(tables.order_loads(spark, base))


def sample_raw_orders(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Ten raw loads drawn uniformly and repeatably (seeded), for a first look at the text forms."""
    raw = tables.order_loads(spark, base).select(*RAW_LOAD_COLUMNS)
    return profile.sample_rows(raw, 10, seed)


def late_loads_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per load file: rows, rows loaded more than two days after their order date, undated rows and the largest lag."""
    return profile.late_loads(tables.order_loads(spark, base), 2)


def area_spelling_map(spark: SparkSession, base: str) -> DataFrame:
    """Every raw area spelling with its normalised area and row count, showing how spellings collapse into zones."""
    return profile.area_spellings(tables.order_loads(spark, base))


def duplicate_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order ids loaded more than once: copies, files, first and last load, and whether the copies disagree in value."""
    return profile.duplicate_ids(tables.order_loads(spark, base))


def parse_order_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every raw load with its date, amount, minutes and area read into typed values beside the raw text."""
    return model.parse_fields(tables.order_loads(spark, base))


def store_order_buckets(spark: SparkSession, base: str, folder: str) -> None:
    """Store the raw loads by order id, and the clean orders by customer and day, for jobs that run often.

    ``dedup_order_loads`` and ``next_order_per_customer`` then read the folder without a shuffle of its rows.
    """
    buckets.store_buckets(tables.order_loads(spark, base).select(*RAW_LOAD_COLUMNS), f"{folder}/loads_by_id", ["raw_order_id"])
    facts = order_facts(spark, base, keep_raw_id=True, columns=["order_id", "customer_id", "order_date"])
    by_day = entity_day_keys(["customer_id"], "order_date")
    buckets.store_buckets(model.rows_for_next_orders(facts), f"{folder}/orders_by_customer", by_day)


def dedup_order_loads(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One raw row per exact order id: the first load; repeated and re-sent loads dropped.

    ``folder`` may name what ``store_order_buckets`` wrote, to be read instead of the loads.
    """
    if folder:
        return model.first_loads(buckets.open_buckets(spark, f"{folder}/loads_by_id"), stored=True)
    return model.first_loads(tables.order_loads(spark, base).select(*RAW_LOAD_COLUMNS))


def revenue_by_raw_name(spark: SparkSession, base: str) -> DataFrame:
    """Orders and whole-rupee revenue per restaurant spelling exactly as loaded, before names are resolved."""
    return reports.revenue_by_raw_name(tables.order_loads(spark, base))


def build_restaurant_master(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replace the stored name master (every raw spelling with its golden name); returns it listed by golden name."""
    built = master.build_master(tables.order_loads(spark, base), tables.name_aliases(spark, base))
    target = target or storage.table_folder(spark, "restaurant_master")
    return master.listed_master(storage.replace_stored(built, target))


def revenue_by_golden_name(spark: SparkSession, base: str) -> DataFrame:
    """Orders and whole-rupee revenue per golden name after resolving spellings; shows who really sells most."""
    raw = tables.order_loads(spark, base)
    return reports.revenue_by_golden_name(raw, stored_master(spark, base))


def spellings_per_restaurant(spark: SparkSession, base: str) -> DataFrame:
    """Per golden name: spellings, orders, revenue and the best single spelling's revenue, showing how names split revenue."""
    raw = tables.order_loads(spark, base)
    return reports.spellings_per_restaurant(raw, stored_master(spark, base))


def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """The clean order model: one typed row per order with late flag and 30-day reorder label."""
    return clean_model(spark, base)


def data_tests(spark: SparkSession, base: str) -> DataFrame:
    """The four data tests of the clean model (missing ids, duplicate ids, undated orders, unexpected area count); each should be 0."""
    zones = tables.delivery_zones(spark, base)
    expected = zones.select(F.count(F.lit(1))).scalar()
    return checks.data_tests(order_facts(spark, base, columns=["order_id", "order_date", "area"]), expected)


def unexpected_areas(spark: SparkSession, base: str) -> DataFrame:
    """Areas of the clean model missing from the zone list, and listed zones without orders."""
    return checks.area_differences(order_facts(spark, base, columns=["area"]), tables.delivery_zones(spark, base))


def quarantine_raw_orders(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Store every failed validation of every raw load, and the loads that pass; returns the failures.

    The tables ``failed`` and ``passed`` below ``target`` are replaced.
    """
    target = target or storage.table_folder(spark, "order_quarantine")
    checked = checks.with_reasons(tables.order_loads(spark, base), tables.delivery_zones(spark, base))
    storage.replace_stored(checks.passing(checked), f"{target}/passed")
    return storage.replace_stored(checks.quarantine(checked), f"{target}/failed")


def next_order_per_customer(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Each clean order with the date of the same customer's next order.

    ``folder`` may name what ``store_order_buckets`` wrote, to be read instead of the loads.
    """
    if folder:
        return model.next_orders(buckets.open_buckets(spark, f"{folder}/orders_by_customer"), stored=True)
    return model.next_orders(order_facts(spark, base, keep_raw_id=True, columns=["order_id", "customer_id", "order_date"]))


def label_repeat_same_restaurant(spark: SparkSession, base: str) -> DataFrame:
    """Each clean order labelled 1 when the customer orders again from the same restaurant within 30 days."""
    return model.label_same_restaurant(order_facts(spark, base, keep_raw_id=True, columns=["order_id", "customer_id", "restaurant", "order_date"]))


def reorder_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of labelled orders followed by a reorder within 30 days, per order month."""
    return reports.reorder_rate_by_month(clean_model(spark, base, columns=["order_month"]))


def reorder_rate_by_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Reorder rate after late deliveries against on-time deliveries."""
    return reports.reorder_rate_by_lateness(clean_model(spark, base, columns=["is_late"]))


def lateness_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Mean delivery minutes and late share per area over all clean orders, worst first."""
    return reports.lateness_by_area(order_facts(spark, base, columns=["area", "delivery_minutes", "is_late"]))


def most_late_areas(spark: SparkSession, base: str) -> DataFrame:
    """The ten areas with the most late deliveries."""
    return reports.most_late_areas(order_facts(spark, base, columns=["area", "is_late"]), 10)


def top_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """The ten restaurants with the highest revenue on the clean model."""
    return reports.top_restaurants(order_facts(spark, base, columns=["restaurant", "amount_inr"]), 10)


def delivery_trend_for_area(spark: SparkSession, base: str, area: str = "Old Mill") -> DataFrame:
    """Orders and mean delivery minutes per month for one area (default 'Old Mill')."""
    return reports.delivery_trend_for_area(order_facts(spark, base, columns=["area", "order_month", "delivery_minutes"]), area)


def delivery_trend_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Orders, mean minutes and late share for every area and month."""
    return reports.delivery_trend_by_area(order_facts(spark, base, columns=["area", "order_month", "delivery_minutes", "is_late"]))


def reorder_rate_by_area_month(spark: SparkSession, base: str) -> DataFrame:
    """Reorder rate per area and month, to locate where repeat orders drop."""
    return reports.reorder_rate_by_area_month(clean_model(spark, base, columns=["area", "order_month"]))


def late_share_by_restaurant(spark: SparkSession, base: str) -> DataFrame:
    """Orders, mean minutes and late share per golden restaurant."""
    return reports.late_share_by_restaurant(order_facts(spark, base, columns=["restaurant", "delivery_minutes", "is_late"]))


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Raw, name-resolved and clean revenue totals side by side."""
    raw = tables.order_loads(spark, base)
    # All columns are read, so that tied loads are settled exactly as in the clean model.
    return reports.revenue_reconciliation(raw, order_facts(spark, base))


def rolling_7day_late_rate_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Late share per area over the trailing seven days ending on each order day."""
    return reports.rolling_late_rate(order_facts(spark, base, columns=["area", "order_date", "is_late"]), 7)


def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retention of customers by the month of their first order."""
    return customers.retention_cohorts(order_facts(spark, base, columns=["customer_id", "order_date"]))


def reorder_after_first_order_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Reorder rate of new customers whose first order was late against on time."""
    return customers.first_order_lateness(clean_model(spark, base, columns=["customer_id", "order_date", "order_id", "is_late"]))


def top_customers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers with the highest clean revenue."""
    return customers.top_customers(order_facts(spark, base, columns=["customer_id", "amount_inr"]), 10)


def customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer: orders, first and last order, revenue, late orders and whether they stopped before the cutoff."""
    return customers.lifetime_summary(order_facts(spark, base, columns=["customer_id", "order_date", "amount_inr", "is_late"]))


def order_gap_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of consecutive-order pairs per gap in days."""
    return customers.gap_distribution(model.next_orders(order_facts(spark, base, keep_raw_id=True, columns=["order_id", "customer_id", "order_date"])))


def orders_per_customer_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Number of customers per number of orders placed."""
    return customers.orders_per_customer(order_facts(spark, base, columns=["customer_id"]))


def delivery_minutes_quantiles_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and 90th percentile of delivery minutes per area."""
    out = stats.exact_quantiles(order_facts(spark, base, columns=["area", "delivery_minutes"]), "area", "delivery_minutes")
    return out.select("area", "n", F.col("p50").cast("int"), F.col("p90").cast("int"))


def approx_delivery_quantiles_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per area from a mergeable sketch."""
    return stats.approx_quantiles(order_facts(spark, base, columns=["area", "delivery_minutes"]), "area", "delivery_minutes")


def approx_distinct_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Orders and an HLL-sketch estimate of distinct customers per month."""
    return stats.approx_distinct_by(order_facts(spark, base, columns=["order_month", "customer_id"]), "order_month", "customer_id")


def approx_frequent_restaurant_names(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings carrying at least 5% of all loads, with their counts."""
    raw = tables.order_loads(spark, base)
    out = stats.frequent_values(raw, "raw_restaurant_name")
    return out.select(F.col("raw_restaurant_name").alias("restaurant_name"), "rows_approx")


def forecast_area_delivery_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Straight-line monthly trend of mean delivery minutes per area and its forecast for July 2026."""
    clean = order_facts(spark, base, columns=["area", "order_date", "delivery_minutes"]).where(
        F.col("area").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("delivery_minutes").isNotNull()
    )
    clean = clean.withColumn("_month", F.trunc("order_date", "month"))
    out = stats.monthly_trend_forecast(clean, "area", "_month", "delivery_minutes", "2025-07", 12)
    return out.withColumnRenamed("forecast", "forecast_2026_07")


def cluster_restaurant_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings grouped into candidate golden records by linking normalised names, to suggest alias entries."""
    return spellings.cluster_spellings(tables.order_loads(spark, base))


def predict_reorder(spark: SparkSession, base: str) -> DataFrame:
    """Probability of a 30-day reorder for labelled orders of March to May 2026, from a model fitted on earlier orders."""
    return learn.predict_reorder(clean_model(spark, base, columns=["order_id", "customer_id", "order_date", "area", "amount_inr", "delivery_minutes", "is_late"]))


def reorder_rate_by_restaurant(spark: SparkSession, base: str) -> DataFrame:
    """Orders and 30-day reorder rate per golden restaurant, lowest rate first."""
    return reports.reorder_rate_by_restaurant(clean_model(spark, base, columns=["restaurant"]))


def area_month_slowdown(spark: SparkSession, base: str) -> DataFrame:
    """Mean delivery minutes per area and month with the change from the area's previous month."""
    return reports.area_month_slowdown(order_facts(spark, base, columns=["area", "order_month", "delivery_minutes"]))


def late_rate_by_restaurant_area(spark: SparkSession, base: str) -> DataFrame:
    """Orders, mean minutes and late share per golden restaurant and area."""
    return reports.late_rate_by_restaurant_area(order_facts(spark, base, columns=["restaurant", "area", "delivery_minutes", "is_late"]))


def reorder_rate_by_late_streak(spark: SparkSession, base: str) -> DataFrame:
    """Reorder rate by the number of consecutive all-late order days before the order's day."""
    return customers.reorder_rate_by_late_streak(clean_model(spark, base, columns=["customer_id", "order_date", "is_late"]))


def new_spellings_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per load file: rows, spellings, spellings first seen in that file and their rows."""
    return profile.new_spellings_by_file(tables.order_loads(spark, base))


def master_coverage_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per load file: rows, rows whose spelling the earlier name master resolves, and rows it would drop."""
    return master.coverage_by_file(tables.order_loads(spark, base), tables.name_master(spark, base))


def refresh_restaurant_master(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Replace the stored name master with one built from the current loads; returns what changed.

    ``stored`` names a master that an earlier run stored. Without it, the
    folder's ``name_master`` is the one to compare with, and the new master goes
    to the shared folder.
    """
    old = storage.read_stored(spark, stored) if stored else tables.name_master(spark, base)
    counted = storage.snapshot(
        master.counted_master(tables.order_loads(spark, base), tables.name_aliases(spark, base))
    )
    target = stored or storage.table_folder(spark, "restaurant_master")
    storage.replace_stored(counted.select("source_name", "golden_name"), target)
    return master.master_changes(old, counted)


def lateness_against_promise(spark: SparkSession, base: str) -> DataFrame:
    """Orders per area that kept or missed their own promised time, with the reorder rate after each."""
    clean = clean_model(spark, base, columns=["order_id", "area", "delivery_minutes", "is_late"])
    return reports.lateness_against_promise(clean, tables.order_promises(spark, base))


def explain_reorder_drop(spark: SparkSession, base: str) -> DataFrame:
    """Each month's change in reorder rate, split by area and lateness into changed shares and changed return rates."""
    return reports.reorder_change_effects(clean_model(spark, base, columns=["order_month", "area", "is_late"]))


def rolling_customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per area and day: customers of the last 30 days, and how many of the 30 days before were kept."""
    return customers.rolling_retention(order_facts(spark, base, columns=["area", "customer_id", "order_date"]))


def revenue_lost_to_late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Estimated follow-up revenue lost per area because customers return less often after a late delivery."""
    columns = ["order_id", "order_date", "customer_id", "area", "amount_inr", "is_late"]
    return customers.revenue_lost_to_lateness(order_facts(spark, base, keep_raw_id=True, columns=columns))
