"""Data tests, quarantine and set checks on the clean order model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions import parsing as P
from tiffin.settings import DEFAULT_CONFIG, RAW_LOAD_COLUMNS

TEST_COLUMNS = (
    "test_missing_ids",
    "test_duplicate_ids",
    "test_unparsed_dates",
    "test_unexpected_areas",
)


def data_tests(clean: DataFrame, expected_areas: int | F.Column) -> DataFrame:
    """One row of four counts that should all be 0; a test fails when it is not 0.

    Computed in a single aggregation over the model. The area test compares
    the number of distinct areas with the expected number and may be negative.
    """
    expected = expected_areas if isinstance(expected_areas, F.Column) else F.lit(expected_areas)
    return clean.agg(
        F.count(F.when(F.col("order_id").isNull(), 1)).alias("test_missing_ids"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("test_duplicate_ids"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("test_unparsed_dates"),
        (F.count_distinct("area") - expected.cast("long")).alias("test_unexpected_areas"),
    )


def all_passed(tests: DataFrame) -> F.Column:
    """True when every test column is 0."""
    cond = F.lit(True)
    for c in TEST_COLUMNS:
        cond = cond & (F.col(c) == 0)
    return cond


def area_differences(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Areas of the model outside the zone list, and listed zones with no orders.

    Compared as sets with exact text; NULL areas are left out. No rows means
    the areas match the list exactly.
    """
    used = (
        clean.where(F.col("area").isNotNull())
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    listed = zones.select(F.col("zone_name").alias("area")).distinct().withColumn("listed", F.lit(True))
    both = used.join(listed, "area", "full_outer")
    return both.select(
        "area",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("orders"), F.lit(0).cast("long")).alias("orders"),
    ).where(~(F.col("listed") & (F.col("orders") > 0)))


def with_reasons(raw: DataFrame, zones: DataFrame, config=DEFAULT_CONFIG) -> DataFrame:
    """Every raw row with ``reasons``, the list of checks that it fails.

    Reasons: missing_id, missing_name, bad_date, bad_amount (text present but
    unreadable), bad_minutes (same), unknown_area (normalised area NULL or not
    a listed zone).
    """
    names = zones.select(F.col("zone_name").alias("_zone")).distinct()
    checked = raw.select(
        *RAW_LOAD_COLUMNS,
        P.parse_date("raw_order_date", config.date_formats).alias("_date"),
        P.parse_amount("raw_amount", config.currency_sign).alias("_amount"),
        P.parse_minutes("raw_delivery_time", config.minutes_unit).alias("_minutes"),
        P.normalize_area("raw_area").alias("_area"),
    ).join(names, F.col("_area") == F.col("_zone"), "left")
    reasons = F.array(
        F.when(F.col("raw_order_id").isNull(), F.lit("missing_id")),
        F.when(F.col("raw_restaurant_name").isNull(), F.lit("missing_name")),
        F.when(F.col("_date").isNull(), F.lit("bad_date")),
        F.when(F.col("raw_amount").isNotNull() & F.col("_amount").isNull(), F.lit("bad_amount")),
        F.when(F.col("raw_delivery_time").isNotNull() & F.col("_minutes").isNull(), F.lit("bad_minutes")),
        F.when(F.col("_zone").isNull(), F.lit("unknown_area")),
    )
    return checked.select(*RAW_LOAD_COLUMNS, F.array_compact(reasons).alias("reasons"))


def quarantine(checked: DataFrame) -> DataFrame:
    """One row per raw row and failed check; rows that pass every check give nothing."""
    return checked.select("raw_order_id", "source_file", "loaded_at", F.explode("reasons").alias("reason"))


def passing(checked: DataFrame) -> DataFrame:
    """The raw rows that pass every check."""
    return checked.where(F.size("reasons") == 0).drop("reasons")
