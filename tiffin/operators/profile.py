"""Profiles of the raw order table: how dirty it is, per table and per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions import parsing as P
from tiffin.settings import DEFAULT_CONFIG


def _count_if(p: Column) -> Column:
    return F.count(F.when(p, F.lit(1)))


def _dirt_counts(sign: str) -> list[Column]:
    return [
        _count_if(F.col("raw_order_id").isNull()).alias("missing_order_ids"),
        (F.count(F.lit(1)) - F.count_distinct("raw_order_id")).alias("duplicate_or_missing_ids"),
        _count_if(F.col("raw_amount").isNull()).alias("missing_amounts"),
        _count_if(F.col("raw_amount").startswith(sign)).alias("amounts_with_rupee_sign"),
        _count_if(F.col("raw_order_date").contains("/")).alias("dates_dd_mm_yyyy"),
        _count_if(F.col("raw_order_date").rlike("^[A-Za-z]")).alias("dates_like_jan_01"),
    ]


def quality_profile(raw: DataFrame, sign: str = DEFAULT_CONFIG.currency_sign) -> DataFrame:
    """One row of seven dirt counts over all raw rows, repeats included.

    Duplicates count all rows minus distinct non-NULL ids, so missing ids are
    included. Area spellings are compared exactly.
    """
    return raw.agg(
        *_dirt_counts(sign),
        F.count_distinct("raw_area").alias("area_spellings_for_8_areas"),
    )


def profile_by_file(raw: DataFrame, sign: str = DEFAULT_CONFIG.currency_sign) -> DataFrame:
    """The seven dirt counts for each load file separately."""
    return raw.groupBy("source_file").agg(
        *_dirt_counts(sign),
        F.count_distinct("raw_area").alias("area_spellings"),
    )


def sample_rows(df: DataFrame, n: int = 10, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of exactly ``n`` rows (all rows if fewer).

    Each row is ranked by a seeded 64-bit hash of its whole content, so the
    draw does not depend on partitioning; the row values break hash ties.
    Spark plans this as a top-n per task and merges only n rows per task, with
    no shuffle of the table.
    """
    cols = [F.col(c) for c in df.columns]
    draw = F.xxhash64(F.lit(seed), *cols)
    return (
        df.withColumn("_draw", draw)
        .orderBy(F.col("_draw"), *[c.asc_nulls_first() for c in cols])
        .limit(n)
        .drop("_draw")
    )


def area_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct raw area spelling, its normalised area, rows and sibling spellings."""
    per = (
        raw.where(F.col("raw_area").isNotNull())
        .groupBy(F.col("raw_area").alias("area_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("area", P.normalize_area("area_raw"))
    )
    w = Window.partitionBy("area")
    return per.select("area_raw", "area", "rows", F.count(F.lit(1)).over(w).alias("spellings"))


def duplicate_ids(raw: DataFrame, config=DEFAULT_CONFIG) -> DataFrame:
    """Raw order ids loaded more than once, with copies, files, times and conflicts.

    Copies conflict when any parsed business value differs (NULL is a value);
    differences only of text form do not count. The parsed values are compared
    through a 64-bit hash so the aggregation buffer stays fixed-width.
    """
    values = F.struct(
        P.parse_date("raw_order_date", config.date_formats).alias("order_date"),
        F.col("raw_customer"),
        P.normalize_area("raw_area").alias("area"),
        F.col("raw_restaurant_name"),
        P.parse_amount("raw_amount", config.currency_sign).alias("amount_inr"),
        P.parse_minutes("raw_delivery_time", config.minutes_unit).alias("delivery_minutes"),
    )
    base = raw.where(F.col("raw_order_id").isNotNull()).select(
        "raw_order_id", "source_file", "loaded_at", F.xxhash64(F.to_json(values)).alias("_values")
    )
    agg = base.groupBy(F.col("raw_order_id").alias("order_id_raw")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.min("_values") != F.max("_values")).alias("conflicting"),
    )
    return agg.where(F.col("copies") > 1)


def late_loads(raw: DataFrame, max_lag_days: int = 2, config=DEFAULT_CONFIG) -> DataFrame:
    """Per load file: rows, rows loaded more than ``max_lag_days`` after their order
    date, undated rows, and the largest lag in days."""
    d = P.parse_date("raw_order_date", config.date_formats)
    lag = F.datediff(F.to_date("loaded_at"), d)
    per = raw.select("source_file", d.alias("_d"), lag.alias("_lag"))
    return per.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_d").isNotNull() & (F.col("_lag") > max_lag_days), 1)).alias("late_rows"),
        F.count(F.when(F.col("_d").isNull(), 1)).alias("undated_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )



def new_spellings_by_file(raw: DataFrame) -> DataFrame:
    """Per load file: rows, distinct spellings, spellings first seen in this file,
    and the rows carrying them, to spot new name variants as they arrive.

    A spelling's first file is the one holding its earliest load (ties by file
    name). The loads are read once; the rest works on one row per file and
    spelling.
    """
    name = F.col("raw_restaurant_name")
    per_file = raw.groupBy("source_file", name).agg(F.count(F.lit(1)).alias("_rows"), F.min("loaded_at").alias("_loaded"))
    first = F.min(F.struct("_loaded", "source_file")).over(Window.partitionBy(name))
    new = name.isNotNull() & (first.getField("source_file") == F.col("source_file"))
    return (
        per_file.withColumn("_new", new)
        .groupBy("source_file")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(name).alias("spellings"),
            F.count(F.when(F.col("_new"), 1)).alias("new_spellings"),
            F.coalesce(F.sum(F.when(F.col("_new"), F.col("_rows"))), F.lit(0).cast("long")).alias("new_spelling_rows"),
        )
    )
