"""Jobs that make repeatable dirty test data from the shared clean order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import synth
from tiffin.sources import tables


def corrupt_columns(spark: SparkSession, base: str) -> DataFrame:
    """Order dates and amounts of the shared orders table re-rendered in mixed raw text forms."""
    return synth.corrupt_columns(tables.read_table(spark, base, "orders"))


def assign_weighted(spark: SparkSession, base: str) -> DataFrame:
    """A restaurant spelling for every order, drawn by cumulative weights over a keyed hash."""
    orders = tables.read_table(spark, base, "orders")
    return orders.select("o_orderkey", synth.assign_weighted("o_orderkey").alias("restaurant_name"))


def inject_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The shared orders table with about 2% of rows loaded twice."""
    return synth.inject_duplicates(tables.read_table(spark, base, "orders"), "o_orderkey")


def assign_sequence_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order ids ORD-00001, ORD-00002, ... in date order over the whole orders table."""
    orders = tables.read_table(spark, base, "orders").select("o_orderkey", "o_orderdate")
    return synth.assign_sequence_ids(orders, ["o_orderdate", "o_orderkey"]).select("o_orderkey", "order_id")


def make_dirty_orders(spark: SparkSession, base: str) -> DataFrame:
    """A raw, dirty seven-column order table made from the shared orders table, repeatably."""
    return synth.make_dirty_orders(tables.read_table(spark, base, "orders"))
