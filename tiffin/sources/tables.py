"""Read the stored Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, ``<base>/<name>.parquet``; columns are pruned lazily."""
    return spark.read.parquet(table_path(base, name))


def order_loads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_loads")


def name_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "name_aliases")


def name_master(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "name_master")


def order_promises(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_promises")


def delivery_zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delivery_zones")


def order_drops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_drops")


def model_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_requests")


def token_prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "token_prices")
