"""Suggest golden records by clustering raw spellings on normalised keys.

Two spellings link when their keys are equal, or when one key followed by a
space is a prefix of the other ('miras kitchen' and 'miras kitchen central').
All keys that such links connect begin with one shortest key, so the cluster of
a key is the shortest of its word-boundary prefixes that is itself a key: one
equi-join finds it, and no pair of unrelated spellings is ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import name_key


def spelling_keys(raw: DataFrame, name_col: str = "raw_restaurant_name") -> DataFrame:
    """Distinct non-NULL spellings with their matching keys."""
    names = raw.where(F.col(name_col).isNotNull()).select(F.col(name_col).alias("name")).distinct()
    return names.withColumn("key", name_key("name"))


def cluster_spellings(raw: DataFrame, name_col: str = "raw_restaurant_name") -> DataFrame:
    """Every distinct spelling with its cluster's smallest spelling and the cluster size."""
    named = spelling_keys(raw, name_col)
    keys = named.select("key").distinct()
    words = F.split("key", " ")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    begun = keys.select("key", F.explode(prefixes).alias("prefix")).where("prefix <> '' or key = ''")
    clusters = (
        begun.join(keys.select(F.col("key").alias("prefix")), "prefix")
        .groupBy("key")
        .agg(F.min_by("prefix", F.length("prefix")).alias("cluster"))
    )
    named = named.join(clusters, "key")
    per = named.groupBy("cluster").agg(
        F.min("name").alias("cluster_name"), F.count(F.lit(1)).alias("cluster_size")
    )
    return named.join(per, "cluster").select(
        F.col("name").alias("restaurant_name"), "cluster_name", "cluster_size"
    )
