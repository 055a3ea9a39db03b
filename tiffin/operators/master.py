"""Name master: every raw restaurant spelling mapped to one golden name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.parsing import strip_spaces


def with_golden_names(
    df: DataFrame,
    aliases: DataFrame,
    name_col: str = "raw_restaurant_name",
) -> DataFrame:
    """Add ``golden_name`` to every row from its spelling and the alias list.

    The golden name is the alias list's name when the space-trimmed,
    lower-cased spelling is a listed alias key; otherwise the space-trimmed
    spelling with its case kept. Matching is exact: accents, tabs and no-break
    spaces count.
    """
    alias = aliases.select(F.col("alias_key"), F.col("golden_name").alias("_alias_golden"))
    key = F.lower(strip_spaces(name_col))
    joined = df.join(alias, key == F.col("alias_key"), "left")
    golden = F.coalesce(F.col("_alias_golden"), strip_spaces(name_col))
    return joined.withColumn("golden_name", golden).drop("alias_key", "_alias_golden")


def build_master(
    raw: DataFrame,
    aliases: DataFrame,
    name_col: str = "raw_restaurant_name",
) -> DataFrame:
    """``source_name, golden_name`` for every distinct spelling, compared exactly.

    A NULL spelling gives one row with both columns NULL. See
    ``with_golden_names`` for the rule. Unsorted; ``listed_master`` gives the
    presentation order.
    """
    spellings = raw.select(F.col(name_col).alias("source_name")).distinct()
    return with_golden_names(spellings, aliases, "source_name").select(
        "source_name", "golden_name"
    )


def listed_master(master: DataFrame) -> DataFrame:
    """The master sorted by golden name, then source name."""
    return master.orderBy(
        F.col("golden_name").asc_nulls_last(), F.col("source_name").asc_nulls_last()
    )


def resolve_names(
    raw: DataFrame,
    master: DataFrame,
    name_col: str = "raw_restaurant_name",
) -> DataFrame:
    """Inner-join raw rows to the master on the exact spelling; adds ``golden_name``.

    Rows whose spelling is NULL or unknown to the master drop out.
    """
    m = master.select(
        F.col("source_name").alias("_source_name"), F.col("golden_name")
    )
    return raw.join(m, raw[name_col] == m["_source_name"], "inner").drop("_source_name")


def coverage_by_file(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Per load file: rows, rows whose exact spelling ``master`` holds, and rows it would drop.

    Rows are counted per file and spelling first, so the join sees few rows.
    Rows without a name count as dropped.
    """
    counted = raw.groupBy("source_file", "raw_restaurant_name").agg(F.count(F.lit(1)).alias("_n"))
    known = master.select(F.col("source_name").alias("_known")).distinct()
    resolved = F.when(F.col("_known").isNotNull(), F.col("_n")).otherwise(0)
    return (
        counted.join(known, F.col("raw_restaurant_name") == F.col("_known"), "left")
        .groupBy("source_file")
        .agg(F.sum("_n").alias("rows"), F.sum(resolved).alias("resolved_rows"))
        .withColumn("dropped_rows", F.col("rows") - F.col("resolved_rows"))
    )


def counted_master(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """The master of all non-NULL spellings, with the number of ``loads`` that carry each."""
    spellings = (
        raw.where(F.col("raw_restaurant_name").isNotNull())
        .groupBy(F.col("raw_restaurant_name").alias("source_name"))
        .agg(F.count(F.lit(1)).alias("loads"))
    )
    return with_golden_names(spellings, aliases, "source_name").select("source_name", "golden_name", "loads")


def master_changes(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Every spelling of a stored master and a newer ``counted_master``, and how its mapping changed."""
    old = stored.where(F.col("source_name").isNotNull()).select(
        "source_name", F.col("golden_name").alias("old_golden_name"), F.lit(True).alias("_old")
    )
    new = counted.withColumn("_new", F.lit(True))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("old_golden_name").eqNullSafe(F.col("golden_name")), "unchanged")
        .otherwise("remapped")
    )
    return old.join(new, "source_name", "full_outer").select(
        "source_name",
        "old_golden_name",
        "golden_name",
        change.alias("change"),
        F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
    )
