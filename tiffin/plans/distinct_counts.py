"""Exact distinct counts over any choice of load files, without reading the files again.

Every distinct value of a column gets a number once. A file is then remembered as
bitmaps of the numbers it holds, cut into pieces of fixed size. The union of some files'
bitmaps has one bit for each distinct value of theirs, so counts over months or over
everything come from the small stored pieces. A new file adds its own bitmaps and the
numbers of values never seen before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin import storage

COLUMNS = ("raw_order_id", "raw_customer", "raw_area", "raw_restaurant_name")


def new_files(loads: DataFrame, table: str) -> DataFrame:
    """Rows of the load files that a table doesn't hold yet."""
    files = storage.read_batches(loads.sparkSession, table, "files")
    return loads if files is None else loads.join(files, "source_file", "left_anti")


def add_files(loads: DataFrame, table: str, columns: Sequence[str] = COLUMNS) -> None:
    """Add whole load files to a table of bitmaps, as one batch.

    ``loads`` holds all rows of some files that the table lacks (see ``new_files``),
    and only these are read. NULL is no value.
    """
    spark = loads.sparkSession
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    held = loads.select("source_file", F.expr(f"stack({len(columns)}, {pairs}) as (column, value)"))
    held = storage.snapshot(held.where("value is not null").distinct())
    values = held.select("column", "value").distinct()
    known = storage.read_batches(spark, table, "numbers")
    first = 0
    if known is not None:
        first = (known.agg(F.max("number")).first()[0] or 0) + 1
        values = values.join(known, ["column", "value"], "left_anti")
    # Numbers run on without gaps within a partition, so bitmaps are well filled.
    added = storage.snapshot(values.select("column", "value", (F.monotonically_increasing_id() + first).alias("number")))
    numbers = added if known is None else known.select(added.columns).unionByName(added)
    bits = held.join(numbers, ["column", "value"]).groupBy("source_file", "column", F.bitmap_bucket_number("number").alias("piece"))
    bitmaps = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    storage.add_batch({"numbers": added, "bitmaps": bitmaps, "files": loads.select("source_file").distinct()}, table)


def distinct_counts(bitmaps: DataFrame, *groups: str) -> DataFrame:
    """Distinct values per column of the raw table, and per group of files, from their stored bitmaps."""
    merged = bitmaps.groupBy(*groups, "column", "piece").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy(*groups, "column").agg(F.sum(F.bitmap_count("bits")).alias("distinct_values"))
