"""Repeatable dirty order data made from a clean order table.

Every random choice is a keyed bucket of the row's key (see
``functions.hashing.keyed_bucket``), so the same input always gives the same
output on any cluster and partitioning, and each rule is a plain column
expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin import storage
from tiffin.functions.hashing import keyed_bucket

# Restaurant spellings by exclusive upper bound of the 'name' bucket (of 1000):
# four spellings of the largest restaurant, then one per other restaurant.
DEFAULT_NAME_BANDS: tuple[tuple[int, str], ...] = (
    (82, "Nina's Diner"),
    (144, "NINAS DINER"),
    (202, "Nina's Diner - Central"),
    (240, "ninas diner "),
    (390, "Harbor Grill"),
    (520, "Rice & Co"),
    (620, "Corner Cafe"),
    (720, "Snack Stop"),
    (830, "Stone Oven"),
    (920, "Spice Route"),
    (1000, "Leaf Bar"),
)

# Eight delivery areas as written in raw loads; the first two are the slow ones.
DEFAULT_AREAS: tuple[str, ...] = (
    "Old Mill",
    "Kingsgate",
    "Harbor Point",
    "Riverside",
    "Elm Park",
    "Station Road",
    "Hill Top",
    "Westfield",
)


def assign_weighted(key: Column | str, bands: Sequence[tuple[int, str]] = DEFAULT_NAME_BANDS, salt: str = "name") -> Column:
    """The first label whose exclusive upper bound exceeds the key's bucket.

    The last label takes any remainder, so every row gets a label.
    """
    h = keyed_bucket(salt, key)
    expr = None
    for bound, label in bands[:-1]:
        expr = F.when(h < bound, F.lit(label)) if expr is None else expr.when(h < bound, F.lit(label))
    last = F.lit(bands[-1][1])
    return last if expr is None else expr.otherwise(last)


def date_text(key: Column | str, date: Column | str, salt: str = "date") -> Column:
    """A date as 'yyyy-MM-dd' (60%), 'dd/MM/yyyy' (25%) or 'Jan 05 2026' (15%)."""
    h = keyed_bucket(salt, key)
    d = F.col(date) if isinstance(date, str) else date
    return (
        F.when(h < 600, F.date_format(d, "yyyy-MM-dd"))
        .when(h < 850, F.date_format(d, "dd/MM/yyyy"))
        .otherwise(F.date_format(d, "MMM dd yyyy"))
    )


def amount_text(key: Column | str, amount: Column, sign: str = "₹", salt: str = "amount") -> Column:
    """A whole amount: NULL (2%), with the currency sign (43%), with '.00' (25%), plain."""
    h = keyed_bucket(salt, key)
    a = amount.cast("long").cast("string")
    return (
        F.when(h < 20, F.lit(None).cast("string"))
        .when(h < 450, F.concat(F.lit(sign), a))
        .when(h < 700, F.concat(a, F.lit(".00")))
        .otherwise(a)
    )


def corrupt_columns(orders: DataFrame) -> DataFrame:
    """Order dates and amounts of a clean order table as mixed raw text."""
    a = F.floor(F.col("o_totalprice") / 1000) + 80
    return orders.select(
        "o_orderkey",
        date_text("o_orderkey", "o_orderdate").alias("order_date_text"),
        amount_text("o_orderkey", a).alias("amount_text"),
    )


def inject_duplicates(df: DataFrame, key: str, per_thousand: int = 20, salt: str = "dup") -> DataFrame:
    """Every row, twice when its key's bucket is below ``per_thousand``, else once."""
    copies = F.when(keyed_bucket(salt, key) < per_thousand, 2).otherwise(1)
    cols = df.columns
    return df.select(*cols, F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).select(*cols)


def assign_sequence_ids(
    df: DataFrame, order_by: Sequence[str], prefix: str = "ORD-", width: int = 5, partitions: int | None = None
) -> DataFrame:
    """Number rows 1, 2, 3 ... in ``order_by`` order over the whole table; adds ``seq``.

    Rows are range-partitioned on the sort keys and sorted within partitions,
    so no single task sees the whole table. Each row's number is the count of
    rows in earlier partitions plus its position in its own. The layout is
    frozen in the shared checkpoint folder first, so counts and positions
    agree even if tasks rerun.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = storage.snapshot(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to rank in one task.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    seq = F.col("_offset") + local + 1
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn("seq", seq)
    fmt = F.concat(F.lit(prefix), F.lpad(F.col("seq").cast("string"), width, "0"))
    padded = F.when(F.length(F.col("seq").cast("string")) > width, F.concat(F.lit(prefix), F.col("seq").cast("string"))).otherwise(fmt)
    return out.withColumn("order_id", padded).drop("_pid", "_pos", "_offset")


def make_dirty_orders(
    orders: DataFrame,
    areas: Sequence[str] = DEFAULT_AREAS,
    bands: Sequence[tuple[int, str]] = DEFAULT_NAME_BANDS,
    sign: str = "₹",
) -> DataFrame:
    """A raw, all-text seven-column order table in the raw load's forms and rates.

    Ids: 'ORD-' and 10 digits, NULL 0.8%, trailing space 0.1%. Customers: 'C'
    and 8 digits, 'GUEST' for 10%. Areas by customer, upper case 12%, lower
    case with a trailing space 10%. Amounts and dates in mixed forms. Minutes
    18 to 46, plus 13 in the first two areas; NULL 1.5%, ' min' suffix 18.5%.
    About 2% of rows are loaded twice.
    """
    k = "o_orderkey"
    hid = keyed_bucket("id", k, 10000)
    oid = F.concat(F.lit("ORD-"), F.lpad(F.col(k).cast("string"), 10, "0"))
    area_arr = F.array(*[F.lit(a) for a in areas])
    area = F.element_at(area_arr, (F.pmod(F.col("o_custkey"), F.lit(len(areas))) + 1).cast("int"))
    harea = keyed_bucket("area", k)
    slow = F.pmod(F.col("o_custkey"), F.lit(len(areas))) < 2
    minutes = F.lit(18) + keyed_bucket("base", k) % 29 + F.when(slow, 13).otherwise(0)
    hmin = keyed_bucket("minutes", k, 10000)
    dirty = orders.select(
        k,
        F.when(hid < 80, F.lit(None).cast("string"))
        .when(hid < 90, F.concat(oid, F.lit(" ")))
        .otherwise(oid)
        .alias("raw_order_id"),
        date_text(k, "o_orderdate").alias("raw_order_date"),
        F.when(keyed_bucket("guest", k) < 100, F.lit("GUEST"))
        .otherwise(F.concat(F.lit("C"), F.lpad(F.col("o_custkey").cast("string"), 8, "0")))
        .alias("raw_customer"),
        F.when(harea < 120, F.upper(area))
        .when(harea < 220, F.concat(F.lower(area), F.lit(" ")))
        .otherwise(area)
        .alias("raw_area"),
        assign_weighted(k, bands).alias("raw_restaurant_name"),
        amount_text(k, F.floor(F.col("o_totalprice") / 1000) + 80, sign).alias("raw_amount"),
        F.when(hmin < 150, F.lit(None).cast("string"))
        .when(hmin < 2000, F.concat(minutes.cast("string"), F.lit(" min")))
        .otherwise(minutes.cast("string"))
        .alias("raw_delivery_time"),
    )
    return inject_duplicates(dirty, k).drop(k)
