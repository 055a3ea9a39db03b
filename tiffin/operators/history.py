"""Per-entity order histories: first load per key and each order's next date.

Entities can be very unequal (a shared guest account can hold a large share
of all orders), so nothing here gathers a whole entity in one task. The next
date is found in two steps: within an (entity, day) bucket, the next row is
on the same day; the bucket's last row (found by a partial aggregate) takes
the entity's next distinct day from a small per-entity-day table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin import storage


_PART_BYTES = 16 << 20  # stored bytes that one task sorts; in memory they take over ten times as much


def _more_parts(df: DataFrame) -> int | None:
    """Partitions for the rows of large stored tables; None where the shuffle partitions are enough."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    stored = (leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.getClass().getSimpleName() == "LogicalRelation")
    parts = sum(leaf.stats().sizeInBytes() for leaf in stored) // _PART_BYTES
    return parts if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Move rows to their keys before a window looks for the first of each.

    Otherwise Spark first sorts every input split whole to drop later rows, which takes
    memory for all rows of a split and hardly saves any where few keys repeat. Large
    tables get more partitions, so that a task needs no more memory for them.
    """
    parts = _more_parts(df)
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def first_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    tiebreak: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Keep one whole row per non-NULL ``key``: the first by ``order_by``.

    ``tiebreak`` columns make the pick deterministic when ``order_by`` ties, so
    a rerun after a lost executor keeps the same rows, and adding exact copies
    of rows changes nothing. Rows that are ``stored`` by the key already stay
    where they are.
    """
    ordering = [F.col(c).asc_nulls_last() for c in order_by]
    ordering += [F.col(c).asc_nulls_first() for c in tiebreak]
    # Ids often begin alike, which makes them slow to sort; their hashes differ at once.
    w = Window.partitionBy(*([] if stored else [F.xxhash64(key)]), key).orderBy(*ordering)
    rows = df.where(F.col(key).isNotNull())
    return (
        (rows if stored else by_key(rows, key))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def _entity_keys(entity: Sequence[str]) -> tuple[list[F.Column], list[str]]:
    """NULL-safe grouping keys: each entity column plus an 'is NULL' flag.

    NULL entities form one history of their own, and plain equality on
    (value-or-empty, is-null) keeps them apart from a real empty string.
    """
    cols, names = [], []
    for i, c in enumerate(entity):
        cols.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_ek{i}"))
        cols.append(F.col(c).isNull().alias(f"_en{i}"))
        names += [f"_ek{i}", f"_en{i}"]
    return cols, names


def with_entity_keys(df: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Rows with the columns that ``with_next_date`` compares entities by."""
    return df.select("*", *_entity_keys(entity)[0])


def entity_day_keys(entity: Sequence[str], date_col: str) -> list[str]:
    """Columns to bucket stored rows by, so that ``with_next_date`` needn't move them."""
    return [*_entity_keys(entity)[1], date_col]


def with_next_date(
    df: DataFrame,
    entity: Sequence[str],
    date_col: str,
    id_col: str,
    out_col: str = "next_date",
    tiebreak: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Add the date of each row's next row within its entity.

    Rows of an entity are sorted by ``date_col`` ascending with NULL dates last,
    then ``id_col``, then ``tiebreak``. The next date is NULL for the last row
    and whenever the following row is undated. The input is frozen in the
    shared checkpoint folder when this is called, unless it is ``stored`` with
    its ``entity_day_keys`` already; if it is bucketed by them, its rows stay
    where they are.

    No step gathers an entity, or even one entity-day, in a single task: the
    last row of each (entity, day) bucket is found by a partial max
    aggregation; every other row's next order is on the same day. The last row
    takes the entity's next distinct day from a per-entity-day table (a few
    hundred rows per entity and year). Rows meet that table in one equi-join,
    which adaptive execution splits when a bucket is very large. Large tables are
    moved to more partitions first, without their undated rows, which have no next date.
    """
    # The rows are read twice below (per row, and for the per-day table), so
    # they are frozen once in the shared folder rather than computed twice.
    base = df if stored else storage.snapshot(df)
    if not stored and (parts := _more_parts(base)):
        dated = with_entity_keys(base.where(F.col(date_col).isNotNull()), entity)
        moved = dated.repartition(parts, *entity_day_keys(entity, date_col))
        undated = base.where(F.col(date_col).isNull()).withColumn(out_col, F.lit(None).cast("date"))
        return with_next_date(moved, entity, date_col, id_col, out_col, tiebreak, stored=True).unionByName(undated)
    keys = _entity_keys(entity)[1] if stored else list(entity)
    # Sort position within a day as one comparable value (id, then tie-breaks).
    pos = F.struct(
        *[F.col(c).alias(f"_p{i}") for i, c in enumerate([id_col, *tiebreak])]
    )
    days = (
        base.where(F.col(date_col).isNotNull())
        .groupBy(*keys, date_col)
        .agg(F.max(pos).alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    if parts := _more_parts(days):
        days = days.repartition(parts, *keys)
    w_days = Window.partitionBy(*keys).orderBy(F.col(date_col))
    # Most days have one order, which needs no comparison; its position needn't travel on.
    days = days.select(
        *(F.col(k).alias(f"_day_{k}") for k in [*keys, date_col]),
        F.when(F.col("_n") > 1, F.col("_last")).alias("_last"),
        F.lead(F.col(date_col)).over(w_days).alias("_next_day"),
    )

    same_day = F.col(date_col) == F.col(f"_day_{date_col}")
    for k in keys:
        same = F.col(k) == F.col(f"_day_{k}") if stored else F.col(k).eqNullSafe(F.col(f"_day_{k}"))
        same_day = same & same_day
    joined = base.join(days, same_day, "left")
    nxt = (
        F.when(F.col(date_col).isNull(), F.lit(None).cast("date"))
        .when(F.col("_last").isNull() | (pos == F.col("_last")), F.col("_next_day"))
        .otherwise(F.col(date_col))
    )
    dropped = [*(keys if stored else []), *(f"_day_{k}" for k in [*keys, date_col]), "_last", "_next_day"]
    return joined.withColumn(out_col, nxt).drop(*dropped)


def with_next_dates(
    df: DataFrame, entity: str, date_col: str, position: Sequence[str], versions: dict[str, str]
) -> DataFrame:
    """``with_next_date`` within several versions of the rows at once.

    ``versions`` maps a column that tells whether a row belongs to a version to the name
    for the next date in it, which only counts for rows of the version. What versions
    share is thus moved once. ``df`` has to be stored.
    """
    pos = F.struct(*(F.col(c).alias(f"_p{i}") for i, c in enumerate(position)))
    days = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.col(entity).alias("_entity"), F.col(date_col).alias("_day"))
        .agg(
            *(F.max(F.when(F.col(v), pos)).alias(f"_last_{v}") for v in versions),
            *(F.count_if(v).alias(f"_n_{v}") for v in versions),
        )
    )
    later = Window.partitionBy("_entity").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "_entity",
        "_day",
        *(F.when(F.col(f"_n_{v}") > 1, F.col(f"_last_{v}")).alias(f"_last_{v}") for v in versions),
        *(F.last(F.when(F.col(f"_n_{v}") > 0, F.col("_day")), True).over(later).alias(f"_next_{v}") for v in versions),
    )
    same_day = F.col(entity).eqNullSafe(F.col("_entity")) & (F.col(date_col) == F.col("_day"))

    def next_in(v: str) -> F.Column:
        is_last = F.col(f"_last_{v}").isNull() | (pos == F.col(f"_last_{v}"))
        return F.when(F.col(date_col).isNotNull(), F.when(is_last, F.col(f"_next_{v}")).otherwise(F.col(date_col)))

    joined = df.join(days, same_day, "left")
    return joined.select(*df.columns, *(next_in(v).alias(name) for v, name in versions.items()))


def label_within(
    date_col: str,
    next_col: str,
    cutoff,
    horizon_days: int,
) -> F.Column:
    """NULL after the cutoff; 1 if the next date is within the horizon; else 0."""
    d = F.col(date_col)
    return (
        F.when(d > F.lit(cutoff), F.lit(None).cast("int"))
        .when(F.col(next_col) <= F.date_add(d, horizon_days), F.lit(1))
        .otherwise(F.lit(0))
    )
