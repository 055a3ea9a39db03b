"""Compare two versions of the clean order model, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin import storage
from tiffin.functions.parsing import round_half_away
from tiffin.operators import model
from tiffin.operators.history import by_key, label_within, with_next_dates
from tiffin.settings import DEFAULT_CONFIG, ModelConfig

_VALUES = ("order_id", "order_date", "customer_id", "area", "restaurant", "amount_inr", "delivery_minutes", "is_late")


def _version(model: DataFrame, name: str) -> DataFrame:
    """Each order as one value, so that versions can be joined and compared whole."""
    return model.select(
        "_raw_id",
        F.struct(
            "order_month", F.col("reordered_within_30_days").alias("label"), F.struct(*_VALUES).alias("values")
        ).alias(name),
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders added, removed, changed and relabelled per month, with the reorder rate of both versions.

    Both versions carry ``_raw_id``, the order id as loaded, once per order. An
    order that moved to another month is removed from one and added to the other.
    """
    return _by_month(_version(before, "old").join(_version(after, "new"), "_raw_id", "full_outer"))


def restated_by_deliveries(
    loads: DataFrame, delivered: DataFrame, aliases: DataFrame, config: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``restated_months`` of the model before and after ``delivered`` rows came to the ``loads``.

    Both have an ``arrived_at``, and the latest arrival of an order counts; before the
    deliveries, the latest with a name. Most orders are the same in both versions, so the
    versions are built together: each order is moved and stored once, unless it changed.
    """
    rows = loads.withColumn("_load", F.lit(True)).unionByName(delivered.withColumn("_load", F.lit(False)))
    rows = by_key(rows.where("raw_order_id is not null"), "raw_order_id")
    newest = Window.partitionBy(F.xxhash64("raw_order_id"), "raw_order_id").orderBy(*model.latest_first())
    named = F.col("raw_restaurant_name").isNotNull()
    kept = (
        rows.withColumns({"_place": F.row_number().over(newest), "_named_load": F.col("_load") & named})
        .withColumn("_loads", F.count_if("_named_load").over(newest.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumns({"_before": F.col("_named_load") & (F.col("_loads") == 1), "_after": named & (F.col("_place") == 1)})
        .where("_before or _after")
    )
    facts = storage.snapshot(model.facts_from_kept(kept, None, config, aliases, ["_before", "_after"]))
    dated = with_next_dates(
        facts, "customer_id", "order_date", ["order_id", "_raw_id"], {"_before": "_next_before", "_after": "_next_after"}
    )

    labels = {
        f"_label{v}": label_within("order_date", f"_next{v}", config.cutoff, config.horizon_days) for v in ("_before", "_after")
    }
    labelled = storage.snapshot(dated.withColumns(labels).drop("_next_before", "_next_after"))

    def version(v: str) -> F.Column:
        return F.when(F.col(v), F.struct("order_month", F.col(f"_label{v}").alias("label"), F.struct(*_VALUES).alias("values")))

    both = labelled.select("_raw_id", "_before", "_after", version("_before").alias("old"), version("_after").alias("new"))
    changed = both.where("not (_before and _after)").groupBy("_raw_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return _by_month(both.where("_before and _after").select("_raw_id", "old", "new").unionByName(changed))


def _by_month(both: DataFrame) -> DataFrame:
    """Counts and rates per month of orders with their ``old`` and ``new`` version, NULL where there is none."""
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    old_month, new_month = F.col("old.order_month"), F.col("new.order_month")
    months = (
        F.when(~has | (had & old_month.eqNullSafe(new_month)), F.array(old_month))
        .when(~had, F.array(new_month))
        .otherwise(F.array(old_month, new_month))
    )
    by_month = both.select("old", "new", F.explode(months).alias("order_month"))
    was = had & old_month.eqNullSafe(F.col("order_month"))
    now = has & new_month.eqNullSafe(F.col("order_month"))

    def differs(part: str) -> F.Column:
        return was & now & ~F.col(f"old.{part}").eqNullSafe(F.col(f"new.{part}"))

    def rate(version: str, there: F.Column) -> F.Column:
        return round_half_away(F.lit(100.0) * F.avg(F.when(there, F.col(f"{version}.label"))), 1)

    return by_month.groupBy("order_month").agg(
        F.count_if(was).alias("orders_before"),
        F.count_if(now).alias("orders_after"),
        F.count_if(now & ~was).alias("added"),
        F.count_if(was & ~now).alias("removed"),
        F.count_if(differs("values")).alias("changed"),
        F.count_if(differs("label")).alias("relabelled"),
        rate("old", was).alias("rate_before_pct"),
        rate("new", now).alias("rate_after_pct"),
    )
