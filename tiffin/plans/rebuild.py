"""Rebuild everything from the raw loads, replacing every output; safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tiffin import storage
from tiffin.operators import master as master_ops
from tiffin.operators import model, reports
from tiffin.operators.checks import TEST_COLUMNS
from tiffin.plans.publish import publish_checked
from tiffin.settings import DEFAULT_CONFIG, ModelConfig

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("master_rows", T.LongType(), False),
        T.StructField("clean_rows", T.LongType(), False),
    ]
    + [T.StructField(c, T.LongType(), True) for c in TEST_COLUMNS]
    + [T.StructField("published", T.BooleanType(), False)]
)

REPORTS = {
    "reorder_rate_by_month": reports.reorder_rate_by_month,
    "reorder_rate_by_lateness": reports.reorder_rate_by_lateness,
    "lateness_by_area": reports.lateness_by_area,
}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rebuild(
    spark: SparkSession,
    raw: DataFrame,
    aliases: DataFrame,
    zones: DataFrame,
    root: str,
    config: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stored raw table, name master, clean model, tests, checked publish and reports.

    Every step replaces its output under ``root`` (never appends) and the
    model is deterministic, so a rerun after a stop yields the same outputs
    and the same one-row summary.
    """
    stored_raw = replace_table(raw, f"{root}/orders_raw")
    stored_master = replace_table(master_ops.build_master(stored_raw, aliases), f"{root}/restaurant_master")
    clean = storage.snapshot(model.clean_orders(stored_raw, stored_master, config))
    expected = zones.count()
    outcome = publish_checked(clean, expected, f"{root}/orders_clean", stored=True)
    for name, report in REPORTS.items():
        report(clean).write.mode("overwrite").parquet(f"{root}/reports/{name}")
    row = (
        stored_raw.count(),
        stored_master.count(),
        clean.count(),
        *[outcome.tests[c] for c in TEST_COLUMNS],
        outcome.published,
    )
    return spark.createDataFrame([row], SUMMARY_SCHEMA)
