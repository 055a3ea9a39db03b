"""Publish the clean model only when its data tests pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin import storage
from tiffin.operators.checks import TEST_COLUMNS, data_tests

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), True) for c in TEST_COLUMNS]
    + [T.StructField("published", T.BooleanType(), False)]
)


class PublishRefused(RuntimeError):
    """Raised when a checked publish finds a failing data test."""


@dataclass(frozen=True)
class PublishOutcome:
    tests: dict
    published: bool
    target: str

    def summary(self, spark: SparkSession) -> DataFrame:
        row = tuple(self.tests[c] for c in TEST_COLUMNS) + (self.published,)
        return spark.createDataFrame([row], SUMMARY_SCHEMA)

    def raise_if_refused(self) -> None:
        if not self.published:
            failing = {k: v for k, v in self.tests.items() if v != 0}
            raise PublishRefused(f"not published to {self.target}: failing tests {failing}")


def publish_checked(clean: DataFrame, expected_areas: int, target: str, stored: bool = False) -> PublishOutcome:
    """Write the model beside ``target``, test that copy, and put it in place only if all tests pass.

    So the rows tested are the rows published, and the model is written once.
    Afterwards ``spark.read.parquet(target)`` gives exactly the model. When a test
    fails, the target keeps whatever it held. See ``storage.put_in_place``.
    A model that is ``stored`` already is tested where it lies, and only written if it passes.
    """
    if stored and not (outcome := _tested(clean, expected_areas, target)).published:
        return outcome
    with storage.put_in_place(clean, target) as (written, switch):
        outcome = outcome if stored else _tested(written, expected_areas, target)
        if outcome.published:
            switch()
    return outcome


def _tested(clean: DataFrame, expected_areas: int, target: str) -> PublishOutcome:
    row = data_tests(clean, expected_areas).first()
    tests = {c: row[c] for c in TEST_COLUMNS}
    return PublishOutcome(tests, all(v == 0 for v in tests.values()), target)


def write_by_month(clean: DataFrame, target: str, month_col: str = "order_month") -> None:
    """Write the model as Parquet with one folder per month, replacing only those months.

    Dynamic partition overwrite leaves months that this write does not touch
    as they were. Undated rows go to Spark's default (NULL) partition.
    """
    (
        clean.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(target)
    )


def rows_per_partition(spark: SparkSession, target: str, month_col: str = "order_month") -> DataFrame:
    """Rows per month folder of a published target, read back from storage."""
    return spark.read.parquet(target).groupBy(month_col).agg(F.count(F.lit(1)).alias("rows"))
