"""Tables whose rows are stored by the hash of some keys, so that jobs on these keys need no shuffle.

Spark only uses such a layout for tables in its catalog. The layout is therefore
stored beside the rows, and a session that opens the folder enters it in its
catalog first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _name(path: str) -> str:
    return f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def store_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write rows to a new folder in ``buckets`` files by the hash of ``keys``, and return them from there.

    Without a number, there are as many as shuffle partitions. Give more keys than the one
    that jobs group by if a single value is common, as all rows with equal keys share a file.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, *keys).write.option("path", path)
    rows.bucketBy(buckets, *keys).sortBy(*keys).format("parquet").saveAsTable(_name(path))
    layout = spark.range(1).select(F.array(*map(F.lit, keys)).alias("keys"), F.lit(buckets).alias("buckets"))
    layout.coalesce(1).write.parquet(f"{path}_layout")
    return spark.table(_name(path))


def open_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a folder written by ``store_buckets``, with their layout."""
    if not spark.catalog.tableExists(_name(path)):
        layout = spark.read.parquet(f"{path}_layout").first()
        keys = ", ".join(f"`{k}`" for k in layout["keys"])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        place = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {_name(path)} ({columns}) USING parquet"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout.buckets} BUCKETS LOCATION '{place}'"
        )
    return spark.table(_name(path))
