"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

LOADS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in (
        "raw_order_id", "raw_order_date", "raw_customer", "raw_area",
        "raw_restaurant_name", "raw_amount", "raw_delivery_time", "source_file",
    )]
    + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

DROPS_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)


def parquet_stream(
    spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of a landing folder as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
