"""Emit each order id once, at its first load, as loads stream in.

A streaming aggregation keyed by id keeps, in checkpointed state, the id's
earliest row (earliest load, ties broken on the other columns) and the
timestamps of the first and the latest micro-batch that carried the id
(``current_timestamp()`` is the batch's own time in a stream, and is
restored when a batch is replayed). In update mode each batch reports the ids
it touched; an id is new when both timestamps are this batch's, and only then
is its earliest row written. Everything runs in the JVM; state holds one row
per id ever seen, on the executors' disks (RocksDB) rather than in their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.streaming.common import LOADS_SCHEMA

_COLUMNS = list(LOADS_SCHEMA.names)
_REST = ["source_file", *(c for c in _COLUMNS if c not in ("raw_order_id", "source_file", "loaded_at"))]
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_load_updates(loads: DataFrame) -> DataFrame:
    """Streaming aggregation: per id, its earliest row and first/last batch times."""
    ordered = F.struct(
        F.col("loaded_at").alias("_t"),
        # NULLs sort first in a struct, matching the batch job's tie-break.
        *[F.col(c).alias(c) for c in _REST],
    )
    # Rows move to their ids first; else each input split is sorted whole to merge its few repeats.
    return (
        loads.where(F.col("raw_order_id").isNotNull())
        .repartition("raw_order_id")
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("raw_order_id")
        .agg(
            F.min(ordered).alias("_first"),
            F.min("_batch_time").alias("_first_batch"),
            F.max("_batch_time").alias("_last_batch"),
        )
    )


def new_first_loads(updates: DataFrame) -> DataFrame:
    """Of one batch's updated ids, the ones first seen in this batch, as whole rows."""
    fresh = updates.where(F.col("_first_batch") == F.col("_last_batch"))
    return fresh.select(
        "raw_order_id",
        *[F.col(f"_first.{c}").alias(c) for c in _REST],
        F.col("_first._t").alias("loaded_at"),
    ).select(*_COLUMNS)


def start_dedup(loads: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each id's first load once; batch folders are replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new_first_loads(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (
        first_load_updates(loads)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query keeps the settings it was started with, so the session gets its own back.
    conf = loads.sparkSession.conf
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ON_DISK)
    try:
        return writer.start()
    finally:
        conf.set(_PROVIDER, before)
