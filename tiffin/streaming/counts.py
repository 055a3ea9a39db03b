"""Running per-area load and late counts, and late rates per area and order day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.parsing import flag_over, normalize_area, parse_date, parse_minutes, round_half_away


def area_late_counts(loads: DataFrame, late_over: int = 45) -> DataFrame:
    """Streaming aggregation: loads and late loads per normalised area (NULL is one area)."""
    late = flag_over(parse_minutes("raw_delivery_time"), late_over)
    return loads.groupBy(normalize_area("raw_area").alias("area")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum(late).cast("long").alias("late_loads"),
    )


def start_area_counts(loads: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the complete per-area table in ``output``, replaced at every micro-batch.

    Replacing the whole (small) table is idempotent, so a batch replayed after
    a restart writes the same content again; counts live in checkpointed state.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        area_late_counts(loads)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def day_window_late_rate(
    loads: DataFrame, delay: str = "3 days", late_over: int = 45
) -> DataFrame:
    """Late rate per area and order day; rows older than the watermark are dropped.

    Event time is the parsed order date. The watermark trails the latest
    order date seen by ``delay``; a day's row is emitted once the watermark
    passes the end of that day, and loads for days already behind the
    watermark are not counted.
    """
    parsed = loads.select(
        normalize_area("raw_area").alias("area"),
        F.to_timestamp(parse_date("raw_order_date")).alias("event_time"),
        flag_over(parse_minutes("raw_delivery_time"), late_over).alias("late"),
    ).where(F.col("event_time").isNotNull())
    agg = (
        parsed.withWatermark("event_time", delay)
        .groupBy("area", F.window("event_time", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("loads"), F.sum("late").cast("long").alias("late_loads"))
    )
    return agg.select(
        "area",
        F.to_date(F.col("day.start")).alias("order_day"),
        "loads",
        "late_loads",
        round_half_away(F.lit(100.0) * F.col("late_loads") / F.col("loads"), 1).alias("late_pct"),
    )


def start_day_window(
    loads: DataFrame, output: str, checkpoint: str, delay: str = "3 days", available_now: bool = True
) -> StreamingQuery:
    """Append closed (area, day) windows to a Parquet folder, exactly once."""
    writer = (
        day_window_late_rate(loads, delay)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
