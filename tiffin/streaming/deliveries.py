"""Load delivered CSV files as they arrive, each file name once.

Of each name, the first delivery counts (earliest receipt, then smallest id);
later ones are skipped. Which names are loaded is kept beside the stream's
checkpoint, one small table per micro-batch, so file texts are only read to be
split into lines. Each micro-batch writes its good lines, its malformed lines
and its names into folders named by batch id, replaced on replay, so restarts
never duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.settings import RAW_TEXT_COLUMNS
from tiffin.sources import drops as drop_source


def first_deliveries(drops: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """``file_name`` and ``drop_id`` of the first delivery of every name that is not ``loaded`` yet."""
    firsts = drops.groupBy("file_name").agg(F.min(F.struct("received_at", "drop_id")).alias("_first"))
    if loaded is not None:
        firsts = firsts.join(loaded.select("file_name"), "file_name", "left_anti")
    return firsts.select("file_name", "_first.drop_id")


def start_loading(drops: DataFrame, output: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse the first delivery of each name; good lines to ``output``, malformed ones to ``quarantine``."""
    names = f"{checkpoint}/loaded_names"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        chosen = f"{names}/batch={batch_id}"
        # A replayed batch must not see its own names.
        loaded = spark.read.parquet(names).where(F.col("batch") < batch_id) if batch_id else None
        first_deliveries(batch, loaded).write.mode("overwrite").parquet(chosen)
        kept = batch.join(spark.read.parquet(chosen).select("drop_id"), "drop_id", "left_semi")
        lines = drop_source.parse_lines(kept).persist()
        lines.where("good").select("drop_id", "line_no", *RAW_TEXT_COLUMNS).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}"
        )
        lines.where(~F.col("good")).select("drop_id", "file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/batch={batch_id}")
        lines.unpersist()

    writer = drops.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
