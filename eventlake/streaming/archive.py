"""Archive raw stream records as text, one folder per minute.

Each distinct record is written once as a text line into the folder
``batch=<id>/folder=<yyyy-MM-dd--HHmm>`` of its minute (processing time by
default, or a time column). A repeated micro-batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.sinks.tables import many_partitions
from eventlake.streaming.batches import start_batches

FOLDER_PATTERN = "yyyy-MM-dd--HHmm"


def start_minute_archive(
    records: DataFrame,
    path: str,
    checkpoint: str,
    time_col: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing ``value`` lines into per-minute folders under ``path``."""
    moment = F.col(time_col) if time_col else F.current_timestamp()

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("value", F.date_format(moment, FOLDER_PATTERN).alias("folder"))
        with many_partitions(batch.sparkSession):
            minutes = lines.hint("rebalance", "folder").write.mode("overwrite").option("lineSep", "\n").partitionBy("folder")
            minutes.text(f"{path}/batch={batch_id}")

    return start_batches(records, checkpoint, write, available_now, "60 seconds")
