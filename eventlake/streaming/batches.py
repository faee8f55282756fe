"""Process each record of a stream once, however late and however often it is delivered.

The ids of all records seen are kept as Parquet under the checkpoint, in one
folder per partition and range of offsets. A micro-batch is compared only
with the ranges that it touches, so its cost follows its own size, and a
record redelivered a day later still counts once. Records without an offset,
as from sockets and text files, have nothing to compare and all pass.

Everything that belongs to a batch is written under its id and replaced when
the batch runs again, so a stop at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from eventlake.sinks.tables import dynamic_partition_overwrite, read_or_empty

#: Offsets in one folder of seen ids.
OFFSETS = 1_000_000
RECORD_ID = ["topic_partition", "record_offset"]
SEEN = "record_offset bigint, topic_partition int, range bigint, batch bigint"


def new_records(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The records of ``batch`` that no earlier batch had, each once; remembers their ids in ``folder``."""
    place = F.floor(F.col("record_offset") / OFFSETS).alias("range")
    ids = batch.where("record_offset is not null").select(*RECORD_ID, place).distinct()
    touched = [f"topic_partition={part}/range={span}" for part, span in ids.select("topic_partition", "range").distinct().collect()]
    if touched:
        # One path that stands for all touched folders, so that no others are listed.
        path = f"{folder}/{{{','.join(touched)}}}"
        earlier = read_or_empty(spark, path, SEEN, folder).where(F.col("batch") < batch_id)
        with dynamic_partition_overwrite(spark):
            unseen = ids.join(earlier.select(*RECORD_ID), RECORD_ID, "left_anti").withColumn("batch", F.lit(batch_id))
            unseen.write.mode("overwrite").partitionBy("topic_partition", "range", "batch").parquet(folder)
        own = read_or_empty(spark, path, SEEN, folder).where(F.col("batch") == batch_id)
        fresh = batch.dropDuplicates(RECORD_ID).join(own.select(*RECORD_ID), RECORD_ID, "left_semi")
        return fresh.select(batch.columns).unionByName(batch.where("record_offset is null"))
    return batch


def start_batches(
    records: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], available_now: bool = True, every: str = "10 seconds"
) -> StreamingQuery:
    """Start a query that calls ``process`` with the new records of each micro-batch and the batch's id.

    Rows without a column ``record_offset`` are all new.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if "record_offset" not in batch.columns:
            process(batch, batch_id)
            return
        stored = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            process(new_records(batch.sparkSession, stored, batch_id, f"{checkpoint}/seen"), batch_id)
        finally:
            stored.unpersist()

    writer = records.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/query")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()
