"""Streaming node liveness: report each silence longer than the timeout.

Beats may come late, so the watermark trails the highest beat of any node, and
beats before it are ignored. The rule is per record, as in
:func:`eventlake.operators.liveness.on_time`, so the result does not depend on
how the stream is cut into micro-batches. Once the watermark is past a node's
last beat by more than the timeout, no beat can break the silence any more,
and it is reported. Its ``next_seen`` is filled in when the node returns.

Between micro-batches, each node keeps the few beats that a late one may still
follow. They are stored under the id of their batch, and a repeated batch
starts from those of the batch before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from eventlake.operators import liveness as L
from eventlake.session import materialize
from eventlake.sinks.store import KeyedStore
from eventlake.sinks.tables import read_or_empty
from eventlake.streaming.batches import start_batches

BEAT_SCHEMA = "record_offset bigint, arrival_ts timestamp, node_id string, ts timestamp"
#: Beats kept between batches, and what was reported of each: whether it began a silence, and the beat that ended it.
OPEN_SCHEMA = "node_id string, ts timestamp, told boolean, told_next timestamp"


def expiry_store(path: str) -> KeyedStore:
    """The silences found so far, one row for each beat that nothing followed in time."""
    return KeyedStore(path, "node_id string, last_seen timestamp, next_seen timestamp", ("node_id", "last_seen"))


def _report(spark: SparkSession, batch: DataFrame, batch_id: int, state: str, store: KeyedStore, timeout_s: int, late_s: int) -> None:
    before = read_or_empty(spark, f"{state}/highest/batch={batch_id - 1}", "ts timestamp").first()
    known = read_or_empty(spark, f"{state}/open/batch={batch_id - 1}", OPEN_SCHEMA)
    highest = max([t for t in (before and before.ts, batch.agg(F.max("ts")).first()[0]) if t], default=None)

    new = L.on_time(batch, late_s, before and before.ts).select("node_id", "ts", F.lit(None).cast("boolean").alias("told"), F.lit(None).cast("timestamp").alias("told_next"))
    beats = known.unionByName(new).groupBy("node_id", "ts").agg(F.max("told").alias("told"), F.max("told_next").alias("told_next"))
    watermark = F.lit(highest).cast("timestamp") - F.make_dt_interval(secs=F.lit(late_s))
    timeout = F.make_dt_interval(secs=F.lit(timeout_s))
    silent = (watermark > F.col("ts") + timeout) & (F.col("next_seen").isNull() | (F.col("next_seen") > F.col("ts") + timeout))
    followed = materialize(L.with_next(beats).withColumn("silent", F.coalesce(silent, F.lit(False))), "beats")

    fresh = followed.where("silent and (told is null or not told or not next_seen <=> told_next)")
    store.write(fresh.select("node_id", F.col("ts").alias("last_seen"), "next_seen"))
    # A beat is settled when its next one is so old that no other can come between.
    still_open = followed.where(F.col("next_seen").isNull() | (F.col("next_seen") >= watermark - timeout) | F.lit(highest is None))
    told_next = F.when(F.col("silent"), F.col("next_seen")).alias("told_next")
    still_open.select("node_id", "ts", F.col("silent").alias("told"), told_next).write.mode("overwrite").parquet(f"{state}/open/batch={batch_id}")
    spark.createDataFrame([(highest,)], "ts timestamp").write.mode("overwrite").parquet(f"{state}/highest/batch={batch_id}")


def start_heartbeat_expiry(
    spark: SparkSession,
    beats: DataFrame,
    store: str,
    checkpoint: str,
    timeout_s: int = L.TIMEOUT_S,
    late_s: int = L.LATE_S,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the liveness job on a stream of beats: ``record_offset, arrival_ts, node_id, ts``.

    Each record counts once. ``topic_partition`` may be there as well, if
    offsets are counted by partition.
    """
    if "topic_partition" not in beats.columns:
        beats = beats.withColumn("topic_partition", F.lit(0))
    table = expiry_store(store)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stored = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _report(spark, stored, batch_id, f"{checkpoint}/open_beats", table, timeout_s, late_s)
        finally:
            stored.unpersist()

    return start_batches(beats, checkpoint, each_batch, available_now)
