"""Node liveness from heartbeats: each silence longer than the timeout.

Beats are windowed per ``(node, time bucket)`` and the next beat after a
bucket's last one comes from a small per-bucket summary, so a node with an
unusually long or dense history never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIMEOUT_S = 15
LATE_S = 10
BUCKET_S = 600


def with_next(beats: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """``beats``, different in ``node_id`` and ``ts``, with ``next_seen``: the node's next beat, NULL after its last."""
    b = beats.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(1_000_000) / bucket_s))
    w = Window.partitionBy("node_id", "_bucket").orderBy("ts")
    firsts = b.groupBy("node_id", "_bucket").agg(F.min("ts").alias("_first"))
    after = Window.partitionBy("node_id").orderBy("_bucket")
    following = firsts.select("node_id", "_bucket", F.lead("_first").over(after).alias("_following"))
    joined = b.withColumn("_next", F.lead("ts").over(w)).join(following, ["node_id", "_bucket"])
    return joined.select(*beats.columns, F.coalesce("_next", "_following").alias("next_seen"))


def on_time(records: DataFrame, late_s: int = LATE_S, highest=None) -> DataFrame:
    """The beats that are at most ``late_s`` seconds behind the highest one that arrived before them, of any node.

    Records arrive by ``arrival_ts``, then ``record_offset``. ``highest`` is
    the highest beat of earlier input. The highest beats of all times of
    arrival are compared first, so that no task has to see all records.
    """
    arrived = records.where("ts is not null").withColumn("_at", F.coalesce(F.unix_seconds("arrival_ts"), F.lit(-(1 << 62))))
    tops = arrived.groupBy("_at").agg(F.max("ts").alias("_top"))
    before = tops.select("_at", F.max("_top").over(Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    earlier = Window.partitionBy("_at").orderBy("arrival_ts", "record_offset").rowsBetween(Window.unboundedPreceding, -1)
    top = F.greatest(F.max("ts").over(earlier), F.col("_before"), F.lit(highest).cast("timestamp"))
    numbered = arrived.join(before, "_at").withColumn("_top", top)
    late = F.col("ts") < F.col("_top") - F.make_dt_interval(secs=F.lit(late_s))
    return numbered.where(~F.coalesce(late, F.lit(False))).select(records.columns)


def expiries(
    beats: DataFrame,
    as_of=None,
    timeout_s: int = TIMEOUT_S,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """``(node_id, last_seen, next_seen)`` for every beat followed by more than
    ``timeout_s`` seconds of silence.

    A node's last beat counts when ``as_of`` (default: the highest beat time
    of the table) is more than ``timeout_s`` after it; its ``next_seen`` is
    NULL. Exactly ``timeout_s`` of silence keeps the node alive.
    """
    followed = with_next(beats.select("node_id", "ts").distinct(), bucket_s)
    horizon = beats.agg(F.max("ts")).collect()[0][0] if as_of is None else as_of
    limit = F.expr(f"INTERVAL {int(timeout_s)} SECONDS")
    end = F.coalesce("next_seen", F.lit(horizon).cast("timestamp"))
    return followed.where(end > F.col("ts") + limit).select("node_id", F.col("ts").alias("last_seen"), "next_seen")


def last_seen(beats: DataFrame, as_of, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Per node: last beat and whether it is alive at ``as_of``."""
    agg = beats.groupBy("node_id").agg(F.max("ts").alias("last_seen"))
    limit = F.expr(f"INTERVAL {int(timeout_s)} SECONDS")
    return agg.withColumn("alive", F.lit(as_of).cast("timestamp") <= F.col("last_seen") + limit)
