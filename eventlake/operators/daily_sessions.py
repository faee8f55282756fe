"""Visits kept up to date day by day, from each day's file and the stored visits alone.

Sessions are summed up by their ends: two of one address that overlap, or lie
closer than the gap, are one. So a day's own sessions meet the stored ones of
the same addresses, and late lines lengthen, shift or join them. A session
whose first hit changes gets another name; the old name is stored as gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators import clickstream as cs
from eventlake.session import materialize
from eventlake.sinks.store import KeyedStore

_HIT = (
    "struct<time_local:timestamp,request:string,http_referer:string,http_user_agent:string,"
    "remote_user:string,status:int,body_bytes_sent:bigint,datestr:string>"
)


def session_store(path: str) -> KeyedStore:
    """The sessions at ``path``; those with ``_n`` 0 are gone."""
    return KeyedStore(path, f"session string, remote_addr string, _from bigint, _to bigint, _first {_HIT}, _last {_HIT}, _n bigint", ("session",))


def add_file(store: KeyedStore, hits: DataFrame, file: str, gap_s: int = cs.SESSION_GAP_S) -> None:
    """Bring the sessions in ``store`` up to date with the valid ``hits`` of one ``file``, which counts once."""
    times = Observation()
    found = cs.session_summaries(hits, gap_s).observe(times, F.min("_from").alias("first"), F.max("_to").alias("last"))
    new = materialize(found, "new-sessions").withColumn("session", F.lit(None).cast("string"))
    # Only sessions near the time of these hits can change. A stored session never
    # starts later or ends earlier in a newer row, so the newest row is among those read.
    near = (F.col("_from") < F.lit(times.get["last"]) + gap_s) & (F.col("_to") > F.lit(times.get["first"]) - gap_s)
    kept = store.read(hits.sparkSession, near).where("_n > 0")
    old = kept.join(new.select("remote_addr").distinct(), "remote_addr", "left_semi")
    by_start = Window.partitionBy("remote_addr").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    parts = old.unionByName(new).withColumn("_opens", F.coalesce(F.col("_from") - F.max("_to").over(by_start) >= gap_s, F.lit(True)))
    joined = cs.join_sessions(parts, F.collect_set("session").alias("_names"), F.bool_or(F.col("session").isNull()).alias("_changed"))
    named = joined.where("_changed").withColumn("session", cs.session_id())
    gone = F.transform(F.array_except("_names", F.array("session")), lambda name: F.struct(name.alias("session"), F.lit(0).cast("bigint").alias("_n")))
    states = F.concat(F.array(F.struct("session", "_n")), gone)
    store.write(named.withColumn("_state", F.explode(states)).select("_state.session", "remote_addr", "_from", "_to", "_first", "_last", "_state._n"), file, 0)


def stored_visits(store: KeyedStore, spark: SparkSession) -> DataFrame:
    """The visits of all files added so far."""
    return cs.visit_rows(store.read(spark).where("_n > 0"))
