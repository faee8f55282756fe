"""Streaming CDN traffic per minute, with an exact per-record watermark.

Spark's built-in watermark advances once per micro-batch, so how many late
records it accepts depends on how the stream is cut into batches. The rule
here is per record (see :mod:`eventlake.operators.traffic`), so each
micro-batch is processed in ``foreachBatch``:

1. keep the batch's records whose window is still open, carrying in the
   highest event time of all earlier batches;
2. add their per-minute partial sums to the open windows left by the
   previous batch;
3. upsert every window that is now closed into the keyed store, and keep the
   rest as the open-window state of this batch.

The state has one folder per batch id, and each batch reads that of the batch
before it. A batch that is repeated after a failure therefore computes the
same rows and writes them under the same ids: whenever the job stops, nothing
is lost or counted twice. The same holds when the whole stream is run again
with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from eventlake.operators import traffic as T
from eventlake.session import materialize
from eventlake.sinks.store import KeyedStore
from eventlake.sinks.tables import read_or_empty
from eventlake.streaming.batches import start_batches

OPEN_SCHEMA = "_start timestamp, key string, traffics bigint, domains array<string>"


META_SCHEMA = "max_ts timestamp"


def _read_state(spark: SparkSession, state_dir: str, batch_id: int):
    """Highest event time and open windows left by the batch before ``batch_id``.

    Micro-batches have consecutive ids, and each writes its state before the
    next one starts.
    """
    rows = read_or_empty(spark, f"{state_dir}/meta/batch={batch_id - 1}", META_SCHEMA).collect()
    return (rows[0]["max_ts"] if rows else None), read_or_empty(spark, f"{state_dir}/open/batch={batch_id - 1}", OPEN_SCHEMA)


def _process(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    store: KeyedStore,
    key: str,
    owners: DataFrame | None,
    delay_s: int,
    window_s: int,
    echo: bool,
) -> None:
    events = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prior_max, open_windows = _read_state(spark, state_dir, batch_id)
        batch_max = events.agg(F.max("ts")).collect()[0][0]
        highest = max([t for t in (prior_max, batch_max) if t is not None], default=None)
        kept = T.exact_watermark(events, delay_s=delay_s, window_s=window_s, prior_max_ts=prior_max)
        if owners is not None:
            kept = T.enrich_owner(kept, owners)
        partial = kept.groupBy(T.window_start("ts", window_s).alias("_start"), F.col(key).alias("key")).agg(
            F.sum("traffic").cast("bigint").alias("traffics"), F.collect_set("domain").alias("domains")
        )
        merged = (
            open_windows.unionByName(partial)
            .groupBy("_start", "key")
            .agg(
                F.sum("traffics").cast("bigint").alias("traffics"),
                F.array_distinct(F.flatten(F.collect_list("domains"))).alias("domains"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        end = F.unix_seconds("_start") + F.lit(window_s)
        if highest is None:
            closed = merged.limit(0)
            still_open = merged
        else:
            cut = int(highest.timestamp()) - delay_s
            closed = merged.where(end <= F.lit(cut))
            still_open = merged.where(end > F.lit(cut))
        time = F.date_format("_start", T.TIME_LABEL)
        rows = closed.select(
            F.concat(time, F.lit("-"), F.col("key")).alias("id"),
            time.alias("time"),
            F.col("key").alias(key),
            *([F.sort_array("domains").alias("domains")] if owners is not None else []),
            "traffics",
        )
        if echo:
            rows.show(truncate=False)
        store.write(rows)
        still_open.write.mode("overwrite").parquet(f"{state_dir}/open/batch={batch_id}")
        spark.createDataFrame([(highest,)], META_SCHEMA).write.mode("overwrite").parquet(f"{state_dir}/meta/batch={batch_id}")
        merged.unpersist()
    finally:
        events.unpersist()


def start_traffic_job(
    spark: SparkSession,
    records: DataFrame,
    store: str,
    checkpoint: str,
    key: str = "domain",
    owners: DataFrame | None = None,
    delay_s: int = T.DELAY_S,
    window_s: int = T.WINDOW_S,
    echo: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-minute traffic job on a record stream.

    ``key`` is ``domain`` or, with ``owners`` (the ``id, user_id, domain``
    table, read once at start; the highest id per domain wins), ``userid``.
    Results are upserted into the store at ``store`` under the id
    ``<time>-<key>``; ``checkpoint`` holds the query progress and window state.
    """
    static_owners = None
    if owners is not None:
        # One owner per domain (the latest assignment), loaded once when the job starts.
        static_owners = materialize(T.latest_owners(owners), "owners")
    state_dir = f"{checkpoint}/window_state"
    table = traffic_store(store, key, owners is not None)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        events = T.clean(batch, keep_arrival=True)
        _process(spark, events, batch_id, state_dir, table, key, static_owners, delay_s, window_s, echo)

    return start_batches(records, checkpoint, each_batch, available_now)


def traffic_store(path: str, key: str = "domain", with_domains: bool = False) -> KeyedStore:
    """The table of closed windows at ``path``: ``id``, ``time``, the key, its domains if wanted, and ``traffics``."""
    domains = "domains array<string>, " if with_domains else ""
    return KeyedStore(path, f"id string, time string, {key} string, {domains}traffics bigint", ("id",))


def read_store(spark: SparkSession, store: str, key: str = "domain", with_domains: bool = False) -> DataFrame:
    """The keyed result store as ``(id, time, <key>, [domains], traffics)``."""
    return traffic_store(store, key, with_domains).read(spark)
